"""A departure-delay model: learn from departed flights, score flights not yet departed.

Features are the flight code, both airports, the aircraft, the scheduled
hour, weekday and month (one-hot), and the scheduled block time. The
regression uses a Huber loss, so delays of days do not drag every
prediction up the way a squared loss would. Fitting is distributed
(L-BFGS over tree aggregates); only category vocabularies, which are
bounded by the number of codes, airports and aircraft, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.temporal import elapsed_micros, local_date, local_hour
from tarmac.sources.tables import read_table

CATEGORIES = ["route_no", "departure_airport", "arrival_airport", "aircraft_code"]
CALENDAR = ["departure_hour", "weekday", "month"]
LABEL = "delay_min"


def features(flights: DataFrame, tz: str = "UTC") -> DataFrame:
    """Model inputs of each flight; ``delay_min`` is NULL until it departs.

    Calendar features are taken in ``tz``, never the session's zone.
    """
    day = F.expr(local_date("scheduled_departure", tz))
    return flights.select(
        "flight_id",
        "route_no",
        "status",
        "scheduled_departure",
        *[F.coalesce(F.col(c), F.lit("?")).alias(f"{c}_key") for c in CATEGORIES],
        F.expr(local_hour("scheduled_departure", tz)).alias("departure_hour"),
        F.dayofweek(day).alias("weekday"),
        F.month(day).alias("month"),
        F.coalesce(F.expr(elapsed_micros("scheduled_arrival", "scheduled_departure")) / F.lit(60e6), F.lit(0.0)).alias(
            "block_min"
        ),
        (F.expr(elapsed_micros("actual_departure", "scheduled_departure")) / F.lit(60e6)).alias(LABEL),
    ).filter(F.col("scheduled_departure").isNotNull())


def pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    index = StringIndexer(
        inputCols=[f"{c}_key" for c in CATEGORIES] + CALENDAR,
        outputCols=[f"{c}_idx" for c in CATEGORIES + CALENDAR],
        handleInvalid="keep",
    )
    encode = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORIES + CALENDAR],
        outputCols=[f"{c}_vec" for c in CATEGORIES + CALENDAR],
        handleInvalid="keep",
    )
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES + CALENDAR] + ["block_min"], outputCol="features")
    regress = LinearRegression(
        featuresCol="features", labelCol=LABEL, loss="huber", regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter
    )
    return Pipeline(stages=[index, encode, assemble, regress])


@dataclass
class DelayModel:
    model: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Predicted departure delay in minutes for each row of ``features``."""
        scored = self.model.transform(rows)
        return scored.select(
            "flight_id",
            "route_no",
            "status",
            "scheduled_departure",
            F.round("prediction", 1).cast("decimal(8,1)").alias("predicted_delay_min"),
        )

    def save(self, path: str) -> None:
        """Persist the fitted pipeline; an existing path is an error, never overwritten."""
        self.model.write().save(path)

    @classmethod
    def load(cls, path: str) -> "DelayModel":
        return cls(PipelineModel.load(path))

    def mean_absolute_error(self, rows: DataFrame) -> float:
        scored = self.model.transform(rows)
        return RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="mae").evaluate(scored)


def evenly_split(rows: DataFrame) -> DataFrame:
    """The same rows in partitions of bounded size.

    The regression keeps its input in memory, several times as large as in the
    files, and reads it in every iteration; partitions as large as the files'
    would make each task read that much.
    """
    return rows.hint("rebalance")


def train(flights: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> DelayModel:
    """Fit on every flight that has departed (its delay is known)."""
    departed = features(flights).filter(F.col(LABEL).isNotNull())
    *prepare, regress = pipeline(reg_param, max_iter).getStages()
    prepared = Pipeline(stages=prepare).fit(departed)
    inputs = departed.select(*(f"{c}_key" for c in CATEGORIES), *CALENDAR, "block_min", LABEL)
    regression = regress.fit(prepared.transform(evenly_split(inputs)))
    return DelayModel(PipelineModel([*prepared.stages, regression]))


def not_departed(flights: DataFrame) -> DataFrame:
    """Flights still to depart: no actual departure and not cancelled."""
    return features(flights).filter(
        F.col(LABEL).isNull() & ~F.coalesce(F.col("status") == "Cancelled", F.lit(False))
    )


def run_departure_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = read_table(spark, data_dir, "flights")
    return train(flights).score(not_departed(flights))
