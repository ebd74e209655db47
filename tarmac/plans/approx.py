"""Approximate profiles of the flights: busiest codes, distinct codes, delay quantiles.

Each is a single partially aggregated group-by whose state per group is a
fixed-size sketch (HyperLogLog++ for distinct counts, a quantile summary for
percentiles), so memory per group stays bounded however many rows a day or a
code holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.temporal import local_date_col
from tarmac.plans.flights import load_staged
from tarmac.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch. At 2% an
# estimate is within 5% of the exact count about 99% of the time (2.5
# standard deviations) and practically never 15% off, at a quarter of the
# sketch size (and merge cost) of 1%.
DISTINCT_RSD = 0.02
# Accuracy of the quantile summary: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def top_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest non-NULL flight codes with their row counts.

    Codes are few compared with rows, so the count per code is exact: the
    map-side partial aggregate sends one row per code per partition to the
    shuffle, even for a code that holds a tenth of the table. The top-k is
    then a per-partition top-k merge.
    """
    counts = (
        flights.select("route_no")
        .filter(F.col("route_no").isNotNull())
        .groupBy("route_no")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return counts.orderBy(F.desc("est_rows"), F.asc("route_no")).limit(k)


def daily_distinct_routes(flights: DataFrame, tz: str = "UTC") -> DataFrame:
    """Estimated distinct flight codes and exact flight count per departure date."""
    return (
        flights.select(local_date_col("scheduled_departure", tz).alias("flight_date"), "route_no")
        .filter(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(
            F.approx_count_distinct("route_no", DISTINCT_RSD).alias("route_count"),
            F.count(F.lit(1)).alias("n_flights"),
        )
    )


def delay_quantiles(staged: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the delay per date."""
    q = F.percentile_approx("departure_delay_min", QUANTILES, QUANTILE_ACCURACY)
    return (
        staged.select("flight_date", "departure_delay_min")
        .filter(F.col("flight_date").isNotNull() & F.col("departure_delay_min").isNotNull())
        .groupBy("flight_date")
        .agg(F.count(F.lit(1)).alias("n_delays"), q.alias("_q"))
        .select(
            "flight_date",
            "n_delays",
            F.col("_q")[0].alias("delay_p50"),
            F.col("_q")[1].alias("delay_p90"),
            F.col("_q")[2].alias("delay_p99"),
        )
    )


def run_approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes(read_table(spark, data_dir, "flights"))


def run_approx_daily_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_distinct_routes(read_table(spark, data_dir, "flights"))


def run_approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_quantiles(load_staged(spark, data_dir))
