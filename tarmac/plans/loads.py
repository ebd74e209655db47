"""Jobs over the nightly loads: the history of every flight, and corrections by late records.

Each delivered record carries the instant of its load. Loads are few (one a
night), records are many, and a flight has at most one record that counts in
each load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import numeric, temporal
from tarmac.sinks.publish import ensure_schema, ident, new_version, publish_table, publish_view
from tarmac.sources.tables import read_table

TRACKED = ["route_no", "status", "scheduled_departure", "actual_departure"]


def late_flight_corrections(loads: DataFrame) -> DataFrame:
    """Groups of the daily mart that late records changed, with their values before and after.

    A record is late when an earlier load already brought a later
    scheduled date. The latest date known before each load comes from one row
    per load, so records themselves are shuffled only as partial sums.
    """
    rows = loads.selectExpr(
        "loaded_at",
        "status",
        f"{temporal.local_date('scheduled_departure')} AS flight_date",
        f"{temporal.delay_minutes('actual_departure', 'scheduled_departure')} AS delay",
    )
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    known = (
        rows.groupBy("loaded_at")
        .agg(F.max("flight_date").alias("newest"))
        .select("loaded_at", F.max("newest").over(earlier).alias("newest_before"))
    )
    late = F.coalesce(F.col("flight_date") < F.col("newest_before"), F.lit(False))
    marked = rows.join(known, "loaded_at").withColumn("late", late)
    return (
        marked.withColumn("delay_before", F.when(~F.col("late"), F.col("delay")))
        .groupBy("flight_date", "status")
        .agg(
            F.count_if("late").alias("late_rows"),
            F.max(F.when(F.col("late"), F.col("loaded_at"))).alias("last_loaded_at"),
            F.count_if(~F.col("late")).alias("flight_count_before"),
            F.count("*").alias("flight_count"),
            numeric.rounded_avg("delay_before").alias("avg_delay_min_before"),
            numeric.rounded_avg("delay").alias("avg_delay_min"),
        )
        .filter("late_rows > 0")
    )


def flight_history(loads: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every version of each flight's record, with the period in which it was valid.

    ``stored`` is the history so far, or the newest version of each flight;
    ``loads`` are whole loads that are not older than the newest one in it.
    Applying a load again changes nothing. A stored version takes part as the
    record that started it, so both cases are one shuffle by flight. Records
    without a flight id are left out, and of several records in one load the
    last delivered counts.
    """
    rows = loads.filter("flight_id IS NOT NULL").select("flight_id", "loaded_at", "row_id", *TRACKED, F.lit(None).cast("int").alias("known_no"))
    if stored is not None:
        before = stored.select(
            "flight_id", F.col("valid_from").alias("loaded_at"), F.lit(None).cast("long").alias("row_id"), *TRACKED, F.col("version_no").alias("known_no")
        )
        rows = before.unionByName(rows)
    delivered = Window.partitionBy("flight_id").orderBy("loaded_at", "row_id")
    by_load = Window.partitionBy("flight_id").orderBy("loaded_at")
    values = F.struct(*TRACKED)
    counted = rows.withColumn("next_load", F.lead("loaded_at").over(delivered)).filter(
        ~F.col("next_load").eqNullSafe(F.col("loaded_at"))
    )
    versions = counted.withColumn("last", F.lag(values).over(by_load)).filter(
        F.col("last").isNull() | ~F.col("last").eqNullSafe(values)
    )
    return versions.select(
        "flight_id",
        (F.row_number().over(by_load) + F.coalesce(F.first("known_no").over(by_load), F.lit(1)) - 1).alias("version_no"),
        *TRACKED,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_load).alias("valid_to"),
    )


# The stored history is a log: each run appends the versions that its loads started. A version ends
# where the flight's next one starts, so nothing stored is written again. The log is bucketed by
# flight, and a run counts once it is listed, so what a failed run left behind is never seen.
# A rebuilt history starts a log of its own.
BUCKETS = 32
HISTORY_SQL = f"""
SELECT flight_id, version_no, {", ".join(TRACKED)}, valid_from,
  lead(valid_from) OVER (PARTITION BY flight_id ORDER BY version_no) AS valid_to
FROM {{log}} WHERE run IN (SELECT run FROM {{runs}})
"""


def started_versions(loads: DataFrame, name: str) -> DataFrame:
    """The versions that ``loads`` add to the history ``name``; loads that it already has add none.

    Only flights that the loads name are looked up, and the log is joined bucket by bucket, without a shuffle.
    """
    spark = loads.sparkSession
    runs = spark.table(f"{name}_runs").collect()  # one row for each run
    newest = F.lit(max(r["newest"] for r in runs)).cast("timestamp")
    fresh = loads.filter(F.col("loaded_at") > newest)
    log = spark.table(runs[0]["log"]).filter(F.col("run").isin([r["run"] for r in runs]))
    last = (
        log.join(fresh.select("flight_id"), "flight_id", "left_semi")
        .groupBy("flight_id")
        .agg(F.max_by(F.struct("version_no", "valid_from", *TRACKED), "version_no").alias("last"))
        .select("flight_id", "last.*")
    )
    return flight_history(fresh, last).filter(F.col("valid_from") > newest)


def _append(versions: DataFrame, name: str, log: str, newest: datetime, earlier: DataFrame | None) -> DataFrame:
    """Write a run of versions to ``log`` and list it, after the ``earlier`` runs or in place of all."""
    spark, run = versions.sparkSession, new_version()
    ensure_schema(spark, name.split(".")[0])
    rows = versions.drop("valid_to").repartition(BUCKETS, "flight_id").withColumn("run", F.lit(run))
    rows.write.format("parquet").mode("append").partitionBy("run").bucketBy(BUCKETS, "flight_id").sortBy("flight_id").saveAsTable(log)
    listed = spark.createDataFrame([(log, run, newest)], "log string, run string, newest timestamp")
    publish_table((listed if earlier is None else earlier.unionByName(listed)).coalesce(1), f"{name}_runs")
    publish_view(spark, name, HISTORY_SQL.format(log=ident(log), runs=ident(f"{name}_runs")))
    return spark.table(name)


def rebuild_history(loads: DataFrame, name: str) -> DataFrame:
    """Publish the history of ``loads`` as ``name``, in place of any before; there must be a load."""
    return _append(flight_history(loads), name, f"{name}_log_{new_version()}", loads.agg(F.max("loaded_at")).first()[0], None)


def add_loads(loads: DataFrame, name: str) -> DataFrame:
    """Add whole loads to the published history ``name``; loads that it already has change nothing.

    The new versions become visible once all are written; until then, and if
    the run fails, readers see the previous history.
    """
    spark = loads.sparkSession
    earlier = spark.table(f"{name}_runs")
    log, known = earlier.agg(F.first("log"), F.max("newest")).first()
    newest = loads.agg(F.max("loaded_at")).first()[0]
    if newest is None or newest <= known:
        return spark.table(name)
    return _append(started_versions(loads, name), name, log, newest, earlier)


def run_late_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_flight_corrections(read_table(spark, data_dir, "flight_loads"))


def run_flight_history(spark: SparkSession, data_dir: str, name: str = "history.flight_versions") -> DataFrame:
    """Rebuild the history from all loads but the newest, then add that one to it."""
    loads = read_table(spark, data_dir, "flight_loads")
    newest = F.lit(loads.agg(F.max("loaded_at")).first()[0]).cast("timestamp")
    rebuild_history(loads.filter(F.col("loaded_at") < newest), name)
    return add_loads(loads.filter(F.col("loaded_at") == newest), name)
