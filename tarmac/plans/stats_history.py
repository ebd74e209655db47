"""What the daily mart showed after any past load, from the history of the flights.

A flight's version is valid from one load to another. Loads are numbered, and
each stretch of loads is put together from a few blocks whose lengths are
powers of two. Flights are summed up by block before they are shuffled, and
the figures after a load are those of the blocks that hold it. The largest
delay can be kept this way too, although it can't be taken back from a running
figure, and a date with many flights is no more work than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import decimal_tenths, rounded_avg_tenths
from tarmac.functions.predicates import in_list_flag
from tarmac.functions.temporal import delay_minutes, local_date
from tarmac.plans.flights import ACTIVE_STATUSES
from tarmac.plans.loads import flight_history
from tarmac.sources.tables import read_table

LEVELS = 20  # block lengths from 1 to 2**20, for a million loads
GROUP = ["flight_date", "status"]
FIGURES = ["flight_count", "active_count", "avg_delay_min", "max_delay_min"]

# Blocks are numbered like a binary tree: 1 holds all loads, and block b is made of 2b and 2b + 1.
FIRST_LEAF = 1 << LEVELS
LOW, HIGH = "shiftright(first + shiftleft(1L, level) - 1, level)", "shiftright(after, level)"
BLOCKS_OF_STRETCH = f"""
array_compact(flatten(transform(sequence(0, {LEVELS}), level -> array(
  CASE WHEN {LOW} < {HIGH} AND {LOW} % 2 = 1 THEN {LOW} END,
  CASE WHEN {LOW} < {HIGH} AND {HIGH} % 2 = 1 THEN {HIGH} - 1 END))))
"""
BLOCKS_OF_LOAD = f"transform(sequence(0, {LEVELS}), level -> shiftright(leaf, level))"


def numbered_loads(versions: DataFrame) -> DataFrame:
    """Return (at, leaf) for every load that started a version; there is one row for each load, so they are few."""
    order = Window.orderBy("at")
    return versions.select(F.col("valid_from").alias("at")).distinct().select("at", (F.row_number().over(order) - 1 + F.lit(FIRST_LEAF).cast("long")).alias("leaf"))


def daily_stats_history(versions: DataFrame) -> DataFrame:
    """One row per date and status for each longest period in which none of its figures changes.

    ``versions`` are rows of the flight history. A period ends where a figure
    changes or the group has no flight left; ``valid_to`` is null for figures
    that still hold. Missing dates and statuses form groups of their own.
    """
    loads = numbered_loads(versions)
    start = loads.select(F.col("at").alias("valid_from"), F.col("leaf").alias("first"))
    end = loads.select(F.col("at").alias("valid_to"), F.col("leaf").alias("end"))
    delay = delay_minutes("actual_departure", "scheduled_departure")
    rows = versions.selectExpr(
        f"{local_date('scheduled_departure')} AS flight_date",
        "status",
        f"{in_list_flag('status', ACTIVE_STATUSES)} AS is_active",
        f"{delay} AS delay",
        "valid_from",
        "valid_to",
    )
    rows = rows.join(start, "valid_from").join(end, "valid_to", "left").withColumn("after", F.coalesce("end", F.lit(2 * FIRST_LEAF)))
    blocks = (
        rows.select(*GROUP, "is_active", "delay", F.explode(F.expr(BLOCKS_OF_STRETCH)).alias("block"))
        .groupBy(*GROUP, "block")
        .agg(
            F.count("*").alias("flights"),
            F.count_if("is_active").alias("active"),
            F.count("delay").alias("delays"),
            F.sum(F.expr(decimal_tenths("delay"))).alias("tenths"),
            F.max("delay").alias("largest"),
        )
    )
    changes = rows.select(*GROUP, F.explode(F.array_compact(F.array("first", "end"))).alias("leaf")).distinct()
    wanted = changes.select(*(F.col(c).alias(f"{c}_at") for c in GROUP), "leaf", F.explode(F.expr(BLOCKS_OF_LOAD)).alias("block_at"))
    same = F.col("flight_date").eqNullSafe(F.col("flight_date_at")) & F.col("status").eqNullSafe(F.col("status_at"))
    mean = rounded_avg_tenths("sum(tenths)", "sum(delays)")
    figures = (
        wanted.join(blocks, same & (F.col("block") == F.col("block_at")), "left")
        .groupBy(F.col("flight_date_at").alias("flight_date"), F.col("status_at").alias("status"), "leaf")
        .agg(
            F.coalesce(F.sum("flights"), F.lit(0)).alias("flight_count"),
            F.coalesce(F.sum("active"), F.lit(0)).alias("active_count"),
            F.expr(f"CAST(CAST({mean} AS DECIMAL(20,0)) / 10 AS DECIMAL(8,1))").alias("avg_delay_min"),
            F.max("largest").alias("max_delay_min"),
        )
    )
    by_load = Window.partitionBy(*GROUP).orderBy("at")
    shown = F.struct(*FIGURES)
    periods = figures.join(loads, "leaf").withColumn("last", F.lag(shown).over(by_load)).filter(F.col("last").isNull() | (~F.col("last").eqNullSafe(shown)))
    periods = periods.withColumn("valid_to", F.lead("at").over(by_load)).filter("flight_count > 0")
    return periods.select(*GROUP, *FIGURES, F.col("at").alias("valid_from"), "valid_to")


def run_daily_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_stats_history(flight_history(read_table(spark, data_dir, "flight_loads")))
