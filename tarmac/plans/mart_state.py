"""The daily mart as sums that can be merged, so that a batch never rereads the history.

Each batch of flights leaves one row of counts and sums for every date and
status that it touches. The mart is a view that adds these rows up. Applying
a batch again replaces its rows, so a rerun counts nothing twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import decimal_tenths, rounded_avg_tenths
from tarmac.operators.ordering import sort_desc_nulls_first
from tarmac.plans.flights import stg_flights
from tarmac.sinks.publish import ident, publish_table, publish_view

MART_SQL = f"""
SELECT flight_date, status,
  sum(flight_count) AS flight_count,
  sum(active_count) AS active_count,
  CAST(CAST({rounded_avg_tenths('sum(delay_tenths)', 'sum(delay_count)')} AS DECIMAL(20, 0)) / 10 AS DECIMAL(8, 1)) AS avg_delay_min,
  max(max_delay_min) AS max_delay_min,
  max(applied_at) AS refreshed_at
FROM {{sums}}
GROUP BY flight_date, status
"""


def batch_sums(flights: DataFrame, batch: str, as_of: datetime, tz: str = "UTC") -> DataFrame:
    """Counts and sums of one batch of source rows for every (flight_date, status)."""
    delay = "departure_delay_min"
    return (
        stg_flights(flights, tz)
        .groupBy("flight_date", "status")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            F.count_if("is_active").alias("active_count"),
            F.count(delay).alias("delay_count"),
            F.coalesce(F.sum(F.expr(decimal_tenths(delay))), F.lit(0)).alias("delay_tenths"),
            F.max(delay).alias("max_delay_min"),
        )
        .select(F.lit(batch).alias("batch"), "*", F.lit(as_of).cast("timestamp").alias("applied_at"))
    )


def apply_batch(flights: DataFrame, batch: str, name: str, as_of: datetime, tz: str = "UTC") -> DataFrame:
    """Add a batch to the mart ``name``, creating it when absent; returns the mart.

    ``batch`` names the rows: a later call with the same name takes their
    place. Only the batch and the stored sums are read. The sums are replaced
    in one step, so readers see the mart before or after the batch.
    """
    spark = flights.sparkSession
    sums = f"{name}_sums"
    merged = batch_sums(flights, batch, as_of, tz)
    known = spark.catalog.tableExists(sums)
    if known:
        merged = spark.table(sums).filter(F.col("batch") != batch).unionByName(merged)
    publish_table(merged, sums)
    if not known:
        publish_view(spark, name, MART_SQL.format(sums=ident(sums)))
    return spark.table(name).transform(lambda d: sort_desc_nulls_first(d, "flight_date", "flight_count"))
