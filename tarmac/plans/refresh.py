"""The daily build: stage, publish the view, rebuild the mart, check, return.

One batch job replaces the scheduler's chain of tasks. The source is read
with its declared schema; the staging layer is a persistent view in
``<target>_staging``; the mart is swapped in atomically in ``<target>_marts``;
the eight-check report is written after publishing and never blocks or
undoes it. A failed build raises and leaves the previous mart readable.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.ordering import sort_desc_nulls_first

from tarmac.plans.flights import REPEATABLE_AS_OF, daily_flight_stats, stg_flights_exprs
from tarmac.plans.quality import check_suite
from tarmac.sinks.publish import ident, layer_schema, publish_table, publish_view, register_source
from tarmac.sources.tables import FLIGHTS, table_location


class BuildFailed(RuntimeError):
    """The mart could not be rebuilt; the previous version is still published."""


def publish_staging(spark: SparkSession, source: str, target: str = "public", tz: str = "UTC") -> str:
    """Catalogue the flights at ``source`` and publish ``<target>_staging.stg_flights`` as a view.

    The view stores no rows; readers always see the current source through
    the staging expressions. Returns the view's name.
    """
    source_table = register_source(spark, f"{layer_schema(target, 'source')}.flights", source, FLIGHTS)
    staging = f"{layer_schema(target, 'staging')}.stg_flights"
    publish_view(spark, staging, f"SELECT {', '.join(stg_flights_exprs(tz))} FROM {ident(source_table)}")
    return staging


def daily_refresh(
    spark: SparkSession,
    source: str,
    target: str = "public",
    as_of: datetime | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Run the daily build over the flights at ``source``; returns the published mart.

    The build is stamped ``as_of``, or the current instant without one.
    """
    staging = publish_staging(spark, source, target, tz)
    source_table = f"{layer_schema(target, 'source')}.flights"
    mart = f"{layer_schema(target, 'marts')}.daily_flight_stats"
    report = f"{layer_schema(target, 'marts')}.check_report"

    try:
        built = daily_flight_stats(spark.table(staging), as_of)
        publish_table(built, mart)
    except Exception as err:
        raise BuildFailed(f"mart {mart} was not rebuilt; the previous version stays published") from err

    checks = check_suite(spark.table(source_table), spark.table(staging), spark.table(mart))
    publish_table(checks.withColumn("checked_at", F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()), report)
    return spark.table(mart).transform(lambda d: sort_desc_nulls_first(d, "flight_date", "flight_count"))


def run_stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over the folder's flights and return its rows."""
    return spark.table(publish_staging(spark, table_location(data_dir, "flights")))


def run_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_refresh(spark, table_location(data_dir, "flights"), as_of=REPEATABLE_AS_OF)
