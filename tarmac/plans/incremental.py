"""Incremental refresh of the daily mart from a batch of new and late flights.

Only the (flight_date, status) groups that the batch touches are rebuilt;
all other stored rows are carried over untouched, refreshed_at included.
Old rows are read once and aggregated where they lie; only the groups' sums are
shuffled, however many rows one status holds, and untouched groups then drop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ordering import sort_desc_nulls_first
from tarmac.plans.flights import MART_COLUMNS, daily_flight_stats, stg_flights
from tarmac.sinks.publish import publish_table

KEYS = ["flight_date", "status"]


def _same_keys(left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for k in KEYS:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_daily_stats(
    stored: DataFrame, batch: DataFrame, old_rows: DataFrame, as_of: datetime | None, tz: str = "UTC"
) -> DataFrame:
    """The mart over old plus new rows, rebuilding only groups the batch touches.

    ``stored`` is the current mart over ``old_rows``; ``batch`` the new
    source rows. Touched groups (NULL keys compared NULL-safely) are
    recomputed from their old and new rows and stamped ``as_of``; the
    others keep their stored rows exactly.
    """
    new_staged = stg_flights(batch, tz)
    touched = new_staged.select(*KEYS).distinct()
    every = daily_flight_stats(stg_flights(old_rows, tz).unionByName(new_staged), as_of)
    rebuilt = every.join(touched, _same_keys(every, touched), "left_semi")
    kept = stored.join(touched, _same_keys(stored, touched), "left_anti")
    return kept.select(*MART_COLUMNS).unionByName(rebuilt.select(*MART_COLUMNS))


def merge_into_published(
    stored_name: str, batch: DataFrame, old_rows: DataFrame, as_of: datetime | None, tz: str = "UTC"
) -> DataFrame:
    """Merge a batch into the published mart ``stored_name`` as a new version.

    Readers keep seeing the previous version until the new one commits.
    """
    spark = batch.sparkSession
    merged = merge_daily_stats(spark.table(stored_name), batch, old_rows, as_of, tz)
    publish_table(merged, stored_name)
    return spark.table(stored_name).transform(lambda d: sort_desc_nulls_first(d, "flight_date", "flight_count"))
