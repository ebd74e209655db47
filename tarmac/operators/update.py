"""Bulk row updates for tables that cannot be updated in place (Parquet)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Apply ``assignments`` to the rows matching ``predicate``; return (all rows, updated rows).

    The predicate is evaluated on the old row, before any assignment, so an
    assignment to a column the predicate reads cannot change which rows
    match. Unmatched rows pass through unchanged. Publish the first result
    as a new table version to make the update durable.
    """
    flagged = df.withColumn("_hit", F.coalesce(predicate, F.lit(False)))
    updated = flagged.select(
        *[
            F.when(F.col("_hit"), assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ],
        "_hit",
    )
    return updated.drop("_hit"), updated.filter("_hit").drop("_hit")
