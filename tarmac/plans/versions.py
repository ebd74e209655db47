"""Clean-up of superseded versions of a published table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sinks.publish import published_version, remove_superseded, stored_versions


def clean_up_versions(spark: SparkSession, name: str, built_at: str = "refreshed_at") -> DataFrame:
    """Remove what a successful build has replaced, and report every version stored before.

    Returns (built_at, n_rows, is_current, removed). Versions are counted
    before any is dropped; the report holds values, not queries on them.
    Only versions that this run wrote are removed.
    """
    current = published_version(spark, name)
    versions = stored_versions(spark, name)
    counts = [
        spark.table(v).agg(F.unix_micros(F.max(built_at)).alias("built"), F.count(F.lit(1)).alias("n_rows")).withColumn("version", F.lit(v))
        for v in versions
    ]
    found = reduce(DataFrame.unionByName, counts).collect() if counts else []
    removed = {v.lower() for v in remove_superseded(spark, name)}
    rows = [(r.built, r.n_rows, r.version.lower() == (current or "").lower(), r.version.lower() in removed) for r in found]
    report = spark.createDataFrame(rows, "built long, n_rows long, is_current boolean, removed boolean")
    return report.select(F.timestamp_micros("built").alias("built_at"), "n_rows", "is_current", "removed")
