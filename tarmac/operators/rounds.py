"""Results of a repeated step, written once each so that plans don't grow with the rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def written(df: DataFrame, path: str, schema: str | None = None) -> tuple[DataFrame, int]:
    """Write ``df`` as a table at ``path``; return it read back and its row count.

    The count is observed during the write, so it costs no extra job, and
    the known schema spares the read-back a footer scan.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path), seen.get["rows"]
