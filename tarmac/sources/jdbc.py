"""Parallel range scans of a table in an operational database over JDBC.

Spark splits ``[lower, upper]`` of a numeric column into ``num_partitions``
strides and opens one connection per stride, so a large table is read by
many executors at once instead of through one cursor. Bounds come from a
single ``min``/``max`` query pushed to the database; rows outside them are
still read (the first and last strides are open-ended).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.tables import FLIGHTS

POSTGRES_DRIVER = "org.postgresql.Driver"


def key_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]
) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"SELECT min({column}) AS lo, max({column}) AS hi FROM {table}"
    row = spark.read.format("jdbc").options(url=url, query=query, **properties).load().first()
    return (row["lo"], row["hi"]) if row else (None, None)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: Mapping[str, str],
    lower: int | None = None,
    upper: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``.

    Filters and column selections applied to the result are pushed into
    each range's SQL by Spark's JDBC source.
    """
    if lower is None or upper is None:
        lower, upper = key_bounds(spark, url, table, column, properties)
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=str(fetch_size), **properties)
    if lower is None or upper is None or num_partitions <= 1 or lower == upper:
        return reader.load()
    return reader.options(
        partitionColumn=column,
        lowerBound=str(lower),
        upperBound=str(upper),
        numPartitions=str(num_partitions),
    ).load()


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast a scanned table to a declared schema; missing columns become NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def scan_flights(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    num_partitions: int = 64,
    table: str = "bookings.flights",
) -> DataFrame:
    """The flights source read from PostgreSQL in parallel ranges of flight_id."""
    props = {"driver": POSTGRES_DRIVER, **properties}
    return conform(scan_jdbc(spark, url, table, "flight_id", num_partitions, props), FLIGHTS)
