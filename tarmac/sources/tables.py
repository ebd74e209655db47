"""Declared schemas of the source tables and the scan that reads them.

Schemas are declared, never inferred: a source that drifts fails at read time
instead of silently changing the meaning of a downstream model. Every field
is nullable so that dirty rows can reach the data-quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHTS = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("route_no", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("scheduled_departure", T.TimestampType()),
        T.StructField("scheduled_arrival", T.TimestampType()),
        T.StructField("actual_departure", T.TimestampType()),
        T.StructField("actual_arrival", T.TimestampType()),
        T.StructField("departure_airport", T.StringType()),
        T.StructField("arrival_airport", T.StringType()),
        T.StructField("aircraft_code", T.StringType()),
    ]
)

NAMESPACES = T.StructType(
    [
        T.StructField("namespace_id", T.LongType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("owner_name", T.StringType()),
    ]
)

RELATIONS = T.StructType(
    [
        T.StructField("rel_id", T.LongType()),
        T.StructField("namespace_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("total_bytes", T.LongType()),
        T.StructField("est_rows", T.FloatType()),
    ]
)

REL_COLUMNS = T.StructType(
    [
        T.StructField("rel_id", T.LongType()),
        T.StructField("attnum", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("not_null", T.BooleanType()),
    ]
)

CATALOG_ENTITIES = T.StructType(
    [
        T.StructField("fqn", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

ARTIFACTS = T.StructType(
    [
        T.StructField("artifact_id", T.LongType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("artifact_kind", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

USER_ENTITY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("json", T.StringType()),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

FLIGHT_LOADS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("route_no", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("scheduled_departure", T.TimestampType()),
        T.StructField("actual_departure", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "flights": FLIGHTS,
    "namespaces": NAMESPACES,
    "relations": RELATIONS,
    "rel_columns": REL_COLUMNS,
    "catalog_entities": CATALOG_ENTITIES,
    "artifacts": ARTIFACTS,
    "user_entity": USER_ENTITY,
    "dump_lines": DUMP_LINES,
    "file_listing": FILE_LISTING,
    "flight_loads": FLIGHT_LOADS,
}

# The seven flight columns a staged row carries over from its source row.
FLIGHT_SOURCE_COLUMNS = [
    "flight_id",
    "route_no",
    "status",
    "scheduled_departure",
    "scheduled_arrival",
    "actual_departure",
    "actual_arrival",
]


def scan_source(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet source with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(location)


def table_location(data_dir: str, name: str) -> str:
    """Where a named source table lives inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known source tables from a data folder."""
    return scan_source(spark, table_location(data_dir, name), SCHEMAS[name])


def scan_model(spark: SparkSession, name: str) -> DataFrame:
    """Read an upstream model (a published view or table) by its catalog name."""
    return spark.table(name)
