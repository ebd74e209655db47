"""Documentation of the daily build's own relations, made after each run.

The source, the staging view and the mart are profiled column by column in
one pass each. What is known about them is attached to the published views
and written as a manifest and a catalog file, in the form in which other
projects upload theirs, so a catalog sync treats this build like any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.flights import REPEATABLE_AS_OF
from tarmac.plans.refresh import daily_refresh
from tarmac.session import state_root
from tarmac.sinks.publish import describe_view, layer_schema
from tarmac.sources.artifacts import CATALOG, MANIFEST, write_artifact
from tarmac.sources.tables import FLIGHT_SOURCE_COLUMNS, table_location

PROJECT = "daily_build"


@dataclass(frozen=True)
class RelationDocs:
    """What people should know about one relation of the build."""

    layer: str
    name: str
    description: str
    columns: dict[str, str]
    materialized: str | None = None
    upstream: str | None = None
    meta: dict[str, str] = field(default_factory=dict)


FLIGHT_COLUMNS = {
    "flight_id": "Number of the flight in the booking system",
    "route_no": "Flight code under which the route is sold",
    "status": "Progress of the flight as last reported, spelled as delivered",
    "scheduled_departure": "Instant at which the flight should leave",
    "scheduled_arrival": "Instant at which the flight should land",
    "actual_departure": "Instant at which the flight left; empty until then",
    "actual_arrival": "Instant at which the flight landed; empty until then",
    "departure_airport": "Code of the airport that the flight leaves from",
    "arrival_airport": "Code of the airport that the flight goes to",
    "aircraft_code": "Type of the aircraft",
}
RELATIONS = [
    RelationDocs(
        "source",
        "flights",
        "Flights as the booking system delivers them",
        FLIGHT_COLUMNS,
    ),
    RelationDocs(
        "staging",
        "stg_flights",
        "Every delivered flight row with its date, hour, delay and whether it counts as active",
        {c: FLIGHT_COLUMNS[c] for c in FLIGHT_SOURCE_COLUMNS}
        | {
            "flight_date": "UTC date of the scheduled departure",
            "departure_hour": "UTC hour of the scheduled departure",
            "departure_delay_min": "Minutes from scheduled to actual departure, below zero if early",
            "is_active": "Whether the status is one of an active flight",
        },
        materialized="view",
        upstream="flights",
    ),
    RelationDocs(
        "marts",
        "daily_flight_stats",
        "Flights and departure delays for every date and status",
        {
            "flight_date": "UTC date of the scheduled departures; empty for flights without one",
            "status": "Status that the counted flights share, spelled as delivered",
            "flight_count": "Number of flight rows",
            "active_count": "Number of flight rows with an active status",
            "avg_delay_min": "Mean departure delay in minutes of the flights that left",
            "max_delay_min": "Longest departure delay in minutes",
            "refreshed_at": "Instant of the build that computed the row",
        },
        materialized="table",
        upstream="stg_flights",
        meta={"owner": "data-engineering", "contains_pii": "false", "refresh_schedule": "daily at 06:00 UTC"},
    ),
]


def profile_columns(table: DataFrame) -> DataFrame:
    """Return (column_name, column_index, data_type, n_rows, n_nulls) for every column, reading the table once."""
    filled = table.agg(F.count(F.lit(1)).alias("n_rows"), *(F.count(F.col(f"`{c}`")).alias(f"filled_{i}") for i, c in enumerate(table.columns)))
    columns = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("column_index"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n_rows"),
            (F.col("n_rows") - F.col(f"filled_{i}")).alias("n_nulls"),
        )
        for i, f in enumerate(table.schema.fields)
    ]
    return filled.select(F.inline(F.array(*columns)))


def document_relation(spark: SparkSession, docs: RelationDocs, target: str) -> DataFrame:
    """One row for each column of a published relation: profile, description and ownership."""
    text = F.create_map(*(F.lit(x) for pair in docs.columns.items() for x in pair))
    known = {"materialized": docs.materialized, "upstream": docs.upstream} | {k: docs.meta.get(k) for k in ("owner", "contains_pii", "refresh_schedule")}
    profile = profile_columns(spark.table(f"{layer_schema(target, docs.layer)}.{docs.name}"))
    return profile.select(
        F.lit(docs.name).alias("relation"),
        "column_name",
        "column_index",
        "data_type",
        F.try_element_at(text, F.col("column_name")).alias("column_description"),
        *(F.lit(v).cast("string").alias(k) for k, v in known.items()),
        "n_rows",
        "n_nulls",
    )


def node_id(docs: RelationDocs, target: str) -> str:
    """The key of a relation in artifact files."""
    return f"model.{PROJECT}.{docs.name}" if docs.materialized else f"source.{PROJECT}.{layer_schema(target, docs.layer)}.{docs.name}"


def write_build_artifacts(spark: SparkSession, folder: str, target: str, database: str, generated_at: datetime) -> None:
    """Write the manifest and the catalog file of the build below ``folder``."""
    ids = {d.name: node_id(d, target) for d in RELATIONS}
    head = {"metadata": {"project_name": PROJECT, "generated_at": generated_at.astimezone(timezone.utc).isoformat()}}
    manifest: dict[str, dict] = {"nodes": {}, "sources": {}}
    catalog: dict[str, dict] = {"nodes": {}, "sources": {}}
    for docs in RELATIONS:
        schema, group = layer_schema(target, docs.layer), "nodes" if docs.materialized else "sources"
        manifest[group][ids[docs.name]] = {
            "resource_type": "model" if docs.materialized else "source",
            "database": database,
            "schema": schema,
            "name": docs.name,
            "description": docs.description,
            "tags": [],
            "meta": docs.meta,
            "depends_on": {"nodes": [ids[docs.upstream]] if docs.upstream else []},
            "config": {"materialized": docs.materialized},
            "columns": {c: {"name": c, "description": text} for c, text in docs.columns.items()},
        }
        fields = spark.table(f"{schema}.{docs.name}").schema.fields
        catalog[group][ids[docs.name]] = {
            "metadata": {"schema": schema, "name": docs.name, "type": (docs.materialized or "table").upper()},
            "columns": {f.name: {"name": f.name, "type": f.dataType.simpleString(), "index": i + 1} for i, f in enumerate(fields)},
        }
    write_artifact(spark, folder, PROJECT, MANIFEST, head | manifest)
    write_artifact(spark, folder, PROJECT, CATALOG, head | catalog)


def document_build(
    spark: SparkSession, target: str = "public", folder: str | None = None, database: str = "warehouse", generated_at: datetime | None = None
) -> DataFrame:
    """Document the relations that the daily build published under ``target``; returns a row for each column.

    The files go below ``folder``, by default one for all builds in the shared state folder.
    """
    for docs in RELATIONS:
        if docs.materialized:
            describe_view(spark, f"{layer_schema(target, docs.layer)}.{docs.name}", docs.description, docs.columns, docs.meta)
    write_build_artifacts(
        spark, folder or f"{state_root(spark)}/tarmac/artifacts", target, database, generated_at or datetime.now(timezone.utc)
    )
    return reduce(DataFrame.unionByName, (document_relation(spark, docs, target) for docs in RELATIONS))


def run_build_docs(spark: SparkSession, data_dir: str, target: str = "documented", folder: str | None = None) -> DataFrame:
    """Run the daily build with its checks, then document what it published."""
    daily_refresh(spark, table_location(data_dir, "flights"), target, REPEATABLE_AS_OF)
    return document_build(spark, target, folder, generated_at=REPEATABLE_AS_OF)
