"""Build-tool artifact files (manifests and catalogs) as rows.

Each uploaded file is one row whose ``body`` is the whole JSON document.
Validity (the body is one JSON object) is decided by a streaming key scan
that builds nothing, which is all the latest-upload lookup needs; node maps
are read with ``from_json`` against declared struct types, so unknown keys
are ignored and missing ones are NULL. Truncated or otherwise invalid
uploads are reported separately instead of breaking the job. Text
after a complete object makes an upload invalid too.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.jsondoc import is_json_object

MANIFEST = "manifest"
CATALOG = "catalog"

MANIFEST_NODE = (
    "struct<resource_type:string,database:string,schema:string,name:string,description:string,"
    "tags:array<string>,meta:map<string,string>,depends_on:struct<nodes:array<string>>,"
    "config:struct<materialized:string>,columns:map<string,struct<name:string,description:string>>>"
)
CATALOG_NODE = (
    "struct<metadata:struct<schema:string,name:string,type:string>,"
    "columns:map<string,struct<name:string,type:string,index:int>>>"
)


def write_artifact(spark: SparkSession, folder: str, project: str, kind: str, body: dict) -> str:
    """Write one artifact file below ``folder`` and return its folder; earlier files stay."""
    path = f"{folder.rstrip('/')}/project_name={project}/artifact_kind={kind}/upload={uuid.uuid4().hex}"
    spark.createDataFrame([(json.dumps(body),)], "value string").coalesce(1).write.text(path)
    return path


def read_artifact_files(spark: SparkSession, folder: str) -> DataFrame:
    """All artifact files that ``write_artifact`` wrote below a folder, as rows of uploaded artifacts."""
    files = spark.read.option("wholetext", True).option("basePath", folder).schema(
        "value string, project_name string, artifact_kind string, upload string"
    ).text(f"{folder.rstrip('/')}/*/*/*")
    return files.select(
        F.abs(F.xxhash64("upload")).alias("artifact_id"),
        "project_name",
        "artifact_kind",
        F.to_timestamp(F.get_json_object("value", "$.metadata.generated_at")).alias("generated_at"),
        F.rtrim("value").alias("body"),
    )


def valid_artifacts(artifacts: DataFrame, kind: str) -> DataFrame:
    """Artifacts of one kind whose body is a single JSON object."""
    return artifacts.filter((F.col("artifact_kind") == kind) & is_json_object(F.col("body")))


def invalid_artifacts(artifacts: DataFrame) -> DataFrame:
    """Quarantine report: uploads whose body is not one JSON object."""
    return artifacts.filter(~is_json_object(F.col("body"))).select(
        "artifact_id",
        "project_name",
        "artifact_kind",
        "generated_at",
        F.char_length("body").cast("long").alias("body_chars"),
    )


def latest_ids(valid: DataFrame) -> DataFrame:
    """Per project, the id of its latest valid upload: greatest generated_at, then larger id.

    Only three narrow columns reach the aggregate; a project with many
    uploads is combined map-side before the shuffle.
    """
    return (
        valid.groupBy("project_name")
        .agg(F.max(F.struct("generated_at", "artifact_id")).alias("_latest"))
        .select(F.col("_latest.artifact_id").alias("artifact_id"), F.lit(True).alias("is_latest"))
    )


def _entries(node_type: str) -> Column:
    """Entries of the body's ``nodes`` and ``sources`` objects as one array of (key, value)."""
    doc = F.from_json(
        F.col("body"), f"struct<nodes:map<string,{node_type}>,sources:map<string,{node_type}>>"
    )
    empty = F.array().cast(f"array<struct<key:string,value:{node_type}>>")
    return F.concat(
        F.coalesce(F.map_entries(doc["nodes"]), empty), F.coalesce(F.map_entries(doc["sources"]), empty)
    )


def manifest_nodes(artifacts: DataFrame, latest_only: bool = False) -> DataFrame:
    """One row per node of every valid manifest.

    Columns: artifact_id, project_name, node_id, resource_type,
    database_name, schema_name, node_name, description, tags, meta,
    depends_on, materialized, is_latest. Absent lists and maps are empty.
    """
    valid = valid_artifacts(artifacts, MANIFEST)
    latest = latest_ids(valid.select("project_name", "generated_at", "artifact_id"))
    if latest_only:
        valid = valid.join(latest, "artifact_id", "left_semi").withColumn("is_latest", F.lit(True))
    else:
        valid = valid.join(latest, "artifact_id", "left").withColumn(
            "is_latest", F.coalesce(F.col("is_latest"), F.lit(False))
        )
    node = F.col("e.value")
    return valid.select(
        "artifact_id", "project_name", "is_latest", F.explode(_entries(MANIFEST_NODE)).alias("e")
    ).select(
        "artifact_id",
        "project_name",
        F.col("e.key").alias("node_id"),
        node["resource_type"].alias("resource_type"),
        node["database"].alias("database_name"),
        node["schema"].alias("schema_name"),
        node["name"].alias("node_name"),
        node["description"].alias("description"),
        F.coalesce(node["tags"], F.array().cast("array<string>")).alias("tags"),
        F.coalesce(node["meta"], F.create_map().cast("map<string,string>")).alias("meta"),
        F.coalesce(node["depends_on"]["nodes"], F.array().cast("array<string>")).alias("depends_on"),
        node["config"]["materialized"].alias("materialized"),
        node["columns"].alias("declared_columns"),
        "is_latest",
    )


NODE_COLUMNS = [
    "artifact_id",
    "project_name",
    "node_id",
    "resource_type",
    "database_name",
    "schema_name",
    "node_name",
    "description",
    "tags",
    "meta",
    "depends_on",
    "materialized",
    "is_latest",
]


def catalog_columns(artifacts: DataFrame, latest_only: bool = False) -> DataFrame:
    """One row per column of each node of every valid catalog file.

    Columns: artifact_id, project_name, node_id, column_name, data_type,
    column_index, is_latest.
    """
    valid = valid_artifacts(artifacts, CATALOG)
    latest = latest_ids(valid.select("project_name", "generated_at", "artifact_id"))
    if latest_only:
        valid = valid.join(latest, "artifact_id", "left_semi").withColumn("is_latest", F.lit(True))
    else:
        valid = valid.join(latest, "artifact_id", "left").withColumn(
            "is_latest", F.coalesce(F.col("is_latest"), F.lit(False))
        )
    nodes = valid.select(
        "artifact_id", "project_name", "is_latest", F.explode(_entries(CATALOG_NODE)).alias("e")
    )
    return nodes.select(
        "artifact_id",
        "project_name",
        F.col("e.key").alias("node_id"),
        "is_latest",
        F.explode(F.coalesce(F.col("e.value.columns"), F.create_map().cast("map<string,struct<name:string,type:string,index:int>>"))).alias("column_name", "c"),
    ).select(
        "artifact_id",
        "project_name",
        "node_id",
        "column_name",
        F.col("c.type").alias("data_type"),
        F.col("c.index").alias("column_index"),
        "is_latest",
    )


def resolved_fqn(service: str) -> Column:
    """A node's catalog name: ``<service>.<database>.<schema>.<name>``."""
    return F.concat(
        F.lit(service + "."), F.col("database_name"), F.lit("."), F.col("schema_name"), F.lit("."), F.col("node_name")
    )
