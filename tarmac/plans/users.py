"""Catalog user documents: name lookup, authentication profile, bulk credential patch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.jsondoc import json_path_text, json_set, json_text
from tarmac.operators.update import update_where
from tarmac.sinks.publish import publish_table
from tarmac.sources.tables import read_table

PASSWORD_PATH = ("authenticationMechanism", "config", "password")
AUTH_TYPE_PATH = ("authenticationMechanism", "authType")

# Text written as the new credential when a caller gives none; it is not a
# valid password hash, so patched accounts must set a password to log in.
RESET_MARKER = "reset-required"


def user_names(users: DataFrame) -> DataFrame:
    """Each user's e-mail and the top-level ``name`` of its document, as text."""
    return users.select("id", "email", json_text(F.col("json"), "name").alias("json_name"))


def user_auth_summary(users: DataFrame) -> DataFrame:
    """Users per authentication type, and how many of them hold a password."""
    doc = F.col("json")
    return (
        users.select(
            json_path_text(doc, AUTH_TYPE_PATH).alias("auth_type"),
            json_path_text(doc, PASSWORD_PATH).isNotNull().alias("has_password"),
        )
        .groupBy("auth_type")
        .agg(F.count(F.lit(1)).alias("n_users"), F.count_if("has_password").alias("n_with_password"))
    )


def matches_domain(domain: str) -> F.Column:
    """E-mail ends with ``domain``, case-sensitively."""
    return F.coalesce(F.col("email").endswith(domain), F.lit(False))


def patch_passwords(users: DataFrame, domain: str, value: str | None) -> DataFrame:
    """All users, with the credential of every matching user set to ``value``.

    The predicate is evaluated on the old row; unmatched rows pass through
    byte-identical.
    """
    patched = json_set(F.col("json"), PASSWORD_PATH, F.lit(value).cast("string"))
    table, _ = update_where(users, matches_domain(domain), {"json": patched})
    return table


def bulk_password_reset(
    users: DataFrame, domain: str, value: str | None, target: str = "catalog.user_entity"
) -> DataFrame:
    """Patch and publish the user table; return the matching users as updated.

    Returns ``id, email, name, json`` where ``name`` is the document's
    top-level name, for every matching row, changed or not.
    """
    spark = users.sparkSession
    publish_table(patch_passwords(users, domain, value), target)
    updated = spark.table(target).filter(matches_domain(domain))
    return updated.select("id", "email", json_text(F.col("json"), "name").alias("name"), "json")


def run_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_names(read_table(spark, data_dir, "user_entity"))


def run_user_auth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_auth_summary(read_table(spark, data_dir, "user_entity"))


def run_bulk_password_reset(
    spark: SparkSession, data_dir: str, domain: str = "@example.net", value: str | None = RESET_MARKER
) -> DataFrame:
    return bulk_password_reset(read_table(spark, data_dir, "user_entity"), domain, value)
