"""The declared assertions of the flight models, and the quarantine split."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quality import NOT_NULL, UNIQUE, Rule, run_checks
from tarmac.plans.flights import REPEATABLE_AS_OF, daily_flight_stats, duplicate_flight_ids, stg_flights
from tarmac.sinks.publish import publish_table
from tarmac.sources.tables import FLIGHT_SOURCE_COLUMNS, read_table

# The eight assertions declared on the source, the staging model and the mart.
FLIGHT_RULES = [
    Rule("flights", "flight_id", NOT_NULL),
    Rule("flights", "flight_id", UNIQUE),
    Rule("stg_flights", "flight_id", NOT_NULL),
    Rule("stg_flights", "flight_id", UNIQUE),
    Rule("stg_flights", "flight_date", NOT_NULL),
    Rule("stg_flights", "status", NOT_NULL),
    Rule("daily_flight_stats", "flight_date", NOT_NULL),
    Rule("daily_flight_stats", "status", NOT_NULL),
]


def check_suite(flights: DataFrame, staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Eight report rows: (relation, column_name, rule, failures, passed)."""
    return run_checks({"flights": flights, "stg_flights": staged, "daily_flight_stats": mart}, FLIGHT_RULES)


# Quarantine rule names, one per declared key or not-null rule of the source.
NULL_FLIGHT_ID = "null_flight_id"
DUPLICATE_FLIGHT_ID = "duplicate_flight_id"
NULL_FLIGHT_DATE = "null_flight_date"
NULL_STATUS = "null_status"


def tag_failures(flights: DataFrame) -> DataFrame:
    """Source columns plus ``reasons``: the sorted names of every rule a row fails.

    Repeated ids are found by a partially aggregated count (hot ids are
    combined before the shuffle); only the repeated ids are joined back, and
    rows with a NULL id skip the join so they cannot pile up on one key.
    """
    src = flights.select(*FLIGHT_SOURCE_COLUMNS)
    dupes = duplicate_flight_ids(src).select("flight_id", F.lit(True).alias("_dup"))
    keyed = src.filter(F.col("flight_id").isNotNull()).join(dupes, "flight_id", "left")
    unkeyed = src.filter(F.col("flight_id").isNull()).withColumn("_dup", F.lit(None).cast("boolean"))
    rows = keyed.unionByName(unkeyed)
    reasons = F.array_sort(
        F.filter(
            F.array(
                F.when(F.col("flight_id").isNull(), F.lit(NULL_FLIGHT_ID)),
                F.when(F.col("_dup"), F.lit(DUPLICATE_FLIGHT_ID)),
                F.when(F.col("scheduled_departure").isNull(), F.lit(NULL_FLIGHT_DATE)),
                F.when(F.col("status").isNull(), F.lit(NULL_STATUS)),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return rows.select(*FLIGHT_SOURCE_COLUMNS, reasons.alias("reasons"))


def quarantine_flights(flights: DataFrame, target: str = "quality.flights") -> DataFrame:
    """Write passing rows to ``<target>_clean`` and failing rows to ``<target>_quarantine``.

    Both come from one pass: the tagged rows are written once, partitioned
    by whether they passed, and each table is a view over one partition, so
    clean plus quarantined rows always equal the input. Returns the
    quarantined rows with their reasons.
    """
    spark = flights.sparkSession
    tagged = tag_failures(flights).withColumn("passed", F.size("reasons") == 0)
    physical = publish_table(tagged, f"{target}_checked", partition_by=["passed"])
    spark.sql(f"CREATE OR REPLACE VIEW {target}_clean AS SELECT {', '.join(FLIGHT_SOURCE_COLUMNS)} FROM {physical} WHERE passed")
    spark.sql(
        f"CREATE OR REPLACE VIEW {target}_quarantine AS "
        f"SELECT {', '.join(FLIGHT_SOURCE_COLUMNS)}, reasons FROM {physical} WHERE NOT passed"
    )
    return spark.table(f"{target}_quarantine")


def flight_version_conflicts(flights: DataFrame) -> DataFrame:
    """Flight ids whose rows disagree: more than one distinct version of the seven source columns.

    Separates real conflicts (a second version with another status or
    time) from exact repeats, which a unique check reports alike. Returns
    ``flight_id, n_records, n_versions, statuses`` (sorted distinct
    non-NULL statuses). Versions are counted by grouping first, so no task
    ever holds a list of one id's versions; exact repeats of a hot id are
    combined map-side, and the status set is bounded by the status values.
    """
    versions = (
        flights.select(*FLIGHT_SOURCE_COLUMNS)
        .filter(F.col("flight_id").isNotNull())
        .groupBy(*FLIGHT_SOURCE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("flight_id")
        .agg(
            F.sum("n").alias("n_records"),
            F.count(F.lit(1)).alias("n_versions"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .filter(F.col("n_versions") > 1)
    )


def run_flight_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_version_conflicts(read_table(spark, data_dir, "flights"))


def run_check_suite(spark: SparkSession, data_dir: str, as_of: datetime | None = REPEATABLE_AS_OF) -> DataFrame:
    src = read_table(spark, data_dir, "flights")
    staged = stg_flights(src)
    return check_suite(src, staged, daily_flight_stats(staged, as_of))


def run_flights_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_flights(read_table(spark, data_dir, "flights"))
