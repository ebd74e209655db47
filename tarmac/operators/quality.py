"""Data-quality assertions as DataFrames.

An assertion returns its violations, or a one-row failure count, so a whole
suite is a single union that Spark plans once: all not-null rules of one
relation share one aggregate pass, and each unique rule is one partially
aggregated group-by (hot keys are combined map-side before the shuffle).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"

REPORT_COLUMNS = ["relation", "column_name", "rule", "failures", "passed"]


@dataclass(frozen=True)
class Rule:
    relation: str
    column: str
    rule: str


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL; an empty result passes."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per repeated non-NULL value with its number of rows."""
    return (
        df.select(column)
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def _not_null_counts(relation: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One pass over ``df`` counting NULLs of every listed column, as report rows."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
    )
    stacked = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, failures)").select(
        F.lit(relation).alias("relation"),
        "column_name",
        F.lit(NOT_NULL).alias("rule"),
        F.col("failures").cast("long").alias("failures"),
    )


def _unique_count(relation: str, df: DataFrame, column: str) -> DataFrame:
    dupes = unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
    return dupes.select(
        F.lit(relation).alias("relation"),
        F.lit(column).alias("column_name"),
        F.lit(UNIQUE).alias("rule"),
        F.col("failures").cast("long").alias("failures"),
    )


def run_checks(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule; one report row per rule, in rule order.

    ``failures`` is the number of NULL rows for not_null, and the number of
    distinct non-NULL values found in more than one row for unique. The
    suite passes when every row has ``passed`` true (see ``suite_passed``).
    """
    parts: list[DataFrame] = []
    by_relation: dict[str, list[str]] = {}
    for r in rules:
        if r.rule == NOT_NULL:
            by_relation.setdefault(r.relation, []).append(r.column)
        elif r.rule != UNIQUE:
            raise ValueError(f"unknown rule {r.rule!r}")
    for relation, columns in by_relation.items():
        parts.append(_not_null_counts(relation, tables[relation], columns))
    for r in rules:
        if r.rule == UNIQUE:
            parts.append(_unique_count(r.relation, tables[r.relation], r.column))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    order = F.create_map(
        *[x for i, r in enumerate(rules) for x in (F.lit(f"{r.relation}|{r.column}|{r.rule}"), F.lit(i))]
    )
    key = F.concat_ws("|", "relation", "column_name", "rule")
    return (
        report.withColumn("passed", F.col("failures") == 0)
        .withColumn("_order", order[key])
        .orderBy("_order")
        .select(*REPORT_COLUMNS)
    )


class ChecksFailed(AssertionError):
    """A check suite had at least one failing rule."""


def suite_passed(report: DataFrame) -> bool:
    """True when no rule of a report failed (one small aggregate)."""
    return report.filter(~F.col("passed")).limit(1).count() == 0


def enforce(report: DataFrame) -> DataFrame:
    """Return the report if every rule passed; otherwise raise ``ChecksFailed`` naming the failures."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r.relation}.{r.column_name} {r.rule} ({r.failures})" for r in failed)
        raise ChecksFailed(f"{len(failed)} check(s) failed: {names}")
    return report
