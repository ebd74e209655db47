"""Sorts and top-k selections with explicit NULL placement and tiebreaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_desc_nulls_first(df: DataFrame, *keys: str) -> DataFrame:
    """Descending sort with NULLs first on every key (Spark's default puts them last)."""
    return df.orderBy(*[F.desc_nulls_first(k) for k in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-partition top-k merge."""
    return df.orderBy(*order).limit(k)


def with_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number a small, already limited result 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_by_group_max(
    df: DataFrame,
    key: str,
    value: str,
    k: int,
    tiebreak_ascending_key: bool = True,
) -> DataFrame:
    """Top ``k`` keys by their largest ``value``, exactly, without grouping every key.

    Grouping all rows by ``key`` would shuffle the whole table. The top ``8k``
    rows (a bounded collect) usually hold ``k`` keys; the k-th largest of
    these keys' maxima is then a lower bound for the answer, and only rows
    that reach it are grouped. If a hot key fills the top rows, all rows are
    grouped, combined before the shuffle. Returns at most ``k`` rows.
    """
    base = df.select(key, value).filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    best: dict = {}
    for row in base.orderBy(F.desc(value)).limit(8 * k).collect():
        best.setdefault(row[0], row[1])
    bound = F.lit(sorted(best.values(), reverse=True)[k - 1]) if len(best) >= k else None
    candidates = base if bound is None else base.filter(F.col(value) >= bound)
    grouped = candidates.groupBy(key).agg(F.max(value).alias(value))
    key_order = F.asc(key) if tiebreak_ascending_key else F.desc(key)
    return grouped.orderBy(F.desc(value), key_order).limit(k)
