"""Predicates with explicit NULL and case semantics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(value: str) -> str:
    """A SQL string literal, with quotes and backslashes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list_flag(col: str, values: Iterable[str]) -> str:
    """True when ``col`` equals one of ``values`` exactly; false otherwise, NULL included."""
    items = ", ".join(sql_string(v) for v in values)
    return f"coalesce({col} IN ({items}), false)"


def in_list_flag_col(col: str, values: Iterable[str]) -> Column:
    return F.expr(in_list_flag(col, values))


def matches_any(col: Column, patterns: Iterable[str], ignore_case: bool = True) -> Column:
    """True when ``col`` matches any of the regular expressions.

    ``rlike`` is case-sensitive, so ``(?i)`` is prefixed when case is ignored.
    A NULL value matches nothing.
    """
    prefix = "(?i)" if ignore_case else ""
    result = F.lit(False)
    for p in patterns:
        result = result | F.coalesce(col.rlike(prefix + p), F.lit(False))
    return result


def excluding(col: Column, values: Iterable[str]) -> Column:
    """True when ``col`` is not one of ``values`` (a NULL value is excluded too)."""
    return F.coalesce(~col.isin(list(values)), F.lit(False))
