"""Exact rounding, averages of rounded values and human-readable sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_tenths(col: str) -> str:
    """A ``decimal(p,1)`` value as a long count of tenths (exact)."""
    return f"CAST({col} * 10 AS BIGINT)"


def rounded_avg_tenths(sum_tenths: str, n: str) -> str:
    """Mean of ``n`` values summing to ``sum_tenths``, rounded half away from zero.

    ``round(avg(x), 1)`` on a decimal rounds twice (avg widens to scale 5
    first), so a true mean of 0.0499975 would become 0.1. This works on
    integers: ``sign(S) * ((2|S| + n) div 2n)``, NULL when ``n`` is 0.
    """
    return (
        f"CASE WHEN {n} = 0 THEN NULL WHEN {sum_tenths} >= 0 "
        f"THEN (2 * {sum_tenths} + {n}) div (2 * {n}) "
        f"ELSE -((2 * -({sum_tenths}) + {n}) div (2 * {n})) END"
    )


def rounded_avg(col: str) -> Column:
    """Aggregate: exact mean of a ``decimal(8,1)`` column, rounded to one place."""
    s = f"sum({decimal_tenths(col)})"
    n = f"count({col})"
    tenths = rounded_avg_tenths(s, n)
    return F.expr(f"CAST(CAST({tenths} AS DECIMAL(20,0)) / 10 AS DECIMAL(8,1))")


def to_bigint_half_even(col: str) -> str:
    """A float estimate as bigint, rounding halves to even (2.5 gives 2)."""
    return f"CAST(rint({col}) AS BIGINT)"


# Units of the size ladder, after bytes and kB, each 1024 times the one before.
SIZE_UNITS = ["kB", "MB", "GB", "TB", "PB"]
SIZE_BYTES_LIMIT = 10 * 1024
SIZE_STEP_LIMIT = 20 * 1024 - 1


def pretty_size(col: str) -> str:
    """Bytes as text in 1024-based units.

    Below 10240 bytes the text is ``<n> bytes``. Otherwise ``h`` starts as
    half-kilobytes (``n div 512``); while ``h >= 20479`` it is divided by 1024
    and the unit moves up. The printed number is ``(h + 1) div 2``, so
    10240 is ``10 kB``, 10485247 is ``10239 kB`` and 10485248 is ``10 MB``.
    """
    h0 = f"({col} div 512)"
    levels = []
    h = h0
    for unit in SIZE_UNITS[:-1]:
        levels.append((h, unit))
        h = f"({h} div 1024)"
    last = h
    branches = [f"WHEN {col} < {SIZE_BYTES_LIMIT} THEN concat(CAST({col} AS STRING), ' bytes')"]
    for h, unit in levels:
        branches.append(
            f"WHEN {h} < {SIZE_STEP_LIMIT} THEN concat(CAST(({h} + 1) div 2 AS STRING), ' {unit}')"
        )
    branches.append(f"ELSE concat(CAST(({last} + 1) div 2 AS STRING), ' {SIZE_UNITS[-1]}')")
    return "CASE " + " ".join(branches) + " END"


def pretty_size_col(col: str) -> Column:
    return F.expr(pretty_size(col))
