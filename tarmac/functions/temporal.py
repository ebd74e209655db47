"""Calendar parts and elapsed time of instants, exact to the microsecond.

All arithmetic is on ``unix_micros`` longs. Two Spark shortcuts are avoided on
purpose: ``ts_a - ts_b`` and ``timestampdiff`` measure wall-clock time in the
session zone (a daylight-saving change adds or removes an hour), and
``unix_timestamp`` drops fractional seconds. Calendar parts are computed from
the zone given as an argument, so a job's output never depends on the
session's time zone.

Each builder returns SQL text, usable in ``selectExpr`` and in view DDL; the
``*_col`` wrappers return Columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# Six million microseconds are a tenth of a minute.
MICROS_PER_TENTH_MINUTE = 6 * MICROS_PER_SECOND

_ZONE = re.compile(r"^[A-Za-z0-9_+\-/:]+$")


def _zone_literal(tz: str) -> str:
    if not _ZONE.match(tz):
        raise ValueError(f"not a time zone id: {tz!r}")
    return "'" + tz + "'"


def local_micros(ts: str, tz: str = "UTC") -> str:
    """Wall-clock microseconds since 1970-01-01 00:00 of instant ``ts`` in ``tz``."""
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return f"unix_micros({ts})"
    return f"unix_micros(from_utc_timestamp({ts}, {_zone_literal(tz)}))"


def floor_div(x: str, d: int) -> str:
    """Integer division rounding toward minus infinity (``div`` truncates)."""
    return f"(({x}) - pmod({x}, {d})) div {d}"


def local_date(ts: str, tz: str = "UTC") -> str:
    """Calendar date of an instant in a zone; NULL for a NULL instant."""
    return f"date_from_unix_date(CAST({floor_div(local_micros(ts, tz), MICROS_PER_DAY)} AS INT))"


def local_hour(ts: str, tz: str = "UTC") -> str:
    """Hour 0-23 of an instant in a zone, as int."""
    return f"CAST(pmod({local_micros(ts, tz)}, {MICROS_PER_DAY}) div {MICROS_PER_HOUR} AS INT)"


def elapsed_micros(end: str, start: str) -> str:
    """Signed elapsed microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def round_half_away_div(x: str, d: int) -> str:
    """``x / d`` rounded to an integer, ties away from zero, in exact long arithmetic."""
    half = d // 2
    return (
        f"CASE WHEN {x} >= 0 THEN ({x} + {half}) div {d} "
        f"ELSE -((-({x}) + {half}) div {d}) END"
    )


def tenths_to_decimal(tenths: str, precision: int = 8) -> str:
    """A count of tenths as ``decimal(precision, 1)``; a value out of range is an error.

    The range is checked explicitly, so the error does not depend on the
    session's ANSI setting (without it a decimal cast would yield NULL).
    """
    limit = 10**precision - 1
    return (
        f"CASE WHEN abs({tenths}) > {limit} "
        f"THEN raise_error(concat('value out of decimal({precision},1) range, tenths: ', CAST({tenths} AS STRING))) "
        f"ELSE CAST(CAST({tenths} AS DECIMAL(20,0)) / 10 AS DECIMAL({precision},1)) END"
    )


def delay_tenths(actual: str, scheduled: str) -> str:
    """Elapsed minutes in tenths, rounded half away from zero (3 s is 1, -3 s is -1)."""
    return round_half_away_div(elapsed_micros(actual, scheduled), MICROS_PER_TENTH_MINUTE)


def delay_minutes(actual: str, scheduled: str) -> str:
    """Elapsed minutes as ``decimal(8,1)``; beyond +-9999999.9 is an error, not a row."""
    return tenths_to_decimal(delay_tenths(actual, scheduled))


def local_date_col(ts: str, tz: str = "UTC") -> Column:
    return F.expr(local_date(ts, tz))


def run_date(ts: str, tz: str = "UTC") -> str:
    """A run's start instant as ``YYYY-MM-DD`` text in ``tz``, for naming daily outputs."""
    return f"CAST({local_date(ts, tz)} AS STRING)"
