"""Rows of Spark and DuckDB results in one comparable form."""

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = [
    "flights",
    "namespaces",
    "relations",
    "rel_columns",
    "catalog_entities",
    "artifacts",
    "user_entity",
    "dump_lines",
    "file_listing",
    "flight_loads",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, dict_as_struct=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x, dict_as_struct) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, dict_as_struct) for x in v)
    if isinstance(v, dict):
        if dict_as_struct:
            return tuple(norm(x, dict_as_struct) for x in v.values())
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x, dict_as_struct=True) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected):
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert a == e, f"rows differ: {len(actual)} vs {len(expected)}; missing {missing}; extra {extra}"


def read_sql(name: str) -> str:
    root = Path(__file__).resolve().parents[1] / "tarmac"
    hits = list(root.rglob(f"sql/{name}.sql"))
    assert hits, name
    return hits[0].read_text()
