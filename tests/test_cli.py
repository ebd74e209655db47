import gzip

import pytest

from tarmac.__main__ import main
from tarmac.operators.quality import ChecksFailed
from tarmac.sources.tables import table_location


def test_daily_refresh_command(spark, sf_small):
    source = table_location(sf_small, "flights")
    assert main(["daily-refresh", "--source", source, "--target", "cli", "--as-of", "2025-09-03T06:00:00", "--report-only"]) == 0
    assert spark.table("cli_marts.daily_flight_stats").count() > 0
    assert spark.table("cli_marts.check_report").count() == 8
    # The small table carries NULL and repeated ids, so the run fails after publishing.
    with pytest.raises(ChecksFailed):
        main(["daily-refresh", "--source", source, "--target", "cli"])


def test_dump_load_command(spark, sf_small):
    assert main(["dump-load", "--data-dir", sf_small, "--target", "cli_restored"]) == 0
    assert spark.table("cli_restored.dump_load_report").count() > 0


def test_dump_files_with_any_names(spark, tmp_path):
    # A made-up dump: quoted names with blanks, dots and capitals, odd column names and short rows.
    text = '''-- dump
COPY public."Order Items" (id, "order-no", "Id", "a, ""b""", path) FROM stdin;
1\tx\ty\tz\tp
2\tshort
\\.
COPY public."Orders" (id) FROM stdin;
1
\\.
COPY public.orders (id) FROM stdin;
2
3
\\.
'''
    with gzip.open(tmp_path / "shop.sql.gz", "wt") as out:
        out.write(text)
    with gzip.open(tmp_path / "archive.sql.gz", "wb") as out:
        out.write(b"PGDMP\x01 COPY public.no (id) FROM stdin;\n1\n")
    assert main(["dump-load", "--dump", str(tmp_path), "--target", "shop"]) == 0
    report = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in spark.table("shop.dump_load_report").collect()}
    assert report == {'public."Order Items"': (1, 1), 'public."Orders"': (1, 0), "public.orders": (2, 0)}
    rejected = spark.table("shop.dump_rejects").collect()
    assert [(r.table_name, r.reason, r.line) for r in rejected] == [('public."Order Items"', "field_count", "2\tshort")]
    views = [t.name for t in spark.catalog.listTables("shop") if t.tableType == "VIEW"]
    (items,) = [v for v in views if v.startswith("public__order_items")]
    table = spark.table(f"shop.{items}").drop("path", "line_no")
    assert table.columns == ["id", "order-no", "Id_2", 'a, "b"', "path_2"] and tuple(table.first()) == ("1", "x", "y", "z", "p")
    orders = {v: spark.table(f"shop.{v}").count() for v in views if v.startswith("public__orders")}
    assert orders.pop("public__orders") == 2 and list(orders.values()) == [1]
