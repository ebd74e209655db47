import math
from datetime import datetime, timezone

import pytest
from row_helpers import assert_same_rows, duck, duck_rows, read_sql, spark_rows
from pyspark.sql import functions as F

from tarmac.plans import approx, quality, refresh
from tarmac.plans import flights as fl
from tarmac.sources.tables import FLIGHTS, table_location


def test_check_suite_matches_oracle(spark, odd_dir):
    got = quality.run_check_suite(spark, odd_dir)
    assert [tuple(r)[:3] for r in got.collect()] == [
        (r.relation, r.column, r.rule) for r in quality.FLIGHT_RULES
    ]
    assert_same_rows(spark_rows(got), duck_rows(duck(odd_dir), read_sql("check_suite")))


def test_check_suite_dirty_fails_everything(spark):
    """Made-up dirty rows: NULL keys, a NULL status, a NULL date and a repeated id."""
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [
        (1, "R1", "Arrived", t, None, None, None, None, None, None),
        (1, "R1", "Arrived", t, None, None, None, None, None, None),
        (None, "R2", None, None, None, None, None, None, None, None),
    ]
    src = spark.createDataFrame(rows, FLIGHTS)
    staged = fl.stg_flights(src)
    report = quality.check_suite(src, staged, fl.daily_flight_stats(staged)).collect()
    assert [r.passed for r in report] == [False] * 8
    assert [r.failures for r in report] == [1, 1, 1, 1, 1, 1, 1, 1]


def test_enforce_raises_on_failures(spark, odd_dir, sf_small):
    from tarmac.operators.quality import ChecksFailed, enforce

    with pytest.raises(ChecksFailed):
        enforce(quality.run_check_suite(spark, odd_dir))
    src = spark.createDataFrame([], FLIGHTS)
    staged = fl.stg_flights(src)
    assert enforce(quality.check_suite(src, staged, fl.daily_flight_stats(staged))).count() == 8


def test_staging_view_published(spark, sf_small):
    rows = refresh.run_stg_flights(spark, sf_small)
    assert spark.catalog.getTable("public_staging.stg_flights").tableType == "VIEW"
    assert_same_rows(spark_rows(rows), spark_rows(fl.run_stg_flights(spark, sf_small)))


def test_check_suite_empty_passes(spark):
    src = spark.createDataFrame([], FLIGHTS)
    staged = fl.stg_flights(src)
    report = quality.check_suite(src, staged, fl.daily_flight_stats(staged)).collect()
    assert len(report) == 8 and all(r.passed and r.failures == 0 for r in report)


def test_quarantine_partitions_input(spark, odd_dir):
    bad = quality.run_flights_quarantine(spark, odd_dir)
    assert_same_rows(spark_rows(bad), duck_rows(duck(odd_dir), read_sql("flights_quarantine")))
    clean = spark.table("quality.flights_clean")
    total = spark.read.parquet(table_location(odd_dir, "flights")).count()
    assert clean.count() + bad.count() == total
    assert clean.filter(F.col("flight_id").isNull() | F.col("status").isNull()).count() == 0


def test_approx_top_routes_bounds(spark, odd_dir):
    got = {r.route_no: r.est_rows for r in approx.run_approx_top_routes(spark, odd_dir).collect()}
    exact = dict(duck(odd_dir).execute(
        "SELECT route_no, count(*) FROM flights WHERE route_no IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for code, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert code in got


def test_approx_distinct_routes_bounds(spark, odd_dir):
    got = {r.flight_date: (r.route_count, r.n_flights) for r in approx.run_approx_daily_distinct_routes(spark, odd_dir).collect()}
    exact = {d: (c, n) for d, c, n in duck(odd_dir).execute(
        "SELECT CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE), count(DISTINCT route_no), count(*) "
        "FROM flights WHERE scheduled_departure IS NOT NULL GROUP BY 1").fetchall()}
    assert got.keys() == exact.keys()
    within = 0
    for d, (c, n) in exact.items():
        est, m = got[d]
        assert m == n
        assert abs(est - c) <= 0.15 * c
        within += abs(est - c) <= 0.05 * c
    assert within >= 0.95 * len(exact)


def test_approx_delay_quantiles_ranks(spark, odd_dir):
    staged = fl.run_stg_flights(spark, odd_dir)
    values = {}
    for r in staged.filter("flight_date IS NOT NULL AND departure_delay_min IS NOT NULL").select(
            "flight_date", "departure_delay_min").collect():
        values.setdefault(r.flight_date, []).append(r.departure_delay_min)
    got = approx.delay_quantiles(staged).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[r.flight_date])
        n = len(xs)
        assert r.n_delays == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.delay_p50), (0.9, r.delay_p90), (0.99, r.delay_p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
        assert r.delay_p50 <= r.delay_p90 <= r.delay_p99


def test_flight_version_conflicts_matches_oracle(spark, odd_dir, sf_mid):
    for d in (odd_dir, sf_mid):
        got = spark_rows(quality.run_flight_version_conflicts(spark, d))
        assert_same_rows(got, duck_rows(duck(d), read_sql("flight_version_conflicts")))
