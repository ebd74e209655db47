from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tarmac.plans import flights as fl
from tarmac.sources.tables import FLIGHTS

AS_OF = datetime(2025, 9, 3, 6, 0, tzinfo=timezone.utc)


def edge_flights(spark):
    """Ten flights scheduled 2025-09-01 23:30 UTC with chosen delays (made-up rows)."""
    base = datetime(2025, 9, 1, 23, 30, tzinfo=timezone.utc)
    cases = [
        (1, "Arrived", 3), (2, "Arrived", 2.999999), (3, "Arrived", None),
        (4, "Departed", -3), (5, "Departed", -15), (6, "Delayed", 5400),
        (7, "Cancelled", None), (8, "Boarding", None), (9, None, None), (10, "arrived", 60),
    ]
    rows = []
    for fid, status, secs in cases:
        actual = None if secs is None else base + timedelta(seconds=secs)
        rows.append((fid, "QV0077", status, base, base + timedelta(hours=2), actual, None, "AAA", "BBB", "S95"))
    return spark.createDataFrame(rows, FLIGHTS)


def test_edge_rows_staged(spark):
    staged = fl.stg_flights(edge_flights(spark)).orderBy("flight_id").collect()
    delays = [r.departure_delay_min for r in staged]
    assert delays == [Decimal("0.1"), Decimal("0.0"), None, Decimal("-0.1"), Decimal("-0.3"),
                      Decimal("90.0"), None, None, None, Decimal("1.0")]
    assert [r.is_active for r in staged] == [True, True, True, True, True, False, False, True, False, False]
    assert {(r.flight_date.isoformat(), r.departure_hour) for r in staged} == {("2025-09-01", 23)}
    moscow = fl.stg_flights(edge_flights(spark), "Europe/Moscow").select("flight_date", "departure_hour").distinct().collect()
    assert [(r.flight_date.isoformat(), r.departure_hour) for r in moscow] == [("2025-09-02", 2)]


def test_edge_rows_mart(spark):
    mart = fl.daily_flight_stats(fl.stg_flights(edge_flights(spark)), AS_OF).collect()
    got = {r.status: (r.flight_count, r.active_count, r.avg_delay_min, r.max_delay_min) for r in mart}
    d = Decimal
    assert got == {
        "Arrived": (3, 3, d("0.1"), d("0.1")),
        "Departed": (2, 2, d("-0.2"), d("-0.1")),
        "Delayed": (1, 0, d("90.0"), d("90.0")),
        "Cancelled": (1, 0, None, None),
        "Boarding": (1, 1, None, None),
        None: (1, 0, None, None),
        "arrived": (1, 0, d("1.0"), d("1.0")),
    }
    assert all(r.refreshed_at == AS_OF.replace(tzinfo=None) for r in mart)


def test_no_double_rounding(spark):
    """10000 delays of 0.1 and 10001 of 0.0 average to 0.0, not 0.1."""
    df = spark.range(20001).select(
        F.lit("2025-01-01").cast("date").alias("flight_date"),
        F.lit("Arrived").alias("status"),
        F.lit(True).alias("is_active"),
        F.when(F.col("id") < 10000, F.lit(Decimal("0.1"))).otherwise(F.lit(Decimal("0.0")))
        .cast("decimal(8,1)").alias("departure_delay_min"),
    )
    row = fl.daily_flight_stats(df, AS_OF).collect()[0]
    assert row.avg_delay_min == Decimal("0.0")
    assert row.max_delay_min == Decimal("0.1")


def test_daylight_saving_is_elapsed_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, "R", "Arrived", datetime(2025, 3, 9, 6, 30, tzinfo=timezone.utc), None,
                 datetime(2025, 3, 9, 7, 30, tzinfo=timezone.utc), None, None, None, None)]
        r = fl.stg_flights(spark.createDataFrame(rows, FLIGHTS)).collect()[0]
        assert r.departure_delay_min == Decimal("60.0")
        assert r.flight_date.isoformat() == "2025-03-09" and r.departure_hour == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_delay_overflow_raises(spark):
    base = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(1, "R", "Arrived", base, None, base + timedelta(minutes=10_000_000), None, None, None, None)]
    with pytest.raises(Exception):
        fl.stg_flights(spark.createDataFrame(rows, FLIGHTS)).collect()


def test_empty_source(spark):
    empty = spark.createDataFrame([], FLIGHTS)
    assert fl.daily_flight_stats(fl.stg_flights(empty), AS_OF).count() == 0


def test_mart_order_and_plan(spark, sf_small):
    mart = fl.run_daily_flight_stats(spark, sf_small)
    rows = mart.collect()
    keys = [(r.flight_date is not None, r.flight_date, -r.flight_count) for r in rows]
    assert rows[0].flight_date is None or all(r.flight_date is not None for r in rows)
    dated = [k for k in keys if k[0]]
    assert [k[1] for k in dated] == sorted([k[1] for k in dated], reverse=True)
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    staged_plan = fl.run_stg_flights(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in staged_plan


def test_properties(spark, sf_small):
    staged = fl.run_stg_flights(spark, sf_small)
    mart = fl.daily_flight_stats(staged, AS_OF)
    assert mart.agg(F.sum("flight_count")).first()[0] == staged.count()
    assert mart.filter(~((F.col("active_count") == 0) | (F.col("active_count") == F.col("flight_count")))).count() == 0
    assert mart.filter(F.col("avg_delay_min") > F.col("max_delay_min")).count() == 0


def test_flagship_reads_only_three_columns(spark, sf_small):
    plan = fl.run_daily_flight_stats(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<status:string,scheduled_departure:timestamp,actual_departure:timestamp>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quality_jobs_stay_in_the_jvm(spark, sf_small):
    from tarmac.plans import quality

    for df in (quality.tag_failures(fl.read_table(spark, sf_small, "flights")),
               quality.run_flight_version_conflicts(spark, sf_small),
               quality.run_check_suite(spark, sf_small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_delay_overflow_raises_without_ansi(spark):
    base = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(1, "R", "Arrived", base, None, base + timedelta(minutes=10_000_000), None, None, None, None)]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="out of decimal"):
            fl.stg_flights(spark.createDataFrame(rows, FLIGHTS)).collect()
        ok = [(2, "R", "Arrived", base, None, base + timedelta(minutes=9_999_999), None, None, None, None)]
        assert fl.stg_flights(spark.createDataFrame(ok, FLIGHTS)).first().departure_delay_min == Decimal("9999999.0")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
