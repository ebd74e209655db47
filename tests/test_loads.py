from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from row_helpers import assert_same_rows, duck, duck_rows, read_sql, spark_rows

from tarmac.plans import fleet, loads, stats_history, statuses
from tarmac.sources.tables import FLIGHT_LOADS, FLIGHTS, read_table

JOBS = {
    "status_normalization": statuses.run_status_normalization,
    "fleet_peak_demand": fleet.run_fleet_peak_demand,
    "late_flight_corrections": loads.run_late_flight_corrections,
    "flight_history": loads.run_flight_history,
    "daily_stats_history": stats_history.run_daily_stats_history,
}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", list(JOBS))
def test_jobs_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(spark_rows(JOBS[name](spark, folder)), duck_rows(duck(folder), read_sql(name)))


def at(day, hour=0):
    return datetime(2026, 5, day, hour, tzinfo=timezone.utc)


def test_history_is_the_same_load_by_load(spark):
    # Made-up loads: a repeat, a return to an earlier status, two records in one load.
    rows = [(1, at(1), 7, "A", "Scheduled"), (2, at(2), 7, "A", "Scheduled"), (3, at(3), 7, "A", "Delayed"),
            (4, at(3), 7, "A", None), (5, at(4), 7, "A", "Scheduled"), (6, at(4), None, "A", "Arrived")]
    table = spark.createDataFrame([(*r, at(9), None) for r in rows], FLIGHT_LOADS)
    whole = spark_rows(loads.flight_history(table))
    assert [(r[1], r[3]) for r in sorted(whole)] == [(1, "Scheduled"), (2, None), (3, "Scheduled")]
    stored = None
    for day in (1, 2, 3, 3, 4, 4):
        stored = loads.flight_history(table.filter(F.col("loaded_at") == F.lit(at(day))), stored)
    assert_same_rows(spark_rows(stored), whole)


def test_added_loads_append_only_the_versions_they_start(spark, sf_small, capsys):
    table, name = read_table(spark, sf_small, "flight_loads"), "history.added_in_parts"
    times = sorted(r[0] for r in table.select("loaded_at").distinct().collect())
    first, second = times[len(times) // 2], times[-3]
    loads.rebuild_history(table.filter(F.col("loaded_at") <= F.lit(first)), name)
    part = table.filter((F.col("loaded_at") > F.lit(first)) & (F.col("loaded_at") <= F.lit(second)))
    log = spark.table(f"{name}_runs").first()["log"]
    before = spark.table(log).count()
    loads.started_versions(part, name).explain()
    plan = capsys.readouterr().out.splitlines()
    scan = next(i for i, line in enumerate(plan) if "added_in_parts_log" in line and "Scan" in line)
    depth, above = len(plan[scan]) - len(plan[scan].lstrip(" :+-")), []
    for line in reversed(plan[:scan]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth = indent
            above.append(line)
    join = next(i for i, line in enumerate(above) if "Join" in line)
    grouped = [i for i, line in enumerate(above) if "Aggregate" in line]
    assert grouped and not any("Exchange" in line for line in above[: max(join, grouped[-1])])
    assert "Bucketed: true" in plan[scan]

    added = loads.started_versions(part, name).count()
    loads.add_loads(part, name)
    assert 0 < added == spark.table(log).count() - before
    # A load that is there already and what a failed run left in the log change nothing.
    spark.table(log).limit(50).withColumn("run", F.lit("failed")).write.format("parquet").mode("append").partitionBy("run").bucketBy(
        loads.BUCKETS, "flight_id"
    ).sortBy("flight_id").saveAsTable(log)
    loads.add_loads(part, name)
    loads.add_loads(part.limit(0), name)
    assert_same_rows(spark_rows(spark.table(name)), spark_rows(loads.flight_history(table.filter(F.col("loaded_at") <= F.lit(second)))))
    assert_same_rows(spark_rows(loads.add_loads(table, name)), spark_rows(loads.flight_history(table)))


def test_an_arrival_frees_its_aircraft_for_a_departure(spark):
    def flight(number, leaves, lands):
        return (number, None, None, leaves, lands, None, None, "AAA", "BBB", "T1")

    rows = [flight(1, at(1, 22), at(2, 3)), flight(2, at(2, 3), at(2, 5)), flight(2, at(2, 3), at(2, 5)), flight(3, at(2, 5), at(2, 5))]
    found = spark_rows(fleet.fleet_peak_demand(spark.createDataFrame(rows, FLIGHTS)))
    assert sorted(r[1:] for r in found) == [("2026-05-01", 1, "2026-05-01T22:00:00"), ("2026-05-02", 1, "2026-05-02T00:00:00")]
