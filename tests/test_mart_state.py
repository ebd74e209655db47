from collections import Counter
from datetime import datetime, timezone

from row_helpers import spark_rows
from pyspark.sql import functions as F

from tarmac.plans.flights import daily_flight_stats, stg_flights
from tarmac.plans.mart_state import apply_batch
from tarmac.sources.tables import read_table

DAYS = [datetime(2025, 9, d, 6, tzinfo=timezone.utc) for d in range(1, 6)]


def stats(mart):
    return Counter(spark_rows(mart.drop("refreshed_at")))


def stamps(mart):
    return {(r.flight_date, r.status): r.refreshed_at.replace(tzinfo=timezone.utc) for r in mart.collect()}


def test_batches_add_up_to_a_full_rebuild(spark, odd_dir):
    flights = read_table(spark, odd_dir, "flights").withColumn("part", F.coalesce(F.col("flight_id") % 3, F.lit(0)))
    parts = [flights.filter(F.col("part") == i).drop("part") for i in range(3)]
    name, whole = "state_test.daily_flight_stats", parts[0]
    apply_batch(parts[0], "0", name, DAYS[0])
    for i in (1, 2):
        before = stamps(spark.table(name))
        touched = {tuple(r) for r in stg_flights(parts[i]).select("flight_date", "status").distinct().collect()}
        mart = apply_batch(parts[i], str(i), name, DAYS[i])
        whole = whole.unionByName(parts[i])
        assert stats(mart) == stats(daily_flight_stats(stg_flights(whole), DAYS[i]))
        assert stamps(mart) == before | dict.fromkeys(touched, DAYS[i])
    again = apply_batch(parts[2], "2", name, DAYS[4])
    assert stats(again) == stats(daily_flight_stats(stg_flights(whole), DAYS[4]))
    assert set(stamps(again).values()) <= {DAYS[0], DAYS[1], DAYS[4]}


def test_a_batch_with_corrected_rows_replaces_itself(spark, sf_small):
    flights = read_table(spark, sf_small, "flights")
    name = "state_test.corrected"
    apply_batch(flights.limit(50), "a", name, DAYS[0])
    assert stats(apply_batch(flights.limit(0), "a", name, DAYS[1])) == Counter()
    assert stats(apply_batch(flights, "a", name, DAYS[2])) == stats(daily_flight_stats(stg_flights(flights), DAYS[2]))


def test_the_history_is_not_read_again(spark, sf_small):
    flights = read_table(spark, sf_small, "flights")
    mart = apply_batch(flights, "a", "state_test.lean", DAYS[0])
    assert not any("flights.parquet" in f for f in mart.inputFiles())
