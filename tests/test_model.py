from datetime import datetime, timedelta
from statistics import median

from pyspark.sql import functions as F

from tarmac.plans import model
from tarmac.sources.tables import read_table


def test_delay_model_beats_constant_on_held_out_rows(spark, sf_mid):
    flights = read_table(spark, sf_mid, "flights")
    known = model.features(flights).filter(F.col(model.LABEL).isNotNull())
    train_rows, test_rows = known.randomSplit([0.8, 0.2], seed=7)
    fitted = model.DelayModel(model.pipeline().fit(train_rows))
    mean = train_rows.agg(F.avg(model.LABEL)).first()[0]
    constant_mae = test_rows.agg(F.avg(F.abs(F.col(model.LABEL) - F.lit(mean)))).first()[0]
    assert fitted.mean_absolute_error(test_rows) < constant_mae


def test_known_effects_are_learned(spark):
    """Made-up flights whose delay depends on airport and hour, with an outlier in every fifty."""
    rows = []
    for i in range(3000):
        airport, hour = "ABC"[i % 3], (i // 3) % 24
        delay = {"A": 0, "B": 20, "C": 60}[airport] + (15 if hour >= 18 else 0) + i % 5 + (600 if i % 50 == 7 else 0)
        planned = datetime(2026, 3, 1, hour) + timedelta(days=i // 72)
        rows.append((i, "R1", airport, "Z", "320", "Arrived", planned, planned + timedelta(hours=2), planned + timedelta(minutes=delay)))
    flights = spark.createDataFrame(
        rows,
        "flight_id int, route_no string, departure_airport string, arrival_airport string, aircraft_code string, status string, "
        "scheduled_departure timestamp, scheduled_arrival timestamp, actual_departure timestamp",
    )
    known, unseen = flights.filter("flight_id % 4 > 0"), flights.filter("flight_id % 4 = 0")
    predicted = {r.flight_id: float(r.predicted_delay_min) for r in model.train(known).score(model.features(unseen)).collect()}
    actual = {r[0]: (r[8] - r[6]).total_seconds() / 60 for r in rows}
    middle = median(actual[i] for i in actual if i % 4)
    usual = [i for i in predicted if i % 50 != 7]
    error = sum(abs(predicted[i] - actual[i]) for i in usual) / len(usual)
    assert error < 5 < sum(abs(middle - actual[i]) for i in usual) / len(usual) / 3


def test_scores_every_flight_still_to_depart(spark, sf_small):
    flights = read_table(spark, sf_small, "flights")
    scored = model.run_departure_delay_model(spark, sf_small)
    expected = flights.filter(
        F.col("actual_departure").isNull()
        & F.col("scheduled_departure").isNotNull()
        & ~F.coalesce(F.col("status") == "Cancelled", F.lit(False))
    ).count()
    rows = scored.collect()
    assert len(rows) == expected > 0
    assert all(r.predicted_delay_min is not None for r in rows)


def test_model_round_trip(spark, sf_small, tmp_path):
    flights = read_table(spark, sf_small, "flights")
    fitted = model.train(flights, max_iter=10)
    fitted.save(str(tmp_path / "delay-model"))
    again = model.DelayModel.load(str(tmp_path / "delay-model"))
    todo = model.not_departed(flights)
    a = {r.flight_id: r.predicted_delay_min for r in fitted.score(todo).collect()}
    b = {r.flight_id: r.predicted_delay_min for r in again.score(todo).collect()}
    assert a == b and a


def test_training_rows_are_split_evenly(spark):
    option = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(option)
    spark.conf.set(option, "16k")
    try:
        rows = spark.range(0, 100_000, 1, 1).withColumn("x", F.rand(1))
        sizes = model.evenly_split(rows).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    finally:
        spark.conf.set(option, before)
    assert sum(sizes) == 100_000 and max(sizes) <= 60_000
