"""Which aircraft flies each scheduled flight, taken from those that wait at its airport.

At every airport the aircraft of a type form a queue: arrivals join it and
departures take its head. Whether a departure finds one follows from running
balances, and the departure that takes the n-th aircraft is the n-th one that
finds any, so flights are matched by rank and no flight is compared with
others. Balances are summed up within days first, then over the days, so a
busy airport's two years never meet in one task.

An aircraft's sequence is followed within ranges of time first, each in one
task, and then from range to range, so only a few rows go through the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.rounds import written
from tarmac.session import fresh_path
from tarmac.sources.tables import read_table

FLIGHT = ["flight_id", "aircraft_code", "departure_airport", "scheduled_departure", "arrival_airport", "scheduled_arrival"]


def scheduled_flights(flights: DataFrame) -> DataFrame:
    """Distinct flights that can be planned: with an id, a departure and a later arrival."""
    known = flights.filter("flight_id is not null and scheduled_departure < scheduled_arrival")
    return known.select(*FLIGHT).distinct()


def numbered(flights: DataFrame) -> DataFrame:
    """The planned flights with an ``id`` that ascends in the order of their six columns."""
    ranges = scheduled_flights(flights.select(*FLIGHT).repartitionByRange(*FLIGHT))
    return ranges.sortWithinPartitions(*FLIGHT).withColumn("id", F.monotonically_increasing_id())


def queue_ranks(flights: DataFrame) -> DataFrame:
    """Return (id, queue, departs, leaves, nth) for the arrival and the departure of every flight.

    A queue is an aircraft type at an airport. ``nth`` is an arrival's rank in
    its queue. For a departure it is the rank of the arrival whose aircraft it
    takes, or null if none waits. ``leaves`` is the time of a departure.
    """

    def events_at(airport: str, at: str, departs: int) -> DataFrame:
        return flights.select("id", F.struct("aircraft_code", F.col(airport).alias("airport")).alias("queue"), F.lit(departs).alias("departs"), F.col(at).alias("at"))

    events = events_at("arrival_airport", "scheduled_arrival", 0).unionByName(events_at("departure_airport", "scheduled_departure", 1))
    # Without the filter, the join below would add it to one side only, and the events would be shuffled twice.
    events = events.withColumn("day", F.expr("unix_micros(at) div 86400000000")).filter("day is not null")

    # An aircraft that arrives at the moment of a departure is there for it.
    in_order = Window.partitionBy("queue", "day").orderBy("at", "departs", "id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    events = (
        events.withColumn("left", F.sum("departs").over(so_far))
        .withColumn("came", F.sum(1 - F.col("departs")).over(so_far))
        .withColumn("lack", F.max(F.col("left") - F.col("came")).over(so_far))
        .withColumn("lack_before", F.lag("lack").over(in_order))
    )
    days = events.groupBy("queue", "day").agg(F.max("left").alias("left"), F.max("came").alias("came"), F.max("lack").alias("lack"))
    earlier = Window.partitionBy("queue").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "queue", "day", "lack", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("left", "came"))
    )
    start = F.col("left_earlier") - F.col("came_earlier")
    days = days.select(
        "queue", "day", "left_earlier", "came_earlier", F.greatest(F.lit(0), F.max(start + F.col("lack")).over(earlier)).alias("lack_earlier")
    )
    placed = events.join(days, ["queue", "day"])
    # Departures without an aircraft so far: each new peak of the balance is one more.
    without = F.greatest(F.col("lack_earlier"), start + F.col("lack"))
    without_before = F.greatest(F.col("lack_earlier"), start + F.col("lack_before"))
    served = F.when(without == without_before, F.col("left_earlier") + F.col("left") - without)
    nth = F.when(F.col("departs") == 0, F.col("came_earlier") + F.col("came")).otherwise(served)
    return placed.select("id", "queue", "departs", F.when(F.col("departs") == 1, F.col("at")).alias("leaves"), nth.alias("nth"))


def follow_within(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lead each flight of a partition back to the first one of its aircraft there.

    Takes (id, inbound), with -1 for none, and adds ``top``, that first
    flight; ``steps``, the flights since; and ``last``, true if no flight of
    the partition follows.
    """
    parts = list(parts)
    if not parts:
        return
    rows = pa.Table.from_batches(parts).select(["id", "inbound"]).sort_by("id")
    ids, inbound = rows["id"].to_numpy(), rows["inbound"].to_numpy()
    place = np.minimum(np.searchsorted(ids, inbound), max(len(ids) - 1, 0))
    inside = ids[place] == inbound
    last = np.ones(len(ids), bool)
    last[place[inside]] = False
    top, steps = np.where(inside, place, np.arange(len(ids))), inside.astype(np.int32)
    while (steps[top] > 0).any():
        top, steps = top[top], steps + steps[top]
    columns = {"top": ids[top], "steps": steps, "last": last}
    for name, values in columns.items():
        rows = rows.append_column(name, pa.array(values))
    yield from rows.to_batches(max_chunksize=100_000)


def aircraft_rotation(flights: DataFrame) -> DataFrame:
    """One row per flight with the flight that brought its aircraft, and its place in the aircraft's sequence.

    Flights take, in order of departure, the aircraft of their type that has
    waited longest. ``inbound_flight_id`` is null where a further aircraft is needed.
    """
    root = fresh_path(flights.sparkSession, "aircraft_rotation")
    flights, _ = written(numbered(flights), f"{root}/flights")
    ranks, _ = written(queue_ranks(flights), f"{root}/ranks")
    came = ranks.filter("departs = 0").select(F.col("id").alias("inbound"), "queue", "nth")
    left = ranks.filter("departs = 1").select("id", "queue", "nth", "leaves")
    taken = left.join(came, ["queue", "nth"], "left").select("id", F.coalesce("inbound", F.lit(-1)).alias("inbound"), "queue.aircraft_code", "leaves")
    ranges = taken.repartitionByRange("aircraft_code", "leaves").select("id", "inbound")
    within, _ = written(ranges.mapInArrow(follow_within, "id long, inbound long, top long, steps int, last boolean"), f"{root}/within")

    # Every round doubles how far back each range's first flights know their aircraft's sequence.
    ends = within.filter("last").select(F.col("id").alias("inbound"), F.col("top").alias("up"), (F.col("steps") + 1).alias("more"))
    legs = within.filter("id = top").select("id", "inbound").join(ends, "inbound", "left")
    legs = legs.select("id", "up", F.coalesce("more", F.lit(1)).alias("leg_no"), F.col("id").alias("first"))
    legs, _ = written(legs, f"{root}/legs0")
    rounds = 0
    while not legs.filter("up is not null").isEmpty():
        rounds += 1
        above = legs.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("leg_no").alias("more"), F.col("first").alias("start"))
        open_legs = legs.filter("up is not null").join(above, "up")
        open_legs = open_legs.select("id", F.col("next").alias("up"), (F.col("leg_no") + F.col("more")).alias("leg_no"), F.col("start").alias("first"))
        legs, _ = written(legs.filter("up is null").unionByName(open_legs), f"{root}/legs{rounds}")
    names = flights.select(F.col("id").alias("first"), F.col("flight_id").alias("first_flight_id"))
    legs = legs.join(legs.select("first").distinct().join(names, "first"), "first").select(F.col("id").alias("top"), "leg_no", "first_flight_id")

    inbound = flights.select(F.col("id").alias("inbound"), F.col("flight_id").alias("inbound_flight_id"), F.col("scheduled_arrival").alias("inbound_arrival"))
    found = within.select("id", "inbound", "top", "steps").join(legs, "top").join(inbound, "inbound", "left").join(flights, "id")
    return found.select(*FLIGHT, "inbound_flight_id", "inbound_arrival", (F.col("leg_no") + F.col("steps")).alias("leg_no"), "first_flight_id")


def run_aircraft_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft_rotation(read_table(spark, data_dir, "flights"))
