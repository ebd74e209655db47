"""How soon a traveller can reach each airport from any other, with changes of flight.

The search goes by number of flights. Each round takes one further flight from
the places reached earlier than before, and a place is given up once another
journey is there sooner. A traveller who is ready in some hour only looks at
the flights left in that hour, and at one row for each destination that tells
the earliest arrival of all later flights. The rows of a round are therefore
bounded by dates and pairs of airports, however many flights there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.temporal import MICROS_PER_DAY, MICROS_PER_HOUR
from tarmac.operators.rounds import written
from tarmac.session import fresh_path
from tarmac.sources.tables import read_table

LONGEST_HOURS = 48  # a journey ends before the end of the day after its first
REACHED = "day long, origin string, airport string, arrives long, n_flights int"


def timetable(flights: DataFrame) -> DataFrame:
    """Return (airport, to, departs, arrives) in microseconds: the fastest of the flights that leave together.

    Flights without a departure, or that don't arrive after it, are left out.
    """
    known = flights.filter("scheduled_departure < scheduled_arrival")
    times = known.selectExpr(
        "departure_airport AS airport", "arrival_airport AS to", "unix_micros(scheduled_departure) AS departs", "unix_micros(scheduled_arrival) AS arrives"
    )
    return times.groupBy("airport", "to", "departs").agg(F.min("arrives").alias("arrives"))


def onward_flights(table: DataFrame) -> DataFrame:
    """Return (airport, hour, to, departs, arrives): what a traveller who is ready in ``hour`` can take.

    Flights of the same hour have their departure. A row without one stands
    for all flights of later hours and has the earliest of their arrivals.
    """
    hour = F.expr(f"departs div {MICROS_PER_HOUR}")
    same = table.select("airport", hour.alias("hour"), "to", "departs", "arrives")
    in_order = Window.partitionBy("airport", "to").orderBy("hour")
    hours = same.groupBy("airport", "to", "hour").agg(F.min("arrives").alias("arrives"))
    later = hours.select(
        "airport",
        "to",
        "hour",
        F.min("arrives").over(in_order.rowsBetween(0, Window.unboundedFollowing)).alias("arrives"),
        F.lag("hour").over(in_order).alias("last"),
    )
    # The hours from the one of the flight before to the last before this one.
    waiting = F.sequence(F.greatest("last", F.col("hour") - LONGEST_HOURS), F.col("hour") - 1)
    later = later.select("airport", F.explode(waiting).alias("hour"), "to", F.lit(None).cast("long").alias("departs"), "arrives")
    return same.unionByName(later)


def earliest_connections(flights: DataFrame, change_minutes: int = 45) -> DataFrame:
    """Earliest arrival for each date, origin and destination, and the fewest flights that achieve it.

    The first flight leaves on ``flight_date`` and the last arrives before the
    end of the next date, both UTC. A change takes ``change_minutes``, and no
    journey returns to its origin. Repeated flights change nothing.
    """
    root = fresh_path(flights.sparkSession, "earliest_connections")
    table, _ = written(timetable(flights), f"{root}/timetable")
    onward, _ = written(onward_flights(table), f"{root}/onward")
    in_time = F.col("arrives") < (F.col("day") + 2) * MICROS_PER_DAY

    direct = table.withColumn("day", F.expr(f"departs div {MICROS_PER_DAY}")).filter(in_time & (F.col("airport") != F.col("to")))
    direct = direct.groupBy("day", F.col("airport").alias("origin"), F.col("to").alias("airport")).agg(F.min("arrives").alias("arrives"))
    reached, new = written(direct.withColumn("n_flights", F.lit(1)), f"{root}/reached1", REACHED)
    rounds = 1
    while new:
        ready = F.col("arrives") + change_minutes * 60_000_000
        latest = reached.filter(F.col("n_flights") == rounds).select("day", "origin", "airport", ready.alias("ready"))
        latest = latest.withColumn("hour", F.expr(f"ready div {MICROS_PER_HOUR}"))
        further = latest.join(onward, ["airport", "hour"]).filter("(departs IS NULL OR departs >= ready) AND to <> origin").filter(in_time)
        rounds += 1
        found = further.select("day", "origin", F.col("to").alias("airport"), "arrives", F.lit(rounds).alias("n_flights"))
        # Of equal arrivals the one with fewer flights stays, so only a sooner arrival counts as new.
        best = F.min(F.struct("arrives", "n_flights")).alias("best")
        merged = reached.unionByName(found).groupBy("day", "origin", "airport").agg(best).select("day", "origin", "airport", "best.*")
        reached, _ = written(merged, f"{root}/reached{rounds}", REACHED)
        new = not reached.filter(F.col("n_flights") == rounds).isEmpty()
    return reached.select(
        F.expr("date_from_unix_date(CAST(day AS INT))").alias("flight_date"),
        "origin",
        F.col("airport").alias("destination"),
        F.timestamp_micros("arrives").alias("earliest_arrival"),
        "n_flights",
    )


def run_earliest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_connections(read_table(spark, data_dir, "flights"))
