"""How many aircraft the schedule needs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.temporal import MICROS_PER_DAY, floor_div
from tarmac.sources.tables import read_table


def fleet_peak_demand(flights: DataFrame) -> DataFrame:
    """Largest number of each type's flights under way at one moment of each UTC date.

    A flight needs its aircraft from the scheduled departure up to, but not
    including, the scheduled arrival. It is cut at midnight, so every date is
    counted on its own: departures and arrivals are summed per moment before
    the shuffle, and a window never spans more than one type's single date.
    Repeated rows of a flight count once; rows without an id are flights of their own.
    """
    columns = ["flight_id", "aircraft_code", "scheduled_departure", "scheduled_arrival"]
    rows = flights.select(*columns).filter("scheduled_arrival > scheduled_departure")
    known = rows.filter("flight_id IS NOT NULL").distinct()
    times = known.unionByName(rows.filter("flight_id IS NULL")).selectExpr(
        "aircraft_code", "unix_micros(scheduled_departure) AS leaves", "unix_micros(scheduled_arrival) AS lands"
    )
    days = times.selectExpr(
        "*", f"explode(sequence({floor_div('leaves', MICROS_PER_DAY)}, {floor_div('lands - 1', MICROS_PER_DAY)})) AS day"
    )
    changes = days.selectExpr(
        "aircraft_code",
        "day",
        f"inline(array(struct(greatest(leaves, day * {MICROS_PER_DAY}) AS moment, 1 AS change), struct(lands AS moment, -1 AS change)))",
    ).filter(f"moment < (day + 1) * {MICROS_PER_DAY}")
    summed = changes.groupBy("aircraft_code", "day", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("aircraft_code", "day").orderBy("moment")
    busy = summed.withColumn("n", F.sum("change").over(so_far))
    return (
        busy.groupBy("aircraft_code", "day")
        .agg(F.max(F.struct("n", (-F.col("moment")).alias("before"))).alias("peak"))
        .selectExpr(
            "aircraft_code",
            "date_from_unix_date(CAST(day AS INT)) AS flight_date",
            "peak.n AS peak_aircraft",
            "timestamp_micros(-peak.before) AS peak_at",
        )
    )


def run_fleet_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_peak_demand(read_table(spark, data_dir, "flights"))
