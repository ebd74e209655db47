import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from row_helpers import assert_same_rows, spark_rows

from tarmac.plans.connections import earliest_connections, run_earliest_connections
from tarmac.sources.tables import FLIGHTS, read_table

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def plain_search(flights, change=timedelta(minutes=45)):
    """Every flight in order of departure, as the last one of a journey with the fewest flights."""
    known = {(d, a, f, t) for d, a, f, t in flights if d is not None and d < a}
    ordered = sorted(known)
    found = []
    for day, origin in sorted({(d.date(), f) for d, _, f, _ in ordered}):
        begin = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        at = defaultdict(list)
        for d, a, f, t in ordered:
            if d < begin or a >= begin + timedelta(days=2) or t == origin:
                continue
            steps = [n + 1 for arrived, n in at[f] if arrived + change <= d]
            if f == origin and d.date() == day:
                steps.append(1)
            if steps:
                at[t].append((a, min(steps)))
        found += [(day.isoformat(), origin, t, min(ends)[0].replace(tzinfo=None).isoformat(), min(ends)[1]) for t, ends in at.items() if ends]
    return found


def table(spark, flights):
    return spark.createDataFrame([(n, None, None, d, a, None, None, f, t, None) for n, (d, a, f, t) in enumerate(flights)], FLIGHTS)


def test_a_dense_timetable_equals_a_plain_search(spark):
    # Made-up flights between few airports, so that many journeys compete; some arrive before they leave.
    draw = random.Random(5)
    flights = []
    for _ in range(500):
        departs = START + timedelta(minutes=draw.randrange(0, 5 * 1440, 5))
        flights.append((departs, departs + timedelta(minutes=draw.randrange(-10, 400, 5)), draw.choice("ABCDEFGHIJ"), draw.choice("ABCDEFGHIJ")))
    flights += flights[:20] + [(None, START, "A", "B")]
    want = plain_search(flights)
    assert max(r[4] for r in want) > 3
    assert_same_rows(spark_rows(earliest_connections(table(spark, flights))), want)


def test_changes_at_the_limits(spark):
    def at(hour, minute=0):
        return START + timedelta(hours=hour, minutes=minute)

    # The change in B takes exactly as long as needed, the one in C a minute less; D is reached too late.
    flights = [(at(8), at(9), "A", "B"), (at(9, 45), at(10), "B", "C"), (at(10, 44), at(11), "C", "E"), (at(30), at(48), "C", "D"), (at(12), at(13), "B", "A")]
    found = {(r[1], r[2]): r[4] for r in spark_rows(earliest_connections(table(spark, flights))) if r[0] == "2026-03-01"}
    assert found == {("A", "B"): 1, ("A", "C"): 2, ("B", "C"): 1, ("B", "A"): 1, ("C", "E"): 1}
    assert spark_rows(earliest_connections(table(spark, flights[:0]))) == []


def test_stored_flights_equal_a_plain_search(spark, sf_small):
    rows = read_table(spark, sf_small, "flights").select("scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport")
    flights = [tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in rows.collect()]
    by_day = defaultdict(list)
    for flight in flights:
        if flight[0] is not None:
            by_day[flight[0].date()].append(flight)
    want = []
    for day in by_day:
        near = by_day[day] + by_day.get(day + timedelta(days=1), [])
        want += [r for r in plain_search(near) if r[0] == day.isoformat()]
    assert_same_rows(spark_rows(run_earliest_connections(spark, sf_small)), want)
