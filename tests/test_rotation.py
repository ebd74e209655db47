import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from row_helpers import norm

from tarmac.plans import rotation
from tarmac.plans.rotation import FLIGHT, aircraft_rotation
from tarmac.sources.tables import FLIGHTS, read_table

START = datetime(2025, 3, 1)


def plain(rows):
    """Fly all flights one after another."""
    flights = {tuple(r[c] for c in FLIGHT) for r in rows}
    flights = {f for f in flights if f[0] is not None and f[3] is not None and f[5] is not None and f[5] > f[3]}
    waiting, out = defaultdict(list), []
    for flight in sorted(flights, key=lambda f: (f[3], f)):
        queue = waiting[flight[1], flight[2]]
        inbound = min((w for w in queue if w[0] <= flight[3]), default=None)
        if inbound:
            queue.remove(inbound)
        leg, first = (inbound[2] + 1, inbound[3]) if inbound else (1, flight[0])
        waiting[flight[1], flight[4]].append((flight[5], flight, leg, first))
        out.append((*flight, inbound and inbound[1][0], inbound and inbound[0], leg, first))
    return sorted(out)


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        leaves = START + timedelta(minutes=30 * rng.randrange(48 * 12))
        lands = leaves + timedelta(minutes=30 * rng.randrange(0, 70))
        rows.append((rng.choice([i, i % 40, None]) if i % 9 == 0 else i, "R", "Arrived", rng.choice([leaves] * 20 + [None]), lands, None, None, *rng.choices("ABC", k=2), rng.choice("xy")))
    return rows + rows[: n // 20]


@pytest.mark.parametrize("n", [0, 1, 900])
def test_rotation_equals_flying_one_after_another(spark, n):
    docs = spark.createDataFrame(made_up(n, n), FLIGHTS).repartition(5)
    expected = plain(docs.collect())
    assert sorted(tuple(r) for r in aircraft_rotation(docs).collect()) == expected
    assert n < 900 or max(r[-2] for r in expected) > 8


def test_rotation_of_the_odd_table(spark, odd_dir):
    flights = read_table(spark, odd_dir, "flights")
    found = sorted(norm(tuple(r)) for r in aircraft_rotation(flights).collect() if r)
    assert sorted(found, key=str) == sorted((norm(r) for r in plain(flights.collect())), key=str)


def test_rounds_carry_few_of_the_flights(spark, monkeypatch):
    counts, write = {}, rotation.written

    def counted(df, path, *schema):
        rows, count = write(df, path, *schema)
        counts[path.rsplit("/", 1)[1]] = count
        return rows, count

    monkeypatch.setattr(rotation, "written", counted)
    # One aircraft that flies to and fro.
    rows = [(i, "R", None, START + timedelta(hours=2 * i), START + timedelta(hours=2 * i + 1), None, None, "AB"[i % 2], "BA"[i % 2], "x") for i in range(600)]
    found = aircraft_rotation(spark.createDataFrame(rows, FLIGHTS)).collect()
    assert sorted((r.flight_id, r.leg_no, r.first_flight_id) for r in found) == [(i, i + 1, 0) for i in range(600)]
    assert counts["flights"] == 600 and max(n for name, n in counts.items() if name.startswith("legs")) <= 60
