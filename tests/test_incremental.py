from datetime import datetime, timedelta, timezone

from tarmac.plans import flights as fl
from tarmac.plans.incremental import merge_daily_stats
from tarmac.sources.tables import FLIGHTS, read_table

OLD = datetime(2025, 9, 2, 6, tzinfo=timezone.utc)
NEW = datetime(2025, 9, 3, 6, tzinfo=timezone.utc)


def made_up_rows(spark):
    """Made-up flights: two days, a NULL status and a NULL date among them."""
    d1 = datetime(2025, 9, 1, 10, tzinfo=timezone.utc)
    d2 = d1 + timedelta(days=1)
    rows = [
        (1, "R", "Arrived", d1, None, d1 + timedelta(minutes=5), None, None, None, None),
        (2, "R", "Arrived", d2, None, d2 + timedelta(minutes=1), None, None, None, None),
        (3, "R", None, d1, None, None, None, None, None, None),
        (4, "R", "Cancelled", None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, FLIGHTS)


def test_merge_rebuilds_only_touched_groups(spark):
    old = made_up_rows(spark)
    d1 = datetime(2025, 9, 1, 20, tzinfo=timezone.utc)
    batch = spark.createDataFrame(
        [(10, "R", "Arrived", d1, None, d1 + timedelta(minutes=9), None, None, None, None),
         (11, "R", "Cancelled", None, None, None, None, None, None, None)], FLIGHTS)
    stored = fl.daily_flight_stats(fl.stg_flights(old), OLD)
    merged = {(r.flight_date, r.status): r for r in merge_daily_stats(stored, batch, old, NEW).collect()}
    full = {(r.flight_date, r.status): r for r in fl.daily_flight_stats(fl.stg_flights(old.unionByName(batch)), NEW).collect()}
    assert merged.keys() == full.keys()
    touched = {(datetime(2025, 9, 1).date(), "Arrived"), (None, "Cancelled")}
    for k, r in merged.items():
        assert tuple(r)[:-1] == tuple(full[k])[:-1]
        assert r.refreshed_at == (NEW if k in touched else OLD).replace(tzinfo=None)
