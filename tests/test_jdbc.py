from tarmac.sources.jdbc import conform
from tarmac.sources.tables import FLIGHTS


def test_conform_casts_to_declared_schema(spark):
    # A made-up scan result: integer id, text times, an extra column, missing columns.
    scanned = spark.createDataFrame(
        [(7, "QV0077", "Arrived", "2025-09-01 10:00:00+00", "extra")],
        "flight_id int, route_no string, status string, scheduled_departure string, junk string",
    )
    out = conform(scanned, FLIGHTS)
    assert out.schema == FLIGHTS
    row = out.first()
    assert row.flight_id == 7 and row.route_no == "QV0077" and row.actual_departure is None
    assert row.scheduled_departure.isoformat() == "2025-09-01T10:00:00"
