"""Property checks of the exact scalar functions against plain-Python definitions."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions import numeric, temporal

SETTINGS = settings(max_examples=25, deadline=None)


def ref_delay(us: int) -> Decimal:
    """Elapsed microseconds as minutes, one decimal, ties away from zero."""
    return (Decimal(us) / Decimal(60_000_000)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


def ref_size(n: int) -> str:
    if n < 10240:
        return f"{n} bytes"
    h = n // 512
    for unit in ["kB", "MB", "GB", "TB"]:
        if h < 20479:
            return f"{(h + 1) // 2} {unit}"
        h //= 1024
    return f"{(h + 1) // 2} PB"


@SETTINGS
@given(st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=40))
def test_delay_rounding_matches_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "us long")
    got = [r[0] for r in df.select(F.expr(temporal.tenths_to_decimal(temporal.round_half_away_div("us", 6_000_000)))).collect()]
    assert got == [ref_delay(v) for v in values]


@SETTINGS
@given(st.lists(st.integers(min_value=-99_999, max_value=99_999), min_size=1, max_size=60))
def test_rounded_avg_is_exact_mean_rounded_once(spark, tenths):
    df = spark.createDataFrame([(Decimal(t) / 10,) for t in tenths], "x decimal(8,1)")
    got = df.agg(numeric.rounded_avg("x")).first()[0]
    want = (Decimal(sum(tenths)) / 10 / len(tenths)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    assert got == want


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=2**62), min_size=1, max_size=40))
def test_pretty_size_matches_ladder(spark, sizes):
    df = spark.createDataFrame([(n,) for n in sizes], "b long")
    assert [r[0] for r in df.select(F.expr(numeric.pretty_size("b"))).collect()] == [ref_size(n) for n in sizes]


@SETTINGS
@given(st.lists(st.integers(min_value=-4000, max_value=4000), min_size=1, max_size=40))
def test_half_even_estimates(spark, halves):
    values = [h / 2 for h in halves]
    df = spark.createDataFrame([(v,) for v in values], "x float")
    got = [r[0] for r in df.select(F.expr(numeric.to_bigint_half_even("x"))).collect()]
    assert got == [int(Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)) for v in values]


def ref_unescape(field: str):
    if field == "\\N":
        return None
    out, i = [], 0
    while i < len(field):
        if field[i] == "\\" and i + 1 < len(field):
            out.append({"t": "\t", "n": "\n", "r": "\r"}.get(field[i + 1], field[i + 1]))
            i += 2
        else:
            out.append(field[i])
            i += 1
    return "".join(out)


def test_run_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2025-09-01 23:30:00+00:00",)], "t string").selectExpr("CAST(t AS TIMESTAMP) AS ts")
        got = df.select(F.expr(temporal.run_date("ts")), F.expr(temporal.run_date("ts", "Europe/Moscow"))).first()
        assert tuple(got) == ("2025-09-01", "2025-09-02")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
