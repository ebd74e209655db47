import shutil
from collections import Counter

import pytest
from row_helpers import spark_rows
from pyspark.sql import functions as F

from tarmac.plans import flights as fl
from tarmac.sources.tables import FLIGHT_SOURCE_COLUMNS, read_table
from tarmac.streaming import flights as sf

PARTS = 4


@pytest.fixture(scope="module")
def split_source(spark, odd_dir, tmp_path_factory):
    """The odd flights table cut into four files, later rows in later files (late rows included)."""
    src = read_table(spark, odd_dir, "flights").withColumn("_part", (F.monotonically_increasing_id() % PARTS))
    staging = tmp_path_factory.mktemp("split")
    src.write.partitionBy("_part").parquet(str(staging / "all"))
    files = []
    for p in range(PARTS):
        part = spark.read.parquet(str(staging / "all" / f"_part={p}"))
        out = staging / f"part{p}"
        part.coalesce(1).write.parquet(str(out))
        files.append(next(out.glob("part-*.parquet")))
    return files


def feed(files, landing, upto):
    for i, f in enumerate(files[:upto]):
        target = landing / f"flights-{i}.parquet"
        if not target.exists():
            shutil.copy(f, target)


def run_twice(spark, files, tmp_path, start):
    """Consume half the files, stop, then restart from the checkpoint after the rest land."""
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    feed(files, landing, 2)
    start(sf.flight_stream(spark, str(landing), max_files_per_trigger=1), sink, checkpoint)
    feed(files, landing, PARTS)
    start(sf.flight_stream(spark, str(landing), max_files_per_trigger=1), sink, checkpoint)
    return sink


def test_streaming_stage_restart(spark, split_source, odd_dir, tmp_path):
    sink = run_twice(spark, split_source, tmp_path, sf.stage_stream)
    got = Counter(spark_rows(sf.read_file_sink(spark, sink)))
    want = Counter(spark_rows(fl.run_stg_flights(spark, odd_dir)))
    assert got == want


def test_streaming_daily_stats_restart(spark, split_source, odd_dir, tmp_path):
    sink = run_twice(spark, split_source, tmp_path, sf.maintain_daily_stats)
    got = Counter(spark_rows(sf.read_daily_stats(spark, sink)))
    want = Counter(spark_rows(fl.run_daily_flight_stats(spark, odd_dir).drop("refreshed_at")))
    assert got == want


def test_streaming_dedup_restart(spark, split_source, odd_dir, tmp_path):
    sink = run_twice(spark, split_source, tmp_path, sf.dedup_stream)
    got = sf.read_file_sink(spark, sink)
    src = read_table(spark, odd_dir, "flights").select(*FLIGHT_SOURCE_COLUMNS)
    ids = src.filter("flight_id IS NOT NULL").select("flight_id").distinct().count()
    assert got.count() == ids == got.select("flight_id").distinct().count()
    g, s = got.alias("g"), src.alias("s")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}")) for c in FLIGHT_SOURCE_COLUMNS]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    assert g.join(s, cond, "left_anti").count() == 0


def test_streaming_repeated_ids_restart(spark, split_source, odd_dir, tmp_path):
    sink = run_twice(spark, split_source, tmp_path, sf.monitor_repeated_ids)
    got = Counter(map(tuple, sf.read_repeated_ids(spark, sink).collect()))
    want = Counter(map(tuple, fl.run_duplicate_flight_ids(spark, odd_dir).collect()))
    assert got == want and want


@pytest.mark.parametrize(
    "job,batch",
    [(sf.run_streaming_stg_flights, fl.run_stg_flights),
     (sf.run_streaming_duplicate_ids, fl.run_duplicate_flight_ids)],
)
def test_streaming_jobs_over_table(spark, sf_small, job, batch):
    assert Counter(spark_rows(job(spark, sf_small))) == Counter(spark_rows(batch(spark, sf_small)))


def test_jobs_read_a_table_stored_as_a_folder(spark, split_source, odd_dir, tmp_path):
    folder = tmp_path / "flights.parquet"
    folder.mkdir()
    for i, file in enumerate(split_source):
        shutil.copy(file, folder / f"part-{i}.parquet")
    got = Counter(spark_rows(sf.run_streaming_stg_flights(spark, str(tmp_path))))
    assert got == Counter(spark_rows(fl.run_stg_flights(spark, odd_dir)))
