"""Structured Streaming versions of the flight models.

Every query reads flight files as they land in a folder, keeps its progress
(and any state) in a checkpoint folder, and writes through an exactly-once
sink, so a stop and a restart from the same checkpoint neither loses nor
repeats rows:

* staging is stateless and appends to a Parquet file sink, whose commit log
  makes each micro-batch visible exactly once;
* the daily mart keeps one aggregate row per (date, status) in state and,
  because that set is small (days times statuses), rewrites the whole table
  per micro-batch under the batch id, which makes a replayed batch idempotent;
* de-duplication and repeated-id monitoring keep one state entry per flight
  id. That state grows with the number of distinct ids, so large
  deployments should run them on the RocksDB state store
  (``spark.sql.streaming.stateStore.providerClass``), which keeps state on
  local disk and in the checkpoint rather than on the heap.

No watermark is set: a late row (an old departure arriving after newer ones)
must still count in its own day, and an id seen long ago must still be
recognised, so no state may be dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numeric import decimal_tenths, rounded_avg_tenths
from tarmac.plans.flights import stg_flights
from tarmac.session import fresh_path
from tarmac.sources.tables import FLIGHT_SOURCE_COLUMNS, FLIGHTS

BATCH_DIR = "batch_id"


def flight_stream(
    spark: SparkSession,
    directory: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flight rows from Parquet files arriving in ``directory``, with the declared schema."""
    reader = spark.readStream.schema(FLIGHTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def _run(writer, available_now: bool = True):
    """Start a query; with ``available_now`` process what is there, then stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stage_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append staged rows to a Parquet table at ``sink``; returns the streaming query."""
    writer = (
        stg_flights(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    return _run(writer, available_now)


def read_file_sink(spark: SparkSession, sink: str) -> DataFrame:
    """A file sink's committed rows (its commit log hides partial batches)."""
    return spark.read.parquet(sink)


def daily_stats_stream(stream: DataFrame) -> DataFrame:
    """Running per-(flight_date, status) counts and delay sums of a staged stream."""
    staged = stg_flights(stream)
    return staged.groupBy("flight_date", "status").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(F.col("is_active")).alias("active_count"),
        F.sum(F.expr(decimal_tenths("departure_delay_min"))).alias("delay_tenths"),
        F.count("departure_delay_min").alias("n_delays"),
        F.max("departure_delay_min").alias("max_delay_min"),
    )


def _overwrite_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_DIR}={batch_id:020d}")

    return write


def maintain_daily_stats(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep the daily statistics table at ``sink`` current; returns the streaming query."""
    writer = (
        daily_stats_stream(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_batch(sink))
    )
    return _run(writer, available_now)


def _latest_batch(spark: SparkSession, sink: str) -> DataFrame:
    versions = spark.read.parquet(sink)
    latest = versions.agg(F.max(BATCH_DIR)).first()[0]
    return versions.filter(F.col(BATCH_DIR) == latest).drop(BATCH_DIR)


def read_daily_stats(spark: SparkSession, sink: str) -> DataFrame:
    """The maintained statistics as of the last committed micro-batch."""
    raw = _latest_batch(spark, sink)
    avg = rounded_avg_tenths("delay_tenths", "n_delays")
    return raw.select(
        "flight_date",
        "status",
        "flight_count",
        "active_count",
        F.expr(f"CAST(CAST({avg} AS DECIMAL(20,0)) / 10 AS DECIMAL(8,1))").alias("avg_delay_min"),
        "max_delay_min",
    )


def dedup_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Emit each non-NULL flight_id once to a Parquet table at ``sink``."""
    unique = stream.select(*FLIGHT_SOURCE_COLUMNS).filter(F.col("flight_id").isNotNull()).dropDuplicates(["flight_id"])
    writer = (
        unique.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    return _run(writer, available_now)


def _repeated_ids_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        repeated = batch.filter(F.col("n_records") > 1)
        repeated.write.mode("overwrite").parquet(f"{sink}/{BATCH_DIR}={batch_id:020d}")

    return write


def monitor_repeated_ids(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Running row counts per flight_id; every micro-batch records the ids now repeated.

    Update mode emits only the ids a batch touched, and only those counted
    twice or more are written, so the sink grows with the repeated ids,
    not with the stream.
    """
    counts = (
        stream.select("flight_id")
        .filter(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_repeated_ids_batch(sink))
    )
    return _run(writer, available_now)


def read_repeated_ids(spark: SparkSession, sink: str) -> DataFrame:
    """Each repeated id with its latest running count (counts only grow)."""
    return spark.read.parquet(sink).groupBy("flight_id").agg(F.max("n_records").alias("n_records"))


# --- jobs over a data folder ---------------------------------------------


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern that only the table's own name fits: streams take one for a single file as well as for a folder of part files.
    return flight_stream(spark, f"{data_dir.rstrip('/')}/flights.parque[t]")


def run_streaming_stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "streaming", "stg_flights")
    stage_stream(_source(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return read_file_sink(spark, f"{root}/table")


def run_streaming_daily_flight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "streaming", "daily_flight_stats")
    maintain_daily_stats(_source(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return read_daily_stats(spark, f"{root}/table")


def run_streaming_flight_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "streaming", "flight_dedup")
    dedup_stream(_source(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return read_file_sink(spark, f"{root}/table")


def run_streaming_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "streaming", "duplicate_ids")
    monitor_repeated_ids(_source(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return read_repeated_ids(spark, f"{root}/table")
