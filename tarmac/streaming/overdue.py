"""Reports flights that should have landed but were never heard of again.

The stream brings whole loads in the order of their ``loaded_at``. State is kept for
blocks of flights, each with a timer on event time: the earliest limit of its
flights. Once the loads have passed it, the timer fires and the flight is reported,
even if no further record of it ever comes. A call of Python costs far more than the
few records of one flight, so each call judges a whole block with array operations.
Settled and reported flights keep a small entry, so that nothing is reported twice;
large deployments should keep state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tarmac.session import fresh_path
from tarmac.sources.tables import FLIGHT_LOADS

SETTLED = ["Arrived", "Cancelled"]
UNKNOWN = -(2**63)  # stands for a missing time, so that times stay whole numbers
RECORD = ["flight_id", "loaded", "row_id", "scheduled", "settled"]
REPORT = "flight_id long, scheduled long, due long"


def load_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered flight records from Parquet files as they arrive; every file holds whole loads."""
    reader = spark.readStream.schema(FLIGHT_LOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def judge(rows: np.ndarray, allowed: int, passed: int) -> tuple[np.ndarray, np.ndarray]:
    """Judge the records of many flights; return the reports and one row to keep for each flight.

    ``rows`` holds (flight_id, loaded, row_id, scheduled, settled), in which a row
    kept earlier stands for all that came before it. Times are microseconds. Limits
    before ``passed`` are missed even by flights that no later record names. Reports
    are (flight_id, scheduled, due).
    """
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    flight, loaded, _, scheduled, settled = rows.T
    place = np.arange(len(rows))
    first = np.append(True, flight[1:] != flight[:-1])
    # The last departure known so far, within each flight.
    scheduled = scheduled[np.maximum.accumulate(np.where(first | (scheduled != UNKNOWN), place, 0))]

    # From here on, one entry for each load of a flight.
    begins = np.flatnonzero(first | np.append(True, loaded[1:] != loaded[:-1]))
    settled = np.maximum.reduceat(settled, begins) > 0
    ends = np.append(begins[1:], len(rows)) - 1
    flight, loaded, scheduled, first = flight[ends], loaded[ends], scheduled[ends], first[begins]
    due = np.where(scheduled == UNKNOWN, UNKNOWN, np.maximum(scheduled + allowed, loaded))
    late = np.append(False, ~first[1:] & (due[:-1] != UNKNOWN) & (loaded[1:] > due[:-1]))

    # What happens first decides: a load after the limit, or one that settles the flight.
    begins = np.flatnonzero(first)
    last = np.append(begins[1:], len(flight)) - 1
    decided = np.minimum.reduceat(np.where(late | settled, np.arange(len(flight)), len(flight)), begins)
    is_open = decided == len(flight)
    missed = is_open & (due[last] != UNKNOWN) & (due[last] < passed)
    late = ~is_open & late[np.where(is_open, 0, decided)]
    reported = np.concatenate([decided[late] - 1, last[missed]])
    kept = np.stack([flight[last], loaded[last], np.full(len(last), UNKNOWN), scheduled[last], ~is_open | missed], axis=1)
    return np.stack([flight[reported], scheduled[reported], due[reported]], axis=1), kept


def overdue_flights(loads: DataFrame, limit_hours: int = 48, blocks: int = 4096) -> DataFrame:
    """Flights that no load named again up to their limit, each once, with the first limit missed.

    The limit is ``limit_hours`` after the last scheduled departure known, or
    the moment of the load that named the flight if that is later; every load
    that names it sets the limit anew. A flight that arrived or was cancelled
    by then is settled for good. Flights without a known departure have no
    limit, and records without a flight id name no flight. Timers count
    milliseconds: loads less than one apart count as one. ``blocks`` is the
    number of parts that the state is kept in; a checkpoint needs the same
    number throughout.
    """
    allowed = limit_hours * 3_600_000_000

    def watch(key: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = [np.frombuffer(state.get[0], np.int64).reshape(-1, len(RECORD))] if state.exists else []
        if not state.hasTimedOut:
            rows += [part[RECORD].to_numpy(np.int64) for part in parts]
        passed = state.getCurrentWatermarkMs()
        reports, kept = judge(np.concatenate(rows), allowed, passed * 1000)
        state.update((kept.tobytes(),))
        waiting = kept[(kept[:, 4] == 0) & (kept[:, 3] != UNKNOWN)]
        if len(waiting):
            due = int(np.maximum(waiting[:, 3] + allowed, waiting[:, 1]).min())
            state.setTimeoutTimestamp(max(due // 1000, passed + 1))
        yield pd.DataFrame(reports, columns=["flight_id", "scheduled", "due"])

    def micros(column: str) -> F.Column:
        return F.coalesce(F.unix_micros(column), F.lit(UNKNOWN))

    rows = loads.filter("flight_id IS NOT NULL").withWatermark("loaded_at", "0 seconds")
    rows = rows.select(
        F.pmod(F.xxhash64("flight_id"), F.lit(blocks)).alias("block"),
        "flight_id",
        "loaded_at",
        micros("loaded_at").alias("loaded"),
        F.coalesce("row_id", F.lit(2**63 - 1)).alias("row_id"),
        micros("scheduled_departure").alias("scheduled"),
        F.coalesce(F.col("status").isin(SETTLED), F.lit(False)).cast("long").alias("settled"),
    )
    found = rows.groupBy("block").applyInPandasWithState(watch, REPORT, "flights binary", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("flight_id", F.timestamp_micros("scheduled").alias("scheduled_departure"), F.timestamp_micros("due").alias("due_at"))


def report_overdue(loads: DataFrame, sink: str, checkpoint: str, limit_hours: int = 48, available_now: bool = True):
    """Append reports to a Parquet table at ``sink``; returns the streaming query.

    With ``available_now`` it takes what is there and stops; a later call with
    the same checkpoint goes on from there.
    """
    writer = overdue_flights(loads, limit_hours).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", sink)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_overdue_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "streaming", "overdue_flights")
    # A pattern that only the table's own name fits: streams take one for a single file as well as for a folder of part files.
    report_overdue(load_stream(spark, f"{data_dir.rstrip('/')}/flight_loads.parque[t]"), f"{root}/table", f"{root}/checkpoint")
    return spark.read.schema("flight_id long, scheduled_departure timestamp, due_at timestamp").parquet(f"{root}/table")
