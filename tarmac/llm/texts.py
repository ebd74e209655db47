"""Shared pieces of the text operators: table access, staging and word hashing.

Texts reach Python as Arrow batches of UTF-8 bytes. ``WordBuffer`` joins the
words of a whole batch into one byte buffer, so the hash of any run of words
is two array look-ups, whatever the run's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import fresh_path
from tarmac.sources.tables import table_location

# Text handled at once inside a task; a longer single text is taken whole.
CHUNK_BYTES = 1_000_000

NO_ID = 2**63 - 1  # stands for a missing document id, after every real one


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table of a data folder."""
    return spark.read.parquet(table_location(data_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to the shared state folder and read it back.

    Later stages then read files every executor can see instead of
    recomputing, so losing an executor costs only its running tasks.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(left: DataFrame, right: DataFrame, on: str | list[str], how: str, most_rows: int = 2_000_000) -> DataFrame:
    """Join to a staged table of ids, broadcast only while it has at most ``most_rows`` rows.

    Beyond that both sides are shuffled, as adaptive execution plans.
    """
    return left.join(F.broadcast(right) if right.count() <= most_rows else right, on, how)


def crc_fold(id_column: str, folds: int) -> F.Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


SYMBOLS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of a text without ASCII punctuation."""
    return text.decode("utf-8", "replace").lower().encode().translate(SYMBOLS).split()


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with at most ``limit`` bytes of text each (one text at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = size = 0
        for i, n in enumerate([*sizes, limit]):
            if i > start and (size + n > limit or i == len(sizes)):
                part = batch.slice(start, i - start)
                yield part, utf8(part.column(text))
                start, size = i, 0
            size += n + 1
        # Arrow keeps freed batches for itself otherwise, in every worker of an executor.
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=8)
def _byte_values(seed: int) -> tuple[np.ndarray, int, int]:
    rng = np.random.default_rng(seed)
    base = int(rng.integers(0, 2**61)) * 8 + 5  # odd, so it has an inverse modulo 2^64
    return rng.integers(0, 2**64, 256, dtype=np.uint64), base, pow(base, -1, 2**64)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1024), base, np.uint64)
        factors[0] = 1
        known = np.cumprod(factors)
        if n <= 2 * CHUNK_BYTES:
            _POWERS[base] = known
    return known[:n]


def byte_sums(data: np.ndarray, seed: int) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span of the bytes."""
    values, base, _ = _byte_values(seed)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(base, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of the spans from ``starts`` to ``ends``, equal for equal bytes."""
    out = (sums[ends] - sums[starts]) * _powers(_byte_values(seed)[2], len(sums))[starts]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    return out


class WordBuffer:
    """The words of several texts, split at ASCII white space, with rolling hashes.

    ``first`` holds the number of the first word of each text, with the total
    at its end; words are numbered through all texts.
    """

    def __init__(self, word_lists: list[list[bytes]]):
        counts = np.fromiter(map(len, word_lists), np.int64, len(word_lists))
        self.first = np.concatenate([[0], np.cumsum(counts)])
        joined = b" ".join(b" ".join(words) for words in word_lists if words) + b" "
        self.data = np.frombuffer(joined, np.uint8)
        self.ends = np.flatnonzero(self.data == 32) if self.first[-1] else np.zeros(0, np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]) if len(self.ends) else self.ends
        self._sums: dict[int, np.ndarray] = {}

    def hashes(self, size: int, seed: int = 1) -> np.ndarray:
        """64-bit hashes of every run of ``size`` words, by the run's first word.

        A run may cross from one text into the next; ``inside`` tells which don't.
        """
        n = len(self.ends) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        if seed not in self._sums:
            self._sums[seed] = byte_sums(self.data, seed)
        return span_hashes(self._sums[seed], self.starts[:n], self.ends[size - 1 :], seed)

    def inside(self, size: int) -> np.ndarray:
        """Numbers of the first words of all runs that lie within one text."""
        lengths = np.maximum(np.diff(self.first) - size + 1, 0)
        offsets = np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        return np.arange(lengths.sum()) + offsets

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.searchsorted(self.first, words, side="right") - 1
