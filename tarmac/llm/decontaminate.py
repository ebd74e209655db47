"""Benchmark passages in training documents.

Windows of a benchmark item's own length slide over each document, and those
that may be similar enough are compared with the item exactly.

A window can only be similar enough if most of its shingles occur in items of
its length. A bit filter over the items' shingles tells that while a document
is read, so all other windows are passed over without losing a match.

Two sets with a Jaccard index of at least s share at least the part s of either
one. Whatever the order in which shingles are sorted, such sets then have one in
common among the first n - s n + 1 of their n shingles. Windows and items are
joined by these alone, the shingles of many items sorted last, so that no match
is lost and a common phrase brings few pairs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import WordBuffer, chunks, corpus_table, plain_words, staged, utf8

SHINGLE_WORDS = 5
LARGEST_FILTER = 27  # as a power of two: 16 MB of bits, whatever the number of items
COMMON_ITEMS, MOST_COMMON = 20, 500_000  # items that make a shingle common, and the number of such shingles kept in mind


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """Hashes in which the second, third and further copies of a shingle differ, so that sets compare multisets."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    nth = np.arange(len(ranked)) - np.maximum.accumulate(np.where(fresh, np.arange(len(ranked)), 0))
    out = np.empty_like(hashes)
    out[order] = ranked + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out


def _slots(hashes: np.ndarray, words: int, bits: int) -> np.ndarray:
    """Places in the filter of shingles from items of so many words (0: any)."""
    mixed = (hashes ^ np.uint64(words * 0x2545F4914F6CDD1D % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _item_rows(items: DataFrame) -> DataFrame:
    """(item_id, words, shingles) of every item that has words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, text in enumerate(utf8(batch.column("text"))):
                if words := plain_words(text):
                    hashes = WordBuffer([words]).hashes(min(SHINGLE_WORDS, len(words)))
                    rows.append((place, len(words), _numbered(hashes).view(np.int64)))
            places, sizes, shingles = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id").take(pa.array(places, pa.int64())),
                    pa.array(sizes, pa.int32()),
                    pa.array(shingles, pa.list_(pa.int64())),
                ],
                ["item_id", "words", "shingles"],
            )

    return items.mapInArrow(work, f"item_id {items.schema['item_id'].dataType.simpleString()}, words int, shingles array<long>")


def _shingle_filter(rows: DataFrame, shingles: int) -> np.ndarray:
    """A bit filter over all items' shingles, of a size that follows their number up to a fixed bound."""
    bits = min(LARGEST_FILTER, max(16, int(64 * shingles).bit_length()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2**bits, bool)
        for batch in batches:
            for words, values in zip(batch.column("words").to_pylist(), batch.column("shingles"), strict=True):
                hashes = values.values.to_numpy().view(np.uint64)
                seen[_slots(hashes, 0, bits)] = True
                seen[_slots(hashes, words, bits)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(seen).tobytes()], pa.binary())], ["seen"])

    parts = rows.select("words", "shingles").coalesce(4).mapInArrow(work, "seen binary").collect()
    total = np.zeros(2**bits // 8, np.uint8)
    for part in parts:
        total |= np.frombuffer(part["seen"], np.uint8)
    return np.unpackbits(total).astype(bool)


def _starts(hashes: np.ndarray, known: np.ndarray, count: int, similarity: float) -> list[int]:
    """First shingles of the windows of ``count`` shingles that hold enough of the ``known`` ones."""
    if len(known) < similarity * count:
        return []
    if count == 1:
        return known[np.unique(hashes[known], return_index=True)[1]].tolist()
    last = max(len(hashes) - count, 0)
    starts = np.unique(np.append(known[known <= last], last))
    held = np.searchsorted(known, starts + count) - np.searchsorted(known, starts)
    return starts[held >= similarity * count].tolist()


def _windows(docs: DataFrame, sizes: list[int], known: np.ndarray, similarity: float) -> DataFrame:
    """(doc_id, start, words, shingles) of every window that may be similar to an item of its length.

    Of two neighbouring windows, the one that starts with an item's shingle is
    at least as similar; only these and the last window of a text are returned.
    """
    bits = len(known).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(known))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_bits = np.unpackbits(shared.value).astype(bool)
        for batch, texts in chunks(batches):
            buffer = WordBuffer([plain_words(t) for t in texts])
            rows = []
            for length in sorted({min(SHINGLE_WORDS, s) for s in sizes}):
                hashes = buffer.hashes(length)
                inside = buffer.inside(length)
                hits = inside[known_bits[_slots(hashes[inside], 0, bits)]]
                fitting = [s for s in sizes if min(SHINGLE_WORDS, s) == length]
                for text in np.unique(buffer.text_of(hits)).tolist():
                    first, end = buffer.first[text], buffer.first[text + 1] - length + 1
                    own = hashes[first:end]
                    hit = np.flatnonzero(known_bits[_slots(own, 0, bits)])
                    for words in fitting:
                        same = hit[known_bits[_slots(own[hit], words, bits)]]
                        for start in _starts(own, same, words - length + 1, similarity):
                            window = own[start : start + words - length + 1]
                            rows.append((text, start, words, _numbered(window).view(np.int64)))
            places, starts, lengths, shingles = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(places, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int32()),
                    pa.array(shingles, pa.list_(pa.int64())),
                ],
                ["doc_id", "start", "words", "shingles"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(work, f"doc_id {kind}, start long, words int, shingles array<long>")


def _common_shingles(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most items hold, in ascending order, and the number of items of each."""
    counts = rows.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().filter(F.col("count") >= COMMON_ITEMS)
    found = counts.orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).toArrow().sort_by("shingle")
    return found["shingle"].to_numpy(), found["count"].to_numpy()


def _first_shingles(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], similarity: float) -> np.ndarray:
    """The shingles of which any set that is similar enough has one among its own first."""
    values, held = common
    items = np.zeros(len(shingles), np.int64)
    if len(values):
        at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
        items = np.where(values[at] == shingles, held[at], 0)
    # The small term keeps a product such as 0.8 * 35 from being rounded up to the next number.
    return shingles[np.lexsort((shingles, items))][: len(shingles) - ceil(similarity * len(shingles) - 1e-9) + 1]


def _keys(rows: DataFrame, number: str, common: tuple[np.ndarray, np.ndarray], similarity: float) -> DataFrame:
    """(number, words, key): each row once per shingle by which it is joined."""
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_first_shingles(v.values.to_numpy(), shared.value, similarity) for v in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays([batch.column(number), batch.column("words"), pa.array(keys, pa.list_(pa.int64()))], [number, "words", "keys"])

    found = rows.select(number, "words", "shingles").mapInArrow(work, f"{number} long, words int, keys array<long>")
    return found.select(number, "words", F.explode("keys").alias("key"))


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, item_id, start, words, similarity) for every item that a document holds.

    A row names the window most similar to the item, by its first word and its
    length in words, without punctuation and case. The similarity is the
    Jaccard index of five-word shingles, each weighted by how often it occurs;
    an item of fewer words is a single shingle. Null and empty texts hold and
    match nothing. Rows with repeated ids count as one document or item.
    """
    items = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = staged(_item_rows(items).withColumn("item", F.monotonically_increasing_id()), "benchmark_items")
    sizes = {r["words"]: r["n"] for r in rows.groupBy("words").agg(F.sum(F.size("shingles")).alias("n")).collect()}
    known = _shingle_filter(rows, sum(sizes.values()))
    windows = staged(_windows(docs, sorted(sizes), known, similarity).withColumn("window", F.monotonically_increasing_id()), "benchmark_windows")
    common = _common_shingles(rows)
    pairs = _keys(windows, "window", common, similarity).join(_keys(rows, "item", common, similarity), ["key", "words"]).select("window", "item").distinct()
    near = pairs.join(windows, "window").join(rows.select("item", "item_id", F.col("shingles").alias("item_shingles")), "item")
    both = F.size(F.array_intersect("shingles", "item_shingles"))
    near = near.withColumn("similarity", both / (F.size("shingles") + F.size("item_shingles") - both)).filter(F.col("similarity") >= similarity)
    best = near.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "words")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.words", "best.similarity")


def run_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark passages in the corpus."""
    return find_benchmark_passages(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
