"""Removal of long passages that repeat an earlier document word for word.

Every text is indexed by non-overlapping blocks of half a window. A repeat of
a full window holds at least one whole block, so every place where a text
reads like a block elsewhere is an anchor. Around the anchors, repeats are
extended: full windows are looked up among all texts, those that start in an
earlier document too are marked, and neighbouring ones run together into
maximal repeats.

Both look-ups send packed arrays of hashes, a row per batch of texts and
bucket, instead of a row per word, and get their answers back in the same way. What a batch already knows about a hash it
settles itself and sends once, so a passage that a third of all documents
share adds one entry per batch to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import NO_ID, WordBuffer, chunks, corpus_table, join_small, staged, utf8

ENTRIES_PER_BUCKET = 4_000_000
KEY = ["doc_id", "text_id"]
PLACES = "doc_id long, text_id long, places binary"
ANSWERS = "part int, doc_ids binary, text_ids binary, runs binary, places binary"
PACKED = "bucket int, doc_ids binary, text_ids binary, runs binary, places binary, keys binary, flags binary"


def _byte_planes(values: np.ndarray) -> bytes:
    """Bytes of 32-bit numbers with all first bytes together, then all second ones, which compress well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _pack(docs: tuple[np.ndarray, np.ndarray], texts: np.ndarray, places: np.ndarray, buckets: np.ndarray, keys: np.ndarray, flags: np.ndarray) -> Iterator[tuple]:
    """One row per bucket. Entries are in order of their texts; ``keys`` has 32-bit columns."""
    order = np.argsort(buckets, kind="stable")
    found, first = np.unique(buckets[order], return_index=True)
    for bucket, part in zip(found.tolist(), np.split(order, first[1:]), strict=True):
        own = texts[part]
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        named = own[starts]
        yield (
            bucket, docs[0][named].tobytes(), docs[1][named].tobytes(), np.diff([*starts, len(own)]).astype("<u4").tobytes(),
            _byte_planes(places[part]), keys[part].tobytes(), np.packbits(flags[part]).tobytes(),
        )


def _spread(docs: np.ndarray, texts: np.ndarray, parts: int) -> np.ndarray:
    """A part for each text by both of its ids, so that copies of one text don't all share a part."""
    mixed = (docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ texts.view(np.uint64)
    return (mixed >> np.uint64(20)).astype(np.int64) % parts


def _by_text(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of each text, its number of places, and all places in the texts' order; ``docs`` has both ids of each place."""
    order = np.lexsort((places, docs[:, 1], docs[:, 0]))
    docs = docs[order]
    starts = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]).any(axis=1)])) if len(docs) else np.zeros(0, np.int64)
    return docs[starts], np.diff([*starts, len(docs)]) if len(docs) else starts, places[order]


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Both ids and the place of every entry of a packed row."""
    runs = np.frombuffer(row["runs"], "<u4")
    return np.column_stack([np.repeat(np.frombuffer(row[c], np.int64), runs) for c in ("doc_ids", "text_ids")]), _from_planes(row["places"])


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*(field.split() for field in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], list(names))


def _look_up(packed: DataFrame, key_columns: int, parts: int, decide: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Bring the entries of each bucket together and return the places that ``decide`` marks, a row per text.

    ``decide`` gets, in order of the keys, the number of each entry's key, the
    flags and the document ids. Rows without keys were settled by their batch.
    """

    def answer(table: pa.Table) -> pa.Table:
        keys, flags, docs, places, marked = [], [], [], [], []
        for row in sorted(table.to_pylist(), key=lambda row: not row["keys"]):
            ids, at = _unpack(row)
            docs.append(ids)
            places.append(at)
            if row["keys"]:
                keys.append(np.frombuffer(row["keys"], np.uint32).reshape(-1, key_columns))
                flags.append(np.unpackbits(np.frombuffer(row["flags"], np.uint8), count=len(at)))
        owners, at = np.concatenate(docs), np.concatenate(places)
        asked = sum(map(len, keys))
        if asked:
            every = np.concatenate(keys)
            order = np.lexsort(every.T) if key_columns > 1 else np.argsort(every[:, 0])
            every = every[order]
            number = np.cumsum(np.concatenate([[0], (every[1:] != every[:-1]).any(axis=1)]))
            marked = order[decide(number, np.concatenate(flags)[order], owners[order, 0])]
        found = np.concatenate([marked, np.arange(asked, len(at))]).astype(np.int64)
        texts, counts, at = _by_text(owners[found], at[found])
        part = _spread(texts[:, 0].copy(), texts[:, 1].copy(), parts)
        none = np.zeros((len(at), 0), np.uint32)
        own = np.repeat(np.arange(len(texts)), counts)
        rows = [row[:5] for row in _pack((texts[:, 0], texts[:, 1]), own, at, part[own], none, np.zeros(len(at), bool))] if len(at) else []
        return pa.Table.from_batches([_batch(rows, ANSWERS)])

    def gather(table: pa.Table) -> pa.Table:
        docs, places = (np.concatenate(x) for x in zip(*map(_unpack, table.to_pylist()), strict=True))
        texts, counts, at = _by_text(docs, places)
        cut = np.split(at.astype("<u4"), np.cumsum(counts)[:-1])
        return pa.Table.from_batches([_batch([(int(a), int(b), c.tobytes()) for (a, b), c in zip(texts, cut, strict=True)], PLACES)])

    return packed.groupBy("bucket").applyInArrow(answer, ANSWERS).groupBy("part").applyInArrow(gather, PLACES)


def _texts(batch: pa.RecordBatch, raw: list[bytes]) -> tuple[WordBuffer, tuple[np.ndarray, np.ndarray]]:
    return WordBuffer([t.split() for t in raw]), tuple(batch.column(c).to_numpy() for c in KEY)


def find_anchors(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Places of each text that read like a block of half a window that occurs elsewhere too."""
    size = window // 2

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw in chunks(batches):
            buffer, ids = _texts(batch, raw)
            at = buffer.inside(size)
            if not len(at):
                continue
            hashes = buffer.hashes(size)[at]
            texts = buffer.text_of(at)
            places = at - buffer.first[texts]
            order = np.argsort(hashes)
            ranked = hashes[order]
            starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
            block = np.maximum.reduceat((places % size == 0)[order], starts)
            often = np.diff([*starts, len(ranked)]) > 1
            # Repeats within the batch are anchors whatever other batches hold. One of their places is sent for these.
            settled = np.sort(order[np.repeat(often, np.diff([*starts, len(ranked)]))])
            sent, blocks = order[starts], block
            back = np.argsort(sent)
            sent, blocks = sent[back], blocks[back]
            keys = (hashes[sent] >> np.uint64(32)).astype(np.uint32)[:, None]
            rows = list(_pack(ids, texts[sent], places[sent], (hashes[sent] & np.uint64(0xFFFFFFFF)).astype(np.int64) % buckets, keys, blocks))
            if len(settled):
                none = np.zeros((len(settled), 0), np.uint32)
                rows += _pack(ids, texts[settled], places[settled], _spread(*ids, buckets)[texts[settled]], none, np.zeros(len(settled), bool))
            yield _batch(rows, PACKED)

    def shared(number: np.ndarray, blocks: np.ndarray, _: np.ndarray) -> np.ndarray:
        return (np.bincount(number)[number] > 1) & (np.bincount(number, blocks)[number] > 0)

    return _look_up(docs.mapInArrow(work, PACKED), 1, buckets, shared)


def extend_anchors(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Of the windows around each text's anchors, the places of those that start in an earlier document too."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw in chunks(batches):
            buffer, ids = _texts(batch, raw)
            near = np.zeros(buffer.first[-1] + 2, np.int64)
            for text, anchors in enumerate(batch.column("places").to_pylist()):
                at = np.frombuffer(anchors, "<u4").astype(np.int64)
                np.add.at(near, buffer.first[text] + np.maximum(at - (window - window // 2), 0), 1)
                np.add.at(near, buffer.first[text] + at + 1, -1)
            inside = buffer.inside(window)
            at = inside[np.cumsum(near)[inside] > 0]
            if not len(at):
                continue
            one, two = buffer.hashes(window)[at], buffer.hashes(window, seed=2)[at]
            texts = buffer.text_of(at)
            places, owners = at - buffer.first[texts], ids[0][texts]
            order = np.lexsort((owners, two, one))
            fresh = np.concatenate([[True], (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])])
            earliest = owners[order][fresh][np.cumsum(fresh) - 1]
            later = np.zeros(len(at), bool)
            later[order] = owners[order] > earliest
            sent, settled = np.flatnonzero(~later), np.flatnonzero(later)
            keys = np.column_stack([one[sent], two[sent]]).view(np.uint32)
            rows = list(_pack(ids, texts[sent], places[sent], (one[sent] >> np.uint64(8)).astype(np.int64) % buckets, keys, np.zeros(len(sent), bool)))
            if len(settled):
                none = np.zeros((len(settled), 0), np.uint32)
                rows += _pack(ids, texts[settled], places[settled], _spread(*ids, buckets)[texts[settled]], none, np.zeros(len(settled), bool))
            yield _batch(rows, PACKED)

    def repeated(number: np.ndarray, _: np.ndarray, owners: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
        return owners > np.minimum.reduceat(owners, starts)[number]

    return _look_up(docs.mapInArrow(work, PACKED), 4, buckets, repeated)


def _kept(texts: list[list[bytes]]) -> list[str]:
    return [sha256(b" ".join(words)).hexdigest() for words in texts]


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept_sha256, kept) for every document.

    A word goes if some run of ``window`` words that covers it also starts in a
    document with a smaller id. Runs are judged on the texts as given. ``kept``
    holds the words left, joined by one space, where any word was removed, and
    is null where the text stays as it is.

    Null and empty texts have no words. A repeat within one document, or in
    rows that share an id, stays. A document without an id counts as the last.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [t.split() for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in KEY), pa.array(list(map(len, words)), pa.int64()), pa.array(_kept(words))], [*KEY, "n_words", "sha256"]
            )

    described = staged(rows.mapInArrow(describe, "doc_id long, text_id long, n_words long, sha256 string"), "described_texts")
    # A text that equals an earlier one, word for word, repeats it throughout.
    long = described.filter(F.col("n_words") >= window)
    first = long.groupBy("sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    copies = staged(long.join(first, "sha256").filter("doc_id > first_id").select(*KEY).distinct(), "copied_texts")
    buckets = max(1, (described.agg(F.sum("n_words")).first()[0] or 0) // ENTRIES_PER_BUCKET)

    # The texts are shuffled once, to meet their anchors; few of them have any.
    anchors = find_anchors(join_small(rows, copies, KEY, "left_anti"), window, buckets)
    anchored = staged(rows.join(anchors, KEY), "anchored_texts")
    repeats = extend_anchors(anchored, window, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, places in zip(utf8(batch.column("text")), batch.column("places").to_pylist(), strict=True):
                words = text.split()
                change = np.zeros(len(words) + 1, np.int64)
                at = np.unique(np.frombuffer(places, "<u4"))
                change[at] += 1
                change[at + window] -= 1
                stays = np.cumsum(change)[:-1] == 0
                removed.append(len(words) - int(stays.sum()))
                kept.append([words[i] for i in np.flatnonzero(stays)])
            texts = pa.array([b" ".join(w) for w in kept], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in KEY), pa.array(removed, pa.int64()), pa.array(_kept(kept), pa.string()), texts], [*KEY, "removed", "kept_sha256", "kept"]
            )

    changed = anchored.drop("places").join(repeats, KEY).mapInArrow(cut, "doc_id long, text_id long, removed long, kept_sha256 string, kept string")
    gone = copies.withColumns({"removed": F.lit(-1).cast("long"), "kept_sha256": F.sha2(F.lit("").cast("binary"), 256), "kept": F.lit("")})
    # Rows that repeat an id and its text have one result between them.
    results = changed.dropDuplicates(KEY).unionByName(gone)
    return described.join(results, KEY, "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "n_words",
        F.when(F.col("removed") < 0, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
        "kept",
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words and more from the corpus that repeat an earlier document."""
    return remove_repeated_passages(corpus_table(spark, data_dir, "documents")).drop("kept")
