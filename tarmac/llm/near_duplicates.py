"""SimHash near-duplicates found through Golay codeword keys.

A document's fingerprint is the bitwise majority of its word-shingle hashes.
Fingerprints that differ in at most two bits are linked, and linked documents
form one component.

The 64 bits are cut into segments of 23, 23 and 18 bits. With two differing
bits at most, some segment is equal while the next one (cyclically) differs in
at most one bit. So each fingerprint gets three families of keys: one segment
as it is, with the nearby Golay codewords of the next. Fingerprints that meet
under a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.golay import codeword_keys
from tarmac.llm.texts import chunks, corpus_table, staged

SEED = 42
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # lowest bit and width

# Fingerprints under one key that are compared pair by pair. Beyond it, equal
# words at a distance of one bit find the links, in linear time.
MOST_COMPARED = 64


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text: a bit is 1 if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_digest
    data = b"".join([digest(s, SEED) for s in shingles])
    n = len(data) // 8
    # Bits are summed in groups of 255 rows, the most that a byte can count.
    bits = np.unpackbits(np.frombuffer(data + bytes(-n % 255 * 8), np.uint8)).reshape(-1, 255, 64)
    ones = bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, bits) per document, the fingerprint as a signed 64-bit integer."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            values = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, "doc_id long, bits long")


def _with_keys(rows: DataFrame) -> DataFrame:
    """Each row of (bits, node) once per key."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            parts = [(bits >> np.uint64(low) & np.uint64(2**width - 1)).astype(np.int64) for low, width in SEGMENTS]
            near = [codeword_keys(p) for p in parts]
            for i, exact in enumerate(parts):
                fuzzy = near[(i + 1) % len(parts)]
                row, place = np.nonzero(fuzzy >= 0)
                keys = (exact[row] * len(parts) + i) * 4096 + fuzzy[row, place]
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch.column("bits").take(take), batch.column("node").take(take)], ["key", "bits", "node"]
                )

    return rows.mapInArrow(work, "key long, bits long, node long")


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    document id reachable over links, the document's own included. Texts that
    are null or hold no word have fingerprint zero and are linked like any
    other. Repeated ids keep their rows; a row without an id takes the
    component of its fingerprint, or null if no linked row has an id. An empty
    table gives an empty result.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    marked = staged(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    # Copies share a fingerprint; only one node per fingerprint takes part in the search.
    nodes = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    keyed = staged(_with_keys(nodes.filter("node is not null")), "fingerprint_keys")
    crowded = keyed.groupBy("key").count().filter(F.col("count") > MOST_COMPARED).select("key")
    crowded = staged(crowded, "crowded_keys")

    few = keyed.join(crowded, "key", "left_anti")
    pairs = few.alias("x").join(
        few.alias("y"),
        F.expr(f"x.key = y.key and x.bits < y.bits and bit_count(x.bits ^ y.bits) <= {max_distance}"),
    )
    links = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))

    # Two fingerprints are within two bits exactly if some word is within one bit of both.
    many = keyed.join(crowded, "key", "left_semi").select("bits", "node").distinct()
    if max_distance == 2:
        flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
        around = many.select("node", "bits", F.explode(flips).alias("flip")).select("node", F.expr("bits ^ flip").alias("word"))
        centre = around.groupBy("word").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
        links = links.unionByName(around.join(centre, "word").select(F.col("node").alias("a"), "b").filter("a <> b"))
    elif max_distance == 1:
        flips = F.array(*(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
        around = many.select(F.col("node").alias("a"), F.explode(flips).alias("flip"), "bits")
        around = around.select("a", F.expr("bits ^ flip").alias("bits"))
        links = links.unionByName(around.join(many.withColumnRenamed("node", "b"), "bits").select("a", "b"))

    found = connected_components(links)
    classes = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole corpus: 3-word shingles, two bits."""
    return near_duplicate_components(corpus_table(spark, data_dir, "documents"))
