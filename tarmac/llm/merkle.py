"""Merkle fingerprints of documents, which show whether and where texts differ.

A text is cut into paragraphs: lines, and within a line runs of words that end
where the last bytes before a space hash to a boundary, or at a length limit. Paragraphs form
sections that end at a paragraph whose digest is a boundary too. All cuts
depend on nearby text alone, so an edit changes only the branches that hold it.

A fingerprint is the root digest, then every section's digest with those of
its paragraphs. Equal roots mean equal texts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import chunks, corpus_table, utf8

LONGEST = 96  # bytes of a paragraph
ROOT_DIGITS, SECTION_DIGITS, PARAGRAPH_DIGITS = 32, 8, 6


def paragraphs(text: bytes) -> list[bytes]:
    """The text in pieces of about four words, none of which crosses a line end."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < 5:
        return [text]
    spaces = np.flatnonzero((data[3:-1] == 32) | (data[3:-1] == 10)) + 3
    tail = data[spaces - 1].astype(np.uint32) * 40503 + data[spaces - 2] * np.uint32(30103) + data[spaces - 3] * np.uint32(60493)
    cuts = spaces[(tail * np.uint32(2654435761) >> np.uint32(30) == 0) | (data[spaces] == 10)] + 1
    starts = [0, *cuts.tolist()]
    ends = [*starts[1:], len(text)]
    return [text[i : min(i + LONGEST, b)] for a, b in zip(starts, ends, strict=True) for i in range(a, b, LONGEST)]


def fingerprint(text: bytes) -> str:
    """Root digest, then ``section:paragraphs`` groups, all in hexadecimal."""
    sections: list[list[bytes]] = [[]]
    for piece in paragraphs(text):
        digest = blake2b(piece, digest_size=8).digest()
        sections[-1].append(digest)
        if digest[-1] & 7 == 0:
            sections.append([])
    digests = [blake2b(b"".join(s), digest_size=16).digest() for s in sections if s]
    root = blake2b(b"".join(digests), digest_size=ROOT_DIGITS // 2).hexdigest()
    groups = [
        d.hex()[:SECTION_DIGITS] + ":" + "".join([p.hex()[:PARAGRAPH_DIGITS] for p in s])
        for d, s in zip(digests, (s for s in sections if s), strict=True)
    ]
    return " ".join([root, *groups])


def likeness(one: str, other: str) -> float:
    """Share of paragraphs, from 0 to 1, that two fingerprints have in common.

    Equal roots end the comparison at once, equal sections count whole, and
    only differing sections are compared by paragraph.
    """
    if one[:ROOT_DIGITS] == other[:ROOT_DIGITS]:
        return 1.0
    left, right = Counter(one.split(" ")[1:]), Counter(other.split(" ")[1:])
    equal = left & right

    def size(groups: Counter[str]) -> int:
        return sum(n * ((len(g) - SECTION_DIGITS - 1) // PARAGRAPH_DIGITS) for g, n in groups.items())

    def loose(groups: Counter[str]) -> Counter[str]:
        return Counter(
            g[i : i + PARAGRAPH_DIGITS] for g, n in groups.items() for _ in range(n) for i in range(SECTION_DIGITS + 1, len(g), PARAGRAPH_DIGITS)
        )

    shared = size(equal) + (loose(left - equal) & loose(right - equal)).total()
    return 2 * shared / (size(left) + size(right))


def edits(one: str, other: str) -> list[int]:
    """Numbers of the paragraphs of ``one`` that ``other`` lacks, in order."""
    if one[:ROOT_DIGITS] == other[:ROOT_DIGITS]:
        return []
    known, out, number = Counter(other.split(" ")[1:]), [], 0
    groups = one.split(" ")[1:]
    shared = Counter(groups) & known
    spare = Counter(
        g[i : i + PARAGRAPH_DIGITS] for g in (known - shared).elements() for i in range(SECTION_DIGITS + 1, len(g), PARAGRAPH_DIGITS)
    )
    for group in groups:
        whole = shared[group] > 0
        shared[group] -= whole
        for i in range(SECTION_DIGITS + 1, len(group), PARAGRAPH_DIGITS):
            piece = group[i : i + PARAGRAPH_DIGITS]
            if not whole and not spare[piece]:
                out.append(number)
            elif not whole:
                spare[piece] -= 1
            number += 1
    return out


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, fingerprint) for every document; a null text counts as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.string())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def with_next_text(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Return (doc_id, text, next_text): each text with that of the next lower id, the lowest with the highest.

    Documents are cut into ranges of neighbours, four for each partition of
    the input unless ``blocks`` is given. The driver learns only where each
    range begins. The first document of a range is also sent to the range
    before it, so no task ever sorts the whole table. Repeated ids are ordered
    by a hash of their text, and rows without an id come last.
    """
    lowest = -(2**63)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"place": F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)), "mark": F.xxhash64("text")})
    blocks = blocks or 4 * docs.select(F.spark_partition_id()).distinct().count()
    if not blocks:
        return rows.select("doc_id", "text", F.lit(None).cast("string").alias("next_text"))
    ranges = rows.select("place", "mark").repartitionByRange(blocks, F.desc("place"), "mark")
    # Larger ids come first, so the order of a row is that of (~place, mark).
    first = ranges.groupBy(F.spark_partition_id()).agg(F.min(F.struct(F.bitwise_not("place").alias("order"), "mark")).alias("first"))
    heads = sorted((r["first"]["order"], r["first"]["mark"]) for r in first.collect())

    @F.pandas_udf("block int, host int")
    def seat(place: pd.Series, mark: pd.Series) -> pd.DataFrame:
        keys = list(zip((~place).tolist(), mark.tolist(), strict=True))
        found = [bisect_right(heads, key) - 1 for key in keys]
        hosts = [(b - 1) % len(heads) if heads[b] == key else None for b, key in zip(found, keys, strict=True)]
        return pd.DataFrame({"block": found, "host": pd.Series(hosts, dtype="Int32")})

    own = F.struct(F.col("seat.block").alias("block"), F.lit(False).alias("guest"))
    visit = F.when(F.col("seat.host").isNotNull(), F.struct(F.col("seat.host").alias("block"), F.lit(True).alias("guest")))
    seen = rows.withColumn("seat", seat("place", "mark")).withColumn("seat", F.explode(F.array_compact(F.array(own, visit))))
    order = Window.partitionBy("seat.block").orderBy("seat.guest", F.desc("place"), "mark")
    return seen.withColumn("next_text", F.lead("text").over(order)).filter("not seat.guest").select("doc_id", "text", "next_text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it and the next document, and compare them.

    The edited version has its last third replaced by the beginning of the
    next document in descending id order.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            rows = []
            for raw, following in zip(texts, utf8(batch.column("next_text")), strict=True):
                text, after = raw.decode("utf-8", "replace"), following.decode("utf-8", "replace")
                changed = len(text) // 3
                edited = (text[: len(text) - changed] + after[:changed]).encode()
                marks = [fingerprint(raw), fingerprint(edited), fingerprint(following)]
                rows.append((len(text), edited, *marks[:2], likeness(marks[0], marks[1]), likeness(marks[0], marks[2])))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.binary(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    pairs = with_next_text(docs)
    kind = pairs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_chars long, edited binary, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return pairs.mapInArrow(work, schema)


def run_merkle_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of edited versions and of other documents."""
    found = compare_with_edits(corpus_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )
