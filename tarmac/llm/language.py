"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter n-gram is the product
of its letters' vectors, each rotated by its place in the n-gram; a text is
the sum of its n-grams' vectors, and a language the sum of its sample texts.
A document's language is the one whose vector has the highest cosine with the
document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import chunks, corpus_table, crc_fold, utf8

DIMENSIONS = 512
NGRAM = 3
LETTER_ROWS = 1024  # letters beyond the first 1,023 code points share vectors
UNKNOWN = "und"
SLICE = 4096  # n-grams whose vectors are summed up at once


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, list[np.ndarray]]:
    """The vector row of every code point (0: not a letter), and the vectors for each place in an n-gram."""
    points = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    rows = np.where(points, 1 + np.arange(0x110000) % (LETTER_ROWS - 1), 0).astype(np.int16)
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTER_ROWS, DIMENSIONS))
    return rows, [np.roll(vectors, NGRAM - 1 - place, axis=1) for place in range(NGRAM)]


def text_vector(text: str) -> np.ndarray | None:
    """The unit vector of a whole text, or None if it has no letter."""
    rows, places = _letters()
    letters = rows[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    letters = np.concatenate([[0], letters, [0]]).astype(np.int64)
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]  # one gap between words
    if len(letters) < NGRAM:
        return None
    codes = letters[: len(letters) - NGRAM + 1]
    for place in range(1, NGRAM):
        codes = codes * LETTER_ROWS + letters[place : len(letters) - NGRAM + 1 + place]
    codes, counts = np.unique(codes, return_counts=True)
    total = np.zeros(DIMENSIONS, np.float32)
    for first in range(0, len(codes), SLICE):  # a long text in a large script has very many n-grams
        part = codes[first : first + SLICE]
        bound = places[-1][part % LETTER_ROWS]
        for place in range(NGRAM - 2, -1, -1):
            part = part // LETTER_ROWS
            bound = bound * places[place][part % LETTER_ROWS]
        total += counts[first : first + SLICE].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t.decode("utf-8", "replace") for t in utf8(batch.column("text"))]


def learn_languages(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang", max_texts: int = 2000
) -> dict[str, np.ndarray]:
    """Prototype vector of every language that labels a text.

    About ``max_texts`` texts of each language are used, chosen by a hash of
    the text; rows without a language are ignored.
    """
    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, max_texts / n))))
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.try_element_at(shares, F.col("lang")) * 1_000_000)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), _texts(batch), strict=True):
                if (vector := text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        names = ["lang", "total"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.astype(np.float64).tolist() for v in sums.values()], pa.list_(pa.float64()))], names
        )

    totals: dict[str, np.ndarray] = {}
    for row in sample.repartition(8).mapInArrow(work, "lang string, total array<double>").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.array(row["total"])
    return {lang: (v / np.linalg.norm(v)).astype(np.float32) for lang, v in sorted(totals.items())}


def identify_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every document.

    ``score`` is the cosine with the best language, 0 if negative. A text that
    is null or has no letter gets ``und`` and 0; without any prototype all
    other texts get null and 0. Ties go to the first language by name. The id
    keeps its type, and repeated rows are scored one by one.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[n] for n in names]) if names else np.zeros((0, DIMENSIONS), np.float32)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            best: list[str | None] = []
            scores = []
            for text in texts:
                vector = text_vector(text.decode("utf-8", "replace"))
                cosines = matrix @ vector if vector is not None else np.zeros(0)
                top = int(cosines.argmax()) if len(cosines) else None
                best.append(UNKNOWN if vector is None else None if top is None else names[top])
                scores.append(0.0 if top is None else min(1.0, max(0.0, float(cosines[top]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {kind}, lang_pred string, score double")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    The rest, whose rows are marked ``held_out``, measures the accuracy.
    """
    docs = corpus_table(spark, data_dir, "documents")
    prototypes = learn_languages(docs.filter(crc_fold("doc_id", 4) != 2))
    found = identify_languages(docs, prototypes)
    return found.withColumn("held_out", crc_fold("doc_id", 4) == 2).select("doc_id", "held_out", "lang_pred", "score")
