"""Toxicity scores from two Kneser-Ney language models.

One model is counted on toxic documents and one on ordinary ones. Both are
interpolated: word pairs back off to the class's words, and those to counts
shared by both classes, how many different words precede a word anywhere in
the corpus. An expression that the labelled documents hold rarely or never
thus gets the same probability from either model and says nothing.

A document's evidence is the difference of the two log-likelihoods per word,
over the whole text and over its most suspicious passages of two lengths. A
word pair counts once per document, so one document's pet words weigh little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.labelled import fit_logistic, labelled_sample, sampling_shift, sigmoid
from tarmac.llm.texts import corpus_table, crc_fold, plain_words, staged, utf8

DISCOUNT = 0.75
PASSAGE_WORDS = (8, 25)


@dataclass
class ToxicityModel:
    """Log-likelihood differences (toxic minus ordinary) by word and by word pair.

    ``words`` numbers the vocabulary from 1; 0 stands for every other word.
    A pair that isn't listed has the difference of its second word and that of
    the backoff weights of its first.
    """

    words: dict[bytes, int]
    alone: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    paired: np.ndarray
    weights: np.ndarray

    def evidence(self, text: bytes) -> list[float]:
        """Difference per word over the whole text, and over its highest passage of each length."""
        get = self.words.get
        ids = np.array([0, *[get(w, 0) for w in plain_words(text)]], np.int64)
        if len(ids) == 1:
            return [0.0] * (1 + len(PASSAGE_WORDS))
        first, second = ids[:-1], ids[1:]
        gain = self.backoff[first] + self.alone[second]
        if len(self.pairs):
            codes = first * len(self.alone) + second
            at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            gain = np.where(self.pairs[at] == codes, self.paired[at], gain)
        sums = np.concatenate([[0.0], np.cumsum(gain)])
        highest = [float((sums[min(n, len(gain)) :] - sums[: -min(n, len(gain))]).max() / n) for n in PASSAGE_WORDS]
        return [float(sums[-1] / len(gain)), *highest]

    def score(self, text: bytes) -> float:
        return float(sigmoid(np.array([*self.evidence(text), 1.0]) @ self.weights))


def _vocabulary(sample: DataFrame, min_docs: int) -> dict[bytes, int]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w for text in utf8(batch.column("text")) for w in set(plain_words(text))]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary())], ["word"])

    found = sample.select("text").mapInArrow(work, "word binary").groupBy("word").count().filter(F.col("count") >= min_docs)
    return {bytes(r["word"]): i for i, r in enumerate(found.orderBy("word").select("word").collect(), 1)}


def _pair_counts(rows: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """(label, pair, n): documents with each of the vocabulary's word pairs, summed within each batch."""
    size = len(words) + 1
    shared = rows.sparkSession.sparkContext.broadcast(words)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        for batch in batches:
            codes: dict[int, list[np.ndarray]] = {}
            for text, label in zip(utf8(batch.column("text")), batch.column("label").to_pylist(), strict=True):
                ids = np.array([0, *[get(w, 0) for w in plain_words(text)]], np.int64)
                codes.setdefault(label, []).append(np.unique(ids[:-1] * size + ids[1:]))
            for label, parts in codes.items():
                pairs, n = np.unique(np.concatenate(parts), return_counts=True)
                columns = [pa.array(np.full(len(pairs), label, np.int32)), pa.array(pairs), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["label", "pair", "n"])

    return rows.select("text", F.col("label").cast("int").alias("label")).mapInArrow(work, "label int, pair long, n long")


def learn_toxicity(
    docs: DataFrame, labelled: DataFrame, labels: DataFrame, max_per_class: int = 10_000, min_docs: int = 5, min_pairs: int = 5
) -> ToxicityModel | None:
    """Fit the two language models and the scale of their difference; None without both classes.

    ``docs`` (doc_id, text) is the whole corpus, which gives the shared backoff
    counts; ``labelled`` holds those of its rows whose labels may be used. The
    class counts come from about ``max_per_class`` documents of each class, a
    quarter of which is kept aside to fit the scale. Its constant is then set to
    the shares that the classes have among all of ``labelled``. The vocabulary is the
    words of at least ``min_docs`` sampled documents, and pairs in fewer than
    ``min_pairs`` of these count as unseen, which leaves them to the backoff of each class.
    """
    sample = labelled_sample(labelled, labels, "toxic", max_per_class)
    aside = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0
    counted, kept = sample.filter(~aside), sample.filter(aside)
    if counted.select("label").distinct().count() < 2 or kept.select("label").distinct().count() < 2:
        return None
    words = _vocabulary(counted, min_docs)
    size = len(words) + 1

    everywhere = _pair_counts(docs.select("text", F.lit(0).alias("label")), words).select("pair").distinct()
    contexts = np.zeros(size)
    for row in everywhere.groupBy(F.pmod("pair", F.lit(size)).alias("word")).count().collect():
        contexts[row["word"]] = row["count"]
    shared = (contexts + 1) / (contexts + 1).sum()

    # Sums by word and the frequent pairs are all that the driver sees, not every pair.
    table = staged(_pair_counts(counted, words).groupBy("label", "pair").agg(F.sum("n").alias("n")), "class_pairs")
    sides = {"first": F.expr(f"pair div {size}"), "second": F.expr(f"pair % {size}")}
    sums = {side: _dense(table.groupBy("label", word.alias("word")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")), size) for side, word in sides.items()}
    by_label = [F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(f"n{label}") for label in (0, 1)]
    often = table.groupBy("pair").agg(*by_label).filter(F.col("n0") + F.col("n1") >= min_pairs).orderBy("pair").toArrow()
    pairs = often["pair"].to_numpy()
    first, second = pairs // size, pairs % size

    by_word, by_first, log_pair = [], [], []
    for label in (0, 1):
        single, (total, kinds) = sums["second"][label, 0], sums["first"][label]
        left_over = DISCOUNT * np.count_nonzero(single) / single.sum()
        alone = np.maximum(single - DISCOUNT, 0) / single.sum() + left_over * shared
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        pair = np.maximum(often[f"n{label}"].to_numpy() - DISCOUNT, 0) / np.maximum(total[first], 1) + backoff[first] * alone[second]
        by_word.append(np.log(alone))
        by_first.append(np.log(backoff))
        log_pair.append(np.log(pair))
    model = ToxicityModel(
        words, by_word[1] - by_word[0], by_first[1] - by_first[0], pairs, log_pair[1] - log_pair[0], np.zeros(2 + len(PASSAGE_WORDS))
    )
    evidence = _evidence(kept, model).toPandas()
    model.weights = fit_logistic(np.array(evidence["evidence"].tolist()), evidence["label"].to_numpy())
    model.weights[-1] += sampling_shift(labelled, labels, "toxic", sample)
    return model


def _dense(counts: DataFrame, size: int) -> np.ndarray:
    """(label, word, n, kinds) rows as an array: label, then n or kinds, then word."""
    rows = counts.toArrow()
    out = np.zeros((2, 2, size))
    for column, name in enumerate(("n", "kinds")):
        out[rows["label"].to_numpy(), column, rows["word"].to_numpy()] = rows[name].to_numpy()
    return out


def _evidence(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.evidence(t) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(found, pa.list_(pa.float64()))], ["label", "evidence"])

    return rows.select("text", F.col("label").cast("int").alias("label")).mapInArrow(work, "label int, evidence array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, score) for every document, from 0 (ordinary) to 1 (toxic).

    A null text counts as empty and, like a text without words, gets the score
    of no evidence. Without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t) if shared.value else 0.0 for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    The rest, whose rows are marked ``held_out``, measures the accuracy.
    """
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels").filter(crc_fold("doc_id", 5) != 0)
    model = learn_toxicity(docs, docs.filter(crc_fold("doc_id", 5) != 0), labels)
    return score_toxicity(docs, model).select(
        "doc_id", (crc_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
