"""Document quality from attention over passages.

A document is a bag of passages of which only the whole is labelled. Every
passage is encoded, a gated attention decides how much each one counts, and
the weighted sum of the encodings is classified. Labels of documents thus
teach which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.labelled import labelled_sample, sigmoid
from tarmac.llm.texts import corpus_table, crc_fold, utf8

PASSAGE_WORDS = 50
GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"?-", "!", "|", "#$%&*+=<>@^_~\\/`(){}[]", " "]
FEATURES = len(GROUPS) + 7  # with the group of other bytes


def _byte_groups() -> np.ndarray:
    groups = np.full(256, len(GROUPS), np.int64)  # the last group: all other bytes, such as those of accented letters
    for number, members in enumerate(GROUPS):
        groups[list(members.encode())] = number
    return groups


BYTE_GROUPS = _byte_groups()


def encode_passages(text: bytes) -> np.ndarray:
    """One row of features per passage of a text; a text without words has one row of zeros.

    The features are the shares of each group of characters, the mean length of
    words, the shares of distinct words, of words that repeat the last one and
    of words that repeat the one before it, and the logarithms of the numbers
    of words in the passage and in the document.
    """
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    rows = []
    for start in range(0, len(words), PASSAGE_WORDS):
        part = words[start : start + PASSAGE_WORDS]
        joined = b" ".join(part)
        shares = np.bincount(BYTE_GROUPS[np.frombuffer(joined, np.uint8)], minlength=len(GROUPS) + 1) / len(joined)
        n = len(part)
        again = sum(map(bytes.__eq__, part, part[1:])) / n
        skipped = sum(map(bytes.__eq__, part, part[2:])) / n
        rows.append([*shares, min(len(joined) / n / 10, 5.0), len(set(part)) / n, again, skipped, np.log1p(n), np.log1p(len(words))])
    return np.array(rows, np.float32)


class AttentionModel:
    """Gated attention over passages: encoder, two attention gates and a classifier."""

    def __init__(self, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, hidden), "content": (hidden, hidden), "gate": (hidden, hidden), "weigh": (hidden,), "decide": (hidden + 1,)}
        self.weights = {name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
        self.centre, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, passages: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``first``: the first row of each document, all of which have rows."""
        w = self.weights
        counts = np.diff([*first, len(passages)])
        x = np.column_stack([np.clip((passages - self.centre) / self.scale, -8, 8), np.ones(len(passages))])
        h = np.tanh(x @ w["encode"])
        content, gate = np.tanh(h @ w["content"]), sigmoid(h @ w["gate"])
        energy = (content * gate) @ w["weigh"]
        raised = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), counts))
        attention = raised / np.repeat(np.add.reduceat(raised, first), counts)
        bag = np.add.reduceat(attention[:, None] * h, first)
        score = sigmoid(bag @ w["decide"][:-1] + w["decide"][-1])
        return {"counts": counts, "x": x, "h": h, "content": content, "gate": gate, "attention": attention, "bag": bag, "score": score}

    def fit(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.02, decay: float = 1e-4) -> None:
        """Minimise the log loss of the documents' labels with Adam, over the whole sample at each step."""
        self.centre, self.scale = passages.mean(axis=0), passages.std(axis=0) + 1e-3
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            gradients = self._gradients(self.forward(passages, first), first, labels)
            for name, value in self.weights.items():
                slope = gradients[name] + decay * value
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, f: dict[str, np.ndarray], first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, h, attention = self.weights, f["h"], f["attention"]
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["decide"][:-1], f["counts"], axis=0)
        to_attention = (to_bag * h).sum(axis=1)
        to_energy = attention * (to_attention - np.repeat(np.add.reduceat(attention * to_attention, first), f["counts"]))
        to_gated = to_energy[:, None] * w["weigh"]
        to_content = to_gated * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_gated * f["content"] * f["gate"] * (1 - f["gate"])
        to_h = attention[:, None] * to_bag + to_content @ w["content"].T + to_gate @ w["gate"].T
        return {
            "encode": f["x"].T @ (to_h * (1 - h**2)),
            "content": h.T @ to_content,
            "gate": h.T @ to_gate,
            "weigh": (f["content"] * f["gate"]).T @ to_energy,
            "decide": np.append(f["bag"].T @ error, error.sum()),
        }


def learn_quality(labelled: DataFrame, labels: DataFrame, max_per_class: int = 1500) -> AttentionModel | None:
    """Fit the model on about ``max_per_class`` documents of each class; None without both classes.

    Only passage features reach the driver. Both classes keep the shares that
    the labels have, by weight of the decision's constant.
    """
    sample = labelled_sample(labelled, labels, "quality", max_per_class)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [encode_passages(t).tobytes() for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label").cast(pa.int32()), pa.array(rows, pa.binary())], ["doc_id", "label", "rows"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    encoded = sample.select("doc_id", F.col("label").cast("int").alias("label"), "text").mapInArrow(work, f"doc_id {kind}, label int, rows binary")
    table = encoded.toPandas().sort_values(["doc_id", "rows"])
    if table["label"].nunique() < 2:
        return None
    bags = [np.frombuffer(r, np.float32).reshape(-1, FEATURES) for r in table["rows"]]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]])
    model = AttentionModel()
    model.fit(np.concatenate(bags), first, table["label"].to_numpy())
    totals = {r["quality"]: r["count"] for r in labels.filter(F.col("quality").isin(0, 1)).groupBy("quality").count().collect()}
    sampled = table["label"].value_counts()
    model.weights["decide"][-1] += np.log(totals[1] / totals[0]) - np.log(sampled[1] / sampled[0])
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, score) for every document, from 0 (poor) to 1 (good).

    A null text counts as empty, and a text without words is one passage of
    zeros. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            texts = utf8(batch.column("text"))
            for start in range(0, len(texts) if shared.value else 0, 256):
                bags = [encode_passages(t) for t in texts[start : start + 256]]
                first = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]]).astype(np.int64)
                scores[start : start + 256] = shared.value.forward(np.concatenate(bags), first)["score"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels.

    The rest, whose rows are marked ``held_out``, measures the accuracy.
    """
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels").filter(crc_fold("doc_id", 5) != 0)
    return score_quality(docs, learn_quality(docs, labels)).select(
        "doc_id", (crc_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
