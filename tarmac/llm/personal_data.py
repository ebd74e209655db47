"""Personal data in texts: fixed formats, completed by a character model.

Four kinds are found by format and check: e-mail addresses, IP addresses, card
numbers and phone numbers. A fixed pattern takes the longest run of characters
that fits and gives up when that run fails its check, as when a year follows a
card number. A bidirectional LSTM over characters with a CRF on top learns
from texts where the formats did find something, and marks what they missed.
Its spans are kept if they pass the check of their kind.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.labelled import sigmoid
from tarmac.llm.texts import chunks, corpus_table, utf8

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A span of any kind holds one of these, so text far from them needs no decoding.
MARKS = re.compile(r"[0-9@]")

WINDOW = 64
STEP = 32
TAGS = 1 + 2 * len(KINDS)  # outside, then the first and the other characters of each kind

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def passes(kind: str, found: str) -> bool:
    """Whether a text of the right format is one of its kind."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    digits = re.sub("[^0-9]", "", found)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def email_places(text: str) -> Iterator[tuple[int, int]]:
    """Places of all e-mail addresses, read from the at signs so that long runs of letters cost one look each."""
    free = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in NAME_CHARACTERS:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def places(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost places of a kind's format that don't overlap, whether or not they pass its check."""
    return email_places(text) if kind == "email" else (m.span() for m in PATTERNS[kind].finditer(text))


def format_spans(text: str) -> list[Span]:
    """Spans found by format and check, by start and then by kind."""
    if not MARKS.search(text):
        return []
    found = [(start, i, end) for i, kind in enumerate(KINDS) for start, end in places(kind, text) if passes(kind, text[start:end])]
    return [(KINDS[i], start, end) for start, i, end in sorted(found)]


def _character_groups() -> np.ndarray:
    """A small alphabet: each ASCII sign and digit, with letters by case and other characters together."""
    groups = np.zeros(129, np.int64)
    signs = [chr(c) for c in range(33, 127) if not chr(c).isalpha()]
    for code in range(129):
        char = chr(code)
        groups[code] = 1 if code == 128 else 2 if char.isspace() else 3 if char.islower() else 4 if char.isupper() else 5 + signs.index(char) if char in signs else 0
    return groups


GROUPS = _character_groups()
ALPHABET = int(GROUPS.max()) + 1


def characters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return GROUPS[np.minimum(codes, 128)]


def windows_of(text: str) -> list[int]:
    """Starts of the overlapping windows with a digit or an at sign in or beside them."""
    near = {(m.start() + shift) // STEP for m in MARKS.finditer(text) for shift in (-STEP, 0, STEP)}
    return sorted(n * STEP for n in near if 0 <= n * STEP < len(text))


class SpanModel:
    """A bidirectional LSTM over characters whose tags are scored together by a CRF."""

    def __init__(self, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights: dict[str, np.ndarray] = {
            "turns": np.zeros((TAGS, TAGS)),
            "emit": rng.normal(0, 0.2, (2 * hidden + 1, TAGS)),
        }
        for way in ("ahead", "back"):
            self.weights[way] = rng.normal(0, 0.2, (ALPHABET + hidden, 4 * hidden))
            self.weights[way][:, hidden : 2 * hidden] += 1 / ALPHABET  # remember at first

    def _read(self, chars: np.ndarray, way: str) -> dict[str, np.ndarray]:
        """Run one LSTM over windows (window, character); gates are input, keep, output and candidate."""
        count, length = chars.shape
        size = self.hidden
        into, around = self.weights[way][:ALPHABET], self.weights[way][ALPHABET:]
        gates = np.empty((length, count, 4 * size))
        cells, states = np.zeros((length + 1, count, size)), np.zeros((length + 1, count, size))
        for t in range(length):
            raw = into[chars[:, t]] + states[t] @ around
            gates[t, :, : 3 * size] = sigmoid(raw[:, : 3 * size])
            gates[t, :, 3 * size :] = np.tanh(raw[:, 3 * size :])
            cells[t + 1] = gates[t, :, size : 2 * size] * cells[t] + gates[t, :, :size] * gates[t, :, 3 * size :]
            states[t + 1] = gates[t, :, 2 * size : 3 * size] * np.tanh(cells[t + 1])
        return {"gates": gates, "cells": cells, "states": states}

    def _unread(self, chars: np.ndarray, way: str, run: dict[str, np.ndarray], to_states: np.ndarray) -> np.ndarray:
        """Gradient of one LSTM's weights, given that of its states (character, window, unit)."""
        size = self.hidden
        around = self.weights[way][ALPHABET:]
        slope = np.zeros_like(self.weights[way])
        to_cell, carried = np.zeros_like(run["cells"][0]), np.zeros_like(run["states"][0])
        for t in range(chars.shape[1] - 1, -1, -1):
            gate = run["gates"][t]
            take, keep, show, new = (gate[:, i * size : (i + 1) * size] for i in range(4))
            to_state = to_states[t] + carried
            bent = np.tanh(run["cells"][t + 1])
            to_cell = to_cell + to_state * show * (1 - bent**2)
            raw = np.hstack([
                to_cell * new * take * (1 - take),
                to_cell * run["cells"][t] * keep * (1 - keep),
                to_state * bent * show * (1 - show),
                to_cell * take * (1 - new**2),
            ])
            np.add.at(slope, chars[:, t], raw)
            slope[ALPHABET:] += run["states"][t].T @ raw
            to_cell, carried = to_cell * keep, raw @ around.T
        return slope

    def _encode(self, chars: np.ndarray) -> tuple[np.ndarray, dict, dict]:
        ahead, back = self._read(chars, "ahead"), self._read(chars[:, ::-1], "back")
        states = np.concatenate([ahead["states"][1:], back["states"][:0:-1], np.ones((*ahead["states"][1:].shape[:2], 1))], axis=2)
        return states, ahead, back

    def fit(self, chars: np.ndarray, tags: np.ndarray, epochs: int = 9, batch: int = 64, rate: float = 0.02) -> None:
        """Maximise the likelihood of the tags (window, character) with Adam."""
        rng = np.random.default_rng(11)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(chars))
            for start in range(0, len(order), batch):
                part = order[start : start + batch]
                step += 1
                for name, slope in self._gradients(chars[part], tags[part]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    self.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        count, length = chars.shape
        states, ahead, back = self._encode(chars)
        emit = states @ self.weights["emit"]
        turns = self.weights["turns"]
        # Forward and backward sums of the CRF, in logarithms.
        left, right = np.empty_like(emit), np.zeros_like(emit)
        left[0] = emit[0]
        for t in range(1, length):
            left[t] = emit[t] + _log_sum(left[t - 1][:, :, None] + turns, 1)
        for t in range(length - 2, -1, -1):
            right[t] = _log_sum(turns + (emit[t + 1] + right[t + 1])[:, None, :], 2)
        whole = _log_sum(left[-1], 1)
        to_emit = np.exp(left + right - whole[None, :, None])
        to_emit[np.arange(length)[:, None], np.arange(count), tags.T] -= 1
        to_turns = np.zeros_like(turns)
        for t in range(1, length):
            joint = left[t - 1][:, :, None] + turns + (emit[t] + right[t])[:, None, :] - whole[:, None, None]
            to_turns += np.exp(joint).sum(axis=0)
        np.add.at(to_turns, (tags[:, :-1], tags[:, 1:]), -1)
        to_emit /= count
        to_states = to_emit @ self.weights["emit"].T
        size = self.hidden
        return {
            "turns": to_turns / count,
            "emit": np.tensordot(states, to_emit, ([0, 1], [0, 1])),
            "ahead": self._unread(chars, "ahead", ahead, to_states[:, :, :size]),
            "back": self._unread(chars[:, ::-1], "back", back, to_states[::-1, :, size : 2 * size]),
        }

    def decode(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely tags of each window, and how much each beats ``outside`` at its character."""
        states, _, _ = self._encode(chars)
        emit = states @ self.weights["emit"]
        best, came = emit[0], np.empty(emit.shape, np.int64)
        for t in range(1, len(emit)):
            paths = best[:, :, None] + self.weights["turns"]
            came[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + emit[t]
        tags = np.empty(chars.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(chars))
        for t in range(len(emit) - 1, 0, -1):
            tags[:, t - 1] = came[t][rows, tags[:, t]]
        lead = np.take_along_axis(emit, tags.T[:, :, None], 2)[:, :, 0] - emit[:, :, 0]
        return tags, lead.T


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + np.squeeze(top, axis)


def _cut(text: str, starts: list[int]) -> np.ndarray:
    chars = np.concatenate([characters(text), np.zeros(WINDOW, np.int64)])
    return np.stack([chars[s : s + WINDOW] for s in starts])


def tagged_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a text and the tags of its formatted spans; where kinds overlap, the earlier span counts."""
    starts = windows_of(text)
    tags = np.zeros(len(text) + WINDOW, np.int64)
    for kind, start, end in format_spans(text):
        if not tags[start:end].any():
            tags[start:end] = 2 + 2 * KINDS.index(kind)
            tags[start] -= 1
    return _cut(text, starts), np.stack([tags[s : s + WINDOW] for s in starts])


def spans_of_windows(starts: list[int], tags: np.ndarray, lead: np.ndarray) -> list[tuple[float, Span]]:
    """Spans of the windows of one text, each with its score.

    A span cut off by the end of a window is left to the neighbour that holds
    more of it: one that touches an inner edge of its window is dropped.
    """
    found: dict[Span, float] = {}
    for at in np.flatnonzero(tags.any(axis=1)):
        start, row, gain = starts[at], tags[at], lead[at]
        kinds = (row + 1) // 2
        opens = (kinds > 0) & ((row % 2 == 1) | (kinds != np.concatenate([[0], kinds[:-1]])))
        for a in np.flatnonzero(opens).tolist():
            b = a + 1
            while b < len(row) and row[b] == 2 * kinds[a]:
                b += 1
            if (a > 0 or start == 0) and b < len(row):
                span = (KINDS[kinds[a] - 1], start + a, start + b)
                found[span] = max(found.get(span, 0.0), float(gain[a:b].sum()))
    return [(score, span) for span, score in found.items()]


def reconcile(known: list[Span], proposed: list[tuple[float, Span]], text: str) -> list[Span]:
    """All known spans, and of the proposed ones the set of highest total score that overlaps nothing.

    A proposal counts only if it has the format of its kind and passes its
    check. It may not overlap a known span of any kind.
    """
    covered: list[list[int]] = []  # what the known spans cover, in order and without overlaps
    for start, end in sorted((a, b) for _, a, b in known):
        if covered and start < covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    fit = []
    for score, (kind, start, end) in proposed:
        near = bisect_left(covered, [end, -1]) - 1  # the last one that begins before the proposal ends
        free = near < 0 or covered[near][1] <= start
        if score > 0 and free and PATTERNS[kind].fullmatch(text[start:end]) and passes(kind, text[start:end]):
            fit.append((end, start, kind, score))
    fit.sort()
    # The best total of the first proposals, and the last one taken for it with the number of proposals before that.
    ends = [end for end, *_ in fit]
    totals, last = [0.0], [(-1, 0)]
    for i, (_, start, _, score) in enumerate(fit):
        before = bisect_right(ends, start, 0, i)
        more = totals[before] + score > totals[-1]
        totals.append(totals[before] + score if more else totals[-1])
        last.append((i, before) if more else last[-1])
    taken, at = [], len(fit)
    while last[at][0] >= 0:
        i, at = last[at]
        taken.append((fit[i][2], fit[i][1], fit[i][0]))
    return sorted([*known, *taken], key=lambda s: (s[1], KINDS.index(s[0])))


def learn_spans(docs: DataFrame, text_column: str = "text", max_texts: int = 800) -> SpanModel | None:
    """Train the model on about ``max_texts`` texts that hold formatted spans; None if there are none.

    A third of the windows hold no span and teach it what isn't personal data:
    long numbers, versions and tokens keep the tag ``outside``.
    """
    rows = docs.select(F.coalesce(text_column, F.lit("")).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    share = max_texts / max(1, rows.count())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [tagged_windows(t.decode("utf-8", "replace")) for t in utf8(batch.column("text"))]
            chars = [c.astype(np.uint8).tobytes() for c, _ in cut]
            tags = [t.astype(np.uint8).tobytes() for _, t in cut]
            yield pa.RecordBatch.from_arrays([pa.array(chars, pa.binary()), pa.array(tags, pa.binary())], ["chars", "tags"])

    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(min(1.0, share) * 1_000_000))
    found = sample.mapInArrow(work, "chars binary, tags binary").orderBy("chars", "tags").toPandas()
    if not len(found):
        return None
    chars, tags = (np.frombuffer(b"".join(found[c]), np.uint8).reshape(-1, WINDOW).astype(np.int64) for c in ("chars", "tags"))
    _, first = np.unique(np.hstack([chars, tags]), axis=0, return_index=True)
    chars, tags = chars[first], tags[first]
    marked = np.flatnonzero(tags.any(axis=1))
    if not len(marked):
        return None
    rng = np.random.default_rng(2)
    plain = np.flatnonzero(~tags.any(axis=1))
    use = np.concatenate([rng.permutation(marked)[: 2 * max_texts], rng.permutation(plain)[: max_texts]])
    model = SpanModel()
    model.fit(chars[use], tags[use])
    return model


def find_spans(texts: list[str], model: SpanModel | None, batch: int = 1024) -> list[tuple[list[Span], list[Span]]]:
    """For each text, its formatted spans and all its spans."""
    known = [format_spans(t) for t in texts]
    proposed: list[dict[Span, float]] = [{} for _ in texts]
    waiting: list[tuple[int, list[int]]] = []

    def settle() -> None:
        tags, lead = model.decode(np.concatenate([_cut(texts[i], starts) for i, starts in waiting]))
        at = 0
        for i, starts in waiting:
            end = at + len(starts)
            for score, span in spans_of_windows(starts, tags[at:end], lead[at:end]):
                proposed[i][span] = max(proposed[i].get(span, 0.0), score)
            at = end
        waiting.clear()

    size = 0
    for i, text in enumerate(texts if model else []):
        windows = windows_of(text)
        while windows:
            taken, windows = windows[: batch - size], windows[batch - size :]
            waiting.append((i, taken))
            size += len(taken)
            if size == batch:
                settle()
                size = 0
    if waiting:
        settle()
    return [(k, reconcile(k, [(score, span) for span, score in p.items()], t)) for k, p, t in zip(known, proposed, texts, strict=True)]


def find_personal_data(docs: DataFrame, model: SpanModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, base_spans, spans) per document: the spans found by format, and all spans.

    Spans are texts ``kind:start:end`` in code points, end exclusive, ordered
    by start and then kind, and joined by commas. A null text counts as empty.
    Without a model both columns are equal.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            found = find_spans([t.decode("utf-8", "replace") for t in texts], shared.value)
            columns = [[",".join(f"{kind}:{a}:{b}" for kind, a, b in pair[i]) for pair in found] for i in range(2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.string()) for c in columns)], ["doc_id", "base_spans", "spans"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, base_spans string, spans string")


def mask_personal_data(docs: DataFrame, model: SpanModel | None, text_column: str = "text") -> DataFrame:
    """The same rows with every span of the text column replaced by its kind in angle brackets.

    Of overlapping spans the first is named and all are covered. Null texts
    stay null, and all other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def masked(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for kind, start, end in spans:
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in chunks(batches, text_column):
            column = batch.schema.get_field_index(text_column)
            texts = batch.column(column).to_pylist()
            found = find_spans([t or "" for t in texts], shared.value)
            clean = [None if t is None else masked(t, spans) for t, (_, spans) in zip(texts, found, strict=True)]
            yield batch.set_column(column, text_column, pa.array(clean, batch.schema.field(column).type))

    return docs.mapInArrow(work, docs.schema)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind there are, and where."""
    docs = corpus_table(spark, data_dir, "documents")
    found = find_personal_data(docs, learn_spans(docs))
    counts = [F.regexp_count("spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
