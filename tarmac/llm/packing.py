"""Packing of tokenized documents into sequences of a fixed length.

Only the lengths of the pieces decide a packing, so the search runs on the
number of pieces of each length: at most one entry per token of a sequence,
however large the corpus. Bin completion fills one sequence at a time around
the longest piece left. The best-fit plan is the first solution; if it needs
more sequences than the total length demands, the search tries the undominated
ways to fill each sequence, the least waste first, and goes back for others.
The plan is then dealt out to the pieces by their rank among equal lengths.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.subwords import split_words
from tarmac.llm.texts import chunks, corpus_table, staged

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}

Filling = tuple[tuple[int, int], ...]  # (length, number of pieces), longest first


def load_tokenizer_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from a text to its token ids; special tokens in a text become their own ids."""
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            # The splitting rule gives up on very long runs of white space, so the words are split here and encoded whole.
            whole = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
            ids = []
            for part in re.split(f"({'|'.join(map(re.escape, END_OF_TEXT))})", text):
                for words in [[part]] if part in END_OF_TEXT else split_words(part):
                    for word in words:
                        ids += whole.encode(word, allowed_special="all")
            return ids

    return encode


def token_pieces(
    docs: DataFrame, ranks: dict[bytes, int], length: int = 2048, separator: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return (doc_id, piece, start, length, ids_crc32) for every piece of every document.

    A document is its token ids and the separator's. One that is longer than
    ``length`` is cut into pieces of that length, of which only the first may
    be shorter. A null text counts as empty: one piece that holds the separator.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(shared.value)
        for batch, texts in chunks(batches):
            rows, numbers, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(texts):
                ids = np.array([*encode(text.decode("utf-8", "replace")), separator], "<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def fillings(counts: dict[int, int], lengths: list[int], room: int, width: int, steps: int = 3000) -> list[Filling]:
    """Up to ``width`` undominated ways to fill ``room`` from the pieces left, the least waste first.

    The first way found is the best fit (always the longest piece that fits).
    A way that leaves room for an unused piece is dominated by the one that
    adds it. A branch ends when all shorter pieces together could not waste
    less than the worst way kept.
    """
    found: list[tuple[int, int, Filling]] = []
    left = steps

    def done() -> bool:
        return bool(found) and (left <= 0 or len(found) >= width and found[-1][0] == 0)

    def descend(space: int, top: int, chosen: Filling) -> None:
        nonlocal left
        left -= 1
        high = bisect_right(lengths, min(space, top))
        if high == 0:
            used = dict(chosen)
            unused = next((piece for piece in lengths if counts[piece] > used.get(piece, 0)), space + 1)
            if unused > space:
                found.append((space, sum(used.values()), chosen))
                found.sort()
                del found[width:]
            return
        for i in range(high - 1, -1, -1):
            piece = lengths[i]
            for n in range(min(counts[piece], space // piece), 0, -1):
                descend(space - n * piece, piece - 1, (*chosen, (piece, n)))
                if done():
                    return
            if len(found) >= width and space - sum_at_most(counts, lengths, i, space) >= found[-1][0]:
                return

    descend(room, room, ())
    return [way for _, _, way in found]


def sum_at_most(counts: dict[int, int], lengths: list[int], end: int, space: int) -> int:
    """Total length of the ``end`` shortest kinds of pieces, or ``space`` if they reach it."""
    total = 0
    for piece in lengths[:end][::-1]:
        total += piece * counts[piece]
        if total >= space:
            return space
    return total


def best_fit(pieces: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """The plan that fills every sequence with the longest pieces that still fit."""
    counts, lengths = dict(pieces), sorted(pieces)
    plan: list[tuple[int, Filling]] = []
    while lengths:
        room, high, way = capacity, len(lengths), []
        while high := bisect_right(lengths, room, 0, high):
            high -= 1
            n = min(counts[lengths[high]], room // lengths[high])
            way.append((lengths[high], n))
            room -= n * lengths[high]
        times = min(counts[length] // n for length, n in way)
        for length, n in way:
            counts[length] -= n * times
        lengths = [length for length in lengths if counts[length]]
        plan.append((times, tuple(way)))
    return plan


def plan_sequences(pieces: dict[int, int], capacity: int, width: int = 4, most_nodes: int = 4000) -> list[tuple[int, Filling]]:
    """Return fillings and how many sequences use each, with as few sequences as the search finds.

    The best-fit plan stands until a better one is found. Each step fills as
    many sequences alike as the counts allow, so the number of steps depends on
    the number of lengths, not of pieces.
    """
    if not pieces:
        return []
    bound = -(-sum(length * n for length, n in pieces.items()) // capacity)
    best = best_fit(pieces, capacity)
    fewest = sum(times for times, _ in best)
    nodes = 0
    dived = False  # whether the first way down has ended
    counts = dict(pieces)
    total = sum(length * n for length, n in pieces.items())
    plan: list[tuple[int, Filling]] = []
    used = 0
    choices: list[list[Filling]] = []

    def options() -> list[Filling]:
        lengths = sorted(counts)
        longest = lengths[-1]
        counts[longest] -= 1
        if not counts[longest]:
            del counts[longest]
            lengths.pop()
        ways = fillings(counts, lengths, capacity - longest, width)
        counts[longest] = counts.get(longest, 0) + 1
        merged = []
        for way in ways:
            if way and way[0][0] == longest:
                merged.append(((longest, way[0][1] + 1), *way[1:]))
            else:
                merged.append(((longest, 1), *way))
        return merged[::-1]  # taken from the end

    while True:
        if counts and used + -(-total // capacity) < fewest:
            nodes += 1
            choices.append(options())
        else:
            if not counts and used < fewest:
                best, fewest = list(plan), used
            choices.append([])
            dived = True
        if fewest == bound or nodes >= most_nodes and dived:
            return best
        while choices and not choices[-1]:
            choices.pop()
            if not plan:
                return best
            times, way = plan.pop()
            used -= times
            for length, n in way:
                counts[length] = counts.get(length, 0) + n * times
                total += length * n * times
        if not choices:
            return best
        way = choices[-1].pop()
        times = min(counts[length] // n for length, n in way)
        for length, n in way:
            counts[length] -= n * times
            total -= length * n * times
            if not counts[length]:
                del counts[length]
        plan.append((times, way))
        used += times


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens each.

    The pieces of a sequence follow one another without a gap from offset 0.
    Pieces are ranked among those of equal length within hashed groups, so a
    length that a third of all pieces share is ranked by many tasks.
    """
    pieces = staged(pieces, "token_pieces")
    groups = max(1, pieces.count() // 20_000)
    rows = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # For each length, runs of ranks: first rank, first sequence, pieces a sequence, offset of the first.
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    taken = dict.fromkeys(counts, 0)
    sequence = 0
    for times, way in plan_sequences(counts, capacity):
        offset = 0
        for length, n in way:
            runs.setdefault(length, []).append((taken[length], sequence, n, offset))
            taken[length] += times * n
            offset += length * n
        sequence += times
    shared = pieces.sparkSession.sparkContext.broadcast({k: np.array(v, np.int64) for k, v in runs.items()})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            place = np.zeros((2, len(lengths)), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                table = shared.value[int(length)]
                run = table[np.searchsorted(table[:, 0], ranks[at], side="right") - 1]
                nth = ranks[at] - run[:, 0]
                place[0, at] = run[:, 1] + nth // run[:, 2]
                place[1, at] = run[:, 3] + nth % run[:, 2] * length
            columns = [batch.column(c) for c in batch.schema.names if c != "rank"]
            names = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(place[0]), pa.array(place[1])], [*names, "sequence_id", "offset"])

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = rows.withColumn("nth", F.row_number().over(order) - 1).join(firsts, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("first") + F.col("nth")).alias("rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(work, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = 2048) -> DataFrame:
    """Tokenize documents and pack them: one row per piece with its sequence and offset."""
    return pack_pieces(token_pieces(docs, ranks, capacity), capacity)


def run_pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole corpus into sequences of 2,048 tokens (tokenizer folder: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = load_tokenizer_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return pack_documents(corpus_table(spark, data_dir, "documents"), ranks)
