"""Frequent phrases that hold together: words that seldom occur apart.

Each shard of the corpus sorts its phrases and keeps them, with their counts,
as a weighted acyclic automaton: phrases share the states of equal beginnings,
and states with equal continuations are one state. An automaton is cut into
ranges of prefixes, so that tasks can unite the automata of one range from all
shards and sum up their weights. The counts of a phrase's parts are read by
running the parts through the automaton of their range.

Longer phrases are counted only where all shorter ones inside are frequent,
which a bit table of fixed size tells; it may let rare phrases pass, but never
stops a frequent one. Words stand in the automata as 64-bit symbols of word
and language, which are checked to be distinct over the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import byte_sums, chunks, corpus_table, join_small, span_hashes, staged

LONGEST = 4  # words of a phrase
SHARD_PHRASES = 1_000_000  # phrases that one automaton of a shard counts
RANGE_WORDS = 1_000_000  # occurrences of first words in a prefix range
FILTER_BITS = 25  # the bit table of frequent phrases has 2^25 bits

# Lower case for A-Z, a line end for what separates pieces, a space for a tab.
CLEAN = bytes(
    10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def stretches(text: bytes, limit: int = 1_000_000) -> Iterator[bytes]:
    """A text in parts of about ``limit`` bytes that end where pieces end."""
    text = text.translate(CLEAN)
    while len(text) > limit:
        cut = text.find(b"\n", limit) + 1 or len(text)
        yield text[:cut]
        text = text[cut:]
    yield text


def symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, langs: np.ndarray, seed: int) -> np.ndarray:
    """A number above zero for each word of a language."""
    found = (span_hashes(byte_sums(data, seed), starts, ends, seed) ^ langs) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32) | np.uint64(1)


def lang_seeds(langs: list[str]) -> np.ndarray:
    """One number for each language name."""
    data = np.frombuffer(b"".join(lang.encode() for lang in langs), np.uint8)
    ends = np.cumsum([len(lang.encode()) for lang in langs])
    return span_hashes(byte_sums(data, 0), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends, 0)


def read_symbols(texts: list[bytes], langs: list[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of every word, and the number of the piece that holds it."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    line = data == 10
    gap = line | (data == 32)
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    of_text = np.searchsorted(np.cumsum([1, *(len(t) + 1 for t in texts)]), starts, side="right") - 1
    return symbols(data, starts, ends, lang_seeds(langs)[of_text], seed), np.cumsum(line)[starts]


@dataclass
class CountAutomaton:
    """An acyclic automaton over symbols whose transitions carry the count of the phrase that ends with them.

    For each depth there are the transitions of all states in order: label,
    count and next state; ``firsts`` tells where each state's begin.
    """

    firsts: list[np.ndarray]
    labels: list[np.ndarray]
    counts: list[np.ndarray]
    targets: list[np.ndarray]

    @staticmethod
    def build(phrases: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From distinct phrases in order, one a row, filled up with zeros."""
        rows, width = phrases.shape
        fresh = np.zeros((rows, width), bool)
        fresh[:1] = True
        np.logical_or.accumulate(phrases[1:] != phrases[:-1], axis=1, out=fresh[1:])
        last = phrases != 0
        last[:, :-1] &= phrases[:, 1:] == 0
        parts: list[tuple[np.ndarray, ...]] = []
        merged = np.zeros(0, np.int64)  # the state that each prefix leads to, from the depth below
        for depth in range(width - 1, -1, -1):
            at = np.flatnonzero(fresh[:, depth] & (phrases[:, depth] != 0))
            label, count = phrases[at, depth], np.where(last[at, depth], counts[at], 0)
            target = np.full(len(at), -1)
            if len(merged):
                below = phrases[:, depth + 1] != 0
                has = np.flatnonzero(np.logical_or.reduceat(below, at))
                target[has] = merged
            owner = np.cumsum(fresh[:, depth - 1])[at] if depth else np.ones(len(at), np.int64)
            first = np.flatnonzero(np.diff(owner, prepend=0))
            first, label, count, target, merged = _merge_equal(first, label, count, target)
            parts.append((first, label, count, target))
        return CountAutomaton(*(list(p) for p in zip(*parts[::-1], strict=True)))

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases in order and their counts."""
        width = len(self.labels)
        out, sums = [], []
        state, path = np.zeros(min(1, len(self.labels[0])), np.int64), np.zeros((min(1, len(self.labels[0])), 0), np.uint64)
        for depth in range(width):
            sizes = np.diff(self.firsts[depth], append=len(self.labels[depth]))[state]
            source = np.repeat(np.arange(len(state)), sizes)
            edge = np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.firsts[depth][state][source]
            path = np.column_stack([path[source], self.labels[depth][edge]])
            ends = self.counts[depth][edge] > 0
            out.append(np.pad(path[ends], ((0, 0), (0, width - depth - 1))))
            sums.append(self.counts[depth][edge][ends].astype(np.int64))
            on = self.targets[depth][edge] >= 0
            state, path = self.targets[depth][edge][on].astype(np.int64), path[on]
        return in_order(np.concatenate(out), np.concatenate(sums))

    def count(self, phrases: np.ndarray) -> np.ndarray:
        """Counts of the given phrases; zero for those that the automaton doesn't hold."""
        out = np.zeros(len(phrases), np.int64)
        row, state = np.arange(len(phrases)), np.zeros(len(phrases), np.int64)
        for depth in range(min(phrases.shape[1], len(self.labels))):
            if not len(self.labels[depth]):
                break
            label = phrases[row, depth]
            low, end = self.firsts[depth][state], np.append(self.firsts[depth], len(self.labels[depth]))[state + 1]
            high = end.copy()
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(self.labels[depth]) - 1)
                less = (self.labels[depth][middle] < label) & (low < high)
                low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
            found = np.flatnonzero((low < end) & (self.labels[depth][np.minimum(low, len(self.labels[depth]) - 1)] == label))
            row, edge = row[found], low[found]
            final = phrases[row, depth + 1] == 0 if depth + 1 < phrases.shape[1] else np.ones(len(row), bool)
            out[row[final]] = self.counts[depth][edge[final]]
            on = ~final & (self.targets[depth][edge] >= 0)
            row, state = row[on], self.targets[depth][edge[on]].astype(np.int64)
        return out

    def to_bytes(self) -> bytes:
        """All arrays, each with the smallest type that holds its numbers."""
        arrays = [a if a.dtype == np.uint64 else a.astype(np.min_scalar_type(int(a.max(initial=0)) * -1 - 1)) for group in zip(self.firsts, self.labels, self.counts, self.targets, strict=True) for a in group]
        head = np.array([[a.itemsize, len(a)] for a in arrays], "<i8")
        return len(head).to_bytes(8, "little") + head.tobytes() + b"".join(a.tobytes() for a in arrays)

    @staticmethod
    def from_bytes(data: bytes) -> CountAutomaton:
        """The automaton that ``to_bytes`` wrote."""
        n = int.from_bytes(data[:8], "little")
        at, arrays = 8 + 16 * n, []
        for i, (size, length) in enumerate(np.frombuffer(data, "<i8", 2 * n, 8).reshape(n, 2).tolist()):
            arrays.append(np.frombuffer(data, np.uint64 if i % 4 == 1 else f"<i{size}", length, at))
            at += size * length
        return CountAutomaton(arrays[::4], arrays[1::4], arrays[2::4], arrays[3::4])


def _merge_equal(first: np.ndarray, label: np.ndarray, count: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keep one of all states with the same transitions; also returns which one stands for each state."""
    if not len(first):
        return first, label, count, target, first
    mixed = (label ^ count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) + target.astype(np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    _, chosen, like = np.unique(np.add.reduceat(mixed, first), return_index=True, return_inverse=True)
    like = chosen[like]
    # Equal sums mean equal transitions only if these agree one by one.
    sizes = np.diff(first, append=len(label))
    owner = np.repeat(np.arange(len(first)), sizes)
    twin = np.minimum(np.arange(len(label)) - first[owner] + first[like[owner]], len(label) - 1)
    same = (label == label[twin]) & (count == count[twin]) & (target == target[twin])
    like = np.where(np.logical_and.reduceat(same, first) & (sizes == sizes[like]), like, np.arange(len(first)))
    keep = np.zeros(len(first), bool)
    keep[like] = True
    edges = keep[owner]
    kept = np.cumsum(sizes[keep]) - sizes[keep]
    return kept, label[edges], count[edges], target[edges], (np.cumsum(keep) - 1)[like]


def in_order(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort phrases by their symbols and sum up the counts of equal ones."""
    order = np.lexsort(phrases.T[::-1])
    phrases, counts = phrases[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (phrases[1:] != phrases[:-1]).any(axis=1)])[: len(phrases)])
    return phrases[first], np.add.reduceat(counts, first) if len(first) else counts


def unite(automata: Iterable[CountAutomaton]) -> CountAutomaton:
    """One automaton whose counts are the sums of those of the given ones."""
    parts = [a.phrases() for a in automata]
    width = max(p.shape[1] for p, _ in parts)
    phrases = np.concatenate([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p, _ in parts])
    return CountAutomaton.build(*in_order(phrases, np.concatenate([c for _, c in parts])))


class PrefixRanges:
    """Ranges of the first symbol; that of a very frequent word is split again by the second."""

    def __init__(self, words: int, frequent: dict[int, int]):
        self.bits = max(3, (words // RANGE_WORDS).bit_length())
        self.hot = np.array(sorted(frequent), np.uint64)
        self.splits = np.array([(frequent[w] // RANGE_WORDS).bit_length() for w in sorted(frequent)], np.uint64)

    def of(self, phrases: np.ndarray) -> np.ndarray:
        """The range of each phrase."""
        out = (phrases[:, 0] >> np.uint64(64 - self.bits)).astype(np.int64)
        if len(self.hot) and phrases.shape[1] > 1:
            near = np.minimum(np.searchsorted(self.hot, phrases[:, 0]), len(self.hot) - 1)
            at = np.flatnonzero((self.hot[near] == phrases[:, 0]) & (phrases[:, 1] != 0))
            split = phrases[at, 1] >> np.uint64(64) - self.splits[near[at]]
            out[at] = (near[at] + 1 << 32) + split.astype(np.int64)
        return out


class FrequentFilter:
    """A bit table that holds every frequent phrase, and by chance some others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(phrases: np.ndarray) -> np.ndarray:
        """The bit of each phrase, given one a row."""
        mixed = np.zeros(len(phrases), np.uint64)
        for column in phrases.T:
            mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def holds(self, phrases: np.ndarray) -> np.ndarray:
        """Whether each phrase may be frequent."""
        place = self.places(phrases)
        return self.bits[place >> 3] >> (place & 7).astype(np.uint8) & np.uint8(1) == 1

    @staticmethod
    def collect(frequent: DataFrame, size: int) -> FrequentFilter:
        """From a table of frequent phrases; the driver gets at most 2^``FILTER_BITS`` bits."""

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = FrequentFilter.places(phrase_rows(batch.column("words"), size)[:, :size])
                yield pa.RecordBatch.from_arrays([pa.array(place >> 6), pa.array(np.int64(1) << (place & 63))], ["cell", "bits"])

        cells = frequent.filter(F.size("words") == size).select("words").mapInArrow(work, "cell long, bits long")
        found = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(1 << FILTER_BITS - 6, "<i8")
        bits[found["cell"].to_numpy()] = found["bits"].to_numpy()
        return FrequentFilter(bits.view(np.uint8))


def phrase_rows(words: pa.ListArray, width: int = LONGEST) -> np.ndarray:
    """Lists of symbols as rows that are filled up with zeros."""
    sizes = np.diff(words.offsets.to_numpy())
    out = np.zeros((len(words), max(width, sizes.max(initial=0))), np.uint64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = words.flatten().to_numpy().view(np.uint64)
    return out


def phrase_lists(phrases: np.ndarray) -> pa.ListArray:
    """The opposite of ``phrase_rows``."""
    used = phrases != 0
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases[used].view(np.int64)))


def count_words(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Return (symbol, lang, word, n) for every word of every language."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            counts: dict[str, Counter[bytes]] = {}
            for text, lang in zip(texts, batch.column("lang").to_pylist(), strict=True):
                for part in stretches(text):
                    counts.setdefault(lang, Counter()).update(part.replace(b"\n", b" ").split(b" "))
            for lang, found in counts.items():
                found.pop(b"", None)
                words = list(found)
                symbol, _ = read_symbols([b" ".join(words)], [lang], seed)
                columns = [pa.array(symbol.view(np.int64)), pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["symbol", "lang", "word", "n"])

    rows = docs.mapInArrow(work, "symbol long, lang string, word string, n long")
    return rows.groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n"))


def shard_automata(docs: DataFrame, sizes: tuple[int, ...], known: FrequentFilter, known_size: int, ranges: PrefixRanges, seed: int) -> DataFrame:
    """Return (range, automaton): each shard's phrases of the given sizes, counted in one automaton for each range.

    Phrases are left out if they hold one of ``known_size`` words that is not
    in ``known``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, ranges))
    width = max(sizes)

    def close(waiting: list[np.ndarray]) -> pa.RecordBatch:
        phrases, counts = in_order(np.concatenate(waiting), np.ones(sum(map(len, waiting)), np.int64))
        place = shared.value[1].of(phrases)
        order = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.diff(place[order], prepend=-1))
        groups = np.split(order, cuts[1:])
        blobs = [CountAutomaton.build(phrases[g], counts[g]).to_bytes() for g in groups if len(g)]
        return pa.RecordBatch.from_arrays([pa.array(place[order][cuts]), pa.array(blobs, pa.binary())], ["range", "automaton"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch, texts in chunks(batches):
            langs = batch.column("lang").to_pylist()
            parts = [(part, lang) for text, lang in zip(texts, langs, strict=True) for part in stretches(text)]
            while parts:
                # One part of a long text, or all the short ones together.
                taken = parts[:1] if len(parts[0][0]) > 100_000 else [p for p in parts if len(p[0]) <= 100_000]
                parts = parts[1:] if len(parts[0][0]) > 100_000 else [p for p in parts if len(p[0]) > 100_000]
                symbol, piece = read_symbols([p for p, _ in taken], [lang for _, lang in taken], seed)
                if len(symbol) < known_size:
                    continue
                runs = np.lib.stride_tricks.sliding_window_view(symbol, known_size)
                good = shared.value[0].holds(runs) & (piece[: len(runs)] == piece[known_size - 1 :])
                for size in sizes:
                    n = len(symbol) - size + 1
                    if n <= 0:
                        continue
                    fits = piece[:n] == piece[size - 1 :]
                    for shift in range(size - known_size + 1):
                        fits &= good[shift : shift + n]
                    at = np.flatnonzero(fits)
                    phrases = np.zeros((len(at), width), np.uint64)
                    for column in range(size):
                        phrases[:, column] = symbol[at + column]
                    waiting.append(phrases)
                if sum(map(len, waiting)) > SHARD_PHRASES:
                    yield close(waiting)
                    waiting = []
        if sum(map(len, waiting)):
            yield close(waiting)

    return docs.mapInArrow(work, "range long, automaton binary")


def frequent_phrases(automata: DataFrame, least: int) -> DataFrame:
    """Unite the automata of each range and return (words, n) for phrases that occur at least ``least`` times."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            phrases, counts = unite(waiting).phrases()
            often = counts >= least
            return pa.RecordBatch.from_arrays([phrase_lists(phrases[often]), pa.array(counts[often])], ["words", "n"])

        place, waiting, size = None, [], 0
        for batch in batches:
            for number, blob in zip(batch.column("range").to_pylist(), batch.column("automaton"), strict=True):
                if waiting and number != place:
                    yield close()
                    waiting, size = [], 0
                elif size > 16_000_000:
                    waiting = [unite(waiting)]
                    size = len(waiting[0].to_bytes()) // 2
                place = number
                waiting.append(CountAutomaton.from_bytes(blob.as_py()))
                size += len(blob.as_buffer())
        if waiting:
            yield close()

    return automata.repartition("range").sortWithinPartitions("range").mapInArrow(work, "words array<long>, n long")


def count_parts(parts: DataFrame, frequent: DataFrame, ranges: PrefixRanges) -> DataFrame:
    """Return (words, n) for distinct phrases, read from the automaton of the frequent phrases in their range."""
    shared = parts.sparkSession.sparkContext.broadcast(ranges)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.of(phrase_rows(batch.column("words")))), *batch.columns], ["range", "words", "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, automaton = None, [], None
        for batch in batches:
            place, phrases = batch.column("range").to_numpy(), phrase_rows(batch.column("words"))
            counts = batch.column("n").to_numpy(zero_copy_only=False)
            for group in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place)) + 1):
                if len(group) and place[group[0]] != now:
                    now, held, automaton = place[group[0]], [], None
                asked = group[counts[group] == 0]
                if len(asked) < len(group):
                    told = group[counts[group] > 0]
                    held.append((phrases[told], counts[told]))
                if len(asked) and held:
                    automaton = automaton or CountAutomaton.build(*in_order(np.concatenate([p for p, _ in held]), np.concatenate([c for _, c in held])))
                    yield pa.RecordBatch.from_arrays([phrase_lists(phrases[asked]), pa.array(automaton.count(phrases[asked]))], ["words", "n"])

    # In each range the frequent phrases come before the questions, whose count is zero.
    rows = frequent.select("words", "n").unionByName(parts.select("words", F.lit(0).cast("long").alias("n")))
    placed = rows.mapInArrow(place, "range long, words array<long>, n long")
    return placed.repartition("range").sortWithinPartitions("range", F.desc("n")).mapInArrow(work, "words array<long>, n long")


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2000, contained: int = 80, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Return each language's phrases that hold together best: (lang, rank, phrase, a, l, r, n, score).

    Candidates are phrases of two to four words within a piece of text that
    occur ``a`` times, at least ``least``. Cut into two parts that occur l and
    r times, a phrase scores 2,000,000 a / (l + r), rounded down; the cut with
    the lowest score counts, the first one among equals. A candidate is
    dropped if a longer one around it occurs ``contained`` percent as often.
    ``n`` is the number of words of the language. Rows without a language
    belong to ``und``; null and empty texts add nothing.
    """
    docs = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    seed = 1
    while True:
        words = staged(count_words(docs, seed), "vocabulary")
        if words.groupBy("symbol").count().filter("count > 1").isEmpty():
            break
        seed += 1  # two words share a symbol: choose others
    often = words.filter(F.col("n") >= least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    total = words.agg(F.sum("n")).first()[0] or 0
    # At most one word in RANGE_WORDS occurrences can be that frequent.
    hot = often.filter(F.col("n") > RANGE_WORDS).select("symbol", "n").collect()
    ranges = PrefixRanges(total, {r["symbol"] % 2**64: r["n"] for r in hot})

    single = often.select(F.array("symbol").alias("words"), "n")
    known = FrequentFilter.collect(single, 1)
    pairs = staged(frequent_phrases(shard_automata(docs, (2,), known, 1, ranges, seed), least), "pairs")
    known = FrequentFilter.collect(pairs, 2)
    longer = staged(frequent_phrases(shard_automata(docs, (3, 4), known, 2, ranges, seed), least), "longer_phrases")
    return score_phrases(pairs.unionByName(longer), single, ranges, often, totals, most, contained)


def score_phrases(found: DataFrame, single: DataFrame, ranges: PrefixRanges, vocabulary: DataFrame, totals: DataFrame, most: int, contained: int) -> DataFrame:
    """Drop, score, spell out and rank candidate phrases."""
    size = F.size("words")
    inner = found.filter(size > 2).select("n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("n", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("length") + 1), lambda i: F.slice("words", i, F.col("length")))).alias("words"))
    around = inner.groupBy("words").agg(F.max("n").alias("around"))
    kept = found.join(around, "words", "left").filter(F.coalesce(100 * F.col("around") < contained * F.col("n"), F.lit(True))).select("words", "n")

    cuts = kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = staged(cuts.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("head"), F.slice("words", F.col("k") + 1, size).alias("tail")), "cuts")
    parts = cuts.select(F.explode(F.array("head", "tail")).alias("words")).distinct()
    counts = staged(count_parts(parts, found.unionByName(single), ranges), "part_counts")
    cuts = join_small(cuts, counts.select(F.col("words").alias("head"), F.col("n").alias("l")), "head", "inner", 200_000)
    cuts = join_small(cuts, counts.select(F.col("words").alias("tail"), F.col("n").alias("r")), "tail", "inner", 200_000)
    score = F.expr("cast(2000000 as decimal(8, 0)) * a div (l + r)").alias("score")
    best = cuts.select("words", "a", F.struct(score, "k", "l", "r").alias("cut")).groupBy("words", "a").agg(F.min("cut").alias("cut"))

    spelled = best.select("words", "a", "cut", F.posexplode("words").alias("place", "symbol"))
    spelled = join_small(spelled, vocabulary.select("symbol", "lang", "word"), "symbol", "inner", 200_000)
    spelled = spelled.groupBy("words", "lang", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    rows = spelled.select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def run_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language in the corpus that hold together best."""
    return mine_phrases(corpus_table(spark, data_dir, "documents"))
