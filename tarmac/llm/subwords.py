"""Encoding of texts as byte-level BPE token ids, and decoding back to text.

In a correct BPE encoding every prefix of a word ends in one certain token:
the only one that fits behind the encoding of what comes before it. The
distinct words of a batch are therefore put into a trie. A depth-first walk
gives each node its last token, found from the last tokens above it, so what
words share at their beginning is encoded once. A word's ids are read off
backwards from its end.

Whether two tokens may stand side by side is told by undoing the merges that
made them, in reverse order: they may not if the pieces that touch at some
moment would have merged with each other first.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tarmac.llm.texts import chunks, corpus_table

# How byte-level BPE splits a text before merging, and the same with the characters below U+0100 spelled out, which is faster.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
SPLIT_LATIN = re.compile(f" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# No word crosses from a visible character to white space, so long texts are cut there.
CUT = regex.compile(r"\S(?=\s)")
STRETCH = 500_000  # characters split into words at once
WORDS_AT_ONCE = 300_000
MOST_KNOWN = 300_000  # words whose ids a task keeps


def printable_bytes() -> dict[str, int]:
    """The characters that stand for single bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTrie:
    """Distinct words as a trie, its branches in depth-first order.

    A word's branch is what it doesn't share with the word before it, and
    ``depths`` tells where that leaves the word before.
    """

    def __init__(self, words: Iterable[bytes]):
        self.words = sorted(words)
        self.depths = array("l")
        last = b""
        for word in self.words:
            shared = 0
            for one, other in zip(last, word, strict=False):
                if one != other:
                    break
                shared += 1
            self.depths.append(shared)
            last = word


class Suffix:
    """What the bytes read so far end with: the longest ending with which some token begins."""

    __slots__ = ("after", "text", "tokens")

    def __init__(self, text: bytes, tokens: list[tuple[int, int]]):
        self.text = text
        self.tokens = tokens  # tokens that end here and their lengths, the longest first
        self.after: dict[int, Suffix] = {}  # by the next byte


class SubwordModel:
    """Merges and vocabulary of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as lines:
            spec = json.load(lines)
        model, level = spec["model"], spec["pre_tokenizer"] or {}
        plain = level.get("type") == "ByteLevel" and level.get("use_regex", True) and not level.get("add_prefix_space") and not spec["normalizer"]
        flags = [t.get(f) for t in spec["added_tokens"] for f in ("single_word", "lstrip", "rstrip")]
        if not plain or any(flags) or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.path = path
        byte_of = printable_bytes()
        ids = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items()}
        self.bytes_of = {i: token for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.codes = {i: i.to_bytes(4, "little") for i in self.bytes_of}
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, left half, right half
        # Some listed tokens can never result from merging; they take no part.
        reachable = {ids[bytes([b])] for b in range(256) if bytes([b]) in ids}
        for rank, merge in enumerate(model["merges"]):
            left, right = (bytes(map(byte_of.__getitem__, half)) for half in (merge.split(" ") if isinstance(merge, str) else merge))
            pair, whole = (ids[left], ids[right]), ids[left + right]
            if whole not in reachable and reachable.issuperset(pair) and self.meet(*pair):
                reachable.add(whole)
                self.halves[whole] = (rank, *pair)
            self.ranks[pair] = rank
        self.tokens = {self.bytes_of[i]: i for i in reachable}
        self.beginnings = {token[:n] for token in self.tokens for n in range(len(token) + 1)}
        self.forget()

    def forget(self) -> None:
        """Drop everything remembered from texts."""
        self.known = {token: self.codes[i] for token, i in self.special.items()}
        self.fitting: dict[int, bool] = {}
        self.suffixes = {b"": Suffix(b"", [])}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "fitting", "suffixes")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state
        self.forget()

    def meet(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, encoded together, ever come to exactly these two."""
        while True:
            left_made, _, left_end = self.halves.get(left, (-1, left, left))
            right_made, right_start, _ = self.halves.get(right, (-1, right, right))
            if left_made == right_made == -1:
                return True
            # Undo the later merge; equal merges ran from left to right.
            if left_made > right_made:
                left, undone, latest = left_end, left_made, left_made - 1
            else:
                right, undone, latest = right_start, right_made, right_made
            if self.ranks.get((left, right), undone + 1) <= latest:
                return False

    def advance(self, suffix: Suffix, byte: int) -> Suffix:
        """The suffix after one more byte."""
        text = suffix.text + bytes([byte])
        text = next(text[i:] for i in range(len(text) + 1) if text[i:] in self.beginnings)
        if text not in self.suffixes:
            ends = [text[i:] for i in range(len(text)) if text[i:] in self.tokens]
            self.suffixes[text] = Suffix(text, [(self.tokens[end], len(end)) for end in ends])
        suffix.after[byte] = self.suffixes[text]
        return self.suffixes[text]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each distinct word as little-endian 32-bit integers."""
        trie = WordTrie(words)
        out = {}
        fitting, codes = self.fitting, self.codes
        # The last token at every depth of the walk, its length, and the suffix read.
        tokens, sizes, suffixes = [-1], [0], [self.suffixes[b""]]
        for word, depth in zip(trie.words, trie.depths, strict=True):
            del tokens[depth + 1 :], sizes[depth + 1 :], suffixes[depth + 1 :]
            suffix = suffixes[-1]
            for byte in word[depth:]:
                depth += 1
                suffix = suffix.after.get(byte) or self.advance(suffix, byte)
                for token, size in suffix.tokens:
                    if size == depth:
                        break
                    left = tokens[depth - size]
                    fits = fitting.get(left << 32 | token)
                    if fits is None:
                        fits = fitting[left << 32 | token] = (left, token) not in self.ranks and self.meet(left, token)
                    if fits:
                        break
                tokens.append(token)
                sizes.append(size)
                suffixes.append(suffix)
            ids = []
            while depth:
                ids.append(codes[tokens[depth]])
                depth -= sizes[depth]
            out[word] = b"".join(ids[::-1])
        return out

    def split(self, text: str) -> Iterator[list[str]]:
        """The words and special tokens of a text, in lists of bounded length."""
        if any(token in text for token in self.special):
            pattern = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            for piece in re.split(f"({pattern})", text):
                yield from [[piece]] if piece in self.special else split_words(piece)
        else:
            yield from split_words(text)

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are not known yet, all in one trie."""
        if len(self.fitting) > 3 * MOST_KNOWN:
            self.forget()
        elif len(self.known) > MOST_KNOWN:
            self.known = {token: self.codes[i] for token, i in self.special.items()}
        new = {w.encode(): w for w in words if w not in self.known}
        self.known |= {new[word]: ids for word, ids in self.encode_words(new).items()}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text. Special tokens in a text become their own ids."""
        out: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []

        def settle() -> None:
            self.learn(set().union(*(words for _, words in waiting)))
            for row, words in waiting:
                out[row].append(b"".join(map(self.known.__getitem__, words)))
            waiting.clear()

        size = 0
        for row, text in enumerate(texts):
            out.append([])
            for words in self.split(text):
                waiting.append((row, words))
                size += len(words)
                if size > WORDS_AT_ONCE:
                    settle()
                    size = 0
        settle()
        return [np.frombuffer(b"".join(parts), "<u4") for parts in out]


def decode_ids(ids: Iterable[int], bytes_of: dict[int, bytes]) -> str:
    """The text of token ids. Unknown ids are skipped; broken UTF-8 becomes U+FFFD."""
    try:
        text = b"".join(map(bytes_of.__getitem__, ids))
    except KeyError:
        text = b"".join([bytes_of.get(i, b"") for i in ids])
    return text.decode("utf-8", "replace")


def split_words(text: str) -> Iterator[list[str]]:
    """The words that byte-level BPE encodes one by one, in lists of bounded length."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + STRETCH) if len(text) > start + STRETCH else None
        stretch = text[start : cut.end() if cut else len(text)]
        start += len(stretch)
        try:
            stretch.encode("latin-1")
            yield SPLIT_LATIN.findall(stretch)
        except UnicodeEncodeError:
            if all(unicodedata.category(c) != "Cn" for c in set(stretch)):
                yield SPLIT.findall(stretch)
            else:  # younger characters, whose kind depends on the Unicode version: split as the tokenizers library does
                level = pre_tokenizers.ByteLevel(add_prefix_space=False)
                yield [stretch[a:b] for _, (a, b) in level.pre_tokenize_str(stretch)]


def encode_documents(docs: DataFrame, model: SubwordModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, ids) for every row; null and empty texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            ids = shared.value.encode(text.decode("utf-8", "replace") for text in texts)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model: SubwordModel) -> DataFrame:
    """Add the decoded ``text`` to rows of (doc_id, ids); null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model.bytes_of)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                text = decode_ids(one.column("ids").flatten().to_numpy().tolist(), shared.value)
                yield pa.RecordBatch.from_arrays([*one.columns, pa.array([text], pa.string())], [*one.schema.names, "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def run_subword_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole corpus; digests stand for ids and texts (tokenizer folder: TOKENIZER_DIR)."""
    model = SubwordModel(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = decode_documents(encode_documents(corpus_table(spark, data_dir, "documents"), model), model)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
