"""Token ids and decoded texts against the tokenizers library, on made-up texts."""

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tarmac.llm.subwords import SubwordModel, WordTrie, decode_documents, encode_documents, run_subword_round_trip

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "aa", "the", "ing", "  ", " ", "\n", "\t", "é", "中", "😀", "͸", "՘", "'s", "'ll", "1", "²", "--", "==", "\0", "\x7f", "\xa0", "\x85", "\x1c", "<|endoftext|>", "ا", "ß", "é"]


@pytest.fixture(scope="module")
def model():
    return SubwordModel(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_equal_the_library_on_random_texts(model, library):
    rng = random.Random(5)
    pieces = [PARTS, "aeiotnshr", [t.decode("utf-8", "ignore") for t in list(model.tokens)]]
    texts = ["".join(rng.choices(pieces[i % 3], k=rng.randint(0, 25))) for i in range(6000)]
    assert [e.tolist() for e in model.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_every_token_encodes_as_the_library_does(model, library):
    texts = [t.decode() for t in model.tokens if t.isascii()]
    assert [e.tolist() for e in model.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("text", [" " * 1_000_000, "ab" * 200_000, "-" * 100_000, "one two\n" * 200_000, "é 中" * 200_000], ids=["spaces", "one word", "dashes", "lines", "wide"])
def test_very_long_texts(model, library, text):
    assert model.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_trie_shares_beginnings():
    trie = WordTrie([b"tea", b"ten", b"to", b"tea", b"a"][:3] + [b"a"])
    assert trie.words == [b"a", b"tea", b"ten", b"to"] and list(trie.depths) == [0, 0, 2, 1]


def test_decoding_equals_the_library(spark, model, library):
    rng = random.Random(6)
    rows = [(i, [rng.randrange(50_257) for _ in range(rng.randint(0, 6))]) for i in range(500)]
    found = decode_documents(spark.createDataFrame([*rows, (500, None), (501, [60_000, 64])], "doc_id long, ids array<int>"), model).collect()
    expected = {i: library.decode(ids, skip_special_tokens=False) for i, ids in rows} | {500: "", 501: library.decode([64])}
    assert {r["doc_id"]: r["text"] for r in found} == expected


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (2, "two <|endoftext|> rows", None), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode_documents(encode_documents(docs, model), model).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == [(0, "no id"), (1, ""), (2, ""), (2, "two <|endoftext|> rows")]
    assert decode_documents(encode_documents(docs.limit(0), model), model).count() == 0


def test_digests_of_the_whole_corpus(spark, sf_small, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = run_subword_round_trip(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest())
