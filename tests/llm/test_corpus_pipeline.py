"""Stages of the corpus pipeline on made-up rows whose ids are missing or repeated."""

import random
from collections import Counter

from corpus_pipeline import drop_benchmark_leaks, keep_known_languages, keep_one_of_near_duplicates, mask_personal, pack_sequences, run

DOCS = "doc_id long, text string, lang string, text_key string, row_id int"


def prose(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80))


def kept(stage, spark, rows, data_dir):
    docs = spark.createDataFrame([(*r, "en", "own key", 7) for r in rows], DOCS)
    out = stage(spark, docs, data_dir)
    assert out.columns == docs.columns
    assert {(r["text_key"], r["row_id"]) for r in out.collect()} == {("own key", 7)}
    return Counter((r["doc_id"], r["text"]) for r in out.collect())


def test_only_rows_without_language_go(spark, sf_small):
    good = [(1, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(3))]
    assert kept(keep_known_languages, spark, [*good, (1, "12345"), (None, "?!"), (None, None), (3, "")], sf_small) == Counter(good)


def test_one_row_of_each_group_stays(spark, sf_small):
    rows = [(7, prose(1)), (7, prose(1)), (3, prose(1)), (7, prose(2)), (5, prose(3)), (5, prose(3)), (None, prose(3)), (None, prose(4)), (None, prose(4))]
    expected = [(3, prose(1)), (7, prose(2)), (5, prose(3)), (None, prose(4))]
    assert kept(keep_one_of_near_duplicates, spark, rows, sf_small) == Counter(expected)


def test_only_rows_with_benchmark_passages_go(spark, sf_small):
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").first()["text"]
    good = [(1, prose(1)), (None, prose(2)), (None, None)]
    assert kept(drop_benchmark_leaks, spark, [*good, (1, f"{prose(5)} {item}"), (None, f"{item} {prose(6)}")], sf_small) == Counter(good)


def test_masked_texts_keep_their_rows(spark, sf_small):
    """Addresses are made up for the test."""
    docs = spark.createDataFrame([(1, "write to ann@example.org now", 28), (None, None, None), (1, "nothing here", 12)], "doc_id long, text string, n_chars int")
    out = mask_personal(spark, docs, sf_small)
    assert out.schema == docs.schema
    assert Counter(map(tuple, out.collect())) == Counter([(1, "write to <email> now", 20), (None, None, None), (1, "nothing here", 12)])


def test_whole_run_packs_what_the_stages_keep(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    kept = docs
    for stage in (keep_known_languages, keep_one_of_near_duplicates, drop_benchmark_leaks, mask_personal):
        kept = stage(spark, kept, sf_small)
        assert kept.columns == docs.columns
    pieces = "doc_id", "piece", "start", "length", "ids_crc32"
    packed = run(spark, sf_small)
    expected = pack_sequences(spark, kept, sf_small)
    assert Counter(map(tuple, packed.select(*pieces).collect())) == Counter(map(tuple, expected.select(*pieces).collect()))
    ids = {r["doc_id"] for r in packed.collect()}
    assert 0 < len(ids) < docs.count() and max(r["offset"] + r["length"] for r in packed.collect()) <= 2048
