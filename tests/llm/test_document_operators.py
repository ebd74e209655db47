"""Operators that treat each document by itself, on small made-up rows and held-out labels."""

import base64
import gzip
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha1, sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm.archive import export_warc, page_records, read_archive, write_archive
from tarmac.llm.language import identify_languages, learn_languages, run_language_id
from tarmac.llm.merkle import compare_with_edits, edits, fingerprint, fingerprint_documents, likeness, run_merkle_fingerprints, with_next_text
from tarmac.llm.packing import load_tokenizer_ranks, pack_documents, plan_sequences
from tarmac.llm.personal_data import PATTERNS, find_personal_data, find_spans, format_spans, learn_spans, mask_personal_data, places
from tarmac.llm.quality import learn_quality, run_quality, score_quality
from tarmac.llm.toxicity import learn_toxicity, run_toxicity, score_toxicity

DOCS = "doc_id long, text string, score string, spans int"
ODD = [(1, None, "x", 1), (2, "", "x", 1), (3, " \n ", "x", 1), (4, "?!", None, None), (5, "a", "x", 1), (6, "Word " * 30000, "x", 1), (6, "again <|endoftext|> ß", "x", 1), (None, "no id", "x", 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_languages(spark, sf_mid, odd, none):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held = [r for r in run_language_id(spark, sf_mid).join(docs, "doc_id").collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == r["lang"] for r in held]) > 0.97
    found = identify_languages(odd, learn_languages(docs)).collect()
    assert len(found) == len(ODD) and sum(r["lang_pred"] == "und" for r in found) == 4
    assert {r["lang_pred"] for r in identify_languages(odd, {}).collect()} == {"und", None}
    assert learn_languages(docs.limit(0)) == {} and identify_languages(none, {}).count() == 0


def test_quality_and_toxicity(spark, sf_mid, odd, none):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = run_quality(spark, sf_mid).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    rows = run_toxicity(spark, sf_mid).join(labels, "doc_id").collect()
    mean = {t: np.mean([r["score"] for r in rows if r["toxic"] == t]) for t in (0, 1)}
    assert mean[1] > 0.3 > 0.2 > mean[0]
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    for learned, score in ((learn_quality(docs, labels), score_quality), (learn_toxicity(docs, docs, labels), score_toxicity)):
        for model in (learned, None):
            scores = [r["score"] for r in score(odd, model).collect()]
            assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
            assert score(none, model).count() == 0
    assert learn_quality(docs, labels.limit(0)) is None and learn_toxicity(docs, docs, labels.filter("toxic = 0")) is None


def test_toxicity_scores_keep_the_share_of_toxic_documents(spark):
    """Made-up texts, a ninth of them toxic, whose words overlap between the classes."""
    rng = random.Random(3)
    rows = []
    for i in range(9000):
        toxic = int(i % 9 == 0)
        text = " ".join(("bad" if rng.random() < (0.2, 0.35)[toxic] else "word") + str(rng.randrange(20)) for _ in range(15))
        rows.append((i, text, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    for most in (10_000, 800):
        model = learn_toxicity(docs, docs.filter("doc_id % 5 > 0"), labels, max_per_class=most)
        assert np.mean([r["score"] for r in score_toxicity(docs, model).collect()]) == pytest.approx(1 / 9, abs=0.05)


def test_packing(spark, odd, none):
    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode
    ranks = load_tokenizer_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    rows = pack_documents(odd, ranks, 64).collect()
    for doc_id, text in ((1, ""), (3, " \n "), (5, "a"), (None, "no id")):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4")
        (row,) = [r for r in rows if r["doc_id"] == doc_id]
        assert (row["start"], row["length"], row["ids_crc32"]) == (0, len(ids), zlib.crc32(ids.tobytes()))
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["offset"] + row["length"]))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and places[-1][1] <= 64 and all(a[1] == b[0] for a, b in zip(places, places[1:], strict=False))
    long = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == 6 and r["length"] > 30)
    assert all(length == 64 for _, _, length in long[1:])
    assert pack_documents(none, ranks).count() == 0


def test_plans_reach_the_bound_where_lengths_vary():
    rng = random.Random(4)
    for n in (1, 40, 3000):
        pieces = Counter(min(512, 1 + int(rng.expovariate(1 / 120))) for _ in range(n))
        plan = plan_sequences(dict(pieces), 512)
        used = Counter()
        for times, way in plan:
            assert sum(length * k for length, k in way) <= 512
            used.update({length: k * times for length, k in way})
        assert used == pieces
        assert sum(times for times, _ in plan) <= -(-sum(k * v for k, v in pieces.items()) // 512) + 1
    assert plan_sequences({}, 512) == []


def fewest_sequences(pieces, capacity):
    """The least number of sequences, by trying every place for every piece."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= pieces[i]:
                place(i + 1, [*rooms[:j], rooms[j] - pieces[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best


def test_plans_are_as_short_as_any():
    rng = random.Random(4)
    for _ in range(300):
        pieces = [rng.randint(1, 20) for _ in range(rng.randint(1, 8))]
        plan = plan_sequences(Counter(pieces), 20)
        assert all(sum(length * n for length, n in way) <= 20 for _, way in plan)
        placed = Counter()
        for times, way in plan:
            placed.update({length: n * times for length, n in way})
        assert placed == Counter(pieces)
        assert sum(times for times, _ in plan) == fewest_sequences(pieces, 20)


def test_archive(spark, tmp_path):
    html = ["<p>é</p>", "a\r\n\r\nWARC/1.1\r\nb", None, "", "<p>é</p>", "x" * 200000]
    pages = spark.createDataFrame([(9 - i, f"http://a/{i}" if i else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, payload string")
    records = page_records(pages, "2026-01-01T00:00:00Z")
    write_archive(records, str(tmp_path / "archive"))
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 4
    back = read_archive(spark, str(tmp_path / "archive"))
    stored = {r["page_id"]: r for r in back.collect()}
    types = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in records.collect()}
    for i, text in enumerate(html):
        body = (text or "").encode()
        assert bytes(stored[9 - i]["payload"]) == body
        assert "sha1:" + base64.b32encode(sha1(body).digest()).decode() in stored[9 - i]["headers"]
    assert types[9] == ("revisit", 5) and types[7] == ("revisit", 6) and types[5] == ("response", None)
    export_warc(back, str(tmp_path / "warc"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in sorted(Path(tmp_path / "warc").glob("part-*")))
    sizes = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        sizes.append(size)
        data = rest[size + 4 :]
    assert sorted(sizes) == [0, 0, 0, 9, 16, 200000]
    write_archive(page_records(pages.limit(0), "2026-01-01T00:00:00Z"), str(tmp_path / "empty"))
    assert read_archive(spark, str(tmp_path / "empty")).count() == 0


def test_damaged_payloads_are_errors(spark, tmp_path):
    records = page_records(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), "2026-01-01T00:00:00Z")
    # Deliberately corrupted: the stored payload doesn't match its digest.
    write_archive(records.withColumn("payload", records["payload_key"].cast("binary")), str(tmp_path / "bad"))
    with pytest.raises(Exception, match="damaged or missing payload"):
        read_archive(spark, str(tmp_path / "bad")).collect()


def test_formats():
    # Made-up addresses and numbers.
    text = "Mail a.b@mail.example.com or +1 (803) 555-5351; 4111 1111 1111 1111, 10.0.0.255, 10.0.0.256, 4111111111111112"
    assert [k for k, _, _ in format_spans(text)] == ["email", "phone", "card", "ip"]
    assert format_spans("") == []


def test_formats_are_found_where_plain_patterns_find_them():
    rng = random.Random(4)
    plain = PATTERNS | {"ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")}
    for _ in range(20_000):
        text = "".join(rng.choice("a@.@1_ -+.b2") for _ in range(rng.randint(0, 25)))
        for kind, pattern in plain.items():
            assert list(places(kind, text)) == [m.span() for m in pattern.finditer(text)]
    # Long runs without a break take one look each.
    assert format_spans("a" * 1_000_000 + "@ " + "1" * 1_000_000 + " " + "0" * 9000 + ".0.0.1") == [("ip", 2_000_003, 2_009_009)]


def test_personal_data(spark, sf_mid, odd, none):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = learn_spans(docs)
    rows = find_personal_data(docs, model).collect()
    assert all(set(filter(None, r["base_spans"].split(","))) <= set(r["spans"].split(",")) for r in rows)
    found = find_personal_data(odd, model).collect()
    assert len(found) == len(ODD) and all(r["spans"] == "" for r in found)
    # A made-up address in a very long text.
    text = "word " * 20000 + "x.1@mail2.example.com"
    assert find_spans([text], model)[0][1] == [("email", 100000, 100021)]
    masked = mask_personal_data(spark.createDataFrame([(1, "to a@b.example now", "x", 1), *ODD], DOCS), model)
    assert masked.columns == odd.columns and masked.collect()[0]["text"] == "to <email> now"
    assert find_personal_data(none, None).count() == 0 and learn_spans(none) is None


def test_merkle_fingerprints(spark, none):
    text = " ".join(f"word{i} and{i % 7}." for i in range(400)).encode()
    changed = text.replace(b"word200 ", b"other ")
    one, other = fingerprint(text), fingerprint(changed)
    assert fingerprint(bytes(text)) == one != other
    assert likeness(one, one) == 1.0 and 0.95 < likeness(one, other) < 1.0 and 1 <= len(edits(one, other)) <= 3 and edits(one, one) == []
    assert likeness(one, fingerprint(b"Something else entirely, of other words.")) < 0.05
    texts = {3: "abc def " * 40, 1: None, 8: "é" * 50, 5: "short", 9: "words " * 3000}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], DOCS)
    order = sorted(texts, reverse=True)
    for row in compare_with_edits(docs).collect():
        own = texts[row["doc_id"]] or ""
        after = texts[order[(order.index(row["doc_id"]) + 1) % len(order)]] or ""
        third = len(own) // 3
        assert sha256(bytes(row["edited"])).hexdigest() == sha256((own[: len(own) - third] + after[:third]).encode()).hexdigest()
    assert compare_with_edits(none).count() == 0 and fingerprint_documents(none).count() == 0


@pytest.mark.parametrize("blocks", [None, 1, 42])
def test_next_texts_over_many_ranges(spark, none, blocks):
    # Many rows share an id or have none, so that ranges begin within them.
    ids = [*range(300), *[77] * 150, *[None] * 150, 2**62, 2**62 + 1, -5]
    docs = spark.createDataFrame([(i, f"text {n}", "x", 1) for n, i in enumerate(ids)], DOCS).repartition(7)
    rows = with_next_text(docs, blocks).collect()
    assert sorted(r["text"] for r in rows) == sorted(r["next_text"] for r in rows) == sorted(f"text {n}" for n in range(len(ids)))
    following = {r["text"]: r["next_text"] for r in rows}
    at, seen = f"text {ids.index(2**62 + 1)}", []
    for _ in ids:
        seen.append(ids[int(at.split()[1])])
        at = following[at]
    assert seen == sorted(ids, key=lambda i: (i is None, -(i or 0)))
    assert with_next_text(none, blocks).count() == 0


def test_registered_fingerprints_equal_plain_ones(spark, sf_small):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    rows = run_merkle_fingerprints(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own, following = texts[row["doc_id"]], texts[after[row["doc_id"]]]
        edited = own[: len(own) - len(own) // 3] + following[: len(own) // 3]
        assert (row["n_chars"], row["edited_sha256"]) == (len(own), sha256(edited.encode()).hexdigest())
        marks = [fingerprint(t.encode()) for t in (own, edited, following)]
        assert [row["fingerprint"], row["edited_fingerprint"]] == marks[:2]
        assert [row["near_edited"], row["near_next"]] == [likeness(marks[0], m) for m in marks[1:]]
