"""Near duplicates, repeated passages, benchmark passages and components against brute force, on made-up texts."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from tarmac.llm import repeated_passages
from tarmac.llm.components import connected_components
from tarmac.llm.decontaminate import find_benchmark_passages
from tarmac.llm.golay import codeword_keys
from tarmac.llm.near_duplicates import near_duplicate_components
from tarmac.llm.repeated_passages import remove_repeated_passages

DOCS = "doc_id long, text string"


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("alpha beta gamma delta rho tau Phi chi psi omega".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    """Copies, near copies, shared passages, repeated words, blanks and missing values."""
    base = words(400, 1)
    near = [*base[:200], "changed", *base[201:]]
    shared = words(70, 2)
    return [
        (5, " ".join(base)), (3, "\n".join(base)), (9, " ".join(near)), (4, None), (6, ""), (7, " \t\n"), (8, "one"), (10, "One two"),
        (11, " ".join([*words(30, 3), *shared, *words(20, 4)])), (12, " ".join([*words(7, 5), *shared, "end"])),
        (13, "same " * 300), (2, "same " * 120), (14, " ".join(words(9000, 6))), (15, "é ü ß " * 60), (None, " ".join(base)),
    ]


def test_words_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(0)
    some = rng.integers(0, 2**23, 3000)
    keys = codeword_keys(some)
    for bit in range(23):
        other = codeword_keys(some ^ (1 << bit))
        assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(keys, other, strict=True))


def test_components(spark):
    links = [(i, i + 1) for i in range(40, 90)] + [(7, 3), (3, 7), (5, 5), (100, 3), (200, 201), (None, 4)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 40 for i in range(40, 91)}, 3: 3, 7: 3, 100: 3, 200: 200, 201: 200}


def brute_fingerprint(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i : i + 3]) for i in range(len(parts) - 2)] or ([" ".join(parts)] if parts else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, odd_texts):
    texts = [*odd_texts, *((100 + i, " ".join([*words(3000, 8)[: 2900 + i]])) for i in range(90))]
    rows = near_duplicate_components(spark.createDataFrame([(*t, 1) for t in texts], DOCS + ", component_id int")).collect()
    marks = {i: brute_fingerprint(t) for i, t in texts if i is not None}
    component = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            least = min(component[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
            changed |= least < component[a]
            component[a] = min(component[a], least)
    assert len(rows) == len(texts)
    for row in rows:
        if row["doc_id"] is None:
            assert row["component_id"] == component[3]
        else:
            assert (int(row["fingerprint"], 16), row["component_id"]) == (marks[row["doc_id"]], component[row["doc_id"]])


def test_repeated_passages(spark, odd_texts):
    rows = remove_repeated_passages(spark.createDataFrame([(*t, 1) for t in odd_texts], DOCS + ", places int")).collect()
    assert len(rows) == len(odd_texts)
    found = {r["doc_id"]: r for r in rows}
    seen = set()
    for doc_id, text in sorted(odd_texts, key=lambda t: (t[0] is None, t[0])):
        parts = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(parts[i : i + 50]) for i in range(len(parts) - 49)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + 50)}
        seen.update(runs)
        kept = " ".join(w for i, w in enumerate(parts) if i not in gone)
        row = found[doc_id]
        assert (row["n_words"], row["n_removed"], row["kept_sha256"]) == (len(parts), len(gone), sha256(kept.encode()).hexdigest())
        assert row["kept"] == (kept if gone else None)


def test_benchmark_passages(spark, odd_texts):
    items = [(1, " ".join(words(60, 2)).upper()), (2, "one"), (3, None), (4, ""), (5, " ".join(words(40, 77))), (6, " ".join([*words(58, 2), "not", "there"]))]
    found = find_benchmark_passages(
        spark.createDataFrame([(*t, 1) for t in odd_texts], DOCS + ", similarity int"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    pairs = {(r["doc_id"], r["item_id"]): r for r in found}
    assert set(pairs) == {(11, 1), (12, 1), (11, 6), (12, 6), (8, 2), (10, 2)}
    assert pairs[11, 1]["start"] == 30 and pairs[11, 1]["words"] == 60 and pairs[11, 1]["similarity"] == 1.0
    assert 0.8 <= pairs[12, 6]["similarity"] < 1.0


@pytest.mark.parametrize("step", ["find_anchors", "extend_anchors"])
def test_settled_places_spread_over_all_buckets(spark, monkeypatch, step):
    """Many partitions, in each of which texts share a passage."""
    monkeypatch.setattr(repeated_passages, "_look_up", lambda packed, *_: packed)
    places = np.arange(60, dtype="<u4").tobytes()
    rows = [(i, i * 7919, " ".join(words(60, 1)), bytearray(places)) for i in range(320)]
    docs = spark.createDataFrame(rows, "doc_id long, text_id long, text string, places binary").repartition(16)
    packed = getattr(repeated_passages, step)(docs, 50, 8).filter("length(keys) = 0").select("bucket", "places").collect()
    sizes = Counter()
    for row in packed:
        sizes[row["bucket"]] += len(row["places"])
    assert len(sizes) == 8 and max(sizes.values()) < sum(sizes.values()) / 4


def shingle_counts(parts):
    return Counter(tuple(parts[i : i + 5]) for i in range(len(parts) - 4))


def test_edited_benchmark_passages(spark):
    """Every item with changed words that is still similar enough is found, as by comparing all windows."""
    rng = random.Random(12)
    opening = words(9, 500)  # shared by half of the items, as a question's set phrase is
    items = [(i, [*(opening if i % 2 else []), *words(rng.randrange(25, 90), 1000 + i)]) for i in range(300)]
    docs = []
    for i, parts in items:
        edited = list(parts)
        for place in rng.sample(range(len(parts)), rng.choice((1, 1, 2, 3))):
            edited[place] = "changed"
        docs.append((i, [*words(rng.randrange(9), 2000 + i), *edited, *words(rng.randrange(9), 3000 + i)]))
    docs.append((300, items[0][1][:-3]))
    expected = {}
    for (i, text), (j, item) in zip(docs, [*items, items[0]], strict=True):
        wanted = shingle_counts([w.lower() for w in item])
        for start in range(max(len(text) - len(item), 0) + 1):
            window = shingle_counts([w.lower() for w in text[start : start + len(item)]])
            similarity = (window & wanted).total() / (window | wanted).total()
            if similarity >= 0.8:
                expected[i, j] = max(similarity, expected.get((i, j), 0))
    assert len(expected) > 100
    found = find_benchmark_passages(
        spark.createDataFrame([(i, " ".join(t)) for i, t in docs], DOCS), spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == pytest.approx(expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicate_components(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert find_benchmark_passages(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
