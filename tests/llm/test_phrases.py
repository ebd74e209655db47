"""Phrases against a plain count of all of them, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm import phrases
from tarmac.llm.phrases import CountAutomaton, in_order, mine_phrases, run_phrases, unite

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        around[p[i:j]] = max(around[p[i:j]], a)
        found = []
        for p, a in often.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def texts(n, seed):
    rng = random.Random(seed)
    words = ["of", "the", "New", "york", "city", "a", "é", "x\0y", "of the", "new York City hall", " "] + [f"w{i}" for i in range(20)]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n"]
    return ["".join(rng.choice(words[: rng.choice([6, 31])]) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("small", [False, True], ids=["one range", "many ranges and shards"])
def test_phrases_equal_a_plain_count(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(phrases, "RANGE_WORDS", 300)
    rng = random.Random(1)
    rows = [(rng.choice(["en", "en", "de", "", None]), t) for t in texts(600, 2)] + [("en", None), (None, ""), ("xx", " . ")]
    docs = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, words int").repartition(6)
    for least, most in ((30, 2000), (5, 20)):
        found = sorted(tuple(r) for r in mine_phrases(docs, least, most).collect())
        assert found == plain(rows, least, most) and len(found) > 20
    assert mine_phrases(docs.limit(0)).count() == 0


def test_one_very_long_text(spark):
    text = " ".join(texts(2000, 4)).replace(".", " ") * 12
    assert len(text) > 2_000_000
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    assert sorted(tuple(r) for r in mine_phrases(docs).collect()) == plain([("en", text)], 30, 2000)


def test_automata_keep_and_add_counts():
    rng = np.random.default_rng(7)
    parts, total = [], Counter()
    for width in (1, 2, 4, 3):
        rows = rng.integers(1, 9, (3000, width)).astype(np.uint64)
        rows[np.arange(width) >= rng.integers(1, width + 1, 3000)[:, None]] = 0
        total.update(tuple(x for x in r if x) for r in rows.tolist())
        built = CountAutomaton.build(*in_order(rows, np.ones(3000, np.int64)))
        parts.append(CountAutomaton.from_bytes(built.to_bytes()))
    whole = unite(parts)
    found, counts = whole.phrases()
    assert {tuple(x for x in r if x): n for r, n in zip(found.tolist(), counts.tolist(), strict=True)} == total
    assert (whole.count(found) == counts).all()
    asked = rng.integers(0, 12, (5000, 4)).astype(np.uint64)
    asked[np.logical_or.accumulate(asked == 0, axis=1)] = 0
    asked = asked[asked[:, 0] > 0]
    assert whole.count(asked).tolist() == [total[tuple(x for x in r if x)] for r in asked.tolist()]
    # Equal continuations share their states.
    assert len(whole.labels[3]) < len({r[:4] for r in total if len(r) == 4})


def test_phrases_of_the_corpus(spark, sf_mid):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in run_phrases(spark, sf_mid).collect()) == plain(rows, 30, 2000)
