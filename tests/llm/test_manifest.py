"""The manifest against a plain tree that is built level by level, on made-up rows."""

import random
import zlib
from hashlib import sha256

import pytest

from tarmac.llm.manifest import FIELDS, dataset_manifest, fold, row_digest, run_dataset_manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def plain_tree(level):
    """The root and each leaf's siblings with their side."""
    at, steps = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            steps[i].append((other < place, level[other] if other < len(level) else None))
            at[i] = place // 2
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], steps


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))):
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf(r) for r in groups[g]]) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names])
    out = []
    for g, above in zip(names, upper, strict=True):
        for row, steps in zip(groups[g], trees[g][1], strict=True):
            out.append((row["doc_id"], leaf(row), trees[g][0], root, [*steps, *above]))
    return out


def found(docs):
    rows = dataset_manifest(docs.withColumn("leaf", row_digest(FIELDS))).collect()
    return [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [(s["left"], s["digest"]) for s in r["steps"]]) for r in rows]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, upper_text string"


@pytest.mark.parametrize("sizes", [(1,), (2, 3), (1, 64, 65), (4097, 5, 130, 0, 1)], ids=str)
def test_manifest_equals_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    rows = [(rng.randrange(10**6), None if i % 7 == 0 else "s", [None, "en", "é", "de", "z"][g], i, f"tëxt {i}", "x") for g, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(found(docs), key=str) == sorted(expected([r.asDict() for r in docs.collect()]), key=str)


def test_missing_and_repeated_keys(spark):
    rows = [(None, None, None, None, None, None), (None, "s", None, 1, "", None), (4, "s", "en", 1, "a", None), (4, "s", "en", 1, "a", None), (4, "s", "en", 2, "b", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(found(docs), key=str) == sorted(expected([r.asDict() for r in docs.collect()]), key=str)
    assert found(docs.limit(0)) == []


def test_only_unchanged_rows_verify(spark, sf_small):
    docs = [r.asDict() for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    plain = {row[0]: row for row in expected(docs)}
    rows = run_dataset_manifest(spark, sf_small).collect()
    assert len(rows) == len(docs)
    for row in rows:
        _, digest, subroot, root, steps = plain[row["doc_id"]]
        assert (row["leaf"], row["subroot"], row["root"]) == (digest, subroot, root)
        assert row["proof_sha256"] == h(*(d for _, d in steps if d))
        assert row["verified"] == (zlib.crc32(str(row["doc_id"]).encode()) % 7 != 0) == (row["folded_root"] == root)
    # A folded root follows from the changed leaf and the original siblings.
    changed = next(r for r in docs if zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0)
    top = leaf(changed | {"n_chars": changed["n_chars"] + 1})
    for left, digest in plain[changed["doc_id"]][4]:
        top = h(digest, top) if left else h(top, digest or "")
    assert next(r for r in rows if r["doc_id"] == changed["doc_id"])["folded_root"] == top


def test_folding_nothing_gives_the_leaf(spark):
    row = spark.range(1).selectExpr("'ab' as leaf", "cast(array() as array<struct<left: boolean, digest: string>>) as steps")
    assert row.select(fold(row["leaf"], row["steps"])).first()[0] == "ab"
