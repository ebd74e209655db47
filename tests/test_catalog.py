import random
import unicodedata

import pytest
import plain_readers as ref
from row_helpers import  norm
from pyspark.sql import functions as F

from tarmac.functions.numeric import pretty_size
from tarmac.plans import  lineage
from tarmac.sources.tables import read_table


def test_size_boundaries(spark):
    df = spark.createDataFrame([(n,) for n in (0, 10239, 10240, 10485247, 10485248, 2**62)], "b long")
    got = [r[0] for r in df.select(F.expr(pretty_size("b"))).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "10239 kB", "10 MB", "4096 PB"]


def test_lineage_brute_force(spark, odd_dir, sf_mid):
    for d in (odd_dir, sf_mid):
        rows = ref.load(d)
        e = ref.edges(rows)
        assert set(map(tuple, lineage.run_lineage_edges(spark, d).collect())) == e
        want = ref.closure(e)
        got = {(r.upstream_fqn, r.downstream_fqn): r.hops for r in lineage.run_lineage_closure(spark, d).collect()}
        assert got == want
        cyc = {r.fqn: (r.group_id, r.group_size) for r in lineage.run_lineage_cycles(spark, d).collect()}
        expect_cyc = {}
        for (a, b) in want:
            if a == b:
                group = {y for (x, y) in want if x == a and (y, a) in want}
                expect_cyc[a] = (min(group), len(group))
        assert cyc == expect_cyc
        impact = {r.fqn: (r.n_downstream, r.n_direct, r.max_hops) for r in lineage.run_lineage_impact(spark, d).collect()}
        expect_impact = {}
        for (a, b), h in want.items():
            if a != b:
                n, direct, mx = expect_impact.get(a, (0, 0, 0))
                expect_impact[a] = (n + 1, direct + (h == 1), max(mx, h))
        assert impact == expect_impact


def test_lineage_closure_diamond_and_cycle(spark):
    # A made-up graph: a diamond a->b->d, a->c->d, and a cycle d->e->d.
    e = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("e", "d")],
                              "upstream_fqn string, downstream_fqn string")
    got = {(r[0], r[1]): r[2] for r in lineage.lineage_closure(e).collect()}
    assert got[("a", "d")] == 2 and got[("a", "e")] == 3 and got[("d", "d")] == 2 and got[("e", "e")] == 2
    assert ("b", "a") not in got and len(got) == 4 + 2 + 2 + 2 + 2


def test_unresolved_dependencies(spark, odd_dir):
    rows = ref.load(odd_dir)
    by_art = {}
    for n in ref.nodes(rows, latest_only=True):
        by_art.setdefault(n["artifact_id"], []).append(n)
    want = set()
    for ns in by_art.values():
        keys = {n["node_id"] for n in ns}
        for n in ns:
            for dep in n["depends_on"]:
                if dep not in keys:
                    want.add((n["project_name"], n["node_id"], dep))
    assert set(map(tuple, lineage.run_unresolved_dependencies(spark, odd_dir).collect())) == want


def test_lineage_pairs_never_pass_through_the_driver(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "upstream_fqn string, downstream_fqn string")
    marked = spark.createDataFrame([("a",)], "fqn string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        got = sorted(tuple(r) for r in lineage.personal_data_exposure(edges, marked).collect())
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert got == [("b", False, 1, 1), ("c", False, 1, 2), ("d", False, 1, 3)]


def test_personal_data_exposure_follows_every_path(spark, odd_dir, sf_mid):
    for d in (odd_dir, sf_mid):
        rows = ref.load(d)
        marked = {n["fqn"] for n in ref.nodes(rows, latest_only=True)
                  if n["resource_type"] in ("model", "source") and str(n["meta"].get("contains_pii")).lower() == "true"}
        for entity in read_table(spark, d, "catalog_entities").collect():
            if not entity.deleted and "PII.Sensitive" in (entity.tags or []):
                marked.add(entity.fqn)
        want = {}
        for (up, down), hops in ref.closure(ref.edges(rows)).items():
            if up in marked and up != down:
                n, least = want.get(down, (0, hops))
                want[down] = (n + 1, min(least, hops))
        got = lineage.run_personal_data_exposure(spark, d).collect()
        assert {(r.fqn, r.marked, r.n_origins, r.min_hops) for r in got} == {(k, k in marked, *v) for k, v in want.items()}
        assert len(got) == len(want)


def test_cyclic_core_keeps_cycles_and_the_paths_between_them(spark):
    pairs = [("in", "a"), ("a", "b"), ("b", "a"), ("b", "mid"), ("mid", "c"), ("c", "c"), ("c", "out"), ("out", "end")]
    edges = spark.createDataFrame(pairs, "upstream_fqn string, downstream_fqn string")
    assert set(map(tuple, lineage.cyclic_core(edges).collect())) == {("a", "b"), ("b", "a"), ("b", "mid"), ("mid", "c"), ("c", "c")}
    assert lineage.cyclic_core(edges.filter("upstream_fqn = 'in'")).count() == 0


def test_cycle_groups_of_dense_and_nested_graphs(spark):
    rng = random.Random(4)
    # Made-up graphs: one group in which everything depends on everything, a ring, loops and random edges.
    edges = {(f"k{i}", f"k{j}") for i in range(25) for j in range(25) if i != j}
    edges |= {(f"r{i}", f"r{(i + 1) % 12}") for i in range(12)} | {("k3", "r0"), ("self", "self"), ("r1", "self")}
    edges |= {(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(55)}
    reach = {a: {b for x, b in edges if x == a} for a, _ in edges}
    for _ in range(60):
        reach = {a: to | {c for b in to for c in reach.get(b, ())} for a, to in reach.items()}
    expected = {}
    for a, to in reach.items():
        if a in to:
            group = {b for b in to if a in reach.get(b, ())}
            expected[a] = (min(group), len(group))
    found = lineage.lineage_cycles(spark.createDataFrame(sorted(edges), "upstream_fqn string, downstream_fqn string"))
    assert {r.fqn: (r.group_id, r.group_size) for r in found.collect()} == expected
    assert lineage.lineage_cycles(spark.createDataFrame([("a", "b")], "upstream_fqn string, downstream_fqn string")).count() == 0
