import random

from tarmac.plans.renames import publish_renamed, renamed_tables

SCHEMA = "fqn string, database_name string, description string, tags array<string>, columns array<struct<ordinal:int,name:string,data_type:string>>"


def entity(rng, side, i):
    # Made-up tables of few kinds, some of them with a column more or less.
    kind = rng.randrange(12)
    names = [f"c{kind}_{k}" for k in range(kind)] + ["id"] * (kind % 3) + rng.choices(["a", "b", "id"], k=rng.randrange(3))
    return (f"{side}{i}" if i % 4 else f"same{i}", rng.choice("xy"), f"about {i}", [f"t{i}"], [(n, c, "int") for n, c in enumerate(names)])


def plain(stored, snapshot, least):
    old = {r[0] for r in stored}
    new = {r[0] for r in snapshot}
    pairs = []
    for a in stored:
        for b in snapshot:
            one, two = ({(c[1], c[2]) for c in r[4]} for r in (a, b))
            if a[0] not in new and b[0] not in old and a[1] == b[1] and one and two and len(one & two) >= least * len(one | two):
                pairs.append((-len(one & two) / len(one | two), a[0], b[0], len(one & two), len(one | two), a[2], a[3]))
    taken, out = set(), []
    for _, a, b, *rest in sorted(pairs):
        if a not in taken and b not in taken:
            taken |= {a, b}
            out.append((a, b, *rest))
    return sorted(out)


def test_renames_equal_a_plain_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    stored, snapshot = ([entity(rng, side, i) for i in range(120)] for side in ("old", "new"))
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (stored, snapshot)]
    for least in (0.8, 0.5):
        found = sorted(tuple(r) for r in renamed_tables(*frames, least).collect())
        assert found == plain(stored, snapshot, least) and len(found) > 20
    assert renamed_tables(frames[0].limit(0), frames[1]).count() == 0


def test_the_catalog_keeps_texts_under_the_new_name(spark):
    columns = [(1, "id", "int"), (2, "name", "text")]
    stored = spark.createDataFrame([("d.old", "d", "Customers", ["pii"], columns), ("d.gone", "d", "Gone", None, [(1, "z", "int")])], SCHEMA)
    snapshot = spark.createDataFrame([("d.new", "d", None, None, columns)], SCHEMA)
    publish_renamed(stored, snapshot, "renames_test.entities")
    assert {(r.fqn, r.description) for r in spark.table("renames_test.entities").collect()} == {("d.new", "Customers"), ("d.gone", "Gone")}
