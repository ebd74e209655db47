"""Merkle manifest of a dataset: one root for all rows, and a proof for each.

The rows of every group form a binary tree in the order of their keys, and the
groups' roots form another on top. Every node carries the interval of leaf
ranks that it covers. Trees grow in bands of ``BAND`` levels: nodes whose
intervals fall into the same bucket of a band share one small block, in which
the rest of a parent's interval, without that of a node, is the node's
sibling. Ancestors in the bands above are attached by joining each interval
to the bucket that contains it. So a row takes part in one join, whatever the
height of its tree, and no task sees more than a block of a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import corpus_table, crc_fold, join_small, staged

BAND = 6  # levels of a tree that grow at once, so a block has at most 64 nodes
STEPS = "array<struct<left: boolean, digest: string>>"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(fields: list[str | Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value; null is a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""

    def climb(below: Column, step: Column) -> Column:
        other = F.coalesce(step["digest"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(other, below)).otherwise(F.concat(below, other)), 256)

    return F.aggregate(steps, digest, climb)


def rank_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``lo``, a row's rank in its group from 0, and ``n``, the rows of the group.

    The table is cut into ranges of neighbours. Only the number of rows that
    each range holds of a group is summed up over all ranges.
    """
    rows = staged(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("seat", F.monotonically_increasing_id()), "seats")
    part = F.shiftright("seat", 33)
    sizes = rows.groupBy(group, part.alias("part")).agg(F.min("seat").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("size").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"))
    ranked = join_small(rows.withColumn("part", part), staged(starts, "range_starts"), [group, "part"], "inner")
    return ranked.withColumn("lo", F.col("seat") + F.col("shift")).drop("seat", "part", "shift")


def grow_block(digests: list[str], levels: int) -> tuple[str, list[list[dict | None]]]:
    """The top of a block of neighbouring nodes, and each node's siblings on the way up."""
    steps: list[list[dict | None]] = [[] for _ in digests]
    level = [(i, i + 1, digest) for i, digest in enumerate(digests)]
    for _ in range(levels):
        parents = []
        for first in range(0, len(level), 2):
            run = level[first : first + 2]
            parents.append((run[0][0], run[-1][1], sha256("".join(node[2] for node in run).encode()).hexdigest()))
            for lo, hi, _ in run:
                # What the parent covers beside this node is its sibling, if there is one.
                rest = [(other < lo, digest) for other, _, digest in run if other != lo] or [(False, None)]
                for below in range(lo, hi):
                    steps[below].append({"left": rest[0][0], "digest": rest[0][1]})
        level = parents
    return level[0][2], steps


def _grow_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 200):
            out = []
            for block in batch.slice(start, 200).to_pylist():
                nodes = sorted(block["nodes"], key=lambda node: node["lo"])
                top, steps = grow_block([node["digest"] for node in nodes], min(BAND, (block["width"] - 1).bit_length()))
                for i, node in enumerate(nodes):
                    out.append({"tree": block["tree"], "lo": node["lo"], "n": block["n"], "steps": steps[i], "top": None if i else top})
            yield pa.RecordBatch.from_pylist(out, pa.schema(_GROWN))


_GROWN = [
    ("tree", pa.string()),
    ("lo", pa.int64()),
    ("n", pa.int64()),
    ("steps", pa.list_(pa.struct([("left", pa.bool_()), ("digest", pa.string())]))),
    ("top", pa.string()),
]


def grow_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build one tree for each ``tree`` of the leaves (tree, lo, n, digest).

    Returns the leaves' siblings up to the root of their tree (tree, lo,
    steps), and the roots (tree, digest).
    """
    most = leaves.agg(F.max("n")).first()[0] or 1
    bands, nodes = [], leaves
    for height in range(0, max((most - 1).bit_length(), 1), BAND):
        # How many nodes of this band's lowest level the tree has.
        width = F.ceil(F.col("n") / F.lit(float(1 << height))).alias("width")
        blocks = nodes.groupBy("tree", "n", F.shiftright("lo", height + BAND).alias("bucket")).agg(F.collect_list(F.struct("lo", "digest")).alias("nodes"))
        grown = blocks.select("tree", "n", width, "nodes").mapInArrow(_grow_blocks, f"tree string, lo long, n long, steps {STEPS}, top string")
        bands.append((height, staged(grown, "manifest_band")))
        nodes = bands[-1][1].filter("top is not null").select("tree", "lo", "n", F.col("top").alias("digest"))
    roots = nodes.select("tree", "digest")
    height, paths = bands.pop()
    paths = paths.select("tree", "lo", "steps")
    while bands:
        # The node above contains all intervals that begin in its bucket.
        above = paths.select("tree", F.shiftright("lo", height).alias("bucket"), F.col("steps").alias("upper"))
        below, grown = bands.pop()
        joined = grown.withColumn("bucket", F.shiftright("lo", height)).join(above, ["tree", "bucket"])
        height, paths = below, joined.select("tree", "lo", F.concat("steps", "upper").alias("steps"))
    return paths, roots


def dataset_manifest(leaves: DataFrame, group: str = "lang", key: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps``, the siblings from leaf to root, to every row.

    Rows without a key come first in their group, equal keys follow the
    order of their digests, and rows without a group form the first group.
    The given columns must not be named ``tree``, ``lo``, ``n`` or as those added.
    """
    leaves = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")))
    ranked = staged(rank_rows(leaves, "tree", [key, digest]), "ranked_leaves")
    paths, subroots = grow_trees(ranked.select("tree", "lo", "n", F.col(digest).alias("digest")))
    subroots = staged(subroots, "subroots").withColumnRenamed("digest", "subroot")
    tops = staged(rank_rows(subroots.withColumn("forest", F.lit("")), "forest", ["tree"]), "ranked_subroots")
    upper, roots = grow_trees(tops.select(F.col("forest").alias("tree"), "lo", "n", F.col("subroot").alias("digest")))
    tops = tops.select("tree", "lo", "subroot", "forest").join(upper.select("lo", F.col("steps").alias("upper")), "lo").drop("lo")
    tops = tops.join(roots.select(F.col("tree").alias("forest"), F.col("digest").alias("root")), "forest").drop("forest")
    found = join_small(ranked.join(paths, ["tree", "lo"]), staged(tops, "tops"), "tree", "inner")
    return found.withColumn("steps", F.concat("steps", "upper")).drop("tree", "lo", "n", "upper")


def run_dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against rows of which about a seventh were changed."""
    docs = corpus_table(spark, data_dir, "documents")
    changed = F.when(crc_fold("doc_id", 7) == 0, F.col("n_chars").cast("long") + 1).otherwise(F.col("n_chars"))
    claimed = row_digest([changed if f == "n_chars" else f for f in FIELDS])
    leaves = docs.select("doc_id", "lang", row_digest(FIELDS).alias("leaf"), F.when(crc_fold("doc_id", 7) == 0, claimed).alias("claimed"))
    found = dataset_manifest(staged(leaves, "leaves"))
    found = found.withColumn("folded_root", fold(F.coalesce("claimed", "leaf"), F.col("steps")))
    proof = F.sha2(F.array_join(F.col("steps.digest"), ""), 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
