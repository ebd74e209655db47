"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.texts import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every linked node; the component is its smallest node.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and loops
    don't matter, and links with a null end are ignored. Large-star and
    small-star steps alternate: each node hands its neighbours over to the
    smallest node it knows, until every link points at the smallest node of
    its component. A step is an aggregation and a join, so no neighbour list
    is ever held in memory, and the number of steps grows with the logarithm
    of the longest chain.
    """
    links = staged(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hand_over(both, "b > a")
        small = staged(_hand_over(large, "true"), "links")
        if _summary(small) == _summary(links):
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                small.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        links = small


def _hand_over(links: DataFrame, which: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` (those that ``which`` selects), and ``a``, to their smallest node."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.filter(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.unionByName(own).filter("a > b").distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(a, b) % 1000003"))).first())
