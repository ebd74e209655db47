"""Tables renamed since the last catalog sync, recognised by their columns.

A vanished entity is paired with a new one of the same database that has
nearly the same columns. Entities with exactly equal columns are paired by
rank. Others meet through their rarest columns: two column sets that are
similar enough share one of these, so no entity is compared with all others.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.rounds import written
from tarmac.session import fresh_path
from tarmac.sinks.publish import publish_table

PAIR = ["old_fqn", "new_fqn", "n_shared", "n_either"]


def _column_sets(entities: DataFrame) -> DataFrame:
    pairs = F.transform("columns", lambda c: F.struct(c["name"].alias("name"), c["data_type"].alias("data_type")))
    return entities.select("fqn", "database_name", F.array_sort(F.array_distinct(pairs)).alias("cols")).filter(F.size("cols") > 0)


def _equal_pairs(vanished: DataFrame, new: DataFrame) -> DataFrame:
    """The first vanished entity with the first new one of the same columns, the second with the second, and so on."""
    nth = F.row_number().over(Window.partitionBy("database_name", "cols").orderBy("fqn"))
    left, right = (side.withColumn("nth", nth).withColumnRenamed("fqn", name) for side, name in ((vanished, "old_fqn"), (new, "new_fqn")))
    size = F.size("cols").cast("long")
    return left.join(right, ["database_name", "cols", "nth"]).select("old_fqn", "new_fqn", size.alias("n_shared"), size.alias("n_either"))


def _similar_pairs(vanished: DataFrame, new: DataFrame, least: Decimal) -> DataFrame:
    """All pairs of one database whose shared columns are at least ``least`` of those that either has."""
    sides = vanished.withColumn("old", F.lit(True)).unionByName(new.withColumn("old", F.lit(False)))
    tokens = sides.select("fqn", "database_name", "old", "cols", F.explode("cols").alias("col"))
    uses = tokens.groupBy("database_name", "col").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("fqn", "old").orderBy("uses", "col"))
    size = F.size("cols")
    rare = tokens.join(uses, ["database_name", "col"]).withColumn("rank", rank).filter(F.col("rank") <= size - F.ceil(F.lit(least) * size) + 1)
    one = rare.filter("old").select("database_name", "col", F.col("fqn").alias("old_fqn"), F.col("cols").alias("old_cols"))
    two = rare.filter("not old").select("database_name", "col", F.col("fqn").alias("new_fqn"), F.col("cols").alias("new_cols"))
    met = one.join(two, ["database_name", "col"]).select("old_fqn", "new_fqn", "old_cols", "new_cols").distinct()
    shared = F.size(F.array_intersect("old_cols", "new_cols")).cast("long")
    met = met.withColumn("n_shared", shared).withColumn("n_either", F.size("old_cols") + F.size("new_cols") - F.col("n_shared"))
    return met.filter(F.col("n_shared") >= F.lit(least) * F.col("n_either")).select(*PAIR)


def _one_to_one(pairs: DataFrame) -> DataFrame:
    """Accept pairs from the most similar down, each entity once.

    A pair that comes first for both of its entities is accepted whatever
    happens elsewhere, so each round accepts all such pairs at once.
    """
    order = [F.desc(F.col("n_shared") / F.col("n_either")), "old_fqn", "new_fqn"]
    root, rounds = fresh_path(pairs.sparkSession, "renames"), 0
    left, count = written(pairs, f"{root}/left0")
    accepted = left.limit(0)
    while count:
        first = [F.row_number().over(Window.partitionBy(side).orderBy(*order)) == 1 for side in ("old_fqn", "new_fqn")]
        ranked = left.withColumn("a", first[0]).withColumn("b", first[1])
        taken, _ = written(ranked.filter("a and b").select(*PAIR), f"{root}/taken{rounds}")
        accepted, rounds = accepted.unionByName(taken), rounds + 1
        left = left.join(taken.select("old_fqn"), "old_fqn", "left_anti").join(taken.select("new_fqn"), "new_fqn", "left_anti")
        left, count = written(left.select(*PAIR), f"{root}/left{rounds}")
    return accepted


def renamed_tables(stored: DataFrame, snapshot: DataFrame, least: float = 0.8) -> DataFrame:
    """Return (old_fqn, new_fqn, n_shared, n_either, description, tags) for every recognised rename.

    ``stored`` holds the catalogued entities with their columns as of the last
    sync, ``snapshot`` the current ones. Both have fqn, database_name and
    columns; description and tags come from ``stored``. Columns are equal if
    name and type are. Entities without columns are never matched.
    """
    vanished = _column_sets(stored.join(snapshot, "fqn", "left_anti"))
    new = _column_sets(snapshot.join(stored, "fqn", "left_anti"))
    root = fresh_path(stored.sparkSession, "renames_equal")
    equal, _ = written(_equal_pairs(vanished, new), root)
    vanished = vanished.join(equal.select(F.col("old_fqn").alias("fqn")), "fqn", "left_anti")
    new = new.join(equal.select(F.col("new_fqn").alias("fqn")), "fqn", "left_anti")
    found = equal.unionByName(_one_to_one(_similar_pairs(vanished, new, Decimal(str(least)))))
    return found.join(stored.select(F.col("fqn").alias("old_fqn"), "description", "tags"), "old_fqn").select(*PAIR, "description", "tags")


def publish_renamed(stored: DataFrame, snapshot: DataFrame, name: str, least: float = 0.8) -> DataFrame:
    """Publish the stored catalog as ``name`` with every renamed entity under its new name; returns the renames.

    Descriptions, tags and all else that people added stay with the entity.
    """
    found, _ = written(renamed_tables(stored, snapshot, least), fresh_path(stored.sparkSession, "renamed_tables"))
    names = found.select(F.col("old_fqn").alias("fqn"), "new_fqn")
    moved = stored.join(names, "fqn", "left").withColumn("fqn", F.coalesce("new_fqn", "fqn")).drop("new_fqn")
    if "table_name" in moved.columns:
        current = snapshot.select("fqn", F.col("table_name").alias("now"))
        moved = moved.join(current, "fqn", "left").withColumn("table_name", F.coalesce("now", "table_name")).drop("now")
    publish_table(moved.select(stored.columns), name)
    return found
