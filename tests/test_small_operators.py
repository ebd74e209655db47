from pyspark.sql import functions as F

from tarmac.operators.update import update_where


def test_update_where_evaluates_predicate_on_old_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, v string")
    table, changed = update_where(df, F.col("v") == "a", {"v": F.lit("b"), "k": F.col("k") + 10})
    assert sorted(map(tuple, table.collect()), key=str) == sorted([(11, "b"), (2, "b"), (3, None)], key=str)
    assert [tuple(r) for r in changed.collect()] == [(11, "b")]


def test_top_k_by_group_max_with_a_hot_key(spark):
    from decimal import Decimal

    from tarmac.operators.ordering import top_k_by_group_max

    # Made-up rows: key 0 holds the largest values many times over, so the
    # top rows alone never show k distinct keys.
    hot = spark.range(5000).select(F.lit(0).cast("long").alias("k"), (F.lit(1000) + F.col("id") % 7).cast("decimal(8,1)").alias("v"))
    rest = spark.range(1, 400).select(F.col("id").alias("k"), (F.col("id") % 50).cast("decimal(8,1)").alias("v"))
    df = hot.unionByName(rest)
    got = [tuple(r) for r in top_k_by_group_max(df, "k", "v", 10).collect()]
    exact = [tuple(r) for r in df.groupBy("k").agg(F.max("v").alias("v")).orderBy(F.desc("v"), F.asc("k")).limit(10).collect()]
    assert got == exact
    assert got[0] == (0, Decimal("1006.0"))
