"""Table lineage from build manifests: edges, reachability, impact and cycles.

The closure is a breadth-first expansion run as Spark joins: each round
joins the newest frontier of (upstream, downstream) pairs with the edges,
drops pairs already reached (anti-join), and writes the survivors as a table
under the shared checkpoint folder, so each round is computed once and the
plan never grows with the depth. Its joins are shuffled: a broadcast would send
the pairs through the driver in every round. It
ends when a round adds nothing, which always happens because the set of
pairs is finite; diamonds and cycles just stop contributing new pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.rounds import written
from tarmac.plans.sync_config import DEFAULT_SYNC, SyncConfig
from tarmac.session import fresh_path
from tarmac.sources.artifacts import manifest_nodes, resolved_fqn
from tarmac.sources.tables import read_table

EDGE_NODE_TYPES = ["model", "source"]
PERSONAL_TAG = "PII.Sensitive"


def lineage_edges(nodes: DataFrame, cfg: SyncConfig = DEFAULT_SYNC) -> DataFrame:
    """One (upstream_fqn, downstream_fqn) per model dependency on a model or source.

    ``nodes`` are the nodes of the latest manifest per project. A dependency
    resolves only within its own manifest; tests make no edges, and ids that
    resolve to nothing are reported by ``unresolved_dependencies``.
    """
    named = nodes.filter(F.col("resource_type").isin(EDGE_NODE_TYPES)).select(
        "artifact_id", F.col("node_id").alias("dep_id"), resolved_fqn(cfg.service).alias("upstream_fqn")
    )
    deps = nodes.filter(F.col("resource_type") == "model").select(
        "artifact_id",
        resolved_fqn(cfg.service).alias("downstream_fqn"),
        F.explode("depends_on").alias("dep_id"),
    )
    return (
        deps.join(named.hint("merge"), ["artifact_id", "dep_id"], "inner")
        .select("upstream_fqn", "downstream_fqn")
        .filter(F.col("upstream_fqn").isNotNull() & F.col("downstream_fqn").isNotNull())
        .distinct()
    )


def unresolved_dependencies(nodes: DataFrame) -> DataFrame:
    """(project_name, node_id, missing_id) for dependencies naming no node of the manifest."""
    deps = nodes.select("artifact_id", "project_name", "node_id", F.explode("depends_on").alias("missing_id"))
    known = nodes.select("artifact_id", F.col("node_id").alias("missing_id"))
    return (
        deps.join(known, ["artifact_id", "missing_id"], "left_anti")
        .select("project_name", "node_id", "missing_id")
        .distinct()
    )


EDGE_SCHEMA = "a string, b string"
PAIR_SCHEMA = "u string, v string, hops int"


def lineage_closure(edges: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Every pair joined by a directed path, with the shortest number of hops.

    A node on a cycle pairs with itself at the length of its shortest cycle.
    With ``origins`` (a column ``fqn``), only pairs that start at one of them
    are built.
    """
    spark = edges.sparkSession
    root = fresh_path(spark, "lineage_closure")
    e, _ = written(
        edges.select(F.col("upstream_fqn").alias("a"), F.col("downstream_fqn").alias("b")).distinct(), f"{root}/edges", EDGE_SCHEMA
    )
    hops = 1
    first = e if origins is None else e.join(origins.select(F.col("fqn").alias("a")).hint("merge"), "a", "left_semi")
    frontier, added = written(
        first.select(F.col("a").alias("u"), F.col("b").alias("v"), F.lit(hops).alias("hops")), f"{root}/h{hops}", PAIR_SCHEMA
    )
    while added:
        reached = spark.read.schema(PAIR_SCHEMA).parquet(*[f"{root}/h{h}" for h in range(1, hops + 1)]).select("u", "v")
        hops += 1
        step = (
            frontier.join(e.hint("merge"), frontier["v"] == e["a"])
            .select(frontier["u"].alias("u"), e["b"].alias("v"))
            .distinct()
            .join(reached.hint("merge"), ["u", "v"], "left_anti")
        )
        frontier, added = written(step.withColumn("hops", F.lit(hops)), f"{root}/h{hops}", PAIR_SCHEMA)
    out = spark.read.schema(PAIR_SCHEMA).parquet(*[f"{root}/h{h}" for h in range(1, hops + 1)])
    return out.select(
        F.col("u").alias("upstream_fqn"), F.col("v").alias("downstream_fqn"), F.col("hops").cast("int").alias("hops")
    )


def lineage_impact(closure: DataFrame) -> DataFrame:
    """Per upstream: distinct dependants (itself excluded), direct ones, deepest chain."""
    others = closure.filter(F.col("upstream_fqn") != F.col("downstream_fqn"))
    return others.groupBy(F.col("upstream_fqn").alias("fqn")).agg(
        F.count(F.lit(1)).alias("n_downstream"),
        F.count_if(F.col("hops") == 1).alias("n_direct"),
        F.max("hops").alias("max_hops"),
    )


def cyclic_core(edges: DataFrame) -> DataFrame:
    """The edges left after removing, again and again, those that can't lie on a cycle.

    An edge goes when nothing leads to its start or nothing leaves its end.
    Only cycles and the paths between them remain, so the closure of the
    result holds every pair that is reachable both ways, and few others.
    """
    root = fresh_path(edges.sparkSession, "cyclic_core")
    kept, count = written(
        edges.select(F.col("upstream_fqn").alias("a"), F.col("downstream_fqn").alias("b")).distinct(), f"{root}/0", EDGE_SCHEMA
    )
    before, step = -1, 0
    while count and count != before:
        before, step = count, step + 1
        inner = kept.join(kept.select(F.col("b").alias("a")), "a", "left_semi").join(
            kept.select(F.col("a").alias("b")), "b", "left_semi"
        )
        kept, count = written(inner.select("a", "b"), f"{root}/{step}", EDGE_SCHEMA)
    return kept.select(F.col("a").alias("upstream_fqn"), F.col("b").alias("downstream_fqn"))


def _settle(values: DataFrame, spread: Callable[[DataFrame], DataFrame], root: str, name: str, schema: str) -> DataFrame:
    """Apply ``spread`` until it changes no row; each round is written once."""
    last, rounds = None, 0
    while True:
        seen = Observation()
        path = f"{root}/{name}{rounds}"
        values.observe(seen, F.count("*").alias("rows"), F.sum(F.xxhash64(*values.columns).cast("decimal(38,0)")).alias("sum")).write.parquet(path)
        values = values.sparkSession.read.schema(schema).parquet(path)
        if seen.get == last:
            return values
        last, rounds = seen.get, rounds + 1
        values = spread(values)


def lineage_cycles(edges: DataFrame) -> DataFrame:
    """Nodes on a directed cycle, with their strongly connected group (fqn, group_id, group_size).

    Every node takes the colour of the smallest node that leads to it. Of the
    nodes with one colour, those that lead back to the node that gave it form
    a group. The others can only be in groups with nodes of their own colour,
    so the rest of the edges is coloured anew until none is left. No step
    holds more rows than there are edges.
    """
    spark = edges.sparkSession
    root = fresh_path(spark, "lineage_cycles")
    loops = edges.filter("upstream_fqn = downstream_fqn").select(F.col("upstream_fqn").alias("x")).distinct()
    rest, count = written(cyclic_core(edges).select(F.col("upstream_fqn").alias("a"), F.col("downstream_fqn").alias("b")), f"{root}/rest0", EDGE_SCHEMA)
    groups, rounds = [], 0
    while count:
        links, here = rest, f"{root}/{rounds}"

        def colour(nodes: DataFrame) -> DataFrame:
            given = nodes.join(links, nodes["x"] == links["a"]).select(F.col("b").alias("x"), "colour")
            return nodes.unionByName(given).groupBy("x").agg(F.min("colour").alias("colour"))

        nodes = links.select(F.explode(F.array("a", "b")).alias("x")).distinct().withColumn("colour", F.col("x"))
        coloured = _settle(nodes, colour, here, "colours", "x string, colour string")
        # Only edges within one colour can lie on a cycle.
        inner = links.join(coloured.select(F.col("x").alias("a"), "colour"), "a").join(
            coloured.select(F.col("x").alias("b"), F.col("colour").alias("same")), "b"
        )
        inner, _ = written(inner.filter("colour = same").select("a", "b", "colour"), f"{here}/inner", "a string, b string, colour string")

        def lead_back(found: DataFrame) -> DataFrame:
            more = inner.join(found.select(F.col("x").alias("b")), "b").select(F.col("a").alias("x"), "colour")
            return found.unionByName(more).distinct()

        found = _settle(coloured.filter("x = colour"), lead_back, here, "groups", "x string, colour string")
        groups.append(found)
        left = inner.join(found.select(F.col("x").alias("a")), "a", "left_anti").join(found.select(F.col("x").alias("b")), "b", "left_anti")
        left = cyclic_core(left.select(F.col("a").alias("upstream_fqn"), F.col("b").alias("downstream_fqn")))
        rounds += 1
        rest, count = written(left.select(F.col("upstream_fqn").alias("a"), F.col("downstream_fqn").alias("b")), f"{root}/rest{rounds}", EDGE_SCHEMA)
    members = reduce(DataFrame.unionByName, groups, spark.createDataFrame([], "x string, colour string"))
    sizes = members.groupBy("colour").agg(F.count("*").alias("group_size"))
    found = members.join(sizes, "colour").join(loops.withColumn("loop", F.lit(True)), "x", "left").filter("group_size > 1 or loop")
    return found.select(F.col("x").alias("fqn"), F.col("colour").alias("group_id"), "group_size")


def marked_personal(nodes: DataFrame, entities: DataFrame, cfg: SyncConfig = DEFAULT_SYNC) -> DataFrame:
    """Distinct ``fqn`` of everything declared or tagged as holding personal data.

    A model or source node declares it with the meta value ``contains_pii``;
    a live catalog entity carries the tag ``PII.Sensitive``.
    """
    declared = nodes.filter(
        F.col("resource_type").isin(list(cfg.node_types)) & (F.lower(F.try_element_at("meta", F.lit("contains_pii"))) == "true")
    ).select(resolved_fqn(cfg.service).alias("fqn"))
    tagged = entities.filter(~F.col("deleted") & F.array_contains("tags", PERSONAL_TAG)).select("fqn")
    return declared.unionByName(tagged).filter("fqn is not null").distinct()


def personal_data_exposure(edges: DataFrame, marked: DataFrame) -> DataFrame:
    """Models that draw on marked data, directly or through others.

    Per model: whether it is marked itself, how many other marked nodes lead
    to it and the fewest hops to one. Paths are followed from marked nodes
    only, so the work depends on what they reach, not on the whole graph.
    """
    marked, _ = written(marked.select("fqn").distinct(), fresh_path(edges.sparkSession, "marked"), "fqn string")
    found = (
        lineage_closure(edges, marked)
        .filter("upstream_fqn <> downstream_fqn")
        .groupBy(F.col("downstream_fqn").alias("fqn"))
        .agg(F.count("*").alias("n_origins"), F.min("hops").alias("min_hops"))
    )
    return found.join(marked.withColumn("marked", F.lit(True)).hint("merge"), "fqn", "left").select(
        "fqn", F.coalesce("marked", F.lit(False)).alias("marked"), "n_origins", "min_hops"
    )


def _latest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_nodes(read_table(spark, data_dir, "artifacts"), latest_only=True)


def run_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage_edges(_latest_nodes(spark, data_dir))


def run_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage_closure(run_lineage_edges(spark, data_dir))


def run_lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage_impact(run_lineage_closure(spark, data_dir))


def run_lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage_cycles(run_lineage_edges(spark, data_dir))


def run_unresolved_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return unresolved_dependencies(_latest_nodes(spark, data_dir))


def run_personal_data_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = _latest_nodes(spark, data_dir)
    return personal_data_exposure(lineage_edges(nodes), marked_personal(nodes, read_table(spark, data_dir, "catalog_entities")))
