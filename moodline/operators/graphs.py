"""Iterative graph algorithms implemented as joins and aggregations.

Each iteration is materialized, so lineage stays short and a lost executor costs at most one iteration. To avoid skew
from high-degree nodes, their links are partially aggregated before the shuffle and salted in joins.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from moodline.operators.rows import find_hot_keys, salted_join
from moodline.sources.folders import materialize, new_scratch_path

LINKS_PER_SHARD = 100_000

_STEPS_PER_PASS = 5


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.004,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``rank``, to a guaranteed relative ``tolerance``, and its ``incoming`` weight.

    ``links`` has one row per ``source`` and ``target``, with a ``weight``. The ranks are proportional to the solution
    of y = 1 + damping * P'y, which needs no separate term for dangling nodes. Only nodes with incoming links can
    differ from 1, so iteration is restricted to the links among them. The links of a node with a high out-degree are
    split into shards, and its value is replicated to each shard.
    """
    links = materialize(links, "links")
    nodes = materialize(_total_weights(links), "nodes")
    nodes = nodes.withColumn("shards", floor(col("outgoing") / links_per_shard) + 1)
    hot_keys = find_hot_keys(nodes.select("node", "outgoing"), links_per_shard)
    transitions = (
        salted_join(
            links.withColumnRenamed("source", "node"),
            nodes,
            "node",
            hot_keys,
            varying="target",
        )
        .withColumn("share", damping * col("weight") / col("outgoing"))
        .withColumn("shard", pmod(xxhash64("target"), "shards") + 1)
    )
    has_incoming = col("incoming") > 0
    initial_ranks = nodes.filter(has_incoming).select(
        "node", lit(1.0).alias("value"), "shards"
    )
    base = materialize(
        _add_inflows(initial_ranks, transitions.filter(~has_incoming), col("share")),
        "base",
    )
    inner_transitions = materialize(
        transitions.filter(has_incoming).select("node", "shard", "target", "share"),
        "flows",
    )

    ranks = nodes.join(
        _sum_neumann_series(base, inner_transitions, tolerance), "node", "left"
    ).fillna(1.0, ["value"])
    total = ranks.agg(F.sum("value")).scalar()
    return ranks.select("node", "incoming", (col("value") / total).alias("rank"))


def _total_weights(links: DataFrame) -> DataFrame:
    sources = links.select("source", "weight", lit(0))
    targets = links.select("target", lit(0), "weight")
    endpoints = sources.union(targets).toDF("node", "outgoing", "incoming")
    return endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming")
    )


def _sum_neumann_series(
    base: DataFrame, transitions: DataFrame, tolerance: float
) -> DataFrame:
    """Sum the series base + A base + A^2 base + ..., where A is the matrix defined by ``transitions``.

    All terms are positive. If no node's value grows by more than a fraction g in iteration n, the remaining relative
    error is at most n * g.
    """
    ranks = base
    for iteration in count(1):
        updated = ranks
        for _ in range(_STEPS_PER_PASS):
            replicated = updated.withColumn(
                "shard", explode(sequence(lit(1), "shards"))
            )
            updated = _add_inflows(
                base,
                transitions.join(replicated, ["node", "shard"]),
                col("share") * col("value"),
            )
        ranks = materialize(
            updated.join(ranks.select("node", col("value").alias("before")), "node"),
            "ranks",
        )
        max_growth = ranks.agg(F.max(col("value") / col("before") - 1)).first()[0]
        if iteration * (max_growth or 0.0) <= tolerance:
            return ranks.drop("before")


def _add_inflows(
    ranks: DataFrame, transitions: DataFrame, contribution: Column
) -> DataFrame:
    """Add the ``contribution`` of each transition to the value of its target node."""
    combined = ranks.select("node", "value", "shards").union(
        transitions.select("target", contribution, lit(1))
    )
    return combined.groupBy("node").agg(
        F.sum("value").alias("value"), F.max("shards").alias("shards")
    )


def connected_components(
    links: DataFrame, links_per_shard: int = LINKS_PER_SHARD
) -> DataFrame:
    """Label each linked ``node`` with its connected ``component``, given undirected links between ``a`` and ``b``.

    Uses randomized contraction: in each iteration, every node takes the lowest-hashing label among itself and its
    neighbours, and nodes with the same label are merged. This roughly halves even a path graph, so the iteration count
    is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Nodes with more
    than ``links_per_shard`` links are salted. These hot keys are recomputed each time, since merging creates new ones.
    """
    label_history = []
    links = materialize(_to_undirected(links), "links")
    while (link_count := links.count()) or not label_history:
        node_stats = materialize(
            _min_neighbour_labels(links, seed=len(label_history)), "names"
        )
        hot_keys = (
            find_hot_keys(node_stats.select("node", "links"), links_per_shard)
            if link_count > links_per_shard
            else []
        )
        labels = node_stats.drop("links")
        label_history.append((labels, hot_keys))
        for endpoint, other in (("a", "b"), ("b", "a")):
            links = salted_join(
                links,
                labels.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                hot_keys,
                varying=other,
            )
        links = materialize(
            _to_undirected(links.select("new_a", "new_b").toDF("a", "b")), "links"
        )

    components, _ = label_history.pop()
    for labels, hot_keys in reversed(label_history):
        # Only a node and its neighbours can take its label, so the skewed labels are the same hot keys.
        joined = salted_join(
            labels,
            components.toDF("name", "final"),
            "name",
            hot_keys,
            varying="node",
            how="left",
        )
        components = joined.select("node", coalesce("final", "name").alias("name"))
    return components.toDF("node", "component")


def _to_undirected(links: DataFrame) -> DataFrame:
    without_self_loops = links.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _min_neighbour_labels(links: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    )
    candidates = links.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["name"].alias("name"), F.count("*").alias("links")
    )


def bfs_through_groups(
    groups: DataFrame, seeds: DataFrame, links_per_shard: int = LINKS_PER_SHARD
) -> DataFrame:
    """Return each ``node`` reachable from the seeds with its distance in ``hops``. A group's ``nodes`` are adjacent.

    Each iteration joins the frontier to its groups and then to their members, so groups are never expanded into pairs.
    Only the last two levels need checking for visited nodes. The search ends when the frontier is empty.
    Visited groups cannot yield new nodes, so they are pruned once they make up over half of the remaining rows.
    """
    group_id = unhex(sha2(to_json(sort_array("nodes")), 256))
    multi_node_groups = groups.filter(size("nodes") > 1).select(
        group_id.alias("group"), "nodes"
    )
    members = materialize(
        multi_node_groups.select("group", explode("nodes").alias("node")).distinct(),
        "members",
    )
    hot_keys = find_hot_keys(members.groupBy("node").count(), links_per_shard)

    spark = groups.sparkSession
    levels_dir = new_scratch_path(spark, "levels")
    levels = []

    def add_level(nodes: DataFrame) -> None:
        path = f"{levels_dir}/hops={len(levels)}"
        nodes.write.parquet(path)
        levels.append(spark.read.schema(nodes.schema).parquet(path))

    add_level(seeds.distinct())
    remaining_rows = members.count()
    visited_groups = []
    visited_rows = 0
    while not levels[-1].isEmpty():
        if 2 * visited_rows > remaining_rows:
            members = materialize(
                members.join(
                    reduce(DataFrame.union, visited_groups), "group", "left_anti"
                ),
                "members",
            )
            remaining_rows = members.count()
            visited_groups = []
            visited_rows = 0
        frontier_members = salted_join(
            members, levels[-1], "node", hot_keys, varying="group", how="left_semi"
        )
        frontier_groups = materialize(frontier_members.select("group"), "groups")
        neighbours = (
            members.join(frontier_groups, "group", "left_semi")
            .select("node")
            .distinct()
        )
        add_level(
            neighbours.join(reduce(DataFrame.union, levels[-2:]), "node", "left_anti")
        )
        visited_groups = [*visited_groups, frontier_groups]
        visited_rows = visited_rows + frontier_groups.count()
    return spark.read.schema(f"{seeds.schema.toDDL()}, hops int").parquet(levels_dir)
