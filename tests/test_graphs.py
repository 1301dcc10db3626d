"""Tests for the graph algorithms, checked against exact solutions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from moodline.operators import graphs
from moodline.operators.rows import find_hot_keys, salted_join
from moodline.plans.networks import retweet_influence
from moodline.sources.tables import read_table
from tests.compare import to_records, to_sorted_tuples
from tests.plain_python import body


def compute_exact_pagerank(edges: Counter) -> dict:
    node_index = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge})
    }
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in edges.items():
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(num_nodes) - 0.85 * transitions.T,
                np.full(num_nodes, 0.15) / num_nodes,
            ),
        )
    )


def test_pagerank_converges_on_hub_cycle_and_chain(frame):
    edges = Counter(
        [(leaf, 0) for leaf in range(100, 400)]
        + [(0, 1), (1, 0), (2, 0), (2, 0), (2, 3), (30, 29)]
    )
    edges.update((node, node + 1) for node in range(3, 30))
    edges.update((1, leaf) for leaf in range(100, 110))
    edges_df = frame(
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in edges.items()],
    )
    ranks = graphs.page_rank(edges_df, links_per_shard=2)
    assert {node: rank for node, _, rank in to_sorted_tuples(ranks)} == pytest.approx(
        compute_exact_pagerank(edges), rel=0.005
    )


def test_retweet_influence_matches_pagerank_of_deduplicated_statuses(spark, data_dir):
    seen_ids, edges = set(), Counter()
    for status in to_records(read_table(spark, data_dir, "statuses").orderBy("seq")):
        rt_match = re.match(r"RT @(\w+): ", body(status) or "", re.ASCII)
        author = (status["user"] or {}).get("screen_name")
        if (
            status["id_str"] not in seen_ids
            and rt_match
            and author is not None
            and author.lower() != rt_match[1].lower()
        ):
            edges[author.lower(), rt_match[1].lower()] += 1
        seen_ids |= {status["id_str"]} - {None}

    rows = to_sorted_tuples(retweet_influence(spark, data_dir))
    assert {account: rank for account, _, rank in rows} == pytest.approx(
        compute_exact_pagerank(edges), rel=0.005
    )
    assert Counter({account: count for account, count, _ in rows}) == Counter(
        target for _, target in edges.elements()
    )
    assert not rows or sum(rank for *_, rank in rows) == pytest.approx(1)


@pytest.mark.parametrize("links_per_shard", [graphs.LINKS_PER_SHARD, 2])
def test_connected_components_on_long_chain_star_and_pair(frame, links_per_shard):
    chain = random.Random(0).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(2001, 2500)),
        (3000, 3001),
        (3001, 3000),
    ]
    nodes_by_component = {}
    components = graphs.connected_components(
        frame("a int, b int", [*edges, (7, None), (4000, 4000)]), links_per_shard
    )
    for node, component in to_sorted_tuples(components):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(1000)),
        list(range(2000, 2500)),
        [3000, 3001],
    ]


@pytest.mark.parametrize("links_per_shard", [graphs.LINKS_PER_SHARD, 2])
def test_bfs_finds_shortest_distances_through_groups(frame, links_per_shard):
    groups = [[node, node + 1] for node in range(12)] + [
        [2, 5, 100],
        list(range(100, 3000)),
        [5000, 5001],
        [7],
    ]
    hops = graphs.bfs_through_groups(
        frame("nodes array<int>", [(g,) for g in groups]),
        frame("node int", [(0,), (0,), (-1,)]),
        links_per_shard,
    )
    expected = {-1: 0, 0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 100: 3} | {
        node: node - 2 for node in range(5, 13)
    }
    assert dict(to_sorted_tuples(hops)) == expected | dict.fromkeys(range(101, 3000), 4)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, how):
    skewed_df = frame(
        "key int, value int",
        [(0, n) for n in range(50)] + [(1, 1), (1, 1), (2, None)] + [(None, 3)] * 9,
    )
    lookup_df = frame(
        "key int, found string",
        [(0, "hub"), (1, "leaf"), (None, "none"), (9, "unused")],
    )
    hot_keys = find_hot_keys(skewed_df.groupBy("key").count(), more_than=2)
    assert hot_keys == [0, None]
    assert to_sorted_tuples(
        salted_join(skewed_df, lookup_df, "key", hot_keys, "value", how)
    ) == to_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(8000).select(
        greatest(col("id") - 7000, lit(0)).alias("key"), "id"
    )
    joined_df = salted_join(
        skewed_df, session.range(1000).toDF("key").hint("merge"), "key", [0], "id"
    )
    partition_sizes = [
        count
        for _, count in to_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1500
