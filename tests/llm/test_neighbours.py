import math
import random
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from moodline.llm import neighbours
from tests.compare import to_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_nearest_neighbours(queries, candidates, k, metric):
    def compute_score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        total = sum(
            -((a - b) ** 2) if metric == "distance" else a * b for a, b in pairs
        )
        return max(-(2**63), min(2**63 - 1, total))

    results = []
    for query_id, query_vector in sorted(queries):
        ranked = sorted(
            (-compute_score(query_vector, candidate_vector), vec_id)
            for vec_id, candidate_vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("metric", neighbours.METRICS)
def test_top_neighbours_match_brute_force_search(documents, metric):
    rng = random.Random(1)
    vectors = [[rng.randint(-3, 3) for _ in range(11)] for _ in range(300)]
    vectors += [vectors[0]] * 100 + [
        [],
        [5, 5],
        [0] * 11,
        [2**30 + 1] * 3,
        [2**30 - 1, 7, 1],
        [-(2**62)] * 11,
    ]
    rows = list(enumerate(vectors))
    queries = rows[::25] + rows[-5:]
    ignored_rows = [
        (None, vectors[1]),
        (900, None),
        (901, [1, None]),
        rows[25],
        rows[26],
    ]
    input_dfs = documents(queries + ignored_rows[:4], VECTOR_SCHEMA), documents(
        rows + ignored_rows, VECTOR_SCHEMA
    )
    neighbours_df = neighbours.top_neighbours(
        *input_dfs, 5, metric, block_components=110
    )
    assert to_sorted_tuples(neighbours_df) == reference_nearest_neighbours(
        queries, rows, 5, metric
    )


def test_returns_all_candidates_when_fewer_than_k(frame):
    vectors_df = frame(VECTOR_SCHEMA, [(1, [1, 2]), (2, [3, 4]), (3, [-1, 0])])
    assert to_sorted_tuples(
        neighbours.top_neighbours(vectors_df.filter("vec_id = 1"), vectors_df, 5)
    ) == [(1, 1, 2, 11), (1, 2, 3, -1)]


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    random_walks = np.random.default_rng(0).integers(-9, 10, (3000, 64)).cumsum(axis=1)
    table = pa.table({"vec_id": range(len(random_walks)), "vector": list(random_walks)})
    scored_counts = []
    original_exact_scores = neighbours._exact_scores

    def exact_scores_spy(queries, candidates, rows, *args):
        scored_counts.append(len(rows))
        return original_exact_scores(queries, candidates, rows, *args)

    monkeypatch.setattr(neighbours, "_exact_scores", exact_scores_spy)
    result = neighbours._search_block(table[:20], table, 5, by_distance=False)
    dot_products = random_walks[:20] @ random_walks.T
    np.fill_diagonal(dot_products, dot_products.min())
    assert (
        result["score"].to_pylist() == (-np.sort(-dot_products)[:, :5]).ravel().tolist()
    )
    assert sum(scored_counts) < 0.1 * dot_products.size


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(frame):
    embeddings = [
        [0.5, -0.001, 0.999],
        [math.nan],
        [-math.inf, 1.0],
        [1.0, None],
        None,
        [],
    ]
    vectors_df = frame("id int, embedding array<float>", enumerate(embeddings))
    result = to_sorted_tuples(
        vectors_df.select("id", neighbours.quantize(col("embedding"), 256))
    )
    assert [vector for _, vector in result] == [
        [128, -1, 255],
        None,
        None,
        None,
        None,
        [],
    ]
