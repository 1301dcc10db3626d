"""Exact top-k search with coarse-to-fine pruning on segment statistics (Hwang, Han and Ahn, CVPR 2012).

Split two vectors into segments of n components. Their squared distance is at least n times the sum, over the segments,
of the squared differences of their means and of their standard deviations. Shorter segments give a tighter bound. Since
2 q.x = |q|^2 + |x|^2 - |q - x|^2, this also gives an upper bound on the inner product. A candidate is pruned as soon as
any resolution shows that it cannot reach the query's current k-th best score. Only the rest are scored exactly.

Queries and candidates are cogrouped on a grid of blocks, so neither side is broadcast and both can be of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from moodline.llm.arrays import run_starts
from moodline.operators.rows import top_per_group
from moodline.sources.folders import materialize

METRICS = ("inner_product", "distance")

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
_COMPONENT_BATCH_SIZE = 1 << 17
# Allows for floating-point error in the bounds, relative to the squared norms.
_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    metric: str = "inner_product",
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return up to ``count`` top candidates per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector`` (see ``quantize``), so scores are exact. The score is the
    inner product, or the negative squared distance for the ``distance`` metric. Ties go to the smaller id. Each block
    holds about ``block_components`` vector components.

    A query never matches its own id. Rows with a null id, vector or component are dropped, as are duplicate rows.
    Vectors with the same query id share one ranking. Short and empty vectors are zero-padded. Scores are clamped to
    the int64 range. If either input is empty, so is the result.
    """
    if count < 1 or metric not in METRICS:
        raise ValueError(f"The count must be positive and the metric one of {METRICS}.")
    queries = materialize(_select_valid_vectors(queries), "queries")
    # Among identical vectors only the smallest ids can make the top k. Keep one extra in case one is the query itself.
    candidates = top_per_group(
        _select_valid_vectors(candidates), ["vector"], ["vec_id"], count + 1
    ).drop("rank")
    candidates = materialize(candidates, "candidates")
    rows, columns = _compute_grid_shape(queries, candidates, block_components)

    def search(asked: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            asked, candidate_table, count, by_distance=metric == "distance"
        )

    cells = _assign_and_replicate_blocks(
        queries, "row", rows, "column", columns
    ).cogroup(_assign_and_replicate_blocks(candidates, "column", columns, "row", rows))
    local_top_k = cells.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_per_group(local_top_k, ["query_id"], [desc("score"), "vec_id"], count)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.filter(
        col("vec_id").isNotNull()
        & (size(array_compact("vector")) == array_size("vector"))
    )
    return valid.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    ).distinct()


def _compute_grid_shape(
    queries: DataFrame, candidates: DataFrame, block_components: int
) -> tuple[int, int]:
    """Return the number of query and candidate blocks needed to fit each block in a task and use all cores."""
    shapes = [
        side.agg(F.count("*"), F.max(size("vector"))).first()
        for side in (queries, candidates)
    ]
    dim = max(max_length or 1 for _, max_length in shapes)
    rows, columns = (
        max(1, math.ceil(num_vectors * dim / block_components))
        for num_vectors, _ in shapes
    )
    cores_per_row = queries.sparkSession.sparkContext.defaultParallelism // rows
    return rows, max(columns, min(cores_per_row, shapes[1][0] // _CANDIDATE_BATCH_SIZE))


def _assign_and_replicate_blocks(
    vectors: DataFrame, own: str, blocks: int, other: str, other_blocks: int
):
    """Hash each vector to a block on the ``own`` grid axis, and replicate it along the ``other`` axis."""
    assigned = vectors.withColumn(
        own, pmod(xxhash64("vec_id", "vector"), blocks).cast("int")
    )
    replicated = assigned.withColumn(
        other, explode(sequence(lit(0), lit(other_blocks - 1)))
    )
    # Cells are compute-heavy relative to their size, so Spark must not coalesce these partitions.
    num_partitions = (
        min(blocks * other_blocks, vectors.sparkSession.sparkContext.defaultParallelism)
        * 4
    )
    return replicated.repartition(num_partitions, "row", "column").groupBy(
        "row", "column"
    )


class _VectorBlock:
    """A block of vectors stored as a matrix, with squared norms and segment statistics at each resolution."""

    def __init__(self, table: pa.Table, dim: int):
        vectors = table["vector"].combine_chunks()
        self.ids = table["vec_id"].to_numpy()
        self.exact = np.zeros((len(vectors), dim), np.int64)
        self.exact[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        floats = self.exact.astype(float)
        self.squares = np.einsum("ij,ij->i", floats, floats)
        self.statistics = []
        for length in _segment_lengths(dim):
            segments = floats.reshape(len(floats), dim // length, length)
            self.statistics.append(
                math.sqrt(length)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            )


def _segment_lengths(dim: int) -> list[int]:
    """Return decreasing segment lengths, starting with the full vector, e.g. 64, 32, 8, 2."""
    return [
        dim,
        *(
            length
            for length in (512, 128, 32, 8, 2)
            if length < dim and dim % length == 0
        ),
    ]


def _search_block(
    asked: pa.Table, candidate_table: pa.Table, count: int, by_distance: bool
) -> pa.Table:
    max_length = max(
        pc.list_value_length(side["vector"]).to_numpy().max(initial=1)
        for side in (asked, candidate_table)
    )
    dim = math.ceil(max_length / 8) * 8
    queries = _VectorBlock(asked, dim)
    candidates = _VectorBlock(candidate_table.sort_by("vec_id"), dim)
    tiles = _tiles(len(queries.ids), _QUERY_BATCH_SIZE, _QUERY_BATCH_SIZE)
    top_pairs = [
        _find_top_pairs(queries, rows, candidates, count, by_distance) for rows in tiles
    ]
    rows, columns, scores = np.hstack([np.empty((3, 0), np.int64), *top_pairs])
    return pa.table(
        {
            "query_id": queries.ids[rows],
            "vec_id": candidates.ids[columns],
            "score": scores,
        }
    )


def _tiles(total: int, first: int, max_size: int) -> list[np.ndarray]:
    """Split indices into tiles that double in size, so a small first tile sets a pruning threshold early."""
    tiles, start = [], 0
    while start < total:
        tiles.append(
            np.arange(start, min(total, start + min(max(first, start), max_size)))
        )
        start += len(tiles[-1])
    return tiles


def _find_top_pairs(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    count: int,
    by_distance: bool,
) -> np.ndarray:
    """Return the top pairs for the given queries as a 3 x n array of query index, candidate index and score."""
    top_pairs = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for columns in _tiles(len(candidates.ids), 8 * count, _CANDIDATE_BATCH_SIZE):
        pairs = _prune_pairs(
            queries, rows, candidates, columns, thresholds, by_distance
        )
        scores = _exact_scores(queries, candidates, *pairs, by_distance)
        top_pairs = np.hstack(
            [top_pairs, np.vstack([*pairs, scores])[:, scores >= thresholds[pairs[0]]]]
        )
        top_pairs = top_pairs[
            :, np.lexsort((top_pairs[1], ~top_pairs[2], top_pairs[0]))
        ]
        indices = np.arange(top_pairs.shape[1])
        ranks = indices - np.maximum.accumulate(indices * run_starts(top_pairs[0])) + 1
        thresholds[top_pairs[0, ranks == count]] = top_pairs[2, ranks == count]
        top_pairs = top_pairs[:, ranks <= count]
    return top_pairs


def _prune_pairs(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
    by_distance: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs not pruned at any resolution. Each pass skips vectors with no remaining pairs."""
    mask = queries.ids[rows, None] != candidates.ids[columns]
    for query_stats, candidate_stats in zip(queries.statistics, candidates.statistics):
        squared_norms = queries.squares[rows, None] + candidates.squares[columns]
        min_distance = (
            squared_norms * (1 - _TOLERANCE)
            - 2 * query_stats[rows] @ candidate_stats[columns].T
        )
        max_score = -min_distance if by_distance else (squared_norms - min_distance) / 2
        mask &= np.maximum(max_score, _INT64_INFO.min) >= thresholds[rows, None]
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        mask = mask[row_mask][:, column_mask]
    row_indices, column_indices = np.nonzero(mask)
    return rows[row_indices], columns[column_indices]


def _exact_scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, _COMPONENT_BATCH_SIZE // queries.exact.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        left = queries.exact[rows[batch]]
        right = candidates.exact[columns[batch]]
        if (
            queries.squares[rows[batch]] + candidates.squares[columns[batch]]
        ).max() > _INT64_INFO.max / 4:
            left = left.astype(object)
            right = right.astype(object)
        factors = (left - right, right - left) if by_distance else (left, right)
        scores[batch] = np.einsum("ij,ij->i", *factors).clip(
            _INT64_INFO.min, _INT64_INFO.max
        )
    return scores
