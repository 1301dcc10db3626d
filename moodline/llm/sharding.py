"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each (key, shard) pair is hashed to a score, and the key is assigned to the highest-scoring shard. Scores are independent
across shards, so adding a shard or raising its weight only moves records into it, and removing one moves only its records.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    from_json,
    lit,
    ln,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from moodline.functions.lookup import let
from moodline.llm.ordering import number_rows
from moodline.llm.rows import content_hash, unused_column_name

_DRAW_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's shard index. Keys are distributed in proportion to ``weights``; a weight of 0 disables a shard.

    Each key costs one hash per shard. The weights are a single literal, so the query plan does not grow with shard count.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )
    weights_array = from_json(
        lit(json.dumps([float(weight) for weight in weights])), "array<double>"
    )

    def select_shard(key_str: Column) -> Column:
        shard_scores = transform(
            weights_array,
            lambda weight, shard: weight / -ln(_uniform_hash(key_str, shard)),
        )
        return let(
            shard_scores,
            lambda scores: array_position(scores, array_max(scores)).cast("int") - 1,
        )

    # Hash keys as strings so that widening the key type does not change shard assignments.
    return let(key.cast("string"), select_shard)


def _uniform_hash(key: Column, shard: Column) -> Column:
    """Hash the key and shard to a uniform value in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(key, shard), 64 - _DRAW_BITS)
    return (bits + 0.5) / float(1 << _DRAW_BITS)


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in deterministic pseudorandom order.

    The shard depends only on the key, so null, empty and long texts do not affect it. Records with the same key,
    including null, share a shard, and duplicate rows each get their own slot. Empty input produces empty output.
    No single task processes a whole shard.
    """
    sort_col = unused_column_name(df, "turn")
    tiebreak_col = unused_column_name(df, "tie")
    sort_keys = {
        sort_col: xxhash64(col(key).cast("string")),
        tiebreak_col: content_hash(df),
    }
    sharded_df = df.withColumns(
        {"shard": shard_for_key(col(key), weights), **sort_keys}
    )
    return number_rows(sharded_df, list(sort_keys), "slot", within=["shard"]).drop(
        *sort_keys
    )


def find_shard_moves(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records reassigned by a change in shard weights or count, with ``from_shard`` and ``to_shard``."""
    assignments_df = df.withColumns(
        {
            "from_shard": shard_for_key(col(key), old_weights),
            "to_shard": shard_for_key(col(key), new_weights),
        }
    )
    return assignments_df.filter(col("from_shard") != col("to_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path, partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
