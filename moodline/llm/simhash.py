"""Near-duplicate detection with SimHash (Charikar 2002), using a byte-position inverted index with count filtering.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. The index maps each
(position, byte) to a posting list of fingerprints. A pair's overlap count is the number of posting lists containing both,
and the Hamming distance is computed only for pairs whose count reaches 8 - d.

A global posting list would hold 1/256 of the corpus, so the index is partitioned. At least half of a near-duplicate pair's
matching bytes lie in one half of the fingerprint. Fingerprints that match on such a set of positions form a *cell*, and
each cell indexes the remaining positions independently. Identical fingerprints are deduplicated, oversized cells are split
without losing pairs, and each task emits only enough edges to connect the components it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    struct,
)
from xxhash import xxh64_intdigest

from moodline.llm.arrays import (
    expand_ranges,
    run_starts,
    slice_by_weight,
    rebatch_by_group,
)
from moodline.llm.rows import left_join_lookup, document_key, select_rows_by_key
from moodline.llm.tasks import apply_text_udf
from moodline.operators.graphs import connected_components
from moodline.operators.rows import broadcast_if_small
from moodline.sources.folders import materialize

_SEED = 42
_FINGERPRINT_BYTES = 8
_CELL_KEYS = ["route", "mask", "bits"]
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the text's SimHash. Each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Shingles are n-grams of lowercased, whitespace-delimited words, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return apply_text_udf(
        partial(_fingerprint, shingle_words=shingle_words), "bigint", text
    )


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_size: int = 4096,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint``, ``component_id``, ``document`` key and ``keep`` flag.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Each connected component
    is identified by its smallest id, and that document is kept. ``max_cell_size`` limits how many fingerprints are
    indexed together; it does not affect the result.

    Null and blank texts have fingerprint 0 and are matched like any other; long texts are not truncated. Null ids sort
    last, so ``component_id`` is null only if all ids in the component are. Rows with the same id but different texts are
    separate documents, with ties broken by text hash. Duplicate rows get the same result. Empty input produces empty output.
    """
    fingerprints_df = docs_df.select(
        document_key().alias("document"),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")

    components_df = connected_components(
        find_near_duplicate_edges(
            distinct_df.select("fingerprint"), max_distance, max_cell_size
        )
    )
    groups_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    groups_df = groups_df.filter(col("component").isNotNull() | (col("copies") > 1))
    groups_df = materialize(
        groups_df.withColumn("component", coalesce("component", "fingerprint")),
        "groups",
    )
    canonical_df = groups_df.groupBy(col("component").alias("key")).agg(
        F.min("first")["document"].alias("leader")
    )
    lookup_df = left_join_lookup(
        groups_df, col("component"), canonical_df, salt=col("fingerprint")
    )
    lookup_df = lookup_df.select(col("fingerprint").alias("key"), "leader")

    canonical_doc = coalesce("leader", "document")
    return left_join_lookup(
        fingerprints_df, col("fingerprint"), lookup_df, salt=col("document")
    ).select(
        "document.doc_id",
        "fingerprint",
        canonical_doc["doc_id"].alias("component_id"),
        "document",
        (canonical_doc == col("document")).alias("keep"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unchanged row per component of ``near_duplicate_groups``, even if that row has exact duplicates."""
    canonical_df = near_duplicate_groups(docs_df, shingle_words, max_distance).filter(
        "keep"
    )
    return select_rows_by_key(
        docs_df, document_key(), canonical_df.select("document").distinct()
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each near-duplicate component of the distinct ``fingerprint`` values."""
    if (
        not 0 <= max_distance <= _FINGERPRINT_BYTES - 2
        or max_cell_size < 1 << max_distance
    ):
        raise ValueError(
            f"The distance must be from 0 to {_FINGERPRINT_BYTES - 2}, and a cell hold 2 ** distance at least."
        )
    bytes_per_route = (_FINGERPRINT_BYTES - max_distance + 1) // 2
    halves = (
        range(_FINGERPRINT_BYTES // 2),
        range(_FINGERPRINT_BYTES // 2, _FINGERPRINT_BYTES),
    )
    routes = [route for half in halves for route in combinations(half, bytes_per_route)]
    masks = [sum(0xFF << 8 * position for position in route) for route in routes]
    indexed_positions = np.array(
        [
            [
                position
                for position in range(_FINGERPRINT_BYTES)
                if position not in route
            ]
            for route in routes
        ]
    )

    entries_df = fingerprints_df.select(
        "fingerprint", posexplode(_long_array_literal(masks)).alias("route", "mask")
    )
    cells_df = (
        _split_oversized_cells(entries_df, max_distance, max_cell_size)
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS)
    )
    return cells_df.mapInArrow(
        partial(_link_cells, indexed=indexed_positions, max_distance=max_distance),
        "a bigint, b bigint",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8", num_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _long_array_literal(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))


def _split_oversized_cells(
    entries_df: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Add each entry's masked fingerprint as ``bits``, and split cells until none exceeds ``max_cell_size``."""
    finalized_dfs = []
    while True:
        entries_df = entries_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_df = materialize(
            entries_df.groupBy(*_CELL_KEYS)
            .count()
            .filter(col("count") > max_cell_size),
            "crowded",
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, entries_df)
        masks = [
            row["mask"] % (1 << 64)
            for row in oversized_df.select("mask").distinct().collect()
        ]
        refined_masks = map_from_arrays(
            _long_array_literal(masks),
            array(
                *(
                    _long_array_literal(_refine_mask(mask, max_distance))
                    for mask in masks
                )
            ),
        )
        oversized_df = broadcast_if_small(oversized_df)
        finalized_dfs.append(entries_df.join(oversized_df, _CELL_KEYS, "left_anti"))
        split_df = entries_df.join(oversized_df, _CELL_KEYS, "left_semi").withColumn(
            "mask", explode(refined_masks[col("mask")])
        )
        entries_df = materialize(split_df.drop("bits").distinct(), "cells")


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into ``max_distance + 1`` groups and return one extended mask per group.

    By the pigeonhole principle, a pair within ``max_distance`` matches on every bit of at least one group.
    """
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [
        mask | sum(unmasked_bits[group :: max_distance + 1])
        for group in range(max_distance + 1)
    ]


def _link_cells(
    batches: Iterator[pa.RecordBatch], indexed: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _CELL_KEYS):
        fingerprints = batch["fingerprint"].to_numpy()
        cell_ids = np.cumsum(
            run_starts(*(batch[name].to_numpy() for name in _CELL_KEYS))
        )
        positions = indexed[batch["route"].to_numpy()]
        posting_keys = (
            cell_ids[:, None] * _FINGERPRINT_BYTES + positions
        ) << 8 | fingerprints[:, None] >> 8 * positions & 0xFF
        roots = np.arange(len(fingerprints))
        # All members of a cell match at its key positions, so those already count towards every pair's overlap.
        for first, second in _count_filter(
            posting_keys, min_shared=indexed.shape[1] - max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[first] ^ fingerprints[second]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_sets(roots, first[is_match], second[is_match])
        is_non_root = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
        )


def _count_filter(
    posting_keys: np.ndarray, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs that share at least ``min_shared`` posting lists, given each row's ``posting_keys``."""
    num_rows, keys_per_row = posting_keys.shape
    order = np.argsort(posting_keys, axis=None, kind="stable")
    postings = order // keys_per_row
    sorted_keys = posting_keys.ravel()[order]
    starts = np.empty_like(order)
    stops = np.empty_like(order)
    starts[order], stops[order] = np.arange(
        1, len(order) + 1
    ), sorted_keys.searchsorted(sorted_keys, "right")
    candidate_counts = (stops - starts).reshape(num_rows, keys_per_row).sum(axis=1)
    for row_slice in slice_by_weight(candidate_counts, _PAIR_BATCH_SIZE):
        key_slice = slice(row_slice.start * keys_per_row, row_slice.stop * keys_per_row)
        first = np.repeat(
            np.arange(row_slice.start, row_slice.stop), candidate_counts[row_slice]
        )
        pairs, overlap_counts = np.unique(
            first * num_rows
            + postings[expand_ranges(starts[key_slice], stops[key_slice])],
            return_counts=True,
        )
        yield np.divmod(pairs[overlap_counts >= min_shared], num_rows)


def _union_sets(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``roots`` maps each element to the smallest member of its set."""
    while (is_disjoint := roots[first] != roots[second]).any():
        first = roots[first[is_disjoint]]
        second = roots[second[is_disjoint]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
