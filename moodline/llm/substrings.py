"""Exact substring deduplication: remove bytes duplicated from an earlier document (Lee et al., ACL 2022).

Duplicates are found by prefix doubling over the suffixes (see ``suffixes``). Sorting one row per byte would take about
twenty times the corpus size in each round, so positions that cannot start a duplicate are pruned first: those whose
signature (see ``signatures``) occurs in no other document. The remaining candidates are clustered by ``home``, the first
document with their signature, so equal strings usually land in the same block. Hashes and ``home`` are used only for
pruning and clustering; removal always requires an exact match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from moodline.llm.arrays import flatten_binary, rebatch_by_bytes, run_starts
from moodline.llm.rows import left_join_lookup, document_key
from moodline.llm.scratch import Scratch
from moodline.llm.signatures import signature_runs
from moodline.llm.suffixes import BLOCK_BYTES, find_later_occurrences
from moodline.llm.words import remove_byte_spans
from moodline.operators.rows import allow_skew_join

MAX_LENGTH = 1 << 16

_PASSAGE_STARTS = 1 << 16
_BATCH_BYTES = 8 << 20
# Approximate shuffle bytes per sorted position, including its result, and the minimum row count that justifies a job.
_SORTED_ROW_BYTES = 24
_MIN_SORT_ROWS = 1 << 22
# A signature that exceeds this count in one batch is assumed to be shared, without checking the other batches.
_FREQUENT_SIGNATURE_THRESHOLD = 8


def find_repeats(
    docs_df: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    sort_rows: int | None = None,
) -> DataFrame:
    """Add ``spans``, the sorted maximal byte ranges (``start``, ``stop``) to remove, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a ``length``-byte substring that also occurs in a document with a
    smaller ``doc_id``. Substrings never cross documents and are matched against the original input. A span boundary may
    split a multi-byte character.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not deduplicated against
    each other, and duplicate rows get the same result. Null ids cannot be ordered, so those rows are excluded from
    matching and keep all their bytes. Empty input produces empty output.

    ``block_bytes`` bounds memory per task. ``sort_rows`` bounds the shuffle size, by default to roughly the total text
    size. Neither affects the result.
    """
    if not 0 < length <= MAX_LENGTH:
        raise ValueError(f"The length must be from 1 to {MAX_LENGTH}.")
    scratch = Scratch(docs_df.sparkSession, "repeats")
    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        document_key()["digest"].alias("digest"),
        text_bytes.alias("text"),
    )
    texts_df = texts_df.filter(col("doc_id").isNotNull() & (F.length("text") >= length))

    candidates_df = scratch.save(_find_candidate_ranges(texts_df, length))
    if sort_rows is None:
        sort_rows = max(
            _MIN_SORT_ROWS,
            (texts_df.agg(F.sum(F.length("text"))).first()[0] or 0)
            // _SORTED_ROW_BYTES,
        )
    # Checkpoint first: range partitioning samples its input, which would read the shuffled texts a second time.
    passages_df = scratch.save(
        _extract_passages(texts_df, candidates_df, length), replacing=candidates_df
    )
    duplicate_ranges_df = find_later_occurrences(
        _cluster_by_home(passages_df), length, scratch, block_bytes, sort_rows
    )
    spans_df = scratch.save(
        _merge_ranges(duplicate_ranges_df, ["doc_id", "digest"]), replacing=passages_df
    )

    joined_df = left_join_lookup(
        docs_df,
        document_key(),
        spans_df.select(struct("doc_id", "digest").alias("key"), "spans"),
    )
    return joined_df.withColumn("spans", coalesce("spans", array())).withColumn(
        "kept", remove_byte_spans(text_bytes, "spans")
    )


def remove_repeats(docs_df: DataFrame, length: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, expanding them to UTF-8 character boundaries."""
    text_bytes = col("text").cast("binary")

    def align_to_char_boundary(offset: Column, step: int) -> Column:
        def skip_continuation_byte(position: Column, _: Column) -> Column:
            is_continuation = F.hex(
                substring(text_bytes, position + 1, lit(1))
            ).between("80", "BF")
            return when(is_continuation, position + step).otherwise(position)

        return aggregate(array_repeat(lit(0), 3), offset, skip_continuation_byte)

    def expand_span(span: Column) -> Column:
        return struct(
            align_to_char_boundary(span["start"], -1).alias("start"),
            align_to_char_boundary(span["stop"], 1).alias("stop"),
        )

    repeats_df = find_repeats(docs_df, length).withColumn(
        "spans", transform("spans", expand_span)
    )
    return repeats_df.withColumn(
        "text", remove_byte_spans(text_bytes, "spans").cast("string")
    ).drop("kept")


def _find_candidate_ranges(texts_df: DataFrame, length: int) -> DataFrame:
    """Return each id's ``spans`` of start offsets that share a signature with another id, split where ``home`` changes."""
    schema = "key bigint, doc_id bigint, bounds bigint, home bigint"
    runs_df = texts_df.select("doc_id", "text").mapInArrow(
        partial(_emit_signature_runs, length=length), schema
    )
    key_window = Window.partitionBy("key")
    id_bounds_df = runs_df.withColumns(
        {
            "lowest": F.min("doc_id").over(key_window),
            "highest": F.max("doc_id").over(key_window),
        }
    )
    cluster_key = coalesce(
        "home", when(col("lowest") < col("highest"), col("lowest"))
    ).alias("home")
    candidates_df = id_bounds_df.select("doc_id", "bounds", cluster_key).filter(
        col("home").isNotNull()
    )
    unpacked_bounds = {
        "start": shiftright("bounds", 32),
        "stop": col("bounds").bitwiseAND(0xFFFFFFFF),
    }
    return _merge_ranges(
        candidates_df.repartition("doc_id").withColumns(unpacked_bounds),
        ["doc_id"],
        "home",
    )


def _emit_signature_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run with its signature as ``key``. To save space, ``bounds`` packs start and stop into one integer.

    For a frequent signature, only one run per batch keeps its key to match other batches; the rest are salted to avoid
    skew. Salted runs cannot look up the first document with their signature, so consecutive frequent runs use their
    minimum signature as ``home``.
    """
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = flatten_binary(batch["text"])
        signatures, row_indices, starts, stops = signature_runs(data, offsets, length)
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        packed_bounds = (
            starts - offsets[row_indices] << 32 | stops - offsets[row_indices]
        )
        _, first_indices, inverse_indices, counts = np.unique(
            signatures, return_index=True, return_inverse=True, return_counts=True
        )
        is_frequent = counts[inverse_indices] > _FREQUENT_SIGNATURE_THRESHOLD
        keys = np.where(is_frequent, signatures ^ doc_ids ^ packed_bounds, signatures)
        keys[first_indices] = signatures[first_indices]
        is_group_start = run_starts(row_indices, is_frequent)
        cluster_keys = np.minimum.reduceat(signatures, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        columns = {
            "key": keys,
            "doc_id": doc_ids,
            "bounds": packed_bounds,
            "home": pa.array(cluster_keys, mask=~is_frequent),
        }
        yield pa.record_batch(columns)


def _extract_passages(
    texts_df: DataFrame, candidates_df: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each candidate range, along with its ``home`` clustering key."""
    start = explode(sequence("span.start", col("span.stop") - 1, lit(_PASSAGE_STARTS)))
    size = least(col("span.stop") - col("start"), lit(_PASSAGE_STARTS)) + (length - 1)
    passages_df = (
        texts_df.join(allow_skew_join(candidates_df), "doc_id")
        .withColumn("span", explode("spans"))
        .withColumn("start", start)
    )
    # Texts with the same id share candidate ranges, so some ranges may be out of bounds for a shorter text.
    passages_df = passages_df.filter(col("start") + length <= F.length("text"))
    text = substring("text", col("start") + 1, size).alias("text")
    return passages_df.select("span.home", "doc_id", "digest", "start", text)


def _cluster_by_home(passages_df: DataFrame) -> DataFrame:
    """Range partition and sort passages to co-locate each ``home``, while letting a large group span partitions."""
    return passages_df.repartitionByRange(
        "home", "doc_id", "start"
    ).sortWithinPartitions("home", "text")


def _merge_ranges(ranges_df: DataFrame, keys: Sequence[str], *labels: str) -> DataFrame:
    """Merge overlapping ranges, and adjacent ranges with equal ``labels``, into a sorted ``spans`` array per key.

    The array size is bounded by the text's byte length. Each span takes the minimum of each label over its ranges.
    """
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = col("start") > prev_max_stop
    for label in labels:
        is_new_span |= (col("start") == prev_max_stop) & (
            col(label) != lag(label).over(window)
        )
    start_marker = when(coalesce(is_new_span, lit(True)), col("start"))
    span_start = (
        F.max("opens")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
    )
    marked_df = ranges_df.withColumn("opens", start_marker).withColumn(
        "opened", span_start
    )
    merged = marked_df.groupBy(*keys, col("opened").alias("start"))
    merged = merged.agg(
        F.max("stop").cast("int").alias("stop"),
        *(F.min(label).alias(label) for label in labels),
    )
    span = struct(*merged.columns[len(keys) :])
    return merged.groupBy(*keys).agg(sort_array(collect_list(span)).alias("spans"))
