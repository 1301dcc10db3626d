"""Suffix ranking by distributed prefix doubling (Karp, Miller and Rosenberg 1972; Manber and Myers 1993).

Two suffixes share their first h + o bytes, for o <= h, if their h-byte prefix ranks match at both offset 0 and offset
o. The initial ranks are the first eight bytes themselves. In each round Spark sorts the positions by that rank pair,
and every run of equal pairs gets a new rank. A position that is alone in its run stays unique, so it is discarded
(Dementiev et al. 2008). Iteration stops when no positions remain or the target length is reached.

Ranks are only compared for equality, so a run's rank is its minimum position. Unlike an index into a global order,
this is deterministic regardless of partitioning or task retries.

Between rounds, ranks are stored in compressed *blocks* of about a million positions. Each block pre-aggregates before
the shuffle: it emits one representative position (a *delegate*) per rank pair, which prevents skew from frequent
strings, and skips strings whose ``signatures`` appear in no other block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from io import BytesIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, shiftright

from moodline.llm.arrays import (
    flatten_binary,
    expand_ranges,
    rebatch_by_bytes,
    run_starts,
    true_runs,
    rebatch_by_group,
)
from moodline.llm.scratch import Scratch
from moodline.llm.signatures import signature_runs

BLOCK_BYTES = 1 << 20

_INITIAL_PREFIX_BYTES = 8
# A position packs, from high to low bits: partition ID, block index within the partition, offset within the block.
_BLOCK_BITS = 18
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_UNIQUE = -1
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64).view(
    np.int64
)
_ARRAY_FIELDS = (
    "doc_ids",
    "digests",
    "starts",
    "bounds",
    "text",
    "crossing",
    "ranks",
    "delegates",
    "outgoing",
)
_BLOCK_SCHEMA = (
    "block bigint, "
    + ", ".join(f"{name} binary" for name in _ARRAY_FIELDS)
    + ", undecided bigint, sent bigint"
)
_SPAN_SCHEMA = "doc_id bigint, digest bigint, start bigint, stop bigint"


@dataclass(frozen=True)
class DoublingRound:
    """Extends the ranked prefix from ``known`` to ``known + offset`` bytes, ``missing`` bytes short of the target."""

    known: int
    offset: int
    missing: int


def doubling_rounds(length: int) -> list[DoublingRound]:
    """Return the rounds needed to reach a prefix of exactly ``length`` bytes, e.g. 8 -> 16 -> 32 -> 50."""
    prefix_length = min(_INITIAL_PREFIX_BYTES, length)
    rounds = []
    while 2 * prefix_length < length:
        rounds.append(
            DoublingRound(prefix_length, prefix_length, length - 2 * prefix_length)
        )
        prefix_length *= 2
    return [*rounds, DoublingRound(prefix_length, length - prefix_length, 0)]


def find_later_occurrences(
    passages: DataFrame, length: int, scratch: Scratch, block_bytes: int, sort_rows: int
) -> DataFrame:
    """Return byte spans covering each ``length``-byte substring also found in a passage with a smaller ``doc_id``.

    A passage holds the ``text`` bytes at offset ``start`` of the document identified by ``doc_id`` and ``digest``. It
    must be between ``length`` and ``BLOCK_BYTES`` bytes long. Co-locating similar passages reduces the number of
    positions Spark has to sort. About ``sort_rows`` positions are sorted at a time, which bounds shuffle file size.
    """
    if not 0 < block_bytes <= BLOCK_BYTES:
        raise ValueError(f"A block has at most {BLOCK_BYTES} bytes.")
    rounds = doubling_rounds(length)
    projected = passages.select("doc_id", "digest", "start", "text")
    blocks = scratch.save(
        projected.mapInArrow(
            partial(_pack_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
        )
    )
    initialized = _with_shared_signatures(blocks, length).mapInArrow(
        partial(_initialize_ranks, first=rounds[0]), _BLOCK_SCHEMA
    )
    blocks = scratch.save(initialized, replacing=blocks)
    for current_round, next_round in zip(rounds, rounds[1:]):
        with_answers = _with_sorted_runs(blocks, current_round, scratch, sort_rows)
        reranked = with_answers.mapInArrow(
            partial(_rerank, following=next_round), _BLOCK_SCHEMA
        )
        blocks = scratch.save(reranked.filter(col("undecided") > 0), replacing=blocks)
        if blocks.isEmpty():
            break
    return _with_sorted_runs(blocks, rounds[-1], scratch, sort_rows).mapInArrow(
        partial(_emit_duplicate_spans, length=length), _SPAN_SCHEMA
    )


def _with_sorted_runs(
    blocks: DataFrame, step: DoublingRound, scratch: Scratch, sort_rows: int
) -> DataFrame:
    """Sort one round's rank pairs and give each delegate its run's minimum label, if the run has multiple labels.

    The label is the position, whose minimum becomes the new rank. In the final round it is the document ID.
    """
    label_col = "position" if step.missing else "doc_id"
    schema = ", ".join(
        f"{name} bigint"
        for name in dict.fromkeys(["rank", "next_rank", "position", label_col])
    )
    pair_window = Window.partitionBy("rank", "next_rank")
    slices = max(1, math.ceil((blocks.agg(F.sum("sent")).first()[0] or 0) / sort_rows))

    def sort_slice(own: int) -> DataFrame:
        pairs = blocks.mapInArrow(
            partial(_emit_delegate_pairs, step=step, own=own, slices=slices), schema
        )
        ranked = pairs.withColumns(
            {
                "lowest": F.min(label_col).over(pair_window),
                "highest": F.max(label_col).over(pair_window),
            }
        )
        duplicates = ranked.filter(col("lowest") < col("highest"))
        return scratch.save(
            _pack_answers_by_block(
                duplicates,
                col("position") - col("lowest") if step.missing else col("lowest"),
            )
        )

    return _join_answers(
        blocks, reduce(DataFrame.union, map(sort_slice, range(slices)))
    )


def _with_shared_signatures(blocks: DataFrame, length: int) -> DataFrame:
    """Attach to each block the signatures it shares with at least one other block."""
    signatures = blocks.mapInArrow(
        partial(_emit_signatures, length=length), "signature bigint, position bigint"
    )
    shared = signatures.withColumn(
        "blocks", count("*").over(Window.partitionBy("signature"))
    ).filter(col("blocks") > 1)
    return _join_answers(blocks, _pack_answers_by_block(shared, col("signature")))


def _pack_answers_by_block(rows: DataFrame, value: Column) -> DataFrame:
    """Pack per-position values into one ``answers`` row per block. The block's position count bounds the row size."""
    answers = rows.select(
        shiftright("position", _POSITION_BITS),
        col("position").bitwiseAND(_POSITION_MASK),
        value,
    )
    answers = (
        answers.toDF("block", "place", "value")
        .repartition("block")
        .sortWithinPartitions("block")
    )
    return answers.mapInArrow(_pack_answers, "block bigint, answers binary")


def _join_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Left-join the answers to their blocks.

    The explicit partition count prevents coalescing: a block costs far more than its compressed size suggests.
    """
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answers_by_block = (
        answers.repartition(num_partitions, "block")
        .groupBy("block")
        .agg(collect_list("answers").alias("answers"))
    )
    return blocks.repartition(num_partitions, "block").join(
        answers_by_block.hint("merge"), "block", "left"
    )


@dataclass
class _Block:
    """Concatenated passages delimited by ``bounds``, with the prefix doubling state for each byte offset.

    ``text`` is used in place of ``ranks`` until the first round completes. Ranks are stored as distances from the
    position, which are constant along a repeated substring and so compress well. ``delegates`` holds the distance from
    each offset back to its delegate. ``crossing`` flags the starts of substrings that may occur in another block, and
    ``outgoing`` flags the delegates that Spark must sort to resolve them.
    """

    block: int
    doc_ids: np.ndarray
    digests: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    crossing: np.ndarray
    ranks: np.ndarray
    delegates: np.ndarray
    outgoing: np.ndarray

    @classmethod
    def read(
        cls, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[_Block, pa.RecordBatch]]:
        for batch in batches:
            for row in (batch.slice(index, 1) for index in range(batch.num_rows)):
                arrays = (
                    _deserialize_array(row[name][0].as_py()) for name in _ARRAY_FIELDS
                )
                yield cls(row["block"][0].as_py(), *arrays), row

    def written(self) -> pa.RecordBatch:
        arrays = {name: _serialize_array(getattr(self, name)) for name in _ARRAY_FIELDS}
        counts = {
            "undecided": np.count_nonzero(self.delegates != _UNIQUE),
            "sent": np.count_nonzero(self.outgoing),
        }
        return pa.RecordBatch.from_pylist([{"block": self.block, **arrays, **counts}])

    def positions(self, offsets: np.ndarray) -> np.ndarray:
        return offsets + (self.block << _POSITION_BITS)

    def passages(self, offsets: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(offsets, "right") - 1

    def rank_at(self, offsets: np.ndarray, prefix_length: int) -> np.ndarray:
        if len(self.ranks):
            return self.positions(offsets) - self.ranks[offsets]
        prefixes = np.ndarray(self.bounds[-1], "<i8", self.text, strides=1)
        return prefixes[offsets] << 8 * (_INITIAL_PREFIX_BYTES - prefix_length)

    def pairs(
        self, offsets: np.ndarray, step: DoublingRound
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.rank_at(offsets, step.known), self.rank_at(
            offsets + step.offset, step.known
        )

    def choose_delegates(self, offsets: np.ndarray, step: DoublingRound) -> None:
        """Group the undecided offsets by rank pair and make the first offset in each group its delegate."""
        order, is_group_start = _group_equal_pairs(*self.pairs(offsets, step))
        offsets = offsets[order]
        self.delegates = np.full(self.bounds[-1], _UNIQUE, np.int32)
        self.delegates[offsets] = (
            offsets - offsets[is_group_start][np.cumsum(is_group_start) - 1]
        )

        starts, stops = true_runs(self.crossing)
        required = expand_ranges(
            starts, np.minimum(stops + step.missing, [*starts[1:], len(self.crossing)])
        )
        required = required[self.delegates[required] != _UNIQUE]
        self.outgoing = np.zeros(self.bounds[-1], bool)
        self.outgoing[required - self.delegates[required]] = True


def _pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * _HASH_MULTIPLIERS[0]
    return (hashes ^ hashes >> 32 ^ right) * _HASH_MULTIPLIERS[1] >> _POSITION_BITS


def _group_equal_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable ordering that makes equal pairs adjacent, and a mask of the group starts in that ordering.

    Sorting a packed (hash, index) key is much faster than sorting the pairs. Falls back to lexsort on a hash collision.
    """
    keys = np.sort(_pair_hashes(left, right) << _POSITION_BITS | np.arange(len(left)))
    order = keys & _POSITION_MASK
    is_group_start = run_starts(left[order], right[order])
    if np.array_equal(is_group_start, run_starts(keys >> _POSITION_BITS)):
        return order, is_group_start
    order = np.lexsort((left, right))
    return order, run_starts(left[order], right[order])


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := BytesIO(), array)
    return zstandard.compress(buffer.getbuffer(), 1)


def _deserialize_array(payload: bytes) -> np.ndarray:
    return np.load(BytesIO(zstandard.decompress(payload)))


def _pack_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["block"]):
        block_ids, offsets, values = (column.to_numpy() for column in batch.columns)
        for indices in np.split(
            np.arange(len(block_ids)), np.flatnonzero(run_starts(block_ids))[1:]
        ):
            indices = indices[np.argsort(offsets[indices])]
            payload = _serialize_array(
                np.vstack([np.diff(offsets[indices], prepend=0), values[indices]])
            )
            yield pa.record_batch(
                {"block": block_ids[indices[:1]], "answers": [payload]}
            )


def _unpack_answers(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's ``answers`` from all slices into arrays of offsets and values."""
    parts = [
        np.empty((2, 0), np.int64),
        *map(_deserialize_array, row["answers"].flatten().to_pylist()),
    ]
    return np.concatenate([deltas.cumsum() for deltas, _ in parts]), np.concatenate(
        [values for _, values in parts]
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << _BLOCK_BITS
    for block_id, batch in enumerate(
        rebatch_by_bytes(batches, "text", block_bytes), first_block_id
    ):
        # Sort so that each delegate, the first offset in its group, has the group's minimum doc_id.
        batch = batch.sort_by("doc_id")
        data, bounds = flatten_binary(batch["text"])
        metadata = (batch[name].to_numpy() for name in ("doc_id", "digest", "start"))
        yield _Block(
            block_id,
            *metadata,
            bounds,
            np.pad(data, (0, _INITIAL_PREFIX_BYTES)),
            *np.empty((4, 0)),
        ).written()


def _emit_signatures(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block, _ in _Block.read(batches):
        signatures = np.sort(
            signature_runs(block.text, block.bounds, length).signatures
        )
        signatures = signatures[run_starts(signatures)]
        yield pa.record_batch(
            {
                "signature": signatures,
                "position": block.positions(np.zeros_like(signatures)),
            }
        )


def _initialize_ranks(
    batches: Iterator[pa.RecordBatch], first: DoublingRound
) -> Iterator[pa.RecordBatch]:
    prefix_length = first.known + first.offset
    for block, row in _Block.read(batches):
        runs = signature_runs(block.text, block.bounds, prefix_length + first.missing)
        is_shared = np.isin(runs.signatures, _unpack_answers(row)[1])
        block.crossing = np.zeros(block.bounds[-1], bool)
        block.crossing[expand_ranges(runs.starts[is_shared], runs.stops[is_shared])] = (
            True
        )
        block.choose_delegates(
            expand_ranges(block.bounds[:-1], block.bounds[1:] - prefix_length + 1),
            first,
        )
        yield block.written()


def _emit_delegate_pairs(
    batches: Iterator[pa.RecordBatch], step: DoublingRound, own: int, slices: int
) -> Iterator[pa.RecordBatch]:
    for block, _ in _Block.read(batches):
        offsets = np.flatnonzero(block.outgoing)
        offsets = offsets[_pair_hashes(*block.pairs(offsets, step)) % slices == own]
        columns = dict(
            zip(("rank", "next_rank"), block.pairs(offsets, step)),
            position=block.positions(offsets),
        )
        yield pa.record_batch(
            columns
            if step.missing
            else columns | {"doc_id": block.doc_ids[block.passages(offsets)]}
        )


def _rerank(
    batches: Iterator[pa.RecordBatch], following: DoublingRound
) -> Iterator[pa.RecordBatch]:
    for block, row in _Block.read(batches):
        delegate_distances = np.maximum(block.delegates, 0)
        delegate_offsets = np.arange(len(delegate_distances)) - delegate_distances
        rank_distances = np.full(len(delegate_distances), _UNIQUE)
        rank_distances[delegate_offsets[delegate_distances > 0]] = 0
        np.put(rank_distances, *_unpack_answers(row))
        block.text, block.ranks = (
            block.text[:0],
            rank_distances[delegate_offsets] + delegate_distances,
        )

        # A prefix that overruns its passage is already unique, but a pair of valid ranks may span adjacent passages.
        is_repeated = block.ranks != _UNIQUE
        is_undecided = (
            is_repeated[: -following.offset] & is_repeated[following.offset :]
        )
        is_undecided[block.bounds[1:-1] - following.offset] = False
        block.choose_delegates(np.flatnonzero(is_undecided), following)
        yield block.written()


def _emit_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block, row in _Block.read(batches):
        doc_ids = np.repeat(block.doc_ids, np.diff(block.bounds))
        min_doc_ids = doc_ids.copy()
        np.put(min_doc_ids, *_unpack_answers(row))
        offsets = np.flatnonzero(block.delegates != _UNIQUE)
        is_duplicate = np.zeros(len(doc_ids), bool)
        is_duplicate[offsets] = (
            min_doc_ids[offsets - block.delegates[offsets]] < doc_ids[offsets]
        )

        # Merge consecutive duplicate start offsets into runs, split at passage boundaries.
        edges = np.union1d(np.flatnonzero(run_starts(is_duplicate)), block.bounds)
        starts = edges[:-1][is_duplicate[edges[:-1]]]
        stops = edges[1:][is_duplicate[edges[:-1]]]
        passage_indices = block.passages(starts)
        shift = block.starts[passage_indices] - block.bounds[passage_indices]
        doc_keys = {
            "doc_id": block.doc_ids[passage_indices],
            "digest": block.digests[passage_indices],
        }
        yield pa.record_batch(
            doc_keys | {"start": starts + shift, "stop": stops + shift + length - 1}
        )
