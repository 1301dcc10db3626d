"""Mix sources according to target weights using a low-discrepancy schedule.

Each source is a stream of words: its documents in shuffled order, repeated if the target exceeds the source size.
Streams are split into fixed-size blocks. The mix is a sequence of slots, each assigned to a source by looking up its
van der Corput point in the cumulative source weights. A source's n-th slot gets its n-th block. Any contiguous range of
slots therefore matches each source's share to within a few blocks, whereas random sampling has O(sqrt(n)) error.

Sources, slots and blocks are all DataFrames, so there is no limit on their number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lpad,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from moodline.functions.lookup import let
from moodline.llm.ordering import number_rows, add_prefix_sums
from moodline.llm.rows import document_key, select_rows_by_key
from moodline.llm.words import TOKEN_PATTERN, TOKEN_WITH_WHITESPACE_PATTERN, count_words
from moodline.operators.rows import broadcast_if_small
from moodline.sources.folders import materialize

BLOCK_WORDS = 2048

# Bucket points and source intervals into cells of this many bits to turn the range lookup into an equi-join.
_CELL_BITS = 6
_REGION_BITS = 20


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``.

    ``pieces`` has one row per document span: ``words`` words of ``doc_id``, starting at ``first_word``, placed at
    position ``at`` in ``slot``. The ``document`` key and its ``offset`` in the source stream distinguish input rows
    with duplicate ids.

    ``documents`` has one row per input row, with its ``size``, the total words ``taken`` from it, its ``source``, and
    that source's ``source_size`` and ``target``.
    """

    pieces: DataFrame
    documents: DataFrame


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "number"
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col("number") % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the corpus word count across sources by ``weights`` (columns ``source``, ``weight``).

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Targets
    are met to the nearest word, so a source's last block may be partial and its last document truncated.

    Null is treated as a regular source. Sources without a positive weight contribute nothing. Null and empty texts
    have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows and rows with null or duplicate
    ids all count. Empty input gives empty output. The result depends on ``seed``, not on input order or partitioning.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "The budget must not be negative, and epochs and block size must be positive."
        )
    size = count_words(col("text"), TOKEN_PATTERN)
    doc_sizes = materialize(
        docs.select(
            document_key().alias("document"), _stream_key(), size.alias("size")
        ),
        "sizes",
    )
    streams = _plan_streams(
        _compute_targets(doc_sizes, weights, budget, max_epochs), block_words
    )

    shuffled = doc_sizes.withColumn("turn", xxhash64(lit(seed), "document"))
    doc_offsets = add_prefix_sums(
        shuffled, ["stream", "turn", "document"], {"words_before": "size"}
    )
    doc_offsets = doc_offsets.join(broadcast_if_small(streams), "stream")
    doc_offsets = doc_offsets.withColumn(
        "offset", col("words_before") - col("stream_start")
    )
    pieces = _split_into_blocks(doc_offsets, math.ceil(max_epochs), block_words).join(
        _schedule_blocks(streams), "block"
    )

    id_cols = (col("document.doc_id"), col("stream.source"))
    doc_usage = doc_offsets.join(
        pieces.groupBy("place").agg(F.sum("words").alias("taken")), "place", "left"
    )
    return Mix(
        pieces.select(
            "slot", "at", *id_cols, "epoch", "first_word", "words", "document", "offset"
        ),
        doc_usage.select(
            *id_cols,
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "document",
        ),
    )


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return whole documents, each repeated as many times as ``mix`` samples it (possibly zero).

    A source's truncated last document counts if at least half of it is sampled. Rows with the same id, source and text
    are represented by one of them.
    """
    sampled = mix.documents.filter(col("taken") > 0)
    copies = array_repeat(
        struct("document", "source"), F.round(col("taken") / col("size")).cast("int")
    )
    return select_rows_by_key(
        docs,
        struct(document_key().alias("document"), _source()),
        sampled.select(explode(copies)),
    )


def mixed_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the mix as text blocks in training order: ``slot``, ``source``, ``words``, ``doc_ids`` and ``texts``.

    Both arrays have one entry per piece of the block. Whitespace stays with the preceding word, so the pieces of a
    fully sampled document concatenate to its text. Each text is tokenized once, however many blocks it spans.
    """
    bounds = struct(
        "slot",
        "at",
        *(col(name).cast("int").alias(name) for name in ("first_word", "words")),
    )
    pieces_by_doc = mix.pieces.groupBy("document", "source", "offset").agg(
        collect_list(bounds).alias("pieces")
    )

    def slice_pieces(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            return piece.withField(
                "text",
                array_join(F.slice(words, piece["first_word"] + 1, piece["words"]), ""),
            )

        return transform("pieces", with_text)

    text_pieces = let(
        regexp_extract_all("text", lit(TOKEN_WITH_WHITESPACE_PATTERN), 0), slice_pieces
    )
    pieces = select_rows_by_key(
        docs.select("doc_id", "text"), document_key(), pieces_by_doc
    ).select("doc_id", "source", inline(text_pieces))
    sorted_pieces = sort_array(collect_list(struct("at", "doc_id", "text")))
    return (
        pieces.repartitionByRange("slot")
        .groupBy("slot", "source")
        .agg(
            F.sum("words").alias("words"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["text"].alias("texts"),
        )
        .sortWithinPartitions("slot")
    )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _stream_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(_source()).alias("stream")


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each stream's ``target`` by water-filling: a common level times its weight, capped at its ``ceiling``.

    Consider streams in the order they saturate. The level (remaining words divided by remaining weight) rises while
    the streams are actually capped and falls afterwards, so the maximum level is the solution.
    """
    stream_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(_stream_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    streams = source_sizes.join(stream_weights, "stream", "left").fillna(
        0.0, ["weight"]
    )
    streams = streams.withColumn("ceiling", col("source_size") * float(max_epochs))
    reverse_saturation_order = [
        try_divide("ceiling", "weight").desc_nulls_first(),
        "stream",
    ]
    streams = add_prefix_sums(
        streams,
        reverse_saturation_order,
        {"later_weight": "weight", "later_ceiling": "ceiling"},
    )

    budget_surplus = streams.agg(
        F.sum("source_size") * float(budget) - F.sum("ceiling")
    ).scalar()
    remaining = budget_surplus + col("later_ceiling") + col("ceiling")
    levels = streams.select(
        try_divide(remaining, col("later_weight") + col("weight")).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0
    target = least("ceiling", col("weight") * level)
    return streams.select("stream", "source_size", "ceiling", target.alias("target"))


def _plan_streams(targets: DataFrame, block_words: int) -> DataFrame:
    """Compute each stream's word ``quota``, number of ``blocks``, and starting word and block offsets."""
    quota = least(F.round("target").cast("long"), floor("ceiling"))
    planned = targets.withColumns(
        {
            "quota": quota,
            "blocks": _integer_divide(quota + (block_words - 1), block_words),
        }
    )
    planned = add_prefix_sums(
        planned, ["stream"], {"stream_start": "source_size", "first_block": "blocks"}
    )
    return materialize(planned.drop("place", "ceiling"), "streams")


def _schedule_blocks(streams: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block``.

    Scaled by 2^k, the first 2^k van der Corput points are a permutation of the integers below 2^k. A stream whose
    interval length equals its block count therefore gets exactly that many slots. Slots whose point lies beyond the
    last stream are unused.
    """
    total_blocks = streams.agg(F.sum("blocks")).first()[0] or 0
    bits = max(total_blocks - 1, 1).bit_length()
    bit_reversed = conv(reverse(lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    slots = (
        streams.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", bit_reversed)
    )
    slots = slots.filter(col("point") < total_blocks).withColumn(
        "cell", shiftright("point", _CELL_BITS)
    )

    last_block = col("first_block") + col("blocks") - 1
    intervals = streams.filter(col("blocks") > 0).select(
        "first_block", last_block.alias("last_block")
    )
    in_interval = col("point").between(col("first_block"), col("last_block"))
    assigned_slots = slots.join(_explode_to_cells(intervals), "cell").filter(
        in_interval
    )
    # Blocks are numbered consecutively by stream, so the row number is the stream's first block plus the slot's rank.
    return number_rows(
        assigned_slots.select("first_block", "slot"), ["first_block", "slot"], "block"
    ).drop("first_block")


def _explode_to_cells(intervals: DataFrame) -> DataFrame:
    """Explode intervals to one row per overlapping ``cell``, splitting long ones into regions first to avoid skew."""
    first = col("first_block")
    last = col("last_block")
    regions = sequence(shiftright(first, _REGION_BITS), shiftright(last, _REGION_BITS))
    low = greatest(first, shiftleft("region", _REGION_BITS))
    high = least(last, shiftleft(col("region") + 1, _REGION_BITS) - 1)
    cells = sequence(shiftright(low, _CELL_BITS), shiftright(high, _CELL_BITS))
    return (
        intervals.withColumn("region", explode(regions))
        .repartition("region")
        .withColumn("cell", explode(cells))
    )


def _split_into_blocks(
    doc_offsets: DataFrame, epochs: int, block_words: int
) -> DataFrame:
    """Split documents at ``block`` boundaries into one row per piece, up to each stream's quota."""
    start = col("epoch") * col("source_size") + col("offset")
    stop = least(start + col("size"), "quota")
    block_start = col("rank") * block_words
    piece_start = greatest(start, block_start)
    return (
        doc_offsets.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .filter(start < stop)
        .withColumn(
            "rank",
            explode(
                sequence(
                    _integer_divide(start, block_words),
                    _integer_divide(stop - 1, block_words),
                )
            ),
        )
        .withColumns(
            {
                "block": col("first_block") + col("rank"),
                "at": piece_start - block_start,
                "first_word": piece_start - start,
                "words": least(stop, block_start + block_words) - piece_start,
            }
        )
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
