"""Topic monitoring: consumer positions, consumer lag, offset gaps and duplicate messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    length,
    lit,
    row_number,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from moodline.functions.payloads import decode_utf8
from moodline.functions.times import MINUTE
from moodline.operators.ordered import running_aggregates_as_of
from moodline.operators.rows import broadcast_if_small, latest

POSITION_SCHEMA = "topic string, partition bigint, next_offset bigint"

_PARTITION_KEY = ["topic", "partition"]
# Only the longest partition ranges are pushed down to the scan. The join still checks every partition.
_MAX_PUSHDOWN_RANGES = 8


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return each partition's latest committed ``next_offset``, which may not be the highest after a rewind."""
    return latest(commits, _PARTITION_KEY, ("committed_at", "commit_id")).select(
        *_PARTITION_KEY, "next_offset"
    )


def end_positions(messages: DataFrame) -> DataFrame:
    """Return each partition's log end offset (highest offset + 1) as ``next_offset``."""
    return messages.groupBy(*_PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("next_offset")
    )


def with_unread_flag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``is_unread``: true if a message is at or past its partition's position, or there is no position."""
    joined = messages.join(broadcast_if_small(positions), _PARTITION_KEY, "left")
    is_unread = col("next_offset").isNull() | (col("offset") >= col("next_offset"))
    return joined.withColumn("is_unread", is_unread).drop("next_offset")


def filter_unread(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter a batch or stream to unread messages. Pushdown skips files and row groups before all positions."""
    return (
        with_unread_flag(messages.filter(_offset_pushdown_filter(positions)), positions)
        .filter("is_unread")
        .drop("is_unread")
    )


def _offset_pushdown_filter(positions: DataFrame) -> Column:
    """Build a pushdown predicate that drops offsets below the minimum position of each contiguous partition range."""
    valid_positions = positions.dropna(subset=[*_PARTITION_KEY, "next_offset"])
    range_id = col("partition") - row_number().over(
        Window.partitionBy("topic").orderBy("partition")
    )
    ranges = valid_positions.withColumn("run", range_id).groupBy("topic", "run")
    bounds = ranges.agg(
        F.min("partition").alias("first"),
        F.max("partition").alias("last"),
        F.min("next_offset"),
    )
    predicate = lit(True)
    for topic, _, first, last, min_offset in bounds.orderBy(
        col("first") - col("last")
    ).take(_MAX_PUSHDOWN_RANGES):
        partition = col("partition")
        in_range = (
            col("topic").eqNullSafe(topic)
            & partition.isNotNull()
            & partition.between(first, last)
        )
        predicate &= ~in_range | (col("offset") >= min_offset)
    return predicate


def tail(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return one topic's unread messages as text, plus a row with ``has_data`` false per caught-up partition."""
    unread = filter_unread(messages, positions).select(
        "partition",
        "offset",
        lit(True).alias("has_data"),
        decode_utf8(col("value")).alias("message"),
    )
    end_offsets = end_positions(messages).withColumnRenamed("next_offset", "end_offset")
    idle_partitions = (
        positions.join(end_offsets, _PARTITION_KEY, "left")
        .filter(col("end_offset").isNull() | (col("end_offset") <= col("next_offset")))
        .select(
            "partition",
            col("next_offset").alias("offset"),
            lit(False).alias("has_data"),
        )
    )
    return unread.unionByName(idle_partitions, allowMissingColumns=True)


def lag_at_commits(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the partition's ``end_offset`` as of each commit and the resulting consumer ``lag``."""
    appended = messages.select(
        *_PARTITION_KEY,
        col("timestamp").alias("time"),
        (col("offset") + 1).alias("end_offset"),
    )
    commits = commits.withColumn("time", col("committed_at"))
    end_offsets = running_aggregates_as_of(
        appended,
        commits,
        _PARTITION_KEY,
        {"end_offset": F.max},
        bucket_seconds=10 * MINUTE,
    )
    lag = greatest(col("end_offset") - col("next_offset"), lit(0))
    return (
        commits.join(end_offsets, [*_PARTITION_KEY, "time"])
        .withColumn("lag", lag)
        .drop("time")
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report size, missing offsets, offset gaps and duplicate payloads per ``stage`` and partition."""
    duplicate_count = col("payloads") - coalesce(col("first_copies"), lit(0))
    return (
        _offset_coverage(messages)
        .join(_count_first_seen_payloads(messages), ["stage", "partition"], "left")
        .withColumn("repeats", duplicate_count)
        .drop("payloads", "first_copies")
    )


def _offset_coverage(messages: DataFrame) -> DataFrame:
    """Compute partition sizes, missing offsets and gaps, using bitmaps of 32 offsets each to avoid a sort.

    Bit 0 of a block's bitmap carries over the last offset of the previous block. A contiguous offset range starts at
    each set bit in 1-32 whose next lower bit is clear.
    """
    bit_index = col("offset").bitwiseAND(31).cast("int") + 1
    offset_bit = struct(shiftright("offset", 5).alias("block"), bit_index.alias("bit"))
    carry_bit = struct(
        (shiftright("offset", 5) + 1).alias("block"), lit(0).alias("bit")
    )
    bit_entries = messages.select(
        "stage",
        "partition",
        "offset",
        length("value").alias("size"),
        inline(
            when(bit_index == 32, array(offset_bit, carry_bit)).otherwise(
                array(offset_bit)
            )
        ),
    )
    is_offset_bit = col("bit") > 0
    blocks = bit_entries.groupBy("stage", "partition", "block").agg(
        bit_or(expr("shiftleft(1L, bit)")).alias("bits"),
        count_if(is_offset_bit).alias("messages"),
        count_if(is_offset_bit & col("size").isNotNull()).alias("payloads"),
        F.sum(when(is_offset_bit, col("size"))).alias("bytes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    offset_bitmap = shiftright("bits", 1)
    return blocks.groupBy("stage", "partition").agg(
        F.sum("messages").alias("messages"),
        coalesce(F.sum("bytes"), lit(0)).alias("bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (
            F.max("last_offset")
            - F.min("first_offset")
            + 1
            - F.sum(bit_count(offset_bitmap))
        ).alias("missing"),
        (F.sum(bit_count(offset_bitmap.bitwiseAND(bitwise_not("bits")))) - 1).alias(
            "gaps"
        ),
        F.sum("payloads").alias("payloads"),
    )


def _count_first_seen_payloads(messages: DataFrame) -> DataFrame:
    """Count the distinct payloads first seen in each partition. Only their SHA-256 digests are shuffled."""
    by_digest = messages.filter(col("value").isNotNull()).groupBy(
        "stage", unhex(sha2("value", 256))
    )
    first_seen = by_digest.agg(
        F.min(struct("timestamp", "partition"))["partition"].alias("partition")
    )
    return first_seen.groupBy("stage", "partition").agg(
        count("*").alias("first_copies")
    )
