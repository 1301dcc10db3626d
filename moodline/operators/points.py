"""Convert scored posts to time-series points and deduplicate their writes.

A point is keyed by measurement, tag and time. The post id is only a field, so different posts with the same
timestamp overwrite each other. ``get_latest_points`` follows that rule; ``get_latest_posts`` keeps every post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from moodline.functions.payloads import header_text
from moodline.functions.times import Period, truncate_to_millis
from moodline.operators.messages import SEQ_HEADER
from moodline.operators.rows import latest

MEASUREMENT = "sentiment"
BACKFILL_ERA = 0
TEXT_FIELDS = ("tweet_id", "user_id")
NUMBER_FIELDS = ("score", "retweet")
FIELDS = (*TEXT_FIELDS, *NUMBER_FIELDS)
POINT_COLUMNS = ("measurement", "tag", "time", *FIELDS)


def tagged(posts: DataFrame) -> DataFrame:
    return posts.filter(col("tags").isNotNull())


def to_points(scored_posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Build one write per post that has a tag, a time and a score. The user name and text are not stored."""
    return (
        tagged(scored_posts)
        .dropna(subset=["created_at", "score"])
        .select(
            lit(MEASUREMENT).alias("measurement"),
            col("tags").alias("tag"),
            truncate_to_millis("created_at").alias("time"),
            "tweet_id",
            "user_id",
            "score",
            col("retweet").cast("bigint").alias("retweet"),
            *extra_cols,
        )
    )


def message_writes(scored_messages: DataFrame, era: int) -> DataFrame:
    """Convert parsed scored messages to writes, with their feed sequence number (if any) and delivery metadata."""
    seq = header_text(SEQ_HEADER).try_cast("bigint").alias("seq")
    delivery_cols = (col("timestamp").alias("delivered"), "partition", "offset")
    return to_points(scored_messages, lit(era).alias("era"), seq, *delivery_cols)


def with_seq_write_order(writes: DataFrame, era: int = BACKFILL_ERA) -> DataFrame:
    """Add the remaining write-order columns (``era`` and null delivery metadata) to rows not read from a topic."""
    delivery_types = {
        "delivered": "timestamp",
        "partition": "bigint",
        "offset": "bigint",
    }
    return writes.withColumns(
        {"era": lit(era)}
        | {name: lit(None).cast(dtype) for name, dtype in delivery_types.items()}
    )


def filter_writes(
    writes: DataFrame,
    period: Period | None = None,
    tags: Sequence[str] | None = None,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Filter writes to one measurement and, if given, to ``period`` and exact matches of ``tags``."""
    writes = writes.filter(col("measurement") == measurement)
    if period is not None:
        writes = writes.filter(period.holds("time"))
    return writes if tags is None else filter_by_tags(writes, tags)


def filter_by_tags(points: DataFrame, tags: Sequence[str]) -> DataFrame:
    return points.filter(col("tag").isin(list(tags)))


def get_latest_points(writes: DataFrame) -> DataFrame:
    """Return the latest write per tag and time. Expects writes of a single measurement."""
    return latest(
        writes.select("tag", "time", "seq", *FIELDS), ("time", "tag"), ("seq",)
    )


def get_latest_posts(writes: DataFrame) -> DataFrame:
    """Return the latest write per tag, time and post. Expects writes of a single measurement."""
    return latest(
        writes.select("tag", "time", "seq", *FIELDS),
        ("time", "tag", "tweet_id"),
        ("seq",),
    )


def field_series(points: DataFrame, field: str) -> DataFrame:
    """Select one field as ``value``, dropping the points where it is null."""
    if field not in FIELDS:
        raise ValueError(f"A point's fields are {FIELDS}, not {field!r}.")
    return points.select("tag", "time", col(field).alias("value")).filter(
        col("value").isNotNull()
    )


def unpivot_fields(points: DataFrame) -> DataFrame:
    """Unpivot to one row per point and non-null ``field``, with the value in ``value_number`` or ``value_text``."""

    def to_field_struct(field: str) -> Column:
        number, text = (
            (col(field), lit(None))
            if field in NUMBER_FIELDS
            else (lit(None), col(field))
        )
        return struct(
            lit(field).alias("field"),
            number.cast("double").alias("value_number"),
            text.cast("string").alias("value_text"),
        )

    unpivoted = points.select(
        "tag", "time", inline(array(*map(to_field_struct, FIELDS)))
    )
    return unpivoted.dropna(how="all", subset=["value_number", "value_text"])
