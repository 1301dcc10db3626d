"""Message serialization and parsing for the raw and scored topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
    xxhash64,
)

from moodline.functions.payloads import (
    decode_utf8,
    header,
    is_empty_payload,
    json_boolean,
    json_object,
    parse_decimal,
)
from moodline.functions.times import truncate_to_millis, parse_iso_time
from moodline.operators.rows import earliest, latest, with_column_evaluated_once

POST_FIELDS = (
    "tweet_id",
    "created_at",
    "user_name",
    "user_id",
    "retweet",
    "tweet_body",
    "tags",
)
SCORED_FIELDS = (*POST_FIELDS, "score")
UNREADABLE_STATUSES = ("empty", "malformed")
DELIVERY_ORDER = ("timestamp", "partition", "offset")
# This header carries a status's feed sequence number through both topics, since neither preserves ordering.
SEQ_HEADER = "seq"
RAW_PARTITIONS = 16

_RAW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
}
_RAW_JSON_MICROS_OPTIONS = {
    **_RAW_JSON_OPTIONS,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}
_SCORED_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def encode_posts(posts: DataFrame) -> DataFrame:
    """Serialize posts for the raw topic, including null fields and the timestamp's UTC offset.

    Partition and offset depend only on the post's ``seq``, so a retried task publishes identical messages.
    """
    post = struct(*POST_FIELDS)
    has_fraction = timestamp_seconds(unix_seconds("created_at")) != col("created_at")
    payload = when(has_fraction, to_json(post, _RAW_JSON_MICROS_OPTIONS)).otherwise(
        to_json(post, _RAW_JSON_OPTIONS)
    )
    return posts.select(
        pmod(xxhash64("seq"), lit(RAW_PARTITIONS)).alias("partition"),
        col("seq").alias("offset"),
        array(header(SEQ_HEADER, col("seq"))).alias("headers"),
        payload.cast("binary").alias("value"),
    )


def encode_scored(posts: DataFrame) -> DataFrame:
    """Serialize posts for the scored topic, omitting null fields and using string scores and millisecond timestamps.

    Each message keeps the partition, offset and headers of its source message.
    """
    post = struct(*POST_FIELDS, col("score").cast("string").alias("score"))
    return posts.select(
        "partition",
        "offset",
        "headers",
        to_json(post, _SCORED_JSON_OPTIONS).cast("binary").alias("value"),
    )


def parse_posts(messages: DataFrame) -> DataFrame:
    """Add the typed post fields and a ``status``: 'empty', 'malformed', 'bad_field' or 'ok'.

    'bad_field' means the timestamp or retweet flag is present but cannot be parsed. Only that field is set to null.
    """
    json_fields = col("_json")
    has_bad_field = (
        json_fields["created_at"].isNotNull() & col("created_at").isNull()
    ) | (json_fields["retweet"].isNotNull() & col("retweet").isNull())
    status = _parse_error_reason().when(has_bad_field, "bad_field").otherwise("ok")
    return (
        _parse_messages(messages, POST_FIELDS)
        .withColumn("status", status)
        .drop("_json")
    )


def parse_scored(messages: DataFrame) -> DataFrame:
    """Add the typed post fields, the ``score`` and a ``status``.

    The status is 'empty', 'malformed', 'untagged', 'incomplete' (no timestamp, or no score in [-1, 1]), or 'ok' if the
    message can be loaded as a point.
    """
    score = when(col("score").between(-1, 1), col("score"))
    parsed = _parse_messages(messages, SCORED_FIELDS).withColumns(
        {"created_at": truncate_to_millis("created_at"), "score": score}
    )
    status = (
        _parse_error_reason()
        .when(col("tags").isNull(), "untagged")
        .when(col("created_at").isNull() | col("score").isNull(), "incomplete")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("_json")


def post_id() -> Column:
    """Extract the same ``tweet_id`` as the full parsers, without the cost of parsing the other fields."""
    return json_object(decode_utf8(col("value")), ["tweet_id"])["tweet_id"]


def is_invalid_scored_message() -> Column:
    """Check whether a parsed scored message is invalid. Untagged messages are valid, although they yield no point."""
    return col("status").isin(*UNREADABLE_STATUSES, "incomplete")


def distinct_tagged_posts(raw_messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate posts to the earliest message with ``tweet_id``, ``tag`` and ``tweet_body``, keeping ``extra_cols``."""
    valid_posts = parse_posts(raw_messages).dropna(
        subset=["tweet_id", "tags", "tweet_body"]
    )
    projected = valid_posts.select(
        "tweet_id", col("tags").alias("tag"), "tweet_body", *extra_cols, *DELIVERY_ORDER
    )
    return earliest(projected, ("tweet_id",), DELIVERY_ORDER).drop(*DELIVERY_ORDER)


def distinct_scored_posts(scored_messages: DataFrame) -> DataFrame:
    """Deduplicate scored posts by ``tweet_id``, keeping the latest message that has a tag, timestamp and score."""
    valid_posts = parse_scored(scored_messages).dropna(
        subset=["tweet_id", "tags", "created_at", "score"]
    )
    tag = col("tags").alias("tag")
    projected = valid_posts.select(
        "tweet_id", tag, "created_at", "tweet_body", "score", *DELIVERY_ORDER
    )
    return latest(projected, ("tweet_id",), DELIVERY_ORDER).drop(*DELIVERY_ORDER)


def _parse_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    json_fields = col("_json")
    typed_fields = {
        "created_at": parse_iso_time(json_fields["created_at"]),
        "retweet": json_boolean(
            col("value").cast("string"), "retweet", json_fields["retweet"]
        ),
        "score": parse_decimal(json_fields["score"]),
    }
    parsed = with_column_evaluated_once(
        messages, "_json", json_object(decode_utf8(col("value")), fields)
    )
    return parsed.withColumns(
        {name: typed_fields.get(name, json_fields[name]) for name in fields}
    )


def _parse_error_reason() -> Column:
    parse_failed = col("_json").isNull()
    return when(parse_failed & is_empty_payload(col("value")), "empty").when(
        parse_failed, "malformed"
    )
