"""One query per pipeline step, for inspecting how each step transforms the data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    json_object_keys,
    length,
)

from moodline.functions import text
from moodline.functions.payloads import decode_utf8, json_object
from moodline.functions.times import truncate_to_millis
from moodline.operators import messages, panels, points, statuses
from moodline.operators.messages import POST_FIELDS, SCORED_FIELDS, UNREADABLE_STATUSES
from moodline.plans import inputs
from moodline.plans.inputs import DASHBOARD_PERIOD
from moodline.sources.catalog import open_point_table, open_quarantine_table
from moodline.sources.folders import new_scratch_path
from moodline.sources.tables import read_table, stream_table
from moodline.sources.topics import FolderTopic
from moodline.streaming.batches import run_one_batch, start_batches
from moodline.streaming.loader import Loader

_POSITION_COLUMNS = ("partition", "offset")


def source_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed lines and flatten the valid statuses into posts."""
    lines = statuses.parse_feed_lines(inputs.texts(spark, data_dir, "feed_lines"))
    return (
        lines.filter(col("kind") == "status")
        .select("seq", "status.*")
        .select("seq", *statuses.post_columns())
    )


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses whose language is exactly 'en'."""
    return statuses.filter_by_languages(read_table(spark, data_dir, "statuses")).select(
        "seq", "id_str", "lang"
    )


def resolve_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status's full text, using the extended text for truncated statuses."""
    return read_table(spark, data_dir, "statuses").select(
        "seq", "truncated", statuses.body().alias("tweet_body")
    )


def flag_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status's retweet flag under both the loose and the strict rule."""
    flags = statuses.is_retweet().alias("retweet"), statuses.is_retweet(
        strict=True
    ).alias("strict_retweet")
    return read_table(spark, data_dir, "statuses").select("seq", *flags)


def flatten_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each status into the seven post fields, including the tag, without filtering."""
    tag = statuses.best_tag(inputs.keywords(spark, data_dir)).alias("tags")
    return read_table(spark, data_dir, "statuses").select(
        "seq", *statuses.post_columns(), tag
    )


def sink_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all statuses to a raw topic and return each message's JSON keys and serialized timestamp."""
    topic = FolderTopic(spark, new_scratch_path(spark, "posts"))
    topic.publish(messages.encode_posts(flatten_status(spark, data_dir)), "all")
    return _extract_wire_fields(topic.read(), "tweet_id", "created_at").drop(
        "partition"
    )


def source_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into a mirror topic and return each received message's size in bytes."""
    scratch_dir = new_scratch_path(spark, "mirror")
    mirror_topic = FolderTopic(spark, f"{scratch_dir}/posts")
    stream = stream_table(spark, data_dir, "post_messages")
    query = start_batches(
        stream,
        lambda batch: mirror_topic.publish(batch.rows, batch.name),
        f"{scratch_dir}/checkpoint",
    )
    query.awaitTermination()
    return mirror_topic.read().select(
        *_POSITION_COLUMNS, length("value").cast("bigint").alias("bytes")
    )


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message payload to a string, or null if it is not valid UTF-8."""
    return read_table(spark, data_dir, "post_messages").select(
        *_POSITION_COLUMNS, decode_utf8(col("value")).alias("message")
    )


def parse_post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the post fields from each raw message's JSON payload without casting them."""
    raw_fields = json_object(decode_utf8(col("value")), POST_FIELDS)
    return inputs.texts(spark, data_dir, "post_messages").select(
        *_POSITION_COLUMNS, inline(array(raw_fields))
    )


def expand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable raw messages with the typed post fields as columns."""
    posts = messages.parse_posts(inputs.texts(spark, data_dir, "post_messages"))
    return posts.filter(~col("status").isin(*UNREADABLE_STATUSES)).select(
        *_POSITION_COLUMNS, *POST_FIELDS
    )


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message's ``created_at`` timestamp, both as parsed and truncated to milliseconds for points."""
    posts = messages.parse_posts(inputs.texts(spark, data_dir, "post_messages"))
    return posts.select(
        *_POSITION_COLUMNS, "created_at", truncate_to_millis("created_at").alias("time")
    )


def strip_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip retweet markers, mentions, links and hashtags from each status's text (first cleaning step)."""
    stripped_text = text.strip_entities(statuses.body())
    return inputs.texts(spark, data_dir, "statuses").select(
        "seq", stripped_text.alias("tweet_body")
    )


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the whitespace in each status's text (second cleaning step)."""
    normalized_text = text.normalize_whitespace(statuses.body())
    return inputs.texts(spark, data_dir, "statuses").select(
        "seq", normalized_text.alias("tweet_body")
    )


def source_scored_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable scored messages as typed posts."""
    return _read_parsed_scored_posts(spark, data_dir).select(
        *_POSITION_COLUMNS, *SCORED_FIELDS
    )


def serialize_post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the scored posts and return each message's JSON keys and serialized timestamp."""
    return _extract_wire_fields(
        messages.encode_scored(_read_parsed_scored_posts(spark, data_dir)),
        "tweet_id",
        "created_at",
    )


def sink_scored_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the parseable scored posts to a new topic and read them back. The round trip must be lossless."""
    topic = FolderTopic(spark, new_scratch_path(spark, "sentiment"))
    topic.publish(
        messages.encode_scored(_read_parsed_scored_posts(spark, data_dir)), "all"
    )
    return messages.parse_scored(topic.read()).select(
        *_POSITION_COLUMNS, *SCORED_FIELDS
    )


def filter_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored messages that have a tag."""
    return points.tagged(_read_parsed_scored_posts(spark, data_dir)).select(
        *_POSITION_COLUMNS, "tweet_id", "tags"
    )


def to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid scored message to a point, before deduplication by point key."""
    return points.to_points(
        _read_parsed_scored_posts(spark, data_dir), *_POSITION_COLUMNS
    )


def cast_point_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each valid scored message's score to a number and its retweet flag to 0 or 1."""
    return to_points(spark, data_dir).select(*_POSITION_COLUMNS, *points.NUMBER_FIELDS)


def sink_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored topic's points to a point table in one batch and read them back."""
    point_table = open_point_table(spark, new_scratch_path(spark, "points"))
    point_table.replace(
        point_table.settle(
            points.message_writes(
                _read_parsed_scored_posts(spark, data_dir), point_table.era()
            )
        )
    )
    return point_table.read(columns=points.POINT_COLUMNS)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scored topic, stopping and restarting the loader after one micro-batch, and read the points back."""
    scratch_dir = new_scratch_path(spark, "resumed-loader")
    loader = Loader(
        open_point_table(spark, f"{scratch_dir}/points"), f"{scratch_dir}/checkpoint"
    )
    quarantine = open_quarantine_table(spark, f"{scratch_dir}/quarantine")
    start_query = partial(
        loader.start_on_messages,
        stream_table(spark, data_dir, "scored_messages"),
        quarantine,
    )
    run_one_batch(start_query)
    start_query().awaitTermination()
    return loader.points.read(columns=points.POINT_COLUMNS)


def source_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point table from the write log and read the dashboard period, pruning the other date partitions."""
    return inputs.build_point_table(spark, data_dir).read(
        DASHBOARD_PERIOD, points.POINT_COLUMNS
    )


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points in the dashboard period."""
    return inputs.points(spark, data_dir, DASHBOARD_PERIOD).drop("seq")


def filter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points whose tag exactly matches a tracked trend."""
    tracked_tags = [keyword.name for keyword in inputs.keywords(spark, data_dir)]
    return inputs.points(spark, data_dir, tags=tracked_tags).drop("seq")


def select_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points' score field as a time series."""
    return points.field_series(inputs.points(spark, data_dir), "score")


def shape_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts, labeled with their panel name, in the schema shared by all saved panels."""
    totals = panels.total_counts(inputs.points(spark, data_dir, DASHBOARD_PERIOD))
    return panels.to_panel_result(totals, "total_count", "count", DASHBOARD_PERIOD.stop)


def _read_parsed_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = messages.parse_scored(inputs.texts(spark, data_dir, "scored_messages"))
    return posts.filter(~col("status").isin(*UNREADABLE_STATUSES))


def _extract_wire_fields(encoded_messages: DataFrame, *fields: str) -> DataFrame:
    payload = col("value").cast("string")
    json_keys = array_join(json_object_keys(payload), " ").alias("keys")
    return encoded_messages.select(
        *_POSITION_COLUMNS, json_keys, inline(array(json_object(payload, fields)))
    )
