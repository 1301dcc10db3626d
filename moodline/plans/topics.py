"""Queries that parse and validate messages and monitor delivery on the raw and scored topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from moodline.operators import delivery
from moodline.operators.messages import (
    POST_FIELDS,
    SCORED_FIELDS,
    parse_posts,
    parse_scored,
)
from moodline.plans import inputs
from moodline.sources.catalog import open_quarantine_table
from moodline.sources.folders import materialize, new_scratch_path
from moodline.sources.tables import read_table, stream_table_unlimited
from moodline.sources.topics import FolderTopic
from moodline.streaming.deduplicator import start_deduplicator

SCORED_TOPIC = "sentiment"


def parse_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message as a typed post with a validation status, also quarantining those that are not 'ok'."""
    is_invalid = col("status") != "ok"
    parsed = parse_posts(inputs.texts(spark, data_dir, "post_messages"))
    posts = materialize(
        parsed.withColumn("value", when(is_invalid, col("value"))), "posts"
    )
    open_quarantine_table(spark, new_scratch_path(spark, "quarantine")).upsert(
        posts.filter(is_invalid)
    )
    return posts.select("partition", "offset", "status", *POST_FIELDS)


def parse_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scored message into typed fields, with a status indicating whether it can be loaded as a point."""
    posts = parse_scored(inputs.texts(spark, data_dir, "scored_messages"))
    return posts.select("partition", "offset", "status", *SCORED_FIELDS)


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored topic's unread messages, plus a placeholder row for each partition that has none."""
    commits = read_table(spark, data_dir, "offset_commits").filter(
        col("topic") == SCORED_TOPIC
    )
    messages = read_table(spark, data_dir, "scored_messages").withColumn(
        "topic", lit(SCORED_TOPIC)
    )
    return delivery.tail(messages, delivery.committed_positions(commits))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer lag of the scorer and the loader at each offset commit."""
    lags = delivery.lag_at_commits(
        read_table(spark, data_dir, "offset_commits"),
        _read_raw_and_scored_messages(spark, data_dir),
    )
    return lags.select(
        "commit_id", "topic", "partition", "committed_at", "end_offset", "lag"
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, missing offsets and duplicate messages for each partition of both topics."""
    return delivery.audit_partitions(_read_raw_and_scored_messages(spark, data_dir))


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic through the deduplicator and parse its output, the first delivery of each post."""
    scratch_dir = new_scratch_path(spark, "deduplicator")
    topic = FolderTopic(spark, f"{scratch_dir}/first_deliveries")
    quarantine = open_quarantine_table(spark, f"{scratch_dir}/quarantine")
    messages = stream_table_unlimited(spark, data_dir, "post_messages")
    start_deduplicator(
        messages, topic, quarantine, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return parse_posts(topic.read()).select(
        "tweet_id", "partition", "offset", "created_at", "tags", "tweet_body"
    )


def _read_raw_and_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_messages = read_table(spark, data_dir, "post_messages").withColumn(
        "stage", lit("raw")
    )
    return raw_messages.union(
        read_table(spark, data_dir, "scored_messages").withColumn(
            "stage", lit("scored")
        )
    )
