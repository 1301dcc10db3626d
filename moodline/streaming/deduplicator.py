"""Deduplication of redelivered posts in the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from moodline.operators.messages import DELIVERY_ORDER, post_id
from moodline.operators.rows import cached, with_column_evaluated_once
from moodline.session import state_on_disk
from moodline.sources.store import KeyedTable
from moodline.sources.topics import Topic
from moodline.streaming.batches import Batch, start_batches


def start_deduplicator(
    messages: DataFrame,
    topic: Topic,
    quarantine: KeyedTable,
    checkpoint: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Publish each post's first message unchanged, drop duplicates however late, and quarantine messages with no ID.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the state store holds only the
    position of each post's first message. These positions are unioned with the messages and used in a semi join to
    select what to publish. Published messages cannot be retracted, so earlier batches take precedence and a backlog
    must arrive as a single batch.
    """
    keyed_messages = with_column_evaluated_once(
        messages, "tweet_id", post_id()
    ).withColumn("batch_time", current_timestamp())
    first_occurrences = (
        keyed_messages.filter(col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(F.min(struct("batch_time", *DELIVERY_ORDER)).alias("first"))
    )

    def publish_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            batch_messages = batch_df.filter(col("first").isNull())
            first_positions = batch_df.filter(col("first").isNotNull()).select(
                "first.*"
            )
            quarantine.upsert(
                batch_messages.filter(col("tweet_id").isNull()).withColumn(
                    "status", lit("no_post_id")
                )
            )
            topic.publish(
                batch_messages.join(
                    first_positions, first_positions.columns, "left_semi"
                ),
                batch.name,
            )
        batch.tidy([quarantine])

    combined_stream = keyed_messages.unionByName(
        first_occurrences, allowMissingColumns=True
    )
    with state_on_disk(messages.sparkSession):
        return start_batches(
            combined_stream, publish_batch, checkpoint, interval, output_mode="update"
        )
