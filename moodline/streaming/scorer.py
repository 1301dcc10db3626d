"""Scorer stage: scores the raw topic into the scored topic, or rescores an existing scored topic into a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_prepend, coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.payloads import header
from moodline.operators.delivery import filter_unread
from moodline.operators.messages import (
    UNREADABLE_STATUSES,
    encode_scored,
    parse_posts,
    parse_scored,
)
from moodline.operators.rows import cached, repartition_if_small
from moodline.operators.sentiment import Scorer
from moodline.sources.store import KeyedTable
from moodline.sources.topics import Topic
from moodline.streaming.batches import Batch, start_batches

PREVIOUS_SCORE_HEADER = "previous_score"


def start_scorer(
    messages: DataFrame,
    scorer: Scorer,
    topic: Topic,
    quarantine: KeyedTable,
    checkpoint: str,
    positions: DataFrame | None = None,
    interval: float | None = None,
) -> StreamingQuery:
    """Clean, score and publish each parseable message, and quarantine the rest.

    Pass ``positions`` to resume from another consumer's offsets. Earlier messages are skipped without being parsed.
    """
    is_unreadable = col("status").isin(*UNREADABLE_STATUSES)

    def score_batch(batch: Batch) -> None:
        with cached(
            parse_posts(repartition_if_small(batch.rows)).withColumn(
                "value", when(is_unreadable, col("value"))
            )
        ) as posts:
            topic.publish(
                encode_scored(scorer.clean_and_score(posts.filter(~is_unreadable))),
                batch.name,
            )
            if not posts.filter(is_unreadable).isEmpty():
                quarantine.upsert(posts.filter(is_unreadable).hint("rebalance"))
        batch.tidy([quarantine])

    return start_batches(
        messages if positions is None else filter_unread(messages, positions),
        score_batch,
        checkpoint,
        interval,
    )


def start_rescorer(
    scored_messages: DataFrame,
    scorer: Scorer,
    topic: Topic,
    checkpoint: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Rescore each post that has a body and publish it to a new topic, with the previous score in a header.

    Cleaning is skipped because the bodies are already clean and it is not idempotent.
    """
    headers = array_prepend(
        coalesce("headers", array()), header(PREVIOUS_SCORE_HEADER, col("score"))
    )

    def rescore_batch(batch: Batch) -> None:
        posts = (
            parse_scored(repartition_if_small(batch.rows))
            .filter(col("tweet_body").isNotNull())
            .withColumn("headers", headers)
        )
        topic.publish(encode_scored(scorer.score(posts, col("tweet_body"))), batch.name)

    return start_batches(scored_messages, rescore_batch, checkpoint, interval)
