"""Collector stage: reads the status feed and publishes matching posts to the raw topic."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.keywords import Keyword
from moodline.operators.messages import encode_posts
from moodline.operators.places import tag_with_current_list
from moodline.operators.rows import cached, repartition_if_small
from moodline.operators.statuses import ENGLISH, collect, filter_by_languages
from moodline.sources.store import AppendLog
from moodline.sources.topics import Topic
from moodline.streaming.batches import Batch, await_all, start_batches

CURRENT_TAG_SCHEMA = "seq bigint, list_as_of timestamp, tag string, rank int"


def start_collector(
    statuses: DataFrame,
    keywords: Sequence[Keyword],
    topic: Topic,
    checkpoint: str,
    languages: Sequence[str] = ENGLISH,
    strict_retweets: bool = False,
    interval: float | None = None,
) -> StreamingQuery:
    """Publish one message per status that matches a keyword, including duplicate and untagged statuses."""

    def publish_batch(batch: Batch) -> None:
        topic.publish(
            encode_posts(
                collect(
                    repartition_if_small(batch.rows),
                    keywords,
                    languages,
                    strict_retweets,
                )
            ),
            batch.name,
        )

    return start_batches(
        filter_by_languages(statuses, languages), publish_batch, checkpoint, interval
    )


def collect_up_to(
    limit: int,
    statuses: DataFrame,
    keywords: Sequence[Keyword],
    topic: Topic,
    checkpoint: str,
    languages: Sequence[str] = ENGLISH,
    strict_retweets: bool = False,
    interval: float | None = None,
) -> None:
    """Run the collector until it has published the first ``limit`` posts, counted across batches and restarts.

    Published messages cannot be retracted, so a backlog must arrive as a single batch; see ``stream_table_unlimited``.
    """
    published_log = AppendLog(
        statuses.sparkSession, f"{checkpoint}/published", "seq bigint"
    )
    limit_reached = Event()

    def publish_batch(batch: Batch) -> None:
        remaining = limit - published_log.read().count()
        if remaining > 0 and not published_log.has(batch.name):
            with cached(
                collect(batch.rows, keywords, languages, strict_retweets)
                .orderBy("seq")
                .limit(remaining)
            ) as posts:
                topic.publish(encode_posts(posts), batch.name)
                published_log.append(posts, batch.name)
                remaining -= posts.count()
        if remaining <= 0:
            limit_reached.set()

    if published_log.read().count() >= limit:
        return
    await_all(
        [start_batches(statuses, publish_batch, checkpoint, interval)],
        until=limit_reached.is_set,
    )


def start_current_tagger(
    statuses: DataFrame,
    read_trend_lists: Callable[[], DataFrame],
    place_id: int,
    output: AppendLog,
    checkpoint: str,
    languages: Sequence[str] = ENGLISH,
    interval: float | None = None,
) -> StreamingQuery:
    """Tag each status using the trend list as of its arrival, and append ``CURRENT_TAG_SCHEMA`` rows to ``output``.

    Trend lists are reloaded for every batch, so changes take effect without a restart.
    """

    def tag_batch(batch: Batch) -> None:
        output.append(
            tag_with_current_list(batch.rows, read_trend_lists(), place_id), batch.name
        )

    return start_batches(
        filter_by_languages(statuses, languages), tag_batch, checkpoint, interval
    )
