"""Loader stage: upserts the scored topic, or a stream of writes, into the point table and refreshes its views."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.times import MINUTE
from moodline.learning.tags import fill_missing_tags
from moodline.operators.messages import parse_scored, is_invalid_scored_message
from moodline.operators.panels import affected_windows
from moodline.operators.points import (
    message_writes,
    with_seq_write_order,
    filter_writes,
)
from moodline.operators.rows import cached, repartition_if_small
from moodline.sources.catalog import PointTable
from moodline.sources.store import KeyedTable
from moodline.streaming.batches import CLEANUP_INTERVAL, Batch, start_batches
from moodline.streaming.views import MaterializedView, rebuild_stale_views


@dataclass(frozen=True)
class Loader:
    """Upserts points, then refreshes ``views`` in order. Late writes are always accepted, and replays are idempotent.

    On startup, stale views are rebuilt to include data written outside the loader. View revisions are batch IDs, so
    the view tables and the checkpoint must be kept or deleted together. With a ``tag_model``, untagged posts are loaded
    under their predicted tag.
    """

    points: PointTable
    checkpoint: str
    views: Sequence[MaterializedView] = ()
    tag_model: DataFrame | None = None
    tidy_every: int = CLEANUP_INTERVAL

    def start_on_messages(
        self,
        scored_messages: DataFrame,
        quarantine: KeyedTable,
        interval: float | None = None,
    ) -> StreamingQuery:
        """Load a scored topic. Untagged posts are dropped; unparseable and incomplete messages are quarantined."""

        def load_batch(batch: Batch) -> None:
            parsed = parse_scored(repartition_if_small(batch.rows)).withColumn(
                "value", when(is_invalid_scored_message(), col("value"))
            )
            if self.tag_model is not None:
                parsed = fill_missing_tags(parsed, self.tag_model)
            with cached(parsed.drop("tweet_body", "user_name")) as posts:
                self._apply(message_writes(posts, self.points.era()), batch)
                if not posts.filter(is_invalid_scored_message()).isEmpty():
                    quarantine.upsert(
                        posts.filter(is_invalid_scored_message()).hint("rebalance")
                    )
            batch.tidy([quarantine], self.tidy_every)

        rebuild_stale_views(self.views, self.points)
        return start_batches(scored_messages, load_batch, self.checkpoint, interval)

    def start_on_writes(
        self, writes: DataFrame, interval: float | None = None
    ) -> StreamingQuery:
        """Load a stream of point writes, keeping the write with the highest ``seq`` for each key."""
        if "seq" not in self.points.order:
            raise ValueError("Point writes need a table in the feed's order.")

        def load_batch(batch: Batch) -> None:
            self._apply(with_seq_write_order(batch.rows, self.points.era()), batch)

        rebuild_stale_views(self.views, self.points)
        return start_batches(writes, load_batch, self.checkpoint, interval)

    def _apply(self, writes: DataFrame, batch: Batch) -> None:
        self.points.upsert(self.points.settle(writes))
        batch.tidy([self.points], self.tidy_every)
        if not self.views:
            return
        with cached(
            affected_windows(filter_writes(writes), MINUTE)
        ) as affected_minutes:
            for view in self.views:
                view.refresh(self.points, affected_minutes, batch.number)
                batch.tidy(view.tables, self.tidy_every)
