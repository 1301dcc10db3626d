"""End-to-end streaming pipeline: intake, collector, scorer and loader, connected by two topics and feeding the panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.keywords import Keyword
from moodline.operators.sentiment import Scorer
from moodline.operators.statuses import ENGLISH
from moodline.sources.catalog import open_point_table, open_quarantine_table
from moodline.sources.topics import open_topic
from moodline.streaming.collector import start_collector
from moodline.streaming.intake import FeedIntake
from moodline.streaming.loader import Loader
from moodline.streaming.scorer import start_scorer
from moodline.streaming.views import MinuteView, TotalView, MaterializedView


class Application:
    """Streaming pipeline that stores its tables, checkpoints and, by default, its topics under ``folder``.

    Each stage has its own checkpoint and can be restarted independently. The loader refreshes ``views``, which default
    to the minute and total views. With ``per_post``, the views count posts instead of points.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw_topic: str | None = None,
        scored_topic: str | None = None,
        per_post: bool | None = None,
        views: Sequence[MaterializedView] | None = None,
    ):
        self.intake = FeedIntake(spark, folder)
        self.raw_topic = open_topic(spark, raw_topic or f"{folder}/topics/posts")
        self.scored_topic = open_topic(
            spark, scored_topic or f"{folder}/topics/sentiment"
        )
        self.points = open_point_table(spark, f"{folder}/points", per_post)
        self.unscored = open_quarantine_table(spark, f"{folder}/quarantine/scorer")
        self.unloaded = open_quarantine_table(spark, f"{folder}/quarantine/loader")
        self._minutes = MinuteView(spark, f"{folder}/panels")
        self._totals = TotalView(spark, f"{folder}/panels", self._minutes)
        self._views = [self._minutes, self._totals] if views is None else views
        self._checkpoints = f"{folder}/checkpoints"

    def start(
        self,
        feed: DataFrame,
        keywords: Sequence[Keyword],
        scorer: Scorer,
        languages: Sequence[str] = ENGLISH,
        interval: float | None = None,
    ) -> list[StreamingQuery]:
        """Start all stages concurrently. Without an ``interval``, run them sequentially over the available data.

        ``feed`` is a stream of statuses or raw lines. Raw lines go through the intake stage first.
        """
        is_raw = "line" in feed.columns
        statuses = self.intake.statuses() if is_raw else feed
        stages = (
            *([lambda: self.intake.start(feed, interval)] if is_raw else []),
            lambda: self.start_collector(statuses, keywords, languages, interval),
            lambda: self.start_scorer(scorer, interval),
            lambda: self.start_loader(interval),
        )
        queries = []
        for start_stage in stages:
            queries.append(start_stage())
            if interval is None:
                queries[-1].awaitTermination()
        return queries

    def start_collector(
        self,
        statuses: DataFrame,
        keywords: Sequence[Keyword],
        languages: Sequence[str] = ENGLISH,
        interval: float | None = None,
    ) -> StreamingQuery:
        checkpoint = f"{self._checkpoints}/collector"
        return start_collector(
            statuses, keywords, self.raw_topic, checkpoint, languages, interval=interval
        )

    def start_scorer(
        self, scorer: Scorer, interval: float | None = None
    ) -> StreamingQuery:
        checkpoint = f"{self._checkpoints}/scorer"
        messages = self.raw_topic.stream(checkpoint)
        return start_scorer(
            messages,
            scorer,
            self.scored_topic,
            self.unscored,
            checkpoint,
            interval=interval,
        )

    def start_loader(self, interval: float | None = None) -> StreamingQuery:
        loader = Loader(self.points, f"{self._checkpoints}/loader", self._views)
        return loader.start_on_messages(
            self.scored_topic.stream(loader.checkpoint), self.unloaded, interval
        )

    def panels(self) -> DataFrame:
        """Return per-minute sentiment and engagement for each tag, joined with the tag's total."""
        joined = self._minutes.read().join(self._totals.read(), "tag")
        return joined.select("tag", "time", "mean_score", "points", "total_points")
