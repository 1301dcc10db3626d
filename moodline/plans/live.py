"""Live panel queries. Each runs a stream over all available input and returns the panel's final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.functions.times import HOUR
from moodline.jobs.backfill import rebuild_points
from moodline.plans import inputs
from moodline.sources.catalog import open_point_table, open_quarantine_table
from moodline.sources.folders import new_scratch_path
from moodline.sources.lexicons import load_scorer
from moodline.sources.tables import read_table, stream_table_unlimited, stream_table
from moodline.streaming.application import Application
from moodline.streaming.closed_windows import ClosedMinuteAggregator
from moodline.streaming.live_dashboard import LiveDashboard
from moodline.streaming.loader import Loader
from moodline.streaming.origins import OriginLinker
from moodline.streaming.views import (
    AlertView,
    HistogramView,
    MinuteView,
    TotalView,
    MaterializedView,
)


def stream_feed_to_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the feed through both topics to the sentiment, engagement and total panels."""
    application = Application(spark, new_scratch_path(spark, "application"))
    feed = stream_table(spark, data_dir, "statuses")
    application.start(
        feed, inputs.keywords(spark, data_dir), load_scorer(spark, data_dir)
    )
    return application.panels()


def stream_lines_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw lines to all panels, aggregating every post into 30-second windows."""
    work_dir = new_scratch_path(spark, "lines-to-dashboard")
    dashboard = LiveDashboard(spark, f"{work_dir}/panels")
    application = Application(spark, work_dir, per_post=True, views=[dashboard])
    lines = stream_table(spark, data_dir, "feed_lines")
    application.start(
        lines, inputs.keywords(spark, data_dir), load_scorer(spark, data_dir)
    )
    return dashboard.read()


def stream_moving_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all panels for the hour up to the latest post, aggregating every post into 30-second windows."""
    work_dir = new_scratch_path(spark, "moving-dashboard")
    dashboard = LiveDashboard(spark, work_dir, past=HOUR)
    loader = Loader(
        open_point_table(spark, f"{work_dir}/posts", per_post=True),
        f"{work_dir}/checkpoint",
        [dashboard],
    )
    loader.start_on_writes(
        stream_table(spark, data_dir, "point_writes")
    ).awaitTermination()
    return dashboard.read()


def stream_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill points from archived statuses, stream the scored topic, and return panels that cover both."""
    work_dir = new_scratch_path(spark, "after-backfill")
    minute_view = MinuteView(spark, work_dir)
    total_view = TotalView(spark, work_dir, minute_view)
    loader = _create_loader(spark, work_dir, minute_view, total_view)
    archive = read_table(spark, data_dir, "statuses")
    rebuild_points(
        archive,
        inputs.keywords(spark, data_dir),
        load_scorer(spark, data_dir),
        loader.points,
    )
    quarantine = open_quarantine_table(spark, f"{work_dir}/quarantine")
    loader.start_on_messages(
        stream_table(spark, data_dir, "scored_messages"), quarantine
    ).awaitTermination()
    joined = minute_view.read("backfilled").join(total_view.read(), "tag")
    return joined.select(
        "tag", "time", "mean_score", "points", "backfilled", "total_points"
    )


def stream_live_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sentiment and engagement per trend and minute, applying every write regardless of lateness."""
    work_dir = new_scratch_path(spark, "live-panels")
    minute_view = MinuteView(spark, work_dir)
    _create_loader(spark, work_dir, minute_view).start_on_writes(
        stream_table(spark, data_dir, "point_writes")
    ).awaitTermination()
    return minute_view.read()


def stream_live_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each trend's score histogram and total count from the scored topic."""
    work_dir = new_scratch_path(spark, "live-histograms")
    histogram_view = HistogramView(spark, work_dir)
    messages = stream_table(spark, data_dir, "scored_messages")
    quarantine = open_quarantine_table(spark, f"{work_dir}/quarantine")
    _create_loader(spark, work_dir, histogram_view).start_on_messages(
        messages, quarantine
    ).awaitTermination()
    return histogram_view.read()


def stream_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that open when a trend's five-minute mean falls to -0.2 and close when it recovers to 0."""
    work_dir = new_scratch_path(spark, "alerts")
    minute_view = MinuteView(spark, work_dir)
    alert_view = AlertView(spark, work_dir, minute_view)
    writes = stream_table(spark, data_dir, "point_writes")
    _create_loader(spark, work_dir, minute_view, alert_view).start_on_writes(
        writes
    ).awaitTermination()
    return alert_view.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each trend's finalized one-minute windows once, dropping writes that arrive too late or too early."""
    aggregator = ClosedMinuteAggregator(
        spark, new_scratch_path(spark, "closed-minutes")
    )
    aggregator.start(
        stream_table_unlimited(spark, data_dir, "point_writes")
    ).awaitTermination()
    return aggregator.read()


def stream_retweet_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each retweet in the feed to its original post and compute the delay in seconds."""
    linker = OriginLinker(spark, new_scratch_path(spark, "origins"))
    linker.start(stream_table(spark, data_dir, "statuses")).awaitTermination()
    return linker.read()


def _create_loader(
    spark: SparkSession, work_dir: str, *views: MaterializedView
) -> Loader:
    return Loader(
        open_point_table(spark, f"{work_dir}/points"), f"{work_dir}/checkpoint", views
    )
