"""Queries that load, merge, compact and summarize the point table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline.functions.times import utc_date
from moodline.jobs import backfill, summaries
from moodline.operators.delivery import filter_unread, with_unread_flag
from moodline.operators.messages import parse_scored
from moodline.operators.panels import series_panel
from moodline.operators.points import POINT_COLUMNS, unpivot_fields, message_writes
from moodline.plans import inputs
from moodline.sources.catalog import (
    open_minute_table,
    open_point_table,
    open_quarantine_table,
)
from moodline.sources.folders import new_scratch_path
from moodline.sources.lexicons import load_scorer
from moodline.sources.tables import read_table, stream_table
from moodline.streaming.batches import run_one_batch
from moodline.streaming.loader import Loader


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log into the point table and read the table back."""
    stored_points = inputs.build_point_table(spark, data_dir).read()
    return stored_points.select(*POINT_COLUMNS, "seq", utc_date("time").alias("date"))


def merge_into_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scored topic into the point table and return each point with its merge action."""
    quarantine = open_quarantine_table(spark, new_scratch_path(spark, "quarantine"))
    backlog = inputs.texts(spark, data_dir, "scored_messages")
    return backfill.merge_backlog(
        backlog, inputs.build_point_table(spark, data_dir), quarantine
    )


def stream_load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scored topic into an empty point table and read the table back."""
    scratch_dir = new_scratch_path(spark, "loader")
    loader = Loader(
        open_point_table(spark, f"{scratch_dir}/points"), f"{scratch_dir}/checkpoint"
    )
    quarantine = open_quarantine_table(spark, f"{scratch_dir}/quarantine")
    loader.start_on_messages(
        stream_table(spark, data_dir, "scored_messages"), quarantine
    ).awaitTermination()
    return loader.points.read(columns=POINT_COLUMNS)


def resume_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the point table up to the committed offsets, load the backlog and report each point's merge action."""
    scratch_dir = new_scratch_path(spark, "loader-backlog")
    point_table = open_point_table(spark, f"{scratch_dir}/points", order="delivery")
    committed_offsets = inputs.positions(spark, data_dir)
    consumed_messages = with_unread_flag(
        inputs.texts(spark, data_dir, "scored_messages"), committed_offsets
    ).filter(~col("is_unread"))
    point_table.replace(
        point_table.settle(
            message_writes(parse_scored(consumed_messages), point_table.era())
        )
    )
    initial_points = point_table.read()

    backlog = filter_unread(
        stream_table(spark, data_dir, "scored_messages"), committed_offsets
    )
    quarantine = open_quarantine_table(spark, f"{scratch_dir}/quarantine")
    start_query = partial(
        Loader(point_table, f"{scratch_dir}/checkpoint").start_on_messages,
        backlog,
        quarantine,
    )
    run_one_batch(start_query)
    start_query().awaitTermination()
    return backfill.changes_since(initial_points, point_table).select(
        *POINT_COLUMNS, "partition", "offset", "action"
    )


def feed_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in one batch, from archived statuses to mean sentiment per tracked trend and minute."""
    point_table = open_point_table(spark, new_scratch_path(spark, "points"))
    keywords = inputs.keywords(spark, data_dir)
    backfill.rebuild_points(
        read_table(spark, data_dir, "statuses"),
        keywords,
        load_scorer(spark, data_dir),
        point_table,
    )
    return series_panel(point_table.read()).select(
        "tag", "time", "mean_score", "points"
    )


def series_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the points in the dashboard period to long format, with one row per point and field."""
    return unpivot_fields(inputs.points(spark, data_dir, inputs.DASHBOARD_PERIOD))


def downsample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write minute, hour and day summaries of the points and read them back."""
    return summaries.downsample(
        inputs.points(spark, data_dir), new_scratch_path(spark, "summaries")
    )


def refresh_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute summary as of the dashboard period's end, apply all later writes and report the changes."""
    minute_table = open_minute_table(spark, new_scratch_path(spark, "minutes"))
    writes = inputs.writes(spark, data_dir)
    is_before_cutoff = col("written_at") < inputs.DASHBOARD_PERIOD.stop
    summaries.summarize_minutes(writes.filter(is_before_cutoff), minute_table)
    summaries.refresh_minutes(
        writes, writes.filter(~is_before_cutoff), minute_table, revision=1
    )
    return summaries.get_revision_changes(1, minute_table)
