"""Shared settings and input loaders for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from moodline.functions.keywords import Keyword
from moodline.functions.times import Period
from moodline.operators import messages, trends
from moodline.operators.delivery import committed_positions
from moodline.operators.points import (
    get_latest_points,
    get_latest_posts,
    with_seq_write_order,
    filter_writes,
)
from moodline.operators.rows import repartition_if_small
from moodline.sources.catalog import open_point_table
from moodline.sources.folders import materialize, new_scratch_path
from moodline.sources.store import KeyedTable
from moodline.sources.tables import read_table

# Where On Earth ID (WOEID) of the location whose trends are tracked.
PLACE_WOEID = 23424775
DASHBOARD_PERIOD = Period(
    datetime(2024, 3, 8, 13, tzinfo=UTC), datetime(2024, 3, 10, 11, 0, 30, tzinfo=UTC)
)
# Ranks of the tracked trends that have a histogram on the dashboard.
HISTOGRAM_RANKS = (2, 3)


def keywords(spark: SparkSession, data_dir: str) -> list[Keyword]:
    return trends.get_tracked_keywords(
        read_table(spark, data_dir, "trend_lists"), PLACE_WOEID
    )


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest committed consumer offsets for both topics."""
    return materialize(
        committed_positions(read_table(spark, data_dir, "offset_commits")), "positions"
    )


def texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it if small so that expensive parsing or scoring uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, table_name))


def tagged_posts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Return the deduplicated tagged posts from the raw topic."""
    return messages.distinct_tagged_posts(
        texts(spark, data_dir, "post_messages"), *extra_columns
    )


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid posts from the scored topic."""
    return messages.distinct_scored_posts(texts(spark, data_dir, "scored_messages"))


def writes(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    tags: Sequence[str] | None = None,
) -> DataFrame:
    return filter_writes(read_table(spark, data_dir, "point_writes"), period, tags)


def points(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest point for each tag and time."""
    return get_latest_points(writes(spark, data_dir, period, tags))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest write for each post, including posts overwritten by another with the same tag and time."""
    return get_latest_posts(writes(spark, data_dir))


def build_point_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Build a new, compacted point table from the writes of all measurements."""
    table = open_point_table(spark, new_scratch_path(spark, "points"))
    table.replace(
        table.settle(with_seq_write_order(read_table(spark, data_dir, "point_writes")))
    )
    return table
