"""Materialized views of the panels, refreshed incrementally by the loader.

A write can overwrite a point of any age, so additive updates would be incorrect. Instead, each view recomputes the
windows and tags affected by a batch from the point table and upserts the results. All-time aggregates are built from
daily rollups, so a batch reads finer-grained summaries only for the days it affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, lit

from moodline.functions.scores import count_and_units
from moodline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    Period,
    shift,
    window_start,
    windows_between,
)
from moodline.operators import dynamics, panels
from moodline.operators.points import BACKFILL_ERA, filter_writes
from moodline.operators.rows import cached, get_covering_periods
from moodline.sources import folders
from moodline.sources.catalog import PointTable
from moodline.sources.store import KeyedTable

VIEW_NAMES = ("minutes", "totals", "histograms", "alerts")

_ALERT_WINDOW = 5 * MINUTE


class MaterializedView(ABC):
    """A panel and its backing ``tables``, whose contents depend only on the points and ``settings``."""

    tables: Sequence[KeyedTable]
    settings: dict | None = None

    @abstractmethod
    def refresh(
        self, points: KeyedTable, affected_minutes: DataFrame, revision: int
    ) -> None:
        """Update the view after writes to ``points`` in ``affected_minutes`` (columns ``tag`` and ``time``)."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the panel."""

    def clear(self) -> None:
        for table in self.tables:
            table.clear()


def rebuild_stale_views(views: Sequence[MaterializedView], points: PointTable) -> None:
    """Fully rebuild all views if any of them is new, has changed settings, or has missed a backfill or merge."""
    metadata_by_folder = {
        f"{view.tables[0].path}/basis": {"era": points.era(), "settings": view.settings}
        for view in views
    }
    if all(
        folders.read_metadata(points.spark, folder) == metadata
        for folder, metadata in metadata_by_folder.items()
    ):
        return
    if points.exists():
        # Invalidate the metadata first so that a restart during the rebuild treats every view as stale.
        for folder in metadata_by_folder:
            folders.write_metadata(points.spark, folder, {})
        with cached(
            panels.affected_windows(filter_writes(points.history()), MINUTE)
        ) as all_minutes:
            for view in views:
                view.clear()
                view.refresh(points, all_minutes, revision=-1)
    for folder, metadata in metadata_by_folder.items():
        folders.write_metadata(points.spark, folder, metadata)


class MinuteView(MaterializedView):
    """Engagement, mean sentiment and backfilled point count per tag and minute."""

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = open_summary_table(
            spark, f"{folder}/minutes", "points bigint, units double, backfilled bigint"
        )
        self.tables = [self.totals]

    def refresh(
        self, points: KeyedTable, affected_minutes: DataFrame, revision: int
    ) -> None:
        by_minute = get_affected_points(points, affected_minutes, MINUTE).groupBy(
            "tag", window_start("time", MINUTE).alias("start")
        )
        backfilled_count = count_if(col("era") == BACKFILL_ERA).alias("backfilled")
        upsert_with_revision(
            self.totals,
            by_minute.agg(*count_and_units("points"), backfilled_count),
            revision,
        )

    def read(self, *extra_cols: str, period: Period | None = None) -> DataFrame:
        return panels.totals_to_panel(self.totals.read(period)).select(
            "tag", "time", "points", "mean_score", *extra_cols
        )


class TotalView(MaterializedView):
    """Total point count per tag. Must be refreshed after its ``minutes`` view."""

    def __init__(self, spark: SparkSession, folder: str, minutes: MinuteView):
        self._minutes = minutes
        self._days = open_summary_table(
            spark, f"{folder}/daily_totals", "points bigint", dated=False
        )
        self.tables = [self._days]

    def refresh(
        self, points: KeyedTable, affected_minutes: DataFrame, revision: int
    ) -> None:
        by_day = filter_to_affected_days(
            self._minutes.totals, affected_minutes
        ).groupBy("tag", "start")
        upsert_with_revision(
            self._days, by_day.agg(F.sum("points").alias("points")), revision
        )

    def read(self, period: Period | None = None) -> DataFrame:
        """Return all-time totals, or totals over the minutes that start in ``period``."""
        summaries = self._minutes.totals.read(period) if period else self._days.read()
        return summaries.groupBy("tag").agg(F.sum("points").alias("total_points"))


class HistogramView(MaterializedView):
    """Score histogram and total count per tag.

    A new minimum or maximum score shifts all of a tag's bins. Hourly and daily score counts allow the bins to be
    recomputed without rescanning the tag's points.
    """

    def __init__(self, spark: SparkSession, folder: str):
        bins_schema = "tag string, bin int, bin_start double, bin_end double, count bigint, total bigint"
        self._hours = open_summary_table(
            spark, f"{folder}/hourly_scores", panels.PACKED_SCORES_SCHEMA
        )
        self._days = open_summary_table(
            spark, f"{folder}/daily_scores", panels.PACKED_SCORES_SCHEMA, dated=False
        )
        self._bins = _open_revisioned_table(
            spark, f"{folder}/histograms", bins_schema, ("tag", "bin")
        )
        self.tables = [self._hours, self._days, self._bins]

    def refresh(
        self, points: KeyedTable, affected_minutes: DataFrame, revision: int
    ) -> None:
        hour_start = window_start("time", HOUR).alias("start")
        hourly_counts = panels.score_counts(
            get_affected_points(points, affected_minutes, HOUR), hour_start
        )
        upsert_with_revision(self._hours, panels.pack_scores(hourly_counts), revision)
        roll_up_scores(self._hours, self._days, affected_minutes, revision)
        daily_scores = self._days.read().join(affected_minutes, "tag", "left_semi")
        upsert_with_revision(
            self._bins, panels.histograms(panels.unpack_scores(daily_scores)), revision
        )

    def read(self, period: Period | None = None) -> DataFrame:
        """Return all-time histograms, or histograms over the hours that start in ``period``."""
        if period:
            return panels.histograms(panels.unpack_scores(self._hours.read(period)))
        return self._bins.read().drop("revision")


class AlertView(MaterializedView):
    """Alerts for periods of clearly negative sentiment. Must be refreshed after its ``minutes`` view.

    Alerts invalidated by late writes are soft-deleted with the ``withdrawn`` flag.
    """

    def __init__(self, spark: SparkSession, folder: str, minutes: MinuteView):
        schema = "tag string, opened_at timestamp, closed_at timestamp, windows bigint, worst_mean double, withdrawn boolean"
        self._minutes = minutes
        self._alerts = _open_revisioned_table(
            spark, f"{folder}/alerts", schema, ("tag", "opened_at")
        )
        self.tables = [self._alerts]

    def refresh(
        self, points: KeyedTable, affected_minutes: DataFrame, revision: int
    ) -> None:
        """Recompute each tag's alerts from its first changed window, or from the start of an alert open at that time."""
        first_changes = affected_minutes.groupBy("tag").agg(
            F.min(window_start("time", _ALERT_WINDOW)).alias("since")
        )
        affected_alerts = (
            self.read()
            .join(first_changes, "tag")
            .filter(isnull("closed_at") | (col("closed_at") > col("since")))
        )
        start_times = first_changes.union(
            affected_alerts.select("tag", shift("opened_at", -_ALERT_WINDOW))
        )
        start_times = start_times.groupBy("tag").agg(F.min("since").alias("since"))
        recompute_periods = get_covering_periods(
            start_times, "since", lit(datetime.max.replace(tzinfo=UTC))
        )
        minute_totals = (
            self._minutes.totals.read(recompute_periods)
            .join(start_times, "tag")
            .filter(col("start") >= col("since"))
        )

        join_keys = ["tag", "opened_at"]
        merged_alerts = dynamics.alerts(minute_totals, _ALERT_WINDOW).join(
            affected_alerts.select(*join_keys), join_keys, "full"
        )
        upsert_with_revision(
            self._alerts,
            merged_alerts.withColumn("withdrawn", col("windows").isNull()),
            revision,
        )

    def read(self, period: Period | None = None) -> DataFrame:
        """Return the alerts that have not been withdrawn, optionally limited to those opened in ``period``."""
        valid_alerts = (
            self._alerts.read().filter(~col("withdrawn")).drop("withdrawn", "revision")
        )
        return (
            valid_alerts.filter(period.holds("opened_at")) if period else valid_alerts
        )


def build_views(spark: SparkSession, folder: str) -> dict[str, MaterializedView]:
    """Return the views keyed by ``VIEW_NAMES``, in dependency order."""
    minute_view = MinuteView(spark, folder)
    views = (
        minute_view,
        TotalView(spark, folder, minute_view),
        HistogramView(spark, folder),
        AlertView(spark, folder, minute_view),
    )
    return dict(zip(VIEW_NAMES, views, strict=True))


def open_summary_table(
    spark: SparkSession, path: str, measures_schema: str, dated: bool = True
) -> KeyedTable:
    """Open a table of measures keyed by ``tag`` and window ``start``."""
    schema = f"tag string, start timestamp, {measures_schema}"
    return _open_revisioned_table(
        spark, path, schema, ("tag", "start"), dated_by="start" if dated else None
    )


def upsert_with_revision(table: KeyedTable, df: DataFrame, revision: int) -> None:
    table.upsert(df.withColumn("revision", lit(revision)))


def get_overlapping_windows(
    affected_minutes: DataFrame, window_seconds: int
) -> DataFrame:
    """Return the windows of length ``window_seconds`` that overlap the affected minutes."""
    if window_seconds == MINUTE:
        return affected_minutes
    window_starts = windows_between("time", shift("time", MINUTE - 1), window_seconds)
    return affected_minutes.withColumn("time", explode(window_starts)).distinct()


def get_affected_points(
    points: KeyedTable, affected_minutes: DataFrame, window_seconds: int
) -> DataFrame:
    """Return all points in the windows given by ``get_overlapping_windows``."""
    windows = get_overlapping_windows(affected_minutes, window_seconds)
    periods = get_covering_periods(windows, "time", shift("time", window_seconds))
    stored_points = filter_writes(
        points.read(periods, columns=("measurement", "tag", "time", "score", "era"))
    )
    return panels.filter_to_windows(stored_points, windows, window_seconds)


def filter_to_affected_days(
    summary_table: KeyedTable, affected_windows: DataFrame
) -> DataFrame:
    """Return the summary rows for the affected tags and days, with ``start`` truncated to the day."""
    affected_days = panels.affected_windows(affected_windows, DAY).toDF("tag", "start")
    summaries = summary_table.read(
        get_covering_periods(affected_days, "start", shift("start", DAY))
    )
    return summaries.withColumn("start", window_start("start", DAY)).join(
        affected_days, ["tag", "start"], "left_semi"
    )


def roll_up_scores(
    source_table: KeyedTable,
    daily_table: KeyedTable,
    affected_windows: DataFrame,
    revision: int,
) -> None:
    """Recompute the daily rollup of packed scores for the affected days."""
    upsert_with_revision(
        daily_table,
        panels.pack_scores(
            panels.unpack_scores(
                filter_to_affected_days(source_table, affected_windows), "start"
            )
        ),
        revision,
    )


def _open_revisioned_table(
    spark: SparkSession,
    path: str,
    schema: str,
    key_cols: Sequence[str],
    dated_by: str | None = None,
) -> KeyedTable:
    return KeyedTable(
        spark, path, f"{schema}, revision bigint", key_cols, ("revision",), dated_by
    )
