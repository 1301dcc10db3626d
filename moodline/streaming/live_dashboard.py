"""Incrementally refreshed dashboard of sentiment, engagement, totals and histograms, up to the latest point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from moodline.functions.scores import count_and_units, score_to_units
from moodline.functions.times import MICROS_PER_SECOND, Period, shift, window_start
from moodline.operators import panels
from moodline.operators.points import filter_by_tags
from moodline.operators.rows import cached
from moodline.sources.folders import read_metadata
from moodline.sources.store import KeyedTable, SnapshotTable
from moodline.streaming.views import (
    MaterializedView,
    get_overlapping_windows,
    upsert_with_revision,
    roll_up_scores,
    open_summary_table,
    get_affected_points,
)

LIVE_WINDOW = 30


class LiveDashboard(MaterializedView):
    """All panels over the last ``past`` seconds, or all time, in windows of ``every`` seconds.

    Empty ``tags`` selects all tags. The range ends with the latest point's window, so replaying historical data
    reproduces what was shown at the time. The point table's key determines whether posts or points are counted.

    A refresh recomputes the affected windows and builds the panels from window summaries, without a full scan of the
    points. For a sliding range, all panels are saved in one snapshot so that reads are consistent. For all time, only
    totals and histograms are rewritten, from daily summaries, and the series is read directly from window summaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        every: int = LIVE_WINDOW,
        past: int | None = None,
        tags: Sequence[str] = (),
    ):
        if every < 1 or past is not None and (past < 1 or past % every):
            raise ValueError(
                "A window must be at least one second wide, and the range a whole number of windows."
            )
        self._every = every
        self._past = past
        self._tags = list(tags)
        measures_schema = f"{panels.PACKED_SCORES_SCHEMA}, points bigint, units double"
        self._windows = open_summary_table(
            spark, _windows_path(folder), measures_schema
        )
        self._days = open_summary_table(
            spark, f"{folder}/dashboard/days", panels.PACKED_SCORES_SCHEMA, dated=False
        )
        self._panels = SnapshotTable(
            spark, f"{folder}/dashboard/panels", panels.PANEL_ROW_SCHEMA
        )
        self.tables = [self._windows, self._days]
        self.settings = {"every": every, "past": past, "tags": self._tags}

    @classmethod
    def saved(cls, spark: SparkSession, folder: str) -> LiveDashboard:
        """Load the dashboard in ``folder`` with the settings from its last run."""
        return cls(
            spark,
            folder,
            **read_metadata(spark, f"{_windows_path(folder)}/basis").get(
                "settings", {}
            ),
        )

    def refresh(
        self, points: KeyedTable, affected_minutes: DataFrame, revision: int
    ) -> None:
        with cached(
            self._summaries(get_affected_points(points, affected_minutes, self._every))
        ) as recomputed:
            upsert_with_revision(self._windows, recomputed, revision)
            end_times = recomputed.select(
                shift("start", self._every).alias("time")
            ).union(self._panels.read().select("time"))
            end_micros = end_times.agg(F.max(unix_micros("time"))).first()[0]
        if end_micros is None:
            return
        if self._past is None:
            roll_up_scores(
                self._windows,
                self._days,
                get_overlapping_windows(affected_minutes, self._every),
                revision,
            )
            summaries = self._shown(self._days.read())
        else:
            summaries = self._shown(
                self._windows.read(
                    Period.of_micros(
                        end_micros - self._past * MICROS_PER_SECOND, end_micros
                    )
                )
            )
        panel_rows = panels.distribution_rows(
            panels.unpack_scores(summaries), timestamp_micros(lit(end_micros))
        )
        self._panels.replace(
            panel_rows.union(self._series(summaries)) if self._past else panel_rows
        )

    def read(self, period: Period | None = None) -> DataFrame:
        """Return the panels as of the last refresh. ``period`` filters both series to the windows that start in it."""
        snapshot = self._panels.read()
        if self._past is None:
            return snapshot.union(self._series(self._shown(self._windows.read(period))))
        if period is None:
            return snapshot
        is_range_aggregate = col("panel").isin("total_count", "score_histogram")
        snapshot_with_start = snapshot.withColumn("start", shift("time", -self._every))
        return snapshot_with_start.filter(
            is_range_aggregate | period.holds("start")
        ).drop("start")

    def clear(self) -> None:
        super().clear()
        self._panels.clear()

    def _summaries(self, points: DataFrame) -> DataFrame:
        by_score = points.groupBy(
            "tag", window_start("time", self._every), score_to_units()
        )
        counts = by_score.agg(*count_and_units("count")).toDF(
            "tag", "start", "units", "count", "sum"
        )
        return panels.pack_scores(
            counts, F.sum("count").alias("points"), F.sum("sum").alias("units")
        )

    def _series(self, summaries: DataFrame) -> DataFrame:
        return panels.series_rows(panels.totals_to_panel(summaries, self._every))

    def _shown(self, summaries: DataFrame) -> DataFrame:
        return filter_by_tags(summaries, self._tags) if self._tags else summaries


def _windows_path(folder: str) -> str:
    return f"{folder}/dashboard/windows"
