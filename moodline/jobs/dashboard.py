"""Compute all dashboard panels for a period in a single scan of the points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from moodline.functions.scores import count_and_units, score_to_units
from moodline.functions.times import MINUTE, Period, window_start
from moodline.operators import panels
from moodline.operators.rows import cached
from moodline.sources.store import SnapshotTable

PANELS = ("trend_sentiment", "engagement_count", "total_count", "score_histogram")

_PANEL_ROW = "panel string, tag string, time timestamp, bin int, value double"


class Dashboard:
    """Stores the ``PANELS`` under ``path``. Each refresh overwrites all panels at once."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _PANEL_ROW)

    def refresh(
        self,
        points: DataFrame,
        period: Period,
        tags: Sequence[str] | None = None,
        histogram_tags: Sequence[str] | None = None,
        every: int = MINUTE,
    ) -> None:
        """Recompute sentiment for ``tags``, histograms for ``histogram_tags`` and counts for all tags.

        Passing None for either filter selects all tags.
        """
        if every < 1:
            raise ValueError("A window must be at least one second wide.")
        # Aggregate the points in a single pass, grouping by score only for tags that need a histogram.
        start = window_start("time", every).alias("start")
        score_units = when(_tag_filter(histogram_tags), score_to_units()).alias(
            "score_units"
        )
        counts = (
            points.filter(period.holds("time"))
            .groupBy("tag", start, score_units)
            .agg(*count_and_units("count"))
        )
        total_count = F.sum("count").alias("count")
        with cached(counts):
            windows = counts.groupBy("tag", "start").agg(
                F.sum("count").alias("points"), F.sum("units").alias("units")
            )
            series = panels.totals_to_panel(windows, every, period.stop)
            by_score = counts.filter(_tag_filter(histogram_tags)).groupBy(
                "tag", col("score_units").alias("units")
            )
            results = {
                "trend_sentiment": (series.filter(_tag_filter(tags)), "mean_score"),
                "engagement_count": (series, "points"),
                "total_count": (counts.groupBy("tag").agg(total_count), "count"),
                "score_histogram": (
                    panels.histograms(by_score.agg(total_count)),
                    "count",
                ),
            }
            panel_dfs = (
                panels.to_panel_result(df, name, value_col, period.stop)
                for name, (df, value_col) in results.items()
            )
            self._table.replace(reduce(DataFrame.union, panel_dfs))

    def read(self, *names: str) -> DataFrame:
        """Return the rows of the named panels, or of all panels if no names are given."""
        return self._table.read().filter(col("panel").isin(*names or PANELS))


def _tag_filter(tags: Sequence[str] | None) -> Column:
    return lit(True) if tags is None else col("tag").isin(list(tags))
