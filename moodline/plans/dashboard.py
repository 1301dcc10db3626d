"""Dashboard panel and data explorer queries over the stored points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline.jobs.dashboard import Dashboard
from moodline.operators import dynamics, explorer, panels
from moodline.plans import inputs
from moodline.plans.inputs import DASHBOARD_PERIOD
from moodline.sources.folders import new_scratch_path
from moodline.sources.tables import read_table


def trend_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main panel: mean sentiment per tracked trend and minute."""
    tracked_tags = [keyword.name for keyword in inputs.keywords(spark, data_dir)]
    points = inputs.points(spark, data_dir, DASHBOARD_PERIOD, tracked_tags)
    return panels.series_panel(points, stop=DASHBOARD_PERIOD.stop).drop("points")


def engagement_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement panel: point count per trend and minute."""
    series = panels.series_panel(
        inputs.points(spark, data_dir, DASHBOARD_PERIOD), stop=DASHBOARD_PERIOD.stop
    )
    return series.select("tag", "time", col("points").alias("count"))


def total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals table: point count per trend."""
    return panels.total_counts(inputs.points(spark, data_dir, DASHBOARD_PERIOD))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram panel: 17 equal-width bins between each trend's minimum and maximum score."""
    return panels.histograms(
        panels.score_counts(inputs.points(spark, data_dir, DASHBOARD_PERIOD))
    ).drop("total")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and save all panels, and read them back."""
    keywords = inputs.keywords(spark, data_dir)
    dashboard = Dashboard(spark, new_scratch_path(spark, "dashboard"))
    dashboard.refresh(
        inputs.points(spark, data_dir, DASHBOARD_PERIOD),
        DASHBOARD_PERIOD,
        tags=[keyword.name for keyword in keywords],
        histogram_tags=[
            keyword.name
            for keyword in keywords
            if keyword.rank in inputs.HISTOGRAM_RANKS
        ],
    )
    return dashboard.read()


def explore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time series for each saved view in the data explorer."""
    return explorer.explore(
        inputs.points(spark, data_dir), read_table(spark, data_dir, "saved_views")
    )


def half_minute_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment and engagement in 30-second windows, including posts that share a timestamp."""
    return panels.series_panel(
        inputs.posts(spark, data_dir), every=30
    ).withColumnRenamed("points", "posts")


def smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gap-filled main panel for every trend, with a 15-minute moving average and a forward-filled mean."""
    return dynamics.smooth_scores(
        inputs.points(spark, data_dir, DASHBOARD_PERIOD), DASHBOARD_PERIOD.stop
    )
