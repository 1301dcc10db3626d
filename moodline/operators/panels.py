"""Dashboard panels and their underlying aggregates, computed from points: rows of ``tag``, ``time`` and ``score``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from moodline.functions.scores import (
    UNITS_PER_SCORE,
    count_and_units,
    mean_of_units,
    score_to_units,
)
from moodline.functions.times import MINUTE, shift, window_start

HISTOGRAM_BINS = 17
PACKED_SCORES_SCHEMA = "scores array<struct<units: double, count: bigint>>"
PANEL_ROW_SCHEMA = "panel string, tag string, time timestamp, bin int, bin_start double, bin_end double, value double"


def window_totals(
    points: DataFrame, every: int = MINUTE, count: str = "points"
) -> DataFrame:
    """Count rows and sum score ``units`` per tag and non-empty window of ``every`` seconds, keyed by ``start``."""
    if every < 1:
        raise ValueError("A window must be at least one second wide.")
    return points.groupBy("tag", window_start("time", every).alias("start")).agg(
        *count_and_units(count)
    )


def totals_to_panel(
    totals: DataFrame, every: int = MINUTE, stop: datetime | None = None
) -> DataFrame:
    """Add ``mean_score`` and ``time`` (the window end, capped at ``stop``) to window totals."""
    window_end = shift("start", every)
    return totals.withColumns(
        {
            "time": window_end if stop is None else least(window_end, lit(stop)),
            "mean_score": mean_of_units(col("units"), col("points")),
        }
    )


def series_panel(
    points: DataFrame, every: int = MINUTE, stop: datetime | None = None
) -> DataFrame:
    """Compute engagement (``points``) and sentiment (``mean_score``) per tag and window."""
    return totals_to_panel(window_totals(points, every), every, stop).select(
        "tag", "time", "points", "mean_score"
    )


def total_counts(points: DataFrame) -> DataFrame:
    return points.groupBy("tag").count()


def score_counts(points: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count points per tag and score, rounded to whole ``units``: at most 20,001 rows per tag and ``group_cols``."""
    return points.groupBy("tag", *group_cols, score_to_units().alias("units")).count()


def pack_scores(counts: DataFrame, *measures: Column) -> DataFrame:
    """Pack ``score_counts`` into one row per tag and ``start``, so a recomputation replaces them all at once."""
    return counts.groupBy("tag", "start").agg(
        collect_list(struct("units", "count")).alias("scores"), *measures
    )


def unpack_scores(packed: DataFrame, *group_cols: str) -> DataFrame:
    """Explode packed rows and sum them back into ``score_counts``."""
    return (
        packed.select("tag", *group_cols, inline("scores"))
        .groupBy("tag", *group_cols, "units")
        .agg(F.sum("count").alias("count"))
    )


def histograms(counts: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram over each tag's score range from its ``score_counts``, with the tag's ``total``.

    Empty bins are included. The maximum score falls in the last bin. If all scores are equal, the range has width 1.
    """
    tag_window = Window.partitionBy("tag")
    low = F.min("units").over(tag_window)
    high = F.max("units").over(tag_window)
    with_range = counts.withColumns(
        {"low": low, "span": when(high > low, high - low).otherwise(UNITS_PER_SCORE)}
    )
    bin_index = least(
        floor((col("units") - col("low")) * num_bins / col("span")), lit(num_bins - 1)
    ).cast("int")
    counts_by_bin = map_from_entries(collect_list(struct("bin", "count")))
    per_tag = (
        with_range.groupBy("tag", "low", "span", bin_index.alias("bin"))
        .agg(F.sum("count").alias("count"))
        .groupBy("tag", "low", "span")
        .agg(counts_by_bin.alias("filled"), F.sum("count").alias("total"))
    )

    def bin_edge(index: Column) -> Column:
        return (col("low") * num_bins + index * col("span")) / (
            num_bins * UNITS_PER_SCORE
        )

    return per_tag.withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    ).select(
        "tag",
        "bin",
        bin_edge(col("bin")).alias("bin_start"),
        bin_edge(col("bin") + 1).alias("bin_end"),
        coalesce(try_element_at("filled", col("bin")), lit(0)).alias("count"),
        "total",
    )


def to_panel_result(
    df: DataFrame, panel: str, value_col: str, stop: datetime
) -> DataFrame:
    """Convert a panel to the common result schema. If absent, ``time`` defaults to ``stop`` and ``bin`` to 0."""
    return df.select(
        lit(panel).alias("panel"),
        "tag",
        col("time") if "time" in df.columns else lit(stop).alias("time"),
        col("bin") if "bin" in df.columns else lit(0).alias("bin"),
        col(value_col).cast("double").alias("value"),
    )


def series_rows(series: DataFrame) -> DataFrame:
    """Convert a ``series_panel`` to ``PANEL_ROW_SCHEMA`` rows for the sentiment and engagement panels."""
    return _explode_panel_rows(
        series,
        _reading("trend_sentiment", "mean_score"),
        _reading("engagement_count", "points"),
    )


def distribution_rows(counts: DataFrame, stop: Column) -> DataFrame:
    """Convert a time range's ``score_counts`` to histogram and total ``PANEL_ROW_SCHEMA`` rows at time ``stop``."""
    total_row = when(col("bin") == 0, _reading("total_count", "total"))
    return _explode_panel_rows(
        histograms(counts).withColumn("time", stop),
        _reading("score_histogram", "count", True),
        total_row,
    )


def _reading(panel: str, value_col: str, binned: bool = False) -> Column:
    bin_defaults = {
        "bin": lit(0),
        "bin_start": lit(None).cast("double"),
        "bin_end": lit(None).cast("double"),
    }
    bin_cols = (
        name if binned else default.alias(name)
        for name, default in bin_defaults.items()
    )
    return struct(
        lit(panel).alias("panel"),
        "tag",
        "time",
        *bin_cols,
        col(value_col).cast("double").alias("value"),
    )


def _explode_panel_rows(df: DataFrame, *row_structs: Column) -> DataFrame:
    return df.select(inline(array_compact(array(*row_structs))))


def summarize(points: DataFrame, every: int) -> DataFrame:
    """Compute counts and the score sum, min and max per tag and period, all of which can be rolled up further."""
    return points.groupBy("tag", window_start("time", every).alias("period_start")).agg(
        *count_and_units("points"),
        count_if(col("retweet") == 1).alias("retweets"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def roll_up_summary(summary: DataFrame, every: int) -> DataFrame:
    """Roll up a summary into longer periods without rereading the points."""
    return summary.groupBy(
        "tag", window_start("period_start", every).alias("period_start")
    ).agg(
        *(F.sum(name).alias(name) for name in ("points", "units", "retweets")),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    )


def affected_windows(writes: DataFrame, every: int) -> DataFrame:
    """Return the distinct (tag, window) pairs in ``writes``, with the window start as ``time``."""
    return writes.select("tag", window_start("time", every).alias("time")).distinct()


def filter_to_windows(points: DataFrame, windows: DataFrame, every: int) -> DataFrame:
    """Keep the points that fall in ``windows``, as returned by ``affected_windows``."""
    in_window = (col("tag") == col("_tag")) & (
        window_start("time", every) == col("_start")
    )
    return points.join(windows.toDF("_tag", "_start"), in_window, "left_semi")
