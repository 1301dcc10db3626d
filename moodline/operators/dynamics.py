"""Time series analysis of trends: smoothing, bursts, change points, alerts and lifecycles.

Rows are pre-aggregated per tag and minute, so a tag's window partition grows with the time range rather than the
number of posts, however popular the tag is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    last,
    lead,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from moodline.functions.scores import (
    POLARITIES,
    count_and_units,
    mean_of_units,
    polarity,
    score_units,
)
from moodline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    shift,
    window_start,
    windows_between,
)
from moodline.operators.ordered import exact_percentiles, running_aggregates_as_of
from moodline.operators.panels import totals_to_panel, window_totals
from moodline.operators.rows import allow_skew_join, top_per_group
from moodline.sources.folders import materialize

# Round means and strengths to this many decimals before comparing, so floating-point error cannot break a tie.
_DECIMALS = 9


def _tag_time_window() -> WindowSpec:
    return Window.partitionBy("tag").orderBy(unix_seconds("start"))


def smooth_scores(
    points: DataFrame, stop: datetime | None = None, minutes: int = 15
) -> DataFrame:
    """Return a gap-filled per-minute series for each tag, from its first minute to its last.

    ``filled_score`` forward-fills the mean; ``moving_score`` averages the points in the trailing ``minutes``.
    """
    gap_end = coalesce(
        shift(lead("start").over(_tag_time_window()), -MINUTE), col("start")
    )
    has_points = col("minute") == col("start")
    gap_filled = (
        window_totals(points)
        .withColumn("last_of_gap", gap_end)
        .withColumn("minute", explode(windows_between("start", "last_of_gap", MINUTE)))
        .select(
            "tag",
            col("minute").alias("start"),
            when(has_points, col("points")).otherwise(0).alias("points"),
            when(has_points, col("units")).alias("units"),
        )
    )
    rolling_window = _tag_time_window().rowsBetween(1 - minutes, 0)
    cumulative_window = _tag_time_window().rowsBetween(Window.unboundedPreceding, 0)
    return totals_to_panel(gap_filled, MINUTE, stop).select(
        "tag",
        "time",
        "points",
        "mean_score",
        last("mean_score", ignorenulls=True)
        .over(cumulative_window)
        .alias("filled_score"),
        mean_of_units(
            F.sum("units").over(rolling_window), F.sum("points").over(rolling_window)
        ).alias("moving_score"),
    )


def polarity_counts() -> list[Column]:
    """Return aggregate expressions that count the scores in each polarity class, aliased by class name."""
    return [count_if(polarity(col("score")) == name).alias(name) for name in POLARITIES]


def polarity_shares(posts: DataFrame) -> DataFrame:
    """Compute polarity shares per tag, hour and post kind: 'original', 'retweet', 'unknown' and an 'all' rollup."""
    kind = (
        when(col("retweet") == 0, "original")
        .when(col("retweet") == 1, "retweet")
        .otherwise("unknown")
    )
    by_kind = posts.groupBy(
        "tag", window_start("time", HOUR).alias("hour_start"), kind.alias("kind")
    ).agg(
        *count_and_units("posts"),
        *polarity_counts(),
        F.sum(when(polarity(col("score")) != "neutral", score_units())).alias(
            "opinion_units"
        ),
    )
    return (
        by_kind.withColumn("kind", explode(array("kind", lit("all"))))
        .groupBy("tag", "hour_start", "kind")
        .agg(
            F.sum("posts").alias("posts"),
            *(
                (F.sum(name) / F.sum("posts")).alias(f"{name}_share")
                for name in POLARITIES
            ),
            mean_of_units(F.sum("units"), F.sum("posts")).alias("mean_score"),
            mean_of_units(
                F.sum("opinion_units"), F.sum("posts") - F.sum("neutral")
            ).alias("mean_opinion"),
        )
    )


def detect_bursts(
    posts: DataFrame, min_posts: int = 5, factor: int = 4, baseline_minutes: int = 30
) -> DataFrame:
    """Find runs of consecutive minutes whose post count reaches ``min_posts`` and ``factor`` times the trailing mean."""
    baseline = F.sum("posts").over(
        _tag_time_window().rangeBetween(-baseline_minutes * MINUTE, -MINUTE)
    )
    burst_minutes = (
        window_totals(posts, count="posts")
        .withColumn("baseline", coalesce(baseline, lit(0)))
        .filter(
            (col("posts") >= min_posts)
            & (col("posts") * baseline_minutes >= col("baseline") * factor)
        )
    )
    burst_id = (
        unix_seconds("start")
        - row_number().over(_tag_time_window()).cast("bigint") * MINUTE
    )
    return (
        burst_minutes.withColumn("run", burst_id)
        .groupBy("tag", "run")
        .agg(
            F.min("start").alias("burst_start"),
            shift(F.max("start"), MINUTE).alias("burst_end"),
            F.sum("posts").alias("posts"),
            F.max("posts").alias("peak_posts"),
            mean_of_units(F.sum("units"), F.sum("posts")).alias("mean_score"),
        )
        .drop("run")
    )


def detect_change_points(posts: DataFrame, min_segment_size: int = 20) -> DataFrame:
    """Find the minute that best splits each tag's posts into two segments with different mean sentiment.

    ``strength`` is the between-segment sum of squares of the scores. Ties go to the earliest minute.
    """
    preceding = _tag_time_window().rowsBetween(Window.unboundedPreceding, -1)
    all_rows = _tag_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    posts_before = F.sum("posts").over(preceding)
    units_before = F.sum("units").over(preceding)
    posts_after = F.sum("posts").over(all_rows) - posts_before
    units_after = F.sum("units").over(all_rows) - units_before
    splits = window_totals(posts, count="posts").select(
        "tag",
        col("start").alias("turned_at"),
        posts_before.alias("posts_before"),
        posts_after.alias("posts_after"),
        mean_of_units(units_before, posts_before).alias("mean_before"),
        mean_of_units(units_after, posts_after).alias("mean_after"),
    )
    n_before = col("posts_before")
    n_after = col("posts_after")
    delta = col("mean_before") - col("mean_after")
    candidates = splits.filter(
        (n_before >= min_segment_size) & (n_after >= min_segment_size)
    )
    scored_splits = candidates.withColumn(
        "strength", delta * delta * n_before * n_after / (n_before + n_after)
    )
    return top_per_group(
        scored_splits, ["tag"], [F.round("strength", _DECIMALS).desc(), "turned_at"], 1
    ).drop("rank")


def lifecycles(posts: DataFrame) -> DataFrame:
    """Summarize each tag: volume, mean score, first, peak and last times, and when it reached 50% and 90% of posts."""
    # Grouping sets give per-minute totals and per-tag totals with author counts (null minute) in a single pass.
    summary = materialize(
        posts.withColumn("minute", window_start("time", MINUTE))
        .groupingSets(
            [("tag", "minute"), ("tag", "user_id")], "tag", "minute", "user_id"
        )
        .agg(
            *count_and_units("posts"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
        )
        .groupBy("tag", "minute")
        .agg(
            F.sum("posts").alias("posts"),
            F.count("user_id").alias("authors"),
            mean_of_units(F.sum("units"), F.sum("posts")).alias("mean_score"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        ),
        "lifecycles",
    )
    tag_totals = summary.filter(col("minute").isNull()).drop("minute")
    minute_counts = summary.filter(col("minute").isNotNull()).select(
        "tag", "minute", "posts"
    )
    peaks = top_per_group(minute_counts, ["tag"], [desc("posts"), "minute"], 1).drop(
        "rank"
    )

    percentiles = {"half_at": 50, "ninety_at": 90}
    times = posts.select("tag", unix_micros("time").alias("value"))
    bucket_sizes = minute_counts.select(
        "tag", unix_micros("minute").alias("bucket"), col("posts").alias("size")
    )
    percentile_micros = exact_percentiles(
        times, bucket_sizes, "tag", percentiles, bucket_width=MINUTE * MICROS_PER_SECOND
    )
    percentile_times = percentile_micros.withColumns(
        {name: timestamp_micros(name) for name in percentiles}
    )
    return tag_totals.join(peaks.toDF("tag", "peak_minute", "peak_posts"), "tag").join(
        percentile_times, "tag"
    )


def with_interval_post_stats(intervals: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the keyword's post count and mean score over [``entered_at``, ``left_at``). A null end is unbounded.

    Both come from differences of running totals, so each post is processed once even if intervals overlap.
    """
    max_timestamp = lit("9999-12-31 23:59:59.999999Z").cast("timestamp")

    def make_boundary(time: Column, sign: int) -> Column:
        """Build a struct of the microsecond before ``time`` and the sign to apply to its running total."""
        return struct(
            timestamp_micros(unix_micros(time) - 1).alias("time"),
            lit(sign).alias("sign"),
        )

    endpoints = array(
        make_boundary(col("entered_at"), -1),
        make_boundary(coalesce(col("left_at"), max_timestamp), 1),
    )
    boundaries = materialize(intervals.select("*", inline(endpoints)), "spells")
    # Exact timestamps only matter in minutes containing a boundary. Other minutes are aggregated before the shuffle.
    minute = window_start("time", MINUTE).alias("minute")
    boundary_minutes = boundaries.select(
        "keyword", minute, lit(True).alias("divided")
    ).distinct()
    events = (
        posts.select(
            col("tag").alias("keyword"), minute, "time", score_units().alias("units")
        )
        .withColumn("posts", lit(1))
        .join(allow_skew_join(boundary_minutes), ["keyword", "minute"], "left")
        .withColumn("time", when(col("divided"), col("time")).otherwise(col("minute")))
    )
    totals = running_aggregates_as_of(
        events,
        boundaries,
        ["keyword"],
        {"posts": F.sum, "units": F.sum},
        bucket_seconds=HOUR,
    )
    count, units = (
        coalesce(F.sum(col("sign") * col(name)), lit(0)) for name in ("posts", "units")
    )
    return (
        boundaries.join(totals, ["keyword", "time"])
        .groupBy(*intervals.columns)
        .agg(count.alias("posts"), mean_of_units(units, count).alias("mean_score"))
    )


def alerts(
    minute_totals: DataFrame,
    window_seconds: int = 5 * MINUTE,
    min_points: int = 5,
    open_threshold: float = -0.2,
    close_threshold: float = 0.0,
) -> DataFrame:
    """Detect periods of negative sentiment for each tag from its per-minute ``window_totals``.

    An alert opens when a window's mean is at most ``open_threshold`` and closes when one reaches ``close_threshold``.
    Windows with fewer than ``min_points`` are ignored.
    """
    windows = (
        minute_totals.groupBy(
            "tag", window_start("start", window_seconds).alias("start")
        )
        .agg(
            F.sum("points").alias("points"),
            mean_of_units(F.sum("units"), F.sum("points")).alias("mean"),
        )
        .filter(col("points") >= min_points)
        .withColumn("closes", F.round("mean", _DECIMALS) >= close_threshold)
    )
    # An episode ends with a closing window. Its first window at or below the open threshold, if any, opens an alert.
    episode_id = count_if("closes").over(
        _tag_time_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    breach_start = when(F.round("mean", _DECIMALS) <= open_threshold, col("start"))
    return (
        windows.withColumn("episode", episode_id)
        .withColumn(
            "opening", F.min(breach_start).over(Window.partitionBy("tag", "episode"))
        )
        .filter(col("start") >= col("opening"))
        .groupBy("tag", shift("opening", window_seconds).alias("opened_at"))
        .agg(
            F.max(when(col("closes"), shift("start", window_seconds))).alias(
                "closed_at"
            ),
            count_if(~col("closes")).alias("windows"),
            F.min(when(~col("closes"), col("mean"))).alias("worst_mean"),
        )
    )
