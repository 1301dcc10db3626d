"""Data explorer: windowed time series for many saved views, computed in one pass over the points."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    median,
    when,
)

from moodline.functions.scores import mean_score
from moodline.functions.times import (
    HOUR,
    shift,
    window_end,
    window_start,
    windows_between,
)
from moodline.operators.points import NUMBER_FIELDS
from moodline.operators.rows import (
    isin_pushdown_filter,
    broadcast_if_small,
    get_covering_periods,
)

AGGREGATE_FUNCTIONS = ("mean", "count", "min", "max", "last", "median")

_MAX_BUCKETS_PER_VIEW = 200


def explore(points: DataFrame, views: DataFrame) -> DataFrame:
    """Aggregate each view's ``field`` with ``fn`` per tag and window, over the ``past_seconds`` before ``asked_at``.

    A null or empty ``tags`` list matches all tags. A window's ``time`` is its end, capped at ``asked_at``. Views with
    an unknown field or function, or with a lookback or window size below 1 second, produce no rows.
    """
    views = _filter_valid_views(views)
    for_all_tags = ~coalesce(array_size("tags") > 0, lit(False))
    views = views.withColumns(
        {"is_median": col("fn") == "median", "for_all_tags": for_all_tags}
    )
    view_groups = (
        views.groupBy("is_median", "for_all_tags")
        .agg(F.max("past_seconds").alias("longest"))
        .collect()
    )

    tag_filter = isin_pushdown_filter("tag", views.select(explode("tags")))
    all_tags_filter = get_covering_periods(
        views.filter("for_all_tags"), "since", "asked_at"
    ).holds("time")
    filtered_points = points.filter(
        get_covering_periods(views, "since", "asked_at").holds("time")
        & (tag_filter | all_tags_filter)
    )

    def group_by_window(is_median: bool) -> GroupedData:
        selected_groups = [
            group for group in view_groups if group.is_median == is_median
        ]
        selected_views = views.filter(col("is_median") == is_median)
        return _join_points_to_views(
            filtered_points, selected_views, selected_groups
        ).groupBy("view_id", "fn", "tag", "time")

    fn = col("fn")
    value = (
        when(fn == "mean", mean_score("value"))
        .when(fn == "count", count("*"))
        .when(fn == "min", F.min("value"))
        .when(fn == "max", F.max("value"))
        .otherwise(max_by("value", "point_time"))
    )
    # A median needs a count of each distinct value. Compute it separately so it does not slow the other aggregates.
    medians = group_by_window(is_median=True).agg(median("value"))
    return (
        group_by_window(is_median=False)
        .agg(value.alias("value"))
        .union(medians)
        .drop("fn")
    )


def _filter_valid_views(views: DataFrame) -> DataFrame:
    is_supported = col("field").isin(*NUMBER_FIELDS) & col("fn").isin(
        *AGGREGATE_FUNCTIONS
    )
    has_valid_durations = (col("past_seconds") >= 1) & (col("every_seconds") >= 1)
    return views.filter(is_supported & has_valid_durations).withColumn(
        "since", shift("asked_at", -col("past_seconds"))
    )


def _join_points_to_views(
    points: DataFrame, views: DataFrame, view_groups: Sequence[Row]
) -> DataFrame:
    """Range-join points to views, using tag and time bucket as join keys to limit the candidate pairs."""
    bucket_seconds = max(
        [
            HOUR,
            *(
                math.ceil(group.longest / _MAX_BUCKETS_PER_VIEW)
                for group in view_groups
            ),
        ]
    )
    # All-tags views use a null tag as their join key. Points only get a null key if such a view exists.
    view_keys = when(col("for_all_tags"), array(lit(None))).otherwise(
        array_distinct(array_compact("tags"))
    )
    point_keys = [
        lit(None) if group.for_all_tags else col("tag") for group in view_groups
    ]
    exploded_views = views.withColumn("listed_tag", explode(view_keys))
    exploded_views = exploded_views.withColumn(
        "bucket", explode(windows_between("since", "asked_at", bucket_seconds))
    )

    join_condition = (
        col("sought_tag").eqNullSafe(col("listed_tag"))
        & (window_start("time", bucket_seconds) == col("bucket"))
        & (col("time") >= col("since"))
        & (col("time") < col("asked_at"))
    )
    value = when(col("field") == "score", col("score")).otherwise(
        col("retweet").cast("double")
    )
    return (
        points.filter(lit(bool(view_groups)))
        .withColumn("sought_tag", explode(array(*point_keys).cast("array<string>")))
        .join(broadcast_if_small(exploded_views.drop("tags")), join_condition)
        .filter(value.isNotNull())
        .select(
            "view_id",
            "fn",
            "tag",
            col("time").alias("point_time"),
            least(window_end("time", col("every_seconds")), col("asked_at")).alias(
                "time"
            ),
            value.alias("value"),
        )
    )
