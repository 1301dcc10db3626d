"""Forecast each trend's post count for the next window, using a model trained on historical trends."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    unix_seconds,
)

from moodline.functions.times import MINUTE, shift, window_end
from moodline.sources.folders import materialize

# 'sustained' is the minimum of the last two counts. It distinguishes steady volume from a short-lived spike.
FEATURES = ("posts", "previous", "sustained", "last_6", "last_24")


def forecast_posts(
    posts: DataFrame, cutoff: datetime, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return the ``predicted`` and actual next-window count for each tag's non-empty windows from ``cutoff`` onward.

    All tags share one linear model, trained only on windows whose next window had ended by the cutoff.
    """
    windows = materialize(_window_features(posts, window_seconds), "windows")
    prediction = _fit_linear_predictor(
        windows.filter(shift("time", window_seconds) <= cutoff)
    )
    holdout = windows.filter(shift("time", -window_seconds) >= cutoff)
    return holdout.select(
        "tag",
        "time",
        "posts",
        "next_posts",
        greatest(prediction, lit(0.0)).alias("predicted"),
    )


def _window_features(posts: DataFrame, window_seconds: int) -> DataFrame:
    tag_window = Window.partitionBy("tag").orderBy(unix_seconds("time"))

    def sum_posts(start: int, end: int) -> Column:
        return coalesce(
            F.sum("posts").over(
                tag_window.rangeBetween(start * window_seconds, end * window_seconds)
            ),
            lit(0),
        )

    counts = posts.groupBy("tag", window_end("time", window_seconds).alias("time")).agg(
        count("*").alias("posts")
    )
    window_sums = {
        "previous": sum_posts(-1, -1),
        "last_6": sum_posts(-6, -1),
        "last_24": sum_posts(-24, -1),
        "next_posts": sum_posts(1, 1),
    }
    return counts.withColumns(window_sums).withColumn(
        "sustained", least("posts", "previous")
    )


def _fit_linear_predictor(train_df: DataFrame) -> Column:
    if train_df.isEmpty():
        return col("posts")
    examples = train_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("next_posts").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=1e-6).fit(examples)
    return (
        sum(
            col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients)
        )
        + model.intercept
    )
