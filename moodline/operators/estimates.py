"""Approximate aggregations with bounded memory: reach, quantiles, frequent hashtags and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from moodline.functions.text import hashtags
from moodline.functions.times import HOUR, utc_date, window_start
from moodline.operators.rows import top_per_group
from moodline.operators.statuses import body

AUDIENCE_SKETCH_SCHEMA = "tag string, day date, sketch binary"
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2^14 hashes, or 128 KB: exact up to that many accounts, with a standard error of 0.8% beyond.
_SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Keeps the error in a hashtag's count below 0.1% of the hour's hashtag occurrences.
_MAX_TRACKED_HASHTAGS = 3_000


def audience_sketches(writes: DataFrame) -> DataFrame:
    """Build a theta sketch of the accounts per tag and UTC day. Row order and duplicates do not affect it."""
    return (
        writes.filter(col("user_id").isNotNull())
        .groupBy("tag", utc_date("time").alias("day"))
        .agg(theta_sketch_agg(xxhash64("user_id"), _SKETCH_LOG_SIZE).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each tag's distinct ``authors`` per day and overall (``period`` 'all') by merging daily sketches."""
    period_sketches = sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    author_count = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LOG_SIZE))
    return period_sketches.groupBy("tag", "period").agg(author_count.alias("authors"))


def score_quantiles(posts: DataFrame) -> DataFrame:
    """Compute the post count and approximate score ``QUANTILES`` per tag and hour, without interpolation."""
    estimates = percentile_approx("score", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    hourly = posts.groupBy("tag", window_start("time", HOUR).alias("hour_start")).agg(
        count("*").alias("posts"), estimates.alias("estimates")
    )
    return hourly.withColumns(
        {name: col("estimates")[i] for i, name in enumerate(QUANTILES)}
    ).drop("estimates")


def frequent_hashtags(statuses: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find hashtags with an estimated share of at least ``min_share`` per arrival hour, using a frequent-items sketch."""
    hour = window_start("received_at", HOUR).alias("hour_start")
    occurrences = statuses.select(hour, explode(hashtags(body())).alias("hashtag"))
    # At most 1 / min_share hashtags can qualify. Request twice that, since the sketch may overcount others.
    k = min(int(2 / min_share), _MAX_TRACKED_HASHTAGS)
    top_k = call_function(
        "approx_top_k", col("hashtag"), lit(k), lit(_MAX_TRACKED_HASHTAGS)
    )
    return (
        occurrences.groupBy("hour_start")
        .agg(count("*").alias("all_uses"), top_k.alias("top"))
        .select("hour_start", "all_uses", inline("top").alias("hashtag", "uses"))
        .filter(col("uses") >= col("all_uses") * min_share)
        .drop("all_uses")
    )


def sample_per_tag(posts: DataFrame, sample_size: int = 100) -> DataFrame:
    """Sample up to ``sample_size`` posts per tag and add the tag's total post count as ``posts``.

    Taking the posts with the lowest id hashes makes the sample uniform and deterministic.
    """
    sampled = top_per_group(
        posts, ["tag"], [xxhash64("tweet_id"), "tweet_id"], sample_size
    ).drop("rank")
    return sampled.join(
        posts.groupBy("tag").agg(count("tweet_id").alias("posts")), "tag"
    )
