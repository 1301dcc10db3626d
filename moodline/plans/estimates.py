"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from moodline.functions.scores import mean_score
from moodline.operators import estimates
from moodline.plans import inputs
from moodline.sources.folders import new_scratch_path
from moodline.sources.lexicons import load_scorer
from moodline.sources.store import SnapshotTable
from moodline.sources.tables import read_table

_SAMPLED_POST_SCHEMA = (
    "tag string, posts bigint, tweet_id string, tweet_body string, score double"
)


def approx_trend_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trend's distinct author count, per day and overall, from saved daily sketches."""
    sketch_table = SnapshotTable(
        spark,
        new_scratch_path(spark, "audience-sketches"),
        estimates.AUDIENCE_SKETCH_SCHEMA,
    )
    sketch_table.replace(estimates.audience_sketches(inputs.writes(spark, data_dir)))
    return estimates.estimate_reach(sketch_table.read())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per trend and hour."""
    return estimates.score_quantiles(inputs.posts(spark, data_dir))


def approx_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's most frequent hashtags per hour without counting every hashtag."""
    return estimates.frequent_hashtags(read_table(spark, data_dir, "statuses"))


def sampled_trend_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trend's sentiment by scoring a random sample of 100 posts, and save the scored sample."""
    sample_table = SnapshotTable(
        spark, new_scratch_path(spark, "sample"), _SAMPLED_POST_SCHEMA
    )
    sampled_posts = estimates.sample_per_tag(inputs.tagged_posts(spark, data_dir))
    sample_table.replace(load_scorer(spark, data_dir).clean_and_score(sampled_posts))
    return (
        sample_table.read()
        .groupBy("tag", "posts")
        .agg(count("*").alias("sampled"), mean_score().alias("mean_score"))
    )
