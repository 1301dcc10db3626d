"""Trend reports: activity over time, authors and content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline.operators import authors, content, dynamics, places, statuses
from moodline.operators.trends import spells
from moodline.plans import inputs
from moodline.sources.lexicons import load_scorer
from moodline.sources.tables import read_table


def polarity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trend's hourly shares of positive, neutral and negative posts, split by originals and retweets."""
    return dynamics.polarity_shares(inputs.posts(spark, data_dir))


def engagement_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a trend's posting rate was at least four times its recent baseline."""
    return dynamics.detect_bursts(inputs.posts(spark, data_dir))


def sentiment_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minute of each trend's strongest sentiment change point."""
    return dynamics.detect_change_points(inputs.posts(spark, data_dir))


def trend_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trend's start, peak and decline, with its author count and mean sentiment."""
    return dynamics.lifecycles(inputs.posts(spark, data_dir))


def top_five_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals each trend spent in each place's top five, with their post counts and mean sentiment."""
    return dynamics.with_interval_post_stats(
        spells(read_table(spark, data_dir, "trend_lists")),
        inputs.posts(spark, data_dir),
    )


def place_trend_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment of English posts per place and trend while the trend was in that place's top five."""
    posts = statuses.first_deliveries(
        read_table(spark, data_dir, "statuses"),
        lang=col("lang"),
        received_at=col("received_at"),
        tweet_body=statuses.body(),
    )
    trend_lists = read_table(spark, data_dir, "trend_lists")
    return places.sentiment_by_place(
        statuses.filter_by_languages(posts), trend_lists, load_scorer(spark, data_dir)
    )


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trend's ten most active authors, with the trend's mean sentiment excluding each one."""
    return authors.top_authors(inputs.posts(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of trends that have authors in common."""
    return authors.audience_overlap(inputs.posts(spark, data_dir))


def extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trend's five most positive and five most negative posts."""
    return content.extreme_posts(inputs.scored_posts(spark, data_dir))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hashtags that co-occur most often with each trend."""
    return content.related_hashtags(inputs.tagged_posts(spark, data_dir))


def most_retweeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trend's five most retweeted texts."""
    return content.most_retweeted(
        inputs.tagged_posts(spark, data_dir, "user_id", "created_at")
    )
