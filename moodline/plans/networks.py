"""Graph queries over the accounts and hashtags in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import networks
from moodline.plans import inputs
from moodline.sources.tables import read_table


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's influence from the retweets it receives, weighted by the retweeters' own influence."""
    return networks.retweet_influence(read_table(spark, data_dir, "statuses"))


def conversation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the account mention graph."""
    return networks.conversation_groups(read_table(spark, data_dir, "statuses"))


def hashtag_trend_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's hop distance from the tracked trends and its count of posts missed by the collector."""
    return networks.hashtag_distances(
        read_table(spark, data_dir, "statuses"), inputs.keywords(spark, data_dir)
    )
