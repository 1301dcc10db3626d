"""Network analysis of the feed: retweet, mention and hashtag co-occurrence graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lower,
    pmod,
    size,
    when,
)

from moodline.functions.keywords import Keyword, is_tracked
from moodline.functions.text import hashtags, mentions, retweeted_account
from moodline.operators import graphs
from moodline.operators.rows import with_column_evaluated_once
from moodline.operators.statuses import body, first_deliveries
from moodline.sources.folders import materialize

_SALTS_PER_GROUP = 1024


def retweet_influence(statuses: DataFrame) -> DataFrame:
    """Compute each account's PageRank in the retweet graph (ranks sum to 1) and its count of retweets by others."""
    retweets = first_deliveries(
        statuses, source=lower("user.screen_name"), target=retweeted_account(body())
    )
    non_self_retweets = retweets.filter(col("source") != col("target"))
    links = non_self_retweets.groupBy("source", "target").agg(
        count("*").alias("weight")
    )
    return graphs.page_rank(links).toDF("account", "retweeted", "influence")


def conversation_groups(statuses: DataFrame) -> DataFrame:
    """Group accounts connected by mentions, excluding retweets. Each group is named after the account that sorts first."""
    mentioned_accounts = when(~body().startswith("RT @"), mentions(body()))
    posts = first_deliveries(
        statuses, a=lower("user.screen_name"), addressed=mentioned_accounts
    )
    accounts = graphs.connected_components(
        posts.select("a", explode("addressed").alias("b"))
    )
    accounts = materialize(accounts.withColumnRenamed("node", "account"), "components")
    # One component may hold nearly all accounts, so salt the join and replicate its name and size to each bucket.
    accounts = accounts.withColumn("share", pmod(F.hash("account"), _SALTS_PER_GROUP))
    buckets = accounts.groupBy("component", "share").agg(
        F.min("account").alias("first"), count("*").alias("size")
    )
    window = Window.partitionBy("component")
    groups = buckets.withColumns(
        {
            "group_name": F.min("first").over(window),
            "group_size": F.sum("size").over(window),
        }
    )
    return accounts.join(groups, ["component", "share"]).select(
        "account", "group_name", "group_size"
    )


def hashtag_distances(statuses: DataFrame, keywords: Sequence[Keyword]) -> DataFrame:
    """Compute each hashtag's co-occurrence distance from the hashtags of tracked posts, and its untracked post count."""
    tagged = with_column_evaluated_once(statuses, "nodes", hashtags(body())).filter(
        size("nodes") > 0
    )
    posts = materialize(
        tagged.select("id_str", "nodes", is_tracked(body(), keywords).alias("tracked")),
        "hashtags",
    )
    untracked = posts.filter(~col("tracked"))
    seeds = posts.filter("tracked").select(explode("nodes").alias("node"))
    untracked_counts = (
        untracked.select("id_str", explode("nodes").alias("node"))
        .groupBy("node")
        .agg(count_distinct("id_str").alias("missed_posts"))
    )
    distances = graphs.bfs_through_groups(untracked, seeds).join(
        untracked_counts, "node", "left"
    )
    return distances.fillna(0, ["missed_posts"]).withColumnRenamed("node", "hashtag")
