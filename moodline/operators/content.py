"""Content analysis per tag: most extreme posts, co-occurring hashtags and most retweeted texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lower,
    when,
)

from moodline.functions.text import hashtags, retweet_quote, retweeted_account
from moodline.operators.rows import top_per_group


def extreme_posts(posts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each tag's most positive and most negative posts, breaking ties by earliest time, then lowest id."""
    side = when(col("score") > 0, "positive").otherwise("negative")
    nonzero_posts = posts.filter(col("score") != 0).withColumn("side", side)
    top = top_per_group(
        nonzero_posts,
        ["tag", "side"],
        [F.abs("score").desc(), "created_at", "tweet_id"],
        top_n,
    )
    return top.select(
        "tag", "side", "rank", "tweet_id", "created_at", "tweet_body", "score"
    )


def related_hashtags(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each tag's top co-occurring hashtags, excluding the tag itself, with their share of its posts."""
    other_hashtags = array_remove(hashtags(col("tweet_body")), lower("tag"))
    exploded = posts.select("tag", explode(other_hashtags).alias("hashtag"))
    hashtag_counts = exploded.groupBy("tag", "hashtag").agg(count("*").alias("posts"))
    totals = posts.groupBy("tag").agg(count("tweet_body").alias("all_posts"))
    top = top_per_group(hashtag_counts, ["tag"], [desc("posts"), "hashtag"], top_n)
    share = col("posts") / col("all_posts")
    return top.join(totals, "tag").select(
        "tag", "rank", "hashtag", "posts", share.alias("share")
    )


def most_retweeted(posts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each tag's most retweeted texts, detected by the 'RT @source: ' prefix rather than the retweet flag."""
    text = col("tweet_body")
    retweet_stats = (
        posts.withColumns(
            {"source": retweeted_account(text), "quote": retweet_quote(text)}
        )
        .filter(col("source").isNotNull())
        .groupBy("tag", "source", "quote")
        .agg(
            count("*").alias("retweets"),
            count_distinct("user_id").alias("retweeters"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    top = top_per_group(
        retweet_stats, ["tag"], [desc("retweets"), "source", "quote"], top_n
    )
    return top.select(
        "tag",
        "rank",
        "source",
        "quote",
        "retweets",
        "retweeters",
        "first_at",
        "last_at",
    )
