"""Predict a post's trend tag from its text, to recover untagged posts that the loader would drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from moodline.functions.text import extract_words
from moodline.operators.rows import allow_skew_join
from moodline.sources.folders import materialize

TAG_MODEL_SCHEMA = "word string, tag string, evidence bigint"

# Evidence is stored as a fixed-point integer, so identical texts get identical sums regardless of summation order.
_EVIDENCE_SCALE = 1_000_000_000
# Sentinel added to every training text. It maps to the most frequent tag, the fallback for texts without evidence.
_NO_WORD = ""


def fit_tag_model(posts: DataFrame, min_excess: float = 0.05) -> DataFrame:
    """Learn word-tag associations from ``tag`` and ``tweet_body``. The model is a DataFrame with ``TAG_MODEL_SCHEMA``.

    A word's excess for a tag is (P(tag | word) - P(tag)) / (1 - P(tag)). Evidence is the cube of the excess, so one
    strongly associated word outweighs many weakly associated ones. Pairs with an excess below ``min_excess`` are
    dropped.
    """
    words = posts.select(
        "tag", explode(array_append(_distinct_words(), _NO_WORD)).alias("word")
    )
    # Each window partition has one row per tag, no matter how many posts contain the word.
    share = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    shares = materialize(
        words.groupBy("word", "tag").count().withColumn("share", share), "word-shares"
    )
    priors = shares.filter(col("word") == _NO_WORD)

    excess = (col("share") - col("prior")) / (1 - col("prior"))
    associations = shares.join(
        priors.select("tag", col("share").alias("prior")), "tag"
    ).filter(excess >= min_excess)
    fallback = (
        priors.orderBy(desc("count"), "tag").limit(1).select("word", "tag", lit(0))
    )
    return associations.select(
        "word", "tag", ceil(excess**3 * _EVIDENCE_SCALE).alias("evidence")
    ).union(fallback)


def predict_tags(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted``: the tag with the highest total evidence in ``tweet_body``, or null if the model is empty."""
    posts = posts.withColumn("_text", unhex(sha2("tweet_body", 256)))
    words = posts.dropDuplicates(["_text"]).select(
        "_text", explode(_distinct_words()).alias("word")
    )
    best_tags = (
        words.join(model, "word")
        .groupBy("_text", "tag")
        .agg((-F.sum("evidence")).alias("doubt"))
        .groupBy("_text")
        .agg(F.min(struct("doubt", "tag"))["tag"].alias("predicted"))
    )
    fallback_tag = model.filter(col("word") == _NO_WORD).agg(F.min("tag")).scalar()
    predicted = when(col("_text").isNotNull(), coalesce("predicted", fallback_tag))
    return (
        posts.join(allow_skew_join(best_tags), "_text", "left")
        .withColumn("predicted", predicted)
        .drop("_text")
    )


def fill_missing_tags(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Fill null ``tags`` with the predicted tag for posts that have a body."""
    needs_tag = col("tags").isNull() & col("tweet_body").isNotNull()
    filled = (
        predict_tags(posts.filter(needs_tag), model)
        .withColumn("tags", col("predicted"))
        .drop("predicted")
    )
    return posts.filter(~needs_tag).unionByName(filled)


def _distinct_words() -> Column:
    return array_distinct(extract_words(col("tweet_body")))
