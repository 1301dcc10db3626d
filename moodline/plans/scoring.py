"""Scoring queries: text cleaning, sentiment scoring, streaming scorer jobs and lexicon reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length

from moodline.functions.payloads import header_text
from moodline.functions.scores import polarity
from moodline.functions.text import clean
from moodline.operators import vocabulary
from moodline.operators.messages import SCORED_FIELDS, parse_scored
from moodline.operators.statuses import body
from moodline.plans import inputs
from moodline.sources.catalog import open_quarantine_table
from moodline.sources.folders import new_scratch_path
from moodline.sources.lexicons import load_scorer
from moodline.sources.tables import stream_table
from moodline.sources.topics import FolderTopic
from moodline.streaming.batches import run_one_batch
from moodline.streaming.scorer import (
    PREVIOUS_SCORE_HEADER,
    start_rescorer,
    start_scorer,
)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip retweet markers, mentions, https links and hashtags from each status's text and normalize whitespace."""
    return inputs.texts(spark, data_dir, "statuses").select(
        "seq", clean(body()).alias("clean_body")
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sentiment score from -1 to 1 for each status's cleaned text."""
    scorer = load_scorer(spark, data_dir)
    return scorer.score(
        inputs.texts(spark, data_dir, "statuses"), clean(body())
    ).select("seq", "score")


def score_sentiment_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``score_sentiment`` with idioms, 'no', 'least', 'never so', 'without doubt' and capitalized boosters."""
    scorer = load_scorer(spark, data_dir, special_cases=True)
    return scorer.score(
        inputs.texts(spark, data_dir, "statuses"), clean(body())
    ).select("seq", "score")


def score_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score each document as a whole, regardless of length, and report its character and token counts."""
    documents = inputs.texts(spark, data_dir, "documents").withColumn(
        "text", clean("text")
    )
    return (
        load_scorer(spark, data_dir)
        .explain(documents, col("text"))
        .select(
            "doc_id",
            length("text").cast("bigint").alias("clean_chars"),
            array_size("words").cast("bigint").alias("tokens"),
            "score",
        )
    )


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming scorer on the raw topic and parse the messages it publishes."""
    scratch_dir = new_scratch_path(spark, "scorer")
    topic = FolderTopic(spark, f"{scratch_dir}/sentiment")
    quarantine = open_quarantine_table(spark, f"{scratch_dir}/quarantine")
    messages = stream_table(spark, data_dir, "post_messages")
    start_scorer(
        messages,
        load_scorer(spark, data_dir),
        topic,
        quarantine,
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    return parse_scored(topic.read()).select(*SCORED_FIELDS)


def resume_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the backlog from the committed offsets, stopping and restarting after the first micro-batch."""
    scratch_dir = new_scratch_path(spark, "backlog")
    topic = FolderTopic(spark, f"{scratch_dir}/sentiment")
    quarantine = open_quarantine_table(spark, f"{scratch_dir}/quarantine")
    scorer = load_scorer(spark, data_dir)
    messages = stream_table(spark, data_dir, "post_messages")
    committed_offsets = inputs.positions(spark, data_dir)
    start_query = partial(
        start_scorer,
        messages,
        scorer,
        topic,
        quarantine,
        f"{scratch_dir}/checkpoint",
        committed_offsets,
    )
    run_one_batch(start_query)
    start_query().awaitTermination()
    return parse_scored(topic.read()).select(
        "partition", "offset", "tweet_id", "created_at", "tags", "score"
    )


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the published posts into a new topic and flag those whose polarity class changed."""
    scratch_dir = new_scratch_path(spark, "rescorer")
    topic = FolderTopic(spark, f"{scratch_dir}/rescored")
    history = stream_table(spark, data_dir, "scored_messages")
    start_rescorer(
        history, load_scorer(spark, data_dir), topic, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    old_score = header_text(PREVIOUS_SCORE_HEADER).cast("double")
    new_score = col("score")
    return parse_scored(topic.read()).select(
        "partition",
        "offset",
        "tweet_id",
        "tags",
        old_score.alias("old_score"),
        new_score.alias("new_score"),
        (polarity(old_score) != polarity(new_score)).alias("class_changed"),
    )


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon word's positive or negative contribution to each trend's sentiment."""
    return vocabulary.word_contributions(
        inputs.tagged_posts(spark, data_dir), load_scorer(spark, data_dir)
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent out-of-vocabulary words, with the mean score of the posts containing each."""
    return vocabulary.unknown_words(
        inputs.tagged_posts(spark, data_dir), load_scorer(spark, data_dir)
    )


def score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the scorer's polarity against human ratings."""
    return vocabulary.polarity_confusion_matrix(
        inputs.texts(spark, data_dir, "rated_posts"), load_scorer(spark, data_dir)
    )
