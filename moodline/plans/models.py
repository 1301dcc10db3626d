"""Queries that train and apply a model."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline import schemas
from moodline.functions.scores import polarity
from moodline.learning.clusters import cluster_profiles, polarity_profiles
from moodline.learning.forecast import forecast_posts
from moodline.learning.polarity import PolarityModel
from moodline.learning.tags import TAG_MODEL_SCHEMA, fit_tag_model, predict_tags
from moodline.learning.themes import discover_themes
from moodline.learning.valences import learn_valences
from moodline.operators.messages import DELIVERY_ORDER, parse_scored
from moodline.operators.rows import earliest
from moodline.plans import inputs
from moodline.sources.folders import materialize, new_scratch_path
from moodline.sources.store import SnapshotTable

FORECAST_CUTOFF = datetime(2024, 3, 10, tzinfo=UTC)
# Hold out one in every N tagged posts as the tag model's test set.
HOLD_OUT_EVERY = 5


def learn_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a polarity classifier, and apply it to the held-out posts."""
    posts = inputs.texts(spark, data_dir, "rated_posts").filter(
        col("tweet_body").isNotNull()
    )
    model = PolarityModel.fit(posts.filter(~col("held_out")))
    model.save(new_scratch_path(spark, "polarity-model"))
    actual = polarity(col("rating")).alias("actual")
    return model.predict(posts.filter("held_out")).select(
        "post_id", actual, "predicted", "confidence"
    )


def learn_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a valence for every word in five or more training posts, and save them as a lexicon."""
    training_posts = inputs.texts(spark, data_dir, "rated_posts").filter(
        ~col("held_out")
    )
    valences = materialize(learn_valences(training_posts), "valences")
    lexicon = SnapshotTable(
        spark, new_scratch_path(spark, "learned-lexicon"), schemas.LEXICON_SCHEMA
    )
    lexicon.replace(valences.withColumnRenamed("word", "token"))
    return valences


def predict_missing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a word-based tag classifier, and predict the tags of untagged and held-out posts."""
    parsed = parse_scored(inputs.texts(spark, data_dir, "scored_messages")).dropna(
        subset=["tweet_id", "tweet_body"]
    )
    projected = parsed.select(
        "tweet_id", col("tags").alias("actual"), "tweet_body", *DELIVERY_ORDER
    )
    posts = materialize(earliest(projected, ("tweet_id",), DELIVERY_ORDER), "posts")
    is_training = col("actual").isNotNull() & (col("offset") % HOLD_OUT_EVERY != 0)
    model = SnapshotTable(spark, new_scratch_path(spark, "tag-model"), TAG_MODEL_SCHEMA)
    model.replace(
        fit_tag_model(posts.filter(is_training).withColumnRenamed("actual", "tag"))
    )
    return predict_tags(posts.filter(~is_training), model.read()).select(
        "tweet_id", "actual", "predicted"
    )


def cluster_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trends with at least 20 posts into four clusters by polarity distribution."""
    return cluster_profiles(polarity_profiles(inputs.posts(spark, data_dir)))


def forecast_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active trend's post count for the next five minutes, training on data before the cutoff."""
    return forecast_posts(inputs.posts(spark, data_dir), FORECAST_CUTOFF)


def trend_subtopics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subtopics within each trend, with their top terms, share of posts and mean sentiment."""
    return discover_themes(
        inputs.scored_posts(spark, data_dir).filter(col("tweet_body").isNotNull())
    )
