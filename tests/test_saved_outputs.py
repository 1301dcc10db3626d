"""Test the side outputs that the built-in queries persist in addition to their returned results."""

from pathlib import Path

import pytest

from moodline import schemas
from moodline.learning.polarity import PolarityModel
from moodline.operators.estimates import AUDIENCE_SKETCH_SCHEMA, estimate_reach
from moodline.plans import estimates, models, topics
from moodline.sources.catalog import open_quarantine_table
from moodline.sources.store import SnapshotTable
from moodline.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, odd_data):
    """Provide a query runner that returns the result and the new scratch directory with the given prefix."""

    def run_query(query, prefix: str):
        scratch_root = Path(spark.conf.get("spark.checkpoint.dir"), "moodline")
        existing_dirs = set(scratch_root.glob(f"{prefix}-*"))
        result = query(spark, odd_data)
        (output_dir,) = set(scratch_root.glob(f"{prefix}-*")) - existing_dirs
        return result, str(output_dir)

    return run_query


def test_invalid_messages_are_quarantined_with_raw_payload(spark, odd_data, run):
    posts, output_dir = run(topics.parse_post_messages, "quarantine")
    columns = ["partition", "offset", "status", "value"]
    invalid_messages = posts.filter("status <> 'ok'").join(
        read_table(spark, odd_data, "post_messages"), columns[:2]
    )
    assert_same_rows(
        open_quarantine_table(spark, output_dir).read(columns=columns),
        invalid_messages.select(columns),
    )


def test_reach_is_reproducible_from_one_saved_sketch_per_tag_and_day(spark, run):
    reach, output_dir = run(estimates.approx_trend_reach, "audience-sketches")
    sketches = SnapshotTable(spark, output_dir, AUDIENCE_SKETCH_SCHEMA).read()
    assert sketches.count() == reach.filter("period <> 'all'").count()
    assert_same_rows(estimate_reach(sketches), reach)


def test_sample_is_saved_with_scores(spark, run):
    means, output_dir = run(estimates.sampled_trend_sentiment, "sample")
    sample = SnapshotTable(spark, output_dir, "tag string, score double").read()
    assert_same_rows(
        sample.groupBy("tag").avg("score").toDF("tag", "mean_score"),
        means.select("tag", "mean_score"),
    )


def test_learned_valences_are_saved_as_lexicon(spark, run):
    valences, output_dir = run(models.learn_word_valences, "learned-lexicon")
    assert_same_rows(
        SnapshotTable(spark, output_dir, schemas.LEXICON_SCHEMA).read(),
        valences.selectExpr("word AS token", "valence"),
    )


def test_saved_classifier_reproduces_predictions(spark, odd_data, run):
    predictions, output_dir = run(models.learn_polarity, "polarity-model")
    held_out = (
        read_table(spark, odd_data, "rated_posts")
        .filter("held_out AND tweet_body IS NOT NULL")
        .drop("rating")
    )
    reloaded_predictions = PolarityModel.load(output_dir).predict(held_out)
    assert_same_rows(
        reloaded_predictions.select("post_id", "predicted", "confidence"),
        predictions.drop("actual"),
    )
