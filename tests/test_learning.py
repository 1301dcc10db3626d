"""The models, judged on held-out data. The hand-written posts are made up for the tests."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from moodline.learning.clusters import SHARE_COLUMNS, cluster_profiles
from moodline.learning.forecast import forecast_posts
from moodline.learning.polarity import PolarityModel
from moodline.learning.ridge import fit_ridge
from moodline.learning.tags import fill_missing_tags, fit_tag_model
from moodline.learning.themes import discover_themes
from moodline.learning.valences import learn_valences
from moodline.plans import inputs, models, models_sql
from tests.compare import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.odd_tables import write_table

RATED_POST_SCHEMA = "tweet_body string, rating int"
PROFILE_SCHEMA = ", ".join(
    ["tag string", *(f"{share} double" for share in SHARE_COLUMNS)]
)


def compute_accuracy_over_baseline(rows: list[dict]) -> float:
    labeled_rows = [row for row in rows if row["actual"] is not None]
    num_correct = sum(row["actual"] == row["predicted"] for row in labeled_rows)
    return (
        num_correct - max(Counter(row["actual"] for row in labeled_rows).values())
    ) / len(labeled_rows)


def test_polarity_is_predicted_for_every_held_out_post(spark, data_dir, medium_data):
    result = models.learn_polarity(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(["post_id", "actual"]),
        run_sql(models_sql.HELD_OUT_POLARITY, data_dir),
    )
    assert all(
        row["predicted"] and 0.33 <= row["confidence"] <= 1
        for row in to_records(result)
    )
    assert (
        data_dir != medium_data
        or compute_accuracy_over_baseline(to_records(result)) >= 0.15
    )


def test_held_out_ratings_do_not_leak_into_training(
    spark, odd_rows, odd_data, tmp_path
):
    altered_rows = [
        (post_id, body, 4 if held_out else rating, held_out)
        for post_id, body, rating, held_out in odd_rows["rated_posts"]
    ]
    write_table(tmp_path, "rated_posts", altered_rows)
    for query in (models.learn_polarity, models.learn_word_valences):
        before, after = (
            to_sorted_tuples(query(spark, input_dir).drop("actual"))
            for input_dir in (odd_data, str(tmp_path))
        )
        assert after == [
            (*row[:-1], pytest.approx(row[-1], abs=1e-6)) for row in before
        ]


def test_reloaded_polarity_model_handles_negation(frame, tmp_path):
    examples = {
        "it is fine": 2,
        "it is not fine": -2,
        "it is grim": -3,
        "it isn't grim": 1,
        "it is noon": 0,
    }
    PolarityModel.fit(
        frame(RATED_POST_SCHEMA, [*examples.items()] * 20 + [(None, 1), ("x", None)])
    ).save(str(tmp_path / "model"))
    predictions = PolarityModel.load(str(tmp_path / "model")).predict(
        frame(RATED_POST_SCHEMA, [("FINE!", 0), ("never fine", 0)])
    )
    assert to_sorted_tuples(predictions.select("tweet_body", "predicted")) == [
        ("FINE!", "positive"),
        ("never fine", "negative"),
    ]


def test_learned_valence_signs_match_lexicon(spark, data_dir, medium_data):
    result = models.learn_word_valences(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(["word", "posts"]), run_sql(models_sql.TRAINING_WORDS, data_dir)
    )
    assert all(-4 <= valence <= 4 for *_, valence in to_sorted_tuples(result))
    lexicon = dict(to_sorted_tuples(run_sql("FROM lexicon", data_dir)))
    sign_matches = [
        valence * lexicon[word] > 0
        for word, post_count, valence in to_sorted_tuples(result)
        if word in lexicon and post_count >= 10
    ]
    assert data_dir != medium_data or (
        len(sign_matches) >= 10 and np.mean(sign_matches) >= 0.9
    )


def test_rare_neutral_word_stays_neutral_when_cooccurring_with_rare_positive_word(
    frame,
):
    common_rows = [("the day", 0)] * 60 + [("the grim day", -2)] * 40
    rare_rows = (
        [("fine", 3)] * 8
        + [("fine noon", 3)] * 8
        + [("noon", 0)] * 8
        + [("neat day", 3)] * 6
    )
    valences = {
        word: valence
        for word, _, valence in to_sorted_tuples(
            learn_valences(frame(RATED_POST_SCHEMA, common_rows + rare_rows))
        )
    }
    assert (
        valences["fine"] > 1.5
        and valences["neat"] > 1
        and valences["grim"] < -1.5
        and abs(valences["noon"]) < 0.5
    )


def test_ridge_weights_match_closed_form_solution(frame):
    rng = np.random.default_rng(0)
    features = rng.random((80, 6)) < [0.9, 0.5, 0.3, 0.1, 0.05, 0.03]
    labels = features @ [0, 2, -1, 3, 0, -3] + rng.normal(size=80)
    terms = [list(map(str, np.flatnonzero(row))) for row in features]
    examples = frame("label double, terms array<string>", zip(labels, terms))
    centered = features - features.mean(axis=0)
    expected = np.linalg.solve(
        centered.T @ centered + 3 * np.eye(6), centered.T @ labels
    )
    weights = fit_ridge(examples, penalty=3, tolerance=1e-4, uses_per_shard=10)
    assert [weight for _, weight in to_sorted_tuples(weights)] == pytest.approx(
        expected, abs=1e-3
    )


def test_frequently_negated_word_keeps_valence_sign(frame):
    posts = frame(
        RATED_POST_SCHEMA,
        [("it isn't grim", 2)] * 20
        + [("it is grim", -2)] * 5
        + [("it isn't noon", 0)] * 40,
    )
    assert {
        word: valence for word, _, valence in to_sorted_tuples(learn_valences(posts))
    }["grim"] < -0.5


def test_tags_are_predicted_for_untagged_and_held_out_posts(
    spark, data_dir, medium_data
):
    result = models.predict_missing_tags(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(["tweet_id", "actual"]),
        run_sql(models_sql.POSTS_TO_TAG, data_dir),
    )
    assert result["predicted"].null_count == 0
    assert (
        data_dir != medium_data
        or compute_accuracy_over_baseline(to_records(result)) >= 0.6
    )


def test_held_out_tags_do_not_leak_into_training(spark, tmp_path):
    def make_message(offset: int, tag: str) -> tuple:
        post = {"tweet_id": offset, "tweet_body": tag, "tags": tag}
        return (
            "sentiment",
            0,
            offset,
            models.FORECAST_CUTOFF,
            None,
            json.dumps(post).encode(),
        )

    write_table(
        tmp_path,
        "scored_messages",
        [
            make_message(1, "known"),
            make_message(5, "hidden"),
            make_message(10, "hidden"),
        ],
    )
    assert (
        to_sorted_tuples(
            models.predict_missing_tags(spark, str(tmp_path)).select("predicted")
        )
        == [("known",)] * 2
    )


def test_text_without_known_words_falls_back_to_most_frequent_tag(frame):
    model = fit_tag_model(
        frame(
            "tag string, tweet_body string",
            [("a", "the goal")] * 3 + [("b", "the song")] * 2,
        )
    )
    posts = frame(
        "tweet_body string, tags string",
        [("The SONG", None), ("?", None), ("song", "c"), (None, None)],
    )
    assert dict(to_sorted_tuples(fill_missing_tags(posts, model))) == {
        "The SONG": "b",
        "?": "a",
        "song": "c",
        None: None,
    }


def test_common_words_do_not_bias_prediction_toward_majority_tag(frame):
    filler = "a b c d e f g h i j k l m n o p"
    model = fit_tag_model(
        frame(
            "tag string, tweet_body string",
            [("big", filler)] * 90 + [("small", f"{filler} song")] * 3,
        )
    )
    filled_df = fill_missing_tags(
        frame("tweet_body string, tags string", [(f"{filler} song", None)]), model
    )
    assert filled_df.first().tags == "small"


def test_trends_are_assigned_to_nearest_centroid(spark, data_dir):
    result = models.cluster_trends(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop(["cluster"]), run_sql(models_sql.POLARITY_PROFILES, data_dir)
    )
    if result.num_rows:
        points = np.column_stack([result[share] for share in SHARE_COLUMNS])
        clusters = result["cluster"].to_numpy()
        assert set(clusters) == {0, 1, 2, 3}
        centroids = np.array(
            [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(points)), clusters]
        assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
        assert (assigned_distances**2).sum() <= (
            (points - points.mean(axis=0)) ** 2
        ).sum() / 2


def test_clustering_handles_fewer_distinct_profiles_than_clusters(frame):
    profiles = frame(
        PROFILE_SCHEMA,
        [("a", 1.0, 0.0, 0.0), ("b", 0.0, 0.0, 1.0), ("c", 1.0, 0.0, 0.0)],
    )
    assert dict(
        to_sorted_tuples(cluster_profiles(profiles).select("tag", "cluster"))
    ) == {"a": 1, "b": 0, "c": 1}


def test_forecast_outperforms_persistence_baseline(spark, data_dir, medium_data):
    result = models.forecast_engagement(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop(["predicted"]), run_sql(models_sql.WINDOWS_TO_FORECAST, data_dir)
    )
    baseline, actual, predicted = (
        result[name].to_numpy() for name in ("posts", "next_posts", "predicted")
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert data_dir != medium_data or np.mean(
        (predicted - actual) ** 2
    ) < 0.8 * np.mean((baseline - actual) ** 2)


def test_future_posts_do_not_leak_into_forecast(spark, small_data):
    posts = inputs.posts(spark, small_data)
    as_of = models.FORECAST_CUTOFF + timedelta(hours=3)
    with_future_df = forecast_posts(posts, models.FORECAST_CUTOFF).filter(
        col("time") <= as_of
    )
    without_future_df = forecast_posts(
        posts.filter(col("time") < as_of), models.FORECAST_CUTOFF
    )
    assert_same_rows(
        with_future_df.drop("next_posts"), without_future_df.drop("next_posts")
    )


def test_forecast_training_excludes_posts_at_or_after_cutoff(spark, small_data):
    posts = inputs.posts(spark, small_data).select("tag", "time")
    last_window_df = spark.range(1).select(
        lit("new"), lit(models.FORECAST_CUTOFF - timedelta(seconds=1))
    )
    spike_df = spark.range(1000).select(lit("new"), lit(models.FORECAST_CUTOFF))
    baseline_forecast = forecast_posts(
        posts.union(last_window_df), models.FORECAST_CUTOFF
    )
    spike_forecast = forecast_posts(
        posts.union(last_window_df).union(spike_df), models.FORECAST_CUTOFF
    )
    assert_same_rows(spike_forecast.filter("tag <> 'new'"), baseline_forecast)


def test_discovers_known_themes_in_synthetic_posts(frame):
    rows = [("#Cup", "the cup goal", 0.5)] * 10 + [
        ("#Cup", "the cup tickets", -0.5)
    ] * 6
    rows += [("#Cup", "the cup", 0.0)] * 4 + [("Fair", "the fair", 0.1)] * 30
    themes = discover_themes(
        frame("tag string, tweet_body string, score double", rows), words=1
    )
    assert to_sorted_tuples(themes.drop("words")) == [
        ("#Cup", 0, None, 4, 0.2, 0.0),
        ("#Cup", 1, "goal", 10, 0.5, 0.5),
        ("#Cup", 2, "tickets", 6, 0.3, -0.5),
        ("Fair", 0, None, 30, 1.0, 0.1),
    ]
    assert to_sorted_tuples(themes.filter("theme > 0").select("words")) == [
        ("goal",),
        ("tickets",),
    ]


def test_themes_match_python_reference(spark, data_dir):
    posts_by_tag = defaultdict(list)
    for post in to_records(inputs.scored_posts(spark, data_dir).dropna()):
        words, tag_words = (
            set(re.findall(r"[^\W\d_]{3,}", post[field].lower()))
            for field in ("tweet_body", "tag")
        )
        posts_by_tag[post["tag"]].append(words - tag_words)
    doc_freq = Counter(
        word for posts in posts_by_tag.values() for words in posts for word in words
    )

    expected = []
    for tag, posts in posts_by_tag.items():
        other_post_count = sum(map(len, posts_by_tag.values())) - len(posts)
        scored_words = []
        for word, count in Counter(word for words in posts for word in words).items():
            lift = (count / len(posts)) / (
                (doc_freq[word] - count + 1) / (other_post_count + 1)
            )
            if count >= 3 and lift >= 3 and word not in tag.lower():
                scored_words.append((-count * math.log(lift), word))
        anchors = list(
            enumerate((word for _, word in sorted(scored_words)[:5]), start=1)
        )
        theme_sizes = Counter(
            next((anchor for anchor in anchors if anchor[1] in words), (0, None))
            for words in posts
        )
        expected += [
            (tag, *anchor, size, size / len(posts))
            for anchor, size in theme_sizes.items()
        ]
    assert to_sorted_tuples(
        models.trend_subtopics(spark, data_dir).drop("words", "mean_score")
    ) == sorted(expected)
