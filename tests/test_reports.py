"""Test the reports on small datasets with hand-computed expected results. All posts and accounts are synthetic."""

import pytest
from pytest import approx

from moodline import schemas
from moodline.functions.keywords import Keyword
from moodline.operators import (
    audits,
    authors,
    content,
    delivery,
    dynamics,
    explorer,
    places,
    trends,
    vocabulary,
)
from moodline.operators.points import unpivot_fields
from tests.compare import to_sorted_tuples
from tests.odd_tables import at

POST_SCHEMA = "tag string, time timestamp, tweet_id string, user_id string, score double, retweet bigint"
TEXT_SCHEMA = "tag string, tweet_id string, user_id string, created_at timestamp, tweet_body string, score double"
KEYWORDS = [Keyword(1, "cup", True, False), Keyword(2, "fair", True, False)]
# The scores of the texts 'good' and 'bad': 2 / sqrt(2 ** 2 + 15) and -2.5 / sqrt(2.5 ** 2 + 15).
GOOD, BAD = 0.4588, -0.5423


@pytest.fixture(scope="module")
def posts(frame):
    return frame(
        POST_SCHEMA,
        [
            ("A", at(0), "1", "ann", 0.8, 0),
            ("A", at(10), "2", "ann", -0.2, 1),
            ("A", at(20), "3", "bob", 0.0, 0),
            ("A", at(30), "4", None, 0.2, None),
            ("A", at(125), "5", "eve", -0.3, 0),
            ("B", at(5), "6", "ann", 1.0, 1),
        ],
    )


@pytest.fixture(scope="module")
def messages(frame):
    rows = [
        (0, 3, 0, b"x"),
        (0, 4, 10, b"yy"),
        (0, 8, 20, b"x"),
        (1, 31, 5, b"yy"),
        (1, 32, 6, None),
    ]
    return frame(
        schemas.MESSAGE_SCHEMA,
        [("t", *position, at(time), None, value) for *position, time, value in rows],
    )


@pytest.fixture(scope="module")
def trend_lists(frame):
    snapshots = {
        (1, 0): ["A", "B"],
        (1, 15): ["B", "A"],
        (1, 30): ["B"],
        (1, 120): ["A"],
        (2, 60): ["a"],
    }
    rows = [
        (place, at(time), [{"name": name} for name in names])
        for (place, time), names in snapshots.items()
    ]
    return frame(schemas.TREND_LIST_SCHEMA, rows)


@pytest.fixture(scope="module")
def statuses(frame):
    rows = [
        ("cup", "en", 0, "ann"),
        ("cup fair", "en", 0, "bob"),
        ("cupboard", "en", 1, "eve"),
    ]
    rows += [("fair", "en", None, "ann"), ("fair", "de", 2, "cup_fan")]
    return frame(
        schemas.STATUS_SCHEMA,
        [
            (
                seq,
                at(9),
                str(seq),
                None if time is None else at(time),
                text,
                False,
                lang,
                {"screen_name": name},
            )
            for seq, (text, lang, time, name) in enumerate(rows)
        ],
    )


def test_explorer_aggregate_functions(frame, posts):
    views = [
        (view_id, "score", ["A"], at(50), 50, 60, fn)
        for view_id, fn in enumerate(explorer.AGGREGATE_FUNCTIONS)
    ]
    views += [
        (10, "retweet", None, at(180), 175, 60, "count"),
        (11, "score", [None], at(50), 50, 60, "mean"),
    ]
    expected = {
        "mean": 0.2,
        "count": 4,
        "min": -0.2,
        "max": 0.8,
        "last": 0.2,
        "median": 0.1,
    }
    assert to_sorted_tuples(
        explorer.explore(posts, frame(schemas.SAVED_VIEW_SCHEMA, views))
    ) == [
        *(
            (view_id, "A", at(50), expected[fn])
            for view_id, fn in enumerate(explorer.AGGREGATE_FUNCTIONS)
        ),
        (10, "A", at(60), 2),
        (10, "A", at(180), 1),
        (10, "B", at(60), 1),
    ]


def test_unpivot_omits_null_fields(posts):
    rows = to_sorted_tuples(unpivot_fields(posts.filter("tweet_id = '4'")))
    assert rows == [
        ("A", at(30), "score", 0.2, None),
        ("A", at(30), "tweet_id", None, "4"),
    ]


def test_smoothing_fills_gaps_and_weights_by_point_count(posts):
    assert to_sorted_tuples(
        dynamics.smooth_scores(posts.filter("tag = 'A'"), minutes=3)
    ) == [
        ("A", at(60), 4, 0.2, 0.2, 0.2),
        ("A", at(120), 0, None, 0.2, 0.2),
        ("A", at(180), 1, -0.3, -0.3, 0.1),
    ]


def test_polarity_shares(posts):
    assert to_sorted_tuples(
        dynamics.polarity_shares(posts.filter("tag = 'A'")).drop("tag", "hour_start")
    ) == [
        ("all", 5, 0.4, 0.2, 0.4, 0.1, 0.125),
        ("original", 3, 1 / 3, 1 / 3, 1 / 3, approx(0.5 / 3), 0.25),
        ("retweet", 1, 0, 0, 1, -0.2, -0.2),
        ("unknown", 1, 1, 0, 0, 0.2, 0.2),
    ]


def test_tag_lifecycle_metrics(posts):
    assert to_sorted_tuples(dynamics.lifecycles(posts))[0] == (
        "A",
        5,
        3,
        0.1,
        at(0),
        at(125),
        at(0),
        4,
        at(20),
        at(125),
    )


def test_top_five_intervals_with_post_stats(trend_lists, posts):
    assert to_sorted_tuples(
        dynamics.with_interval_post_stats(trends.spells(trend_lists), posts)
    ) == [
        (1, "A", at(0), at(30), 2, 1, 3, 0.2),
        (1, "A", at(120), None, 1, 1, 1, -0.3),
        (1, "B", at(0), at(120), 3, 1, 1, 1.0),
        (2, "a", at(60), None, 1, 1, 0, None),
    ]


def test_sentiment_by_place_matches_trends_as_of_arrival_time(
    frame, trend_lists, scorer
):
    arrivals = [
        (at(-1), "good a"),
        (at(0), "bad"),
        (at(30), "good a"),
        (at(60), "good a"),
        (at(9999), "good a"),
    ]
    actual = places.sentiment_by_place(
        frame("received_at timestamp, tweet_body string", arrivals), trend_lists, scorer
    )
    assert to_sorted_tuples(actual) == [
        (1, "A", 2, approx((GOOD + BAD) / 2)),
        (1, "B", 1, BAD),
        (2, "a", 2, GOOD),
    ]


def test_top_authors_and_audience_overlap(posts):
    assert to_sorted_tuples(authors.top_authors(posts, count=2)) == [
        ("A", 1, "ann", 2, 0.4, 0.3, approx(-0.1 / 3)),
        ("A", 2, "bob", 1, 0.2, 0.0, 0.125),
        ("B", 1, "ann", 1, 1.0, 1.0, None),
    ]
    assert to_sorted_tuples(authors.audience_overlap(posts)) == [("A", "B", 1, 1 / 3)]


def test_tail_lists_new_messages_and_idle_partitions(frame, messages):
    positions = frame(
        delivery.POSITION_SCHEMA, [("t", 0, 4), ("t", 1, 33), ("t", 2, 7)]
    )
    assert to_sorted_tuples(delivery.tail(messages, positions)) == [
        (0, 4, True, "yy"),
        (0, 8, True, "x"),
        (1, 33, False, None),
        (2, 7, False, None),
    ]


def test_lag_uses_end_offset_at_commit_time(frame, messages):
    commits = frame(
        schemas.OFFSET_COMMIT_SCHEMA,
        [(1, "t", 0, 3, at(10)), (2, "t", 0, 5, at(5000)), (3, "t", 1, 40, at(5))],
    )
    lags = delivery.lag_at_commits(commits, messages).select(
        "commit_id", "end_offset", "lag"
    )
    assert to_sorted_tuples(lags) == [(1, 5, 2), (2, 9, 4), (3, 32, 0)]


def test_delivery_audit_counts_offset_gaps_and_duplicates(messages):
    audit = delivery.audit_partitions(messages.withColumnRenamed("topic", "stage"))
    assert to_sorted_tuples(audit) == [
        ("t", 0, 3, 4, 3, 8, 3, 1, 2),
        ("t", 1, 2, 2, 31, 32, 0, 0, 0),
    ]


def test_funnel_counts_remaining_statuses_per_stage(statuses):
    assert to_sorted_tuples(audits.compute_funnel(statuses, KEYWORDS)) == [
        (at(0), 5, 4, 3, 3, 2, 1)
    ]


def test_tag_match_breakdown_and_keyword_overlap(statuses):
    assert to_sorted_tuples(audits.tag_match_breakdown(statuses, KEYWORDS)) == [
        ("cup", "loose", 1, 0.25),
        ("cup", "other_field", 1, 0.25),
        ("cup", "words", 2, 0.5),
        ("fair", "words", 1, 1.0),
    ]
    assert to_sorted_tuples(audits.keyword_overlap(statuses, KEYWORDS)) == [
        (1, 2, "cup", "fair", 2, 0.4, 2)
    ]


def test_overwrite_loss_and_arrival_delays(frame):
    rows = [
        (1, 1, "x", 0.9),
        (1, 1, "x", 0.9),
        (2, -2, "x", 0.1),
        (3, 301, "y", 0.5),
        (4, 7, "z", 0.6),
    ]
    write_rows = [
        (seq, at(60 + delay), "s", "A", at(60), tweet_id, None, score)
        for seq, delay, tweet_id, score in rows
    ]
    writes = frame(schemas.POINT_WRITE_SCHEMA, write_rows)
    assert to_sorted_tuples(audits.overwrite_loss(writes)) == [
        ("A", at(0), 4, 3, 1, 2, 0.4, 0.6)
    ]
    assert to_sorted_tuples(audits.arrival_delays(writes)) == [
        (at(0), 4, 1, 301, 301, 301, 1, 1)
    ]


def test_extreme_posts_related_hashtags_and_most_retweeted(frame):
    posts = frame(
        TEXT_SCHEMA,
        [
            ("#Cup", "1", "ann", at(5), "RT @Bob: go #cup #Red", 0.5),
            ("#Cup", "2", "ann", at(1), "RT @bob: go #cup #Red", 0.5),
            ("#Cup", "3", "eve", at(2), "#blue #BLUE #red", -0.1),
            ("#Cup", "4", "eve", at(3), "RT nothing", 0.0),
        ],
    )
    extremes = content.extreme_posts(posts).select("side", "rank", "tweet_id")
    assert to_sorted_tuples(extremes) == [
        ("negative", 1, "3"),
        ("positive", 1, "2"),
        ("positive", 2, "1"),
    ]
    assert to_sorted_tuples(content.related_hashtags(posts)) == [
        ("#Cup", 1, "#red", 3, 0.75),
        ("#Cup", 2, "#blue", 1, 0.25),
    ]
    assert to_sorted_tuples(content.most_retweeted(posts)) == [
        ("#Cup", 1, "bob", "go #cup #Red", 2, 1, at(1), at(5))
    ]


def test_word_contributions_unknown_words_and_confusion_matrix(frame, scorer):
    posts = frame(
        "tag string, tweet_body string, rating int",
        [("A", "good game", 2), ("A", "bad game ok", 1)],
    )
    repeated_word_df = frame(
        "tag string, tweet_body string", [("A", "good day and it is not good")]
    )
    assert to_sorted_tuples(
        vocabulary.word_contributions(repeated_word_df, scorer)
    ) == [("A", "good", 2, 1, approx(2 - 2 * 0.74))]
    assert to_sorted_tuples(vocabulary.unknown_words(posts, scorer)) == [
        (1, "game", 2, approx((GOOD + BAD) / 2))
    ]
    assert to_sorted_tuples(
        vocabulary.polarity_confusion_matrix(posts, scorer)
        .filter("rated = 'positive'")
        .drop("rated")
    ) == [
        ("negative", 1, 0.5, BAD),
        ("neutral", 0, 0.0, None),
        ("positive", 1, 0.5, GOOD),
    ]
