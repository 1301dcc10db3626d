"""Tests for the author reports, covering edge-case rows and shuffle behavior. All posts and accounts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

from moodline.operators import authors
from moodline.sources.folders import materialize
from tests.compare import to_sorted_tuples
from tests.test_plan_shapes import get_final_plan

POST_SCHEMA = "tag string, user_id string, score double"


@pytest.fixture(scope="module")
def rows():
    """Posts with more tags than fit in two bitmasks, an account that uses them all, nulls, empty names and duplicates."""
    rng = random.Random(0)
    tags = [None, "", "É", "é", *(f"tag {i}" for i in range(70))]
    accounts = [None, "", *(f"account {i}" for i in range(40))]
    random_rows = [
        (rng.choice(tags), rng.choice(accounts), rng.choice([-0.5, 0.0, 0.25]))
        for _ in range(400)
    ]
    hot_account_rows = [(tag, "busy", 1.0) for tag in tags]
    return [
        *random_rows,
        *random_rows[:100],
        *hot_account_rows,
        ("unsigned", None, 0.5),
        ("lonely", "hermit", 0.5),
    ]


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_audience_overlap_matches_set_intersection(frame, rows):
    audiences = defaultdict(set)
    for tag, account, _ in rows:
        if tag is not None and account is not None:
            audiences[tag].add(account)
    pairs = combinations(sorted(audiences.items()), 2)
    expected = [
        (tag_a, tag_b, len(a & b), len(a & b) / len(a | b))
        for (tag_a, a), (tag_b, b) in pairs
        if a & b
    ]
    assert (
        sorted(to_sorted_tuples(authors.audience_overlap(frame(POST_SCHEMA, rows))))
        == expected
    )
    assert to_sorted_tuples(authors.audience_overlap(frame(POST_SCHEMA, []))) == []


def test_audience_overlap_is_independent_of_tag_sharding(frame, rows, monkeypatch):
    expected = to_sorted_tuples(authors.audience_overlap(frame(POST_SCHEMA, rows)))
    monkeypatch.setattr(authors, "_TAGS_PER_SHARD", 40)
    assert (
        to_sorted_tuples(authors.audience_overlap(frame(POST_SCHEMA, rows))) == expected
    )


def test_audience_overlap_shuffles_by_user_id_only_twice(
    frame, rows, monkeypatch, without_broadcasts
):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_final_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(authors, "materialize", materialize_spy)
    plans.append(
        get_final_plan(
            authors.audience_overlap(frame(POST_SCHEMA, rows).repartition(3))
        )
    )
    assert (
        len(re.findall(r"- Exchange hashpartitioning\([^)]*user_id", "".join(plans)))
        == 2
    )


def test_top_authors_match_per_tag_counts(frame, rows):
    expected = []
    for tag in sorted({tag for tag, _, _ in rows} - {None}):
        posts = [
            (account, score) for post_tag, account, score in rows if post_tag == tag
        ]
        post_counts = Counter(account for account, _ in posts if account is not None)
        for rank, account in enumerate(
            sorted(post_counts, key=lambda name: (-post_counts[name], name))[:3], 1
        ):
            author_scores = [score for author, score in posts if author == account]
            other_scores = [score for author, score in posts if author != account]
            means = pytest.approx(mean(author_scores)), (
                pytest.approx(mean(other_scores)) if other_scores else None
            )
            expected.append(
                (
                    tag,
                    rank,
                    account,
                    len(author_scores),
                    len(author_scores) / len(posts),
                    *means,
                )
            )
    assert (
        sorted(to_sorted_tuples(authors.top_authors(frame(POST_SCHEMA, rows), count=3)))
        == expected
    )
    assert to_sorted_tuples(authors.top_authors(frame(POST_SCHEMA, []))) == []


def test_posts_with_null_scores_count_toward_author_and_tag_totals(frame):
    posts_df = frame(
        POST_SCHEMA,
        [("A", "ann", None), ("A", "bob", 0.5), ("A", "bob", None), ("A", None, 0.25)],
    )
    assert to_sorted_tuples(authors.top_authors(posts_df)) == [
        ("A", 1, "bob", 2, 0.5, 0.25, 0.125),
        ("A", 2, "ann", 1, 0.25, None, None),
    ]


def test_top_authors_uses_one_user_id_shuffle_and_no_join(frame, rows):
    plan = get_final_plan(authors.top_authors(frame(POST_SCHEMA, rows).repartition(3)))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*user_id", plan)) == 1
    assert "Join" not in plan
