"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from moodline import schemas
from moodline.operators import estimates as operators
from moodline.plans import estimates, estimates_sql
from moodline.sources.tables import read_table
from tests.compare import to_records, run_sql, to_sorted_tuples
from tests.plain_python import body, hashtags


def assert_frequent_hashtags(actual_df, statuses_df):
    exact = defaultdict(Counter)
    for status in to_records(statuses_df):
        exact[status["received_at"].replace(minute=0, second=0, microsecond=0)].update(
            hashtags(body(status))
        )
    estimated = {
        (hour, hashtag): count for hour, hashtag, count in to_sorted_tuples(actual_df)
    }
    for (hour, hashtag), count in estimated.items():
        assert exact[hour][hashtag] >= 0.01 * exact[hour].total()
        assert abs(count - exact[hour][hashtag]) <= 0.005 * exact[hour].total()
    for hour, counts in exact.items():
        threshold = 0.02 * counts.total()
        assert all(
            (hour, hashtag) in estimated
            for hashtag, count in counts.items()
            if count >= threshold
        )


def test_reach(spark, data_dir):
    exact = to_sorted_tuples(run_sql(estimates_sql.EXACT_REACH, data_dir))
    estimated = to_sorted_tuples(estimates.approx_trend_reach(spark, data_dir))
    assert estimated == [
        (tag, period, pytest.approx(author_count, rel=0.05, abs=2))
        for tag, period, author_count in exact
    ]


def test_large_audience_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    writes_df = spark.range(400_000).select(
        lit("a").alias("tag"),
        timestamp_seconds(floor(col("id") / 200_000) * 86_400).alias("time"),
        (col("id") % 300_000).cast("string").alias("user_id"),
    )
    sketches_df = operators.audience_sketches(writes_df)
    estimated = to_sorted_tuples(operators.estimate_reach(sketches_df))
    assert [author_count for *_, author_count in estimated] == pytest.approx(
        [200_000, 200_000, 300_000], rel=0.05
    )
    assert all(len(row["sketch"]) < 140_000 for row in to_records(sketches_df))
    assert (
        to_sorted_tuples(
            operators.estimate_reach(
                operators.audience_sketches(writes_df.union(writes_df).repartition(3))
            )
        )
        == estimated
    )


def test_quantiles(spark, data_dir):
    exact = to_sorted_tuples(run_sql(estimates_sql.SORTED_HOURLY_SCORES, data_dir))
    estimated = to_sorted_tuples(estimates.approx_score_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (tag, hour, len(scores)) for tag, hour, scores in exact
    ]
    for (_, _, count, *values), (_, _, scores) in zip(estimated, exact):
        assert values == sorted(values)
        for quantile, value in zip(operators.QUANTILES.values(), values):
            assert (
                value
                in scores[
                    max(math.floor((quantile - 0.01) * count) - 1, 0) : math.ceil(
                        (quantile + 0.01) * count
                    )
                ]
            )


def test_trending_hashtags(spark, data_dir):
    assert_frequent_hashtags(
        estimates.approx_trending_hashtags(spark, data_dir),
        read_table(spark, data_dir, "statuses"),
    )


def test_trending_hashtags_when_cardinality_exceeds_sketch_capacity(frame):
    rng = random.Random(0)
    noon = datetime(2024, 3, 8, 12, tzinfo=UTC)
    texts = (f"#rare{i} #common{int(rng.paretovariate(0.7))}" for i in range(60_000))
    statuses_df = frame(
        schemas.STATUS_SCHEMA, [(0, noon, None, None, text) for text in texts]
    )
    assert_frequent_hashtags(operators.frequent_hashtags(statuses_df), statuses_df)


def test_sampled_sentiment(spark, data_dir):
    exact = to_sorted_tuples(run_sql(estimates_sql.ALL_SCORES_BY_TAG, data_dir))
    estimated = to_sorted_tuples(estimates.sampled_trend_sentiment(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (tag, len(scores), min(len(scores), 100)) for tag, scores in exact
    ]
    for (*_, mean), (_, scores) in zip(estimated, exact):
        assert abs(mean - statistics.fmean(scores)) <= (
            statistics.pstdev(scores) / 2 if len(scores) > 100 else 1e-9
        )


def test_sampling_is_independent_of_partitioning(frame):
    posts_df = frame(
        "tag string, tweet_id string", [("a", str(i)) for i in range(1000)]
    )
    assert to_sorted_tuples(operators.sample_per_tag(posts_df)) == to_sorted_tuples(
        operators.sample_per_tag(posts_df.repartition(5))
    )
