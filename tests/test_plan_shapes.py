"""Test the physical plan properties that performance at scale depends on."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, greatest, lit

from moodline import schemas
from moodline.functions.times import Period
from moodline.operators.delivery import POSITION_SCHEMA, filter_unread
from moodline.operators.explorer import explore
from moodline.operators.rows import broadcast_if_small, allow_skew_join
from moodline.plans import dashboard, inputs, scoring, topics, trends
from moodline.sources.tables import read_table
from tests.compare import to_sorted_tuples
from tests.odd_tables import write_table


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def session(spark):
    """Yield an isolated Spark session whose config a test can safely change."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", 5000)
    yield isolated_session
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (dashboard.explore_series, "point_writes"),
        (dashboard.score_histogram, "point_writes"),
        (dashboard.smoothed_series, "point_writes"),
        (scoring.score_sentiment_full, "statuses"),
        (scoring.sentiment_drivers, "post_messages"),
        (topics.consumer_lag, "post_messages"),
        (trends.place_trend_sentiment, "statuses"),
        (trends.related_hashtags, "post_messages"),
        (trends.top_authors, "point_writes"),
        (trends.top_five_spells, "point_writes"),
    ],
)
def test_query_scans_table_once_and_avoids_unscalable_operators(
    session, small_data, query, table
):
    plan = get_final_plan(query(session, small_data))
    assert plan.count(f"{table}.parquet") == 1
    for operator in (
        "EvalPython",
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
    ):
        assert operator not in plan


def test_scoring_avoids_shuffle_and_is_not_recomputed_by_filter(
    spark, small_data, scorer
):
    plan = get_final_plan(
        scorer.clean_and_score(read_table(spark, small_data, "rated_posts")).filter(
            "score > 0"
        )
    )
    assert "Exchange" not in plan
    assert plan.count("SQRT(") == 1


def test_message_is_parsed_once_regardless_of_downstream_filters(spark, small_data):
    assert (
        get_final_plan(trends.extreme_posts(spark, small_data)).count("from_json(") == 1
    )


def test_main_panel_pushes_down_filters_and_prunes_columns(session, small_data):
    scan = get_final_plan(dashboard.trend_sentiment(session, small_data)).partition(
        "PushedFilters"
    )[2]
    for predicate in (
        "EqualTo(measurement",
        "GreaterThanOrEqual(time",
        "LessThan(time",
        "In(tag",
    ):
        assert predicate in scan
    assert "tweet_id" not in scan and "user_id" not in scan


def test_period_filter_prunes_point_table_date_partitions(session, small_data):
    start = inputs.DASHBOARD_PERIOD.start + timedelta(days=1)
    points = inputs.build_point_table(session, small_data).read(
        Period(start, start + timedelta(hours=11))
    )
    assert {file.split("/")[-2] for file in points.inputFiles()} == {"date=2024-03-09"}
    plan = get_final_plan(points)
    assert "GreaterThanOrEqual(time" in plan and "Exchange" not in plan


def test_explorer_pushes_down_filters_and_avoids_object_hash_aggregate(
    session, small_data
):
    request = (0, "score", ["a", "b"], inputs.DASHBOARD_PERIOD.stop, 300, 60, "mean")
    view = session.createDataFrame([request], schemas.SAVED_VIEW_SCHEMA)
    plan = (
        explore(inputs.points(session, small_data), view)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    for predicate in ("GreaterThanOrEqual(time", "LessThan(time", "In(tag"):
        assert predicate in plan
    assert "ObjectHashAggregate" not in plan


def test_filter_unread_pushes_down_min_offset_and_keeps_partitions_without_position(
    session, tmp_path
):
    write_table(
        tmp_path,
        "post_messages",
        [("t", partition, offset) for partition in range(4) for offset in (1, 6, 9)],
    )
    positions = session.createDataFrame(
        [("t", 0, 5), ("t", 1, 7), ("t", 3, 10), ("other", 2, 99)], POSITION_SCHEMA
    )
    messages = filter_unread(
        read_table(session, str(tmp_path), "post_messages"), positions
    ).select("partition", "offset")
    assert to_sorted_tuples(messages) == [
        (0, 6),
        (0, 9),
        (1, 9),
        (2, 1),
        (2, 6),
        (2, 9),
    ]
    assert "GreaterThanOrEqual(offset,5)" in get_final_plan(messages)


def test_topic_tail_pushes_down_offset_lower_bound(session, small_data):
    assert "GreaterThanOrEqual(offset" in get_final_plan(
        topics.topic_tail(session, small_data)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_data):
    assert "row_number(), 10, Partial" in get_final_plan(
        trends.top_authors(spark, small_data)
    )


def test_broadcast_if_small_respects_size_threshold(spark):
    left_df = spark.range(1000)
    right_df = spark.range(100)
    assert "Broadcast" in get_final_plan(
        left_df.join(broadcast_if_small(right_df), "id", "left")
    )
    assert "Broadcast" not in get_final_plan(
        left_df.join(broadcast_if_small(right_df, max_bytes=100), "id", "left")
    )


def test_skewed_partition_is_split_in_join_with_aggregate(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=8).withColumn(
        "key", greatest(col("id") - 19_000, lit(0))
    )
    assert "skew=true" in get_final_plan(
        df.join(allow_skew_join(df.groupBy("key").count()), "key")
    )
