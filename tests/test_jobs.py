"""Tests for job-maintained tables, including idempotent reruns and failure recovery."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds, when

from moodline import schemas
from moodline.functions.times import DAY, Period, shift
from moodline.jobs import backfill, summaries
from moodline.jobs.dashboard import Dashboard
from moodline.jobs.landing import land_feed
from moodline.operators.points import POINT_COLUMNS, with_seq_write_order
from moodline.operators.rows import get_covering_periods
from moodline.plans import inputs, series_sql, topics_sql
from moodline.plans.inputs import DASHBOARD_PERIOD
from moodline.sources import folders
from moodline.sources.catalog import (
    open_minute_table,
    open_point_table,
    open_quarantine_table,
)
from moodline.sources.folders import new_scratch_path
from moodline.sources.store import (
    AppendLog,
    KeyedTable,
    SnapshotTable,
    append_batch_once,
)
from moodline.sources.tables import read_table
from moodline.sources.topics import FolderTopic, open_topic
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.odd_tables import at


def make_partially_failing_df(spark):
    last_task_fails = when(col("id") < 7, col("id")).otherwise(raise_error("lost"))
    return spark.range(8, numPartitions=8).select(last_task_fails.alias("id"))


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert to_sorted_tuples(table.read()) == []
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(make_partially_failing_df(spark))
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]
    table.replace(spark.range(5, 6))
    assert to_sorted_tuples(table.read()) == [(5,)]


def test_snapshot_is_readable_when_session_disables_success_markers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = SnapshotTable(session, str(tmp_path), "id bigint")
    table.replace(session.range(1))
    assert to_sorted_tuples(table.read()) == [(0,)]


def test_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), "id bigint")
    with pytest.raises(PySparkException):
        log.append(make_partially_failing_df(spark), "first")
    assert to_sorted_tuples(log.read()) == []
    for batch_id in ("first", "first", "second"):
        log.append(spark.range(1), batch_id)
    assert to_sorted_tuples(log.read()) == [(0,), (0,)]


def test_replayed_batch_is_not_evaluated(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint")
    for df in (spark.range(1), make_partially_failing_df(spark)):
        log.append(df, "first")
    assert to_sorted_tuples(log.read()) == [(0,)]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    spark, frame, tmp_path
):
    schema = "key string, seq int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["seq"])
    table.upsert(
        table.settle(frame(schema, [("a", 2, None), ("a", 1, "old"), ("b", 1, "old")]))
    )
    table.compact()
    for _ in range(2):
        table.upsert(frame(schema, [("a", 0, "late"), ("b", 2, "new")]))
    assert to_sorted_tuples(table.read()) == [("a", 2, None), ("b", 2, "new")]
    table.compact()
    assert to_sorted_tuples(table.history()) == [("a", 2, None), ("b", 2, "new")]


def test_compacts_only_when_upserts_reach_snapshot_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, seq int", ["id"], ["seq"])
    table.replace(spark.range(100, numPartitions=2).withColumn("seq", lit(0)))
    row_counts = []
    for seq in (1, 2, 3):
        table.upsert(spark.range(1, numPartitions=1).withColumn("seq", lit(seq)))
        table.compact_if_worthwhile()
        row_counts.append(table.history().count())
    assert row_counts == [101, 102, 100]


@pytest.mark.parametrize(
    ("touched", "read"),
    [([], []), ([3, 90], [3, 90]), (range(0, 99, 2), range(0, 99, 2))],
)
def test_read_returns_only_affected_days(spark, tmp_path, touched, read):
    days = spark.range(100).withColumn("time", timestamp_seconds(col("id") * DAY))
    table = SnapshotTable(
        spark, str(tmp_path), "id bigint, time timestamp", dated_by="time"
    )
    table.replace(days)
    periods = get_covering_periods(
        days.filter(col("id").isin(list(touched))), "time", shift("time", 1)
    )
    assert to_sorted_tuples(table.read(periods).select("id")) == [
        (day,) for day in read
    ]


def test_compaction_rewrites_only_eligible_date_partitions(spark, frame, tmp_path):
    schema = "time timestamp, seq int"
    table = KeyedTable(spark, str(tmp_path), schema, ["time"], ["seq"], dated_by="time")

    def get_partition_files(day: int) -> set[str]:
        return set(table.history(Period(at(day * DAY), at(day * DAY + 1))).inputFiles())

    table.replace(
        frame(
            schema,
            [
                (at(day * DAY + second), 0)
                for day in range(3)
                for second in range(1 + 999 * day)
            ],
        )
    )
    table.upsert(frame(schema, [(at(0), 1), (at(1), 1), (at(DAY), 1)]).coalesce(1))
    expected_rows = to_sorted_tuples(table.read())
    files_before = [get_partition_files(day) for day in range(3)]

    table.compact_if_worthwhile()
    assert [get_partition_files(day) == files_before[day] for day in range(3)] == [
        False,
        True,
        True,
    ]
    table.compact()
    assert [get_partition_files(day) == files_before[day] for day in range(3)] == [
        False,
        False,
        True,
    ]
    assert (
        to_sorted_tuples(table.history())
        == to_sorted_tuples(table.read())
        == expected_rows
    )
    rewritten_dirs = {
        file.removeprefix("file://").rpartition("/")[0]
        for file in files_before[0] | files_before[1]
    }
    assert set(table.superseded()) == rewritten_dirs


def test_table_persists_key_definition_and_rejects_mismatch(spark, frame, tmp_path):
    posts = [(seq, at(0), "sentiment", "a", at(0), str(seq)) for seq in (1, 2)]
    writes = with_seq_write_order(frame(schemas.POINT_WRITE_SCHEMA, posts))
    for _ in range(2):
        open_point_table(spark, str(tmp_path), per_post=True).upsert(writes)
    open_point_table(spark, str(tmp_path)).compact()
    assert to_sorted_tuples(
        open_point_table(spark, str(tmp_path)).history().select("tweet_id")
    ) == [("1",), ("2",)]
    for mismatched_options in ({"per_post": False}, {"order": "delivery"}):
        table = open_point_table(spark, str(tmp_path), **mismatched_options)
        for operation in (
            table.compact,
            table.read,
            lambda: table.upsert(writes),
            lambda: table.replace(writes),
        ):
            with pytest.raises(ValueError, match="has the key"):
                operation()


def test_retry_completes_partially_committed_batch_without_duplicates(
    spark, tmp_path, monkeypatch
):
    original_reveal = folders.reveal
    allowed_moves = iter(range(2))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            folders,
            "reveal",
            lambda *paths: (next(allowed_moves), original_reveal(*paths)),
        )
        append_batch_once(spark.range(4, numPartitions=4), str(tmp_path), "first")
    for _ in range(2):
        append_batch_once(spark.range(4, numPartitions=4), str(tmp_path), "first")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_scratch_path_uses_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")


def test_open_topic_parses_addresses(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    topic = open_topic(spark, "kafka://a.example:9092,b.example:9092/posts")
    assert topic.write_options == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "topic": "posts",
    }
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic(spark, "kafka://a.example:9092")


def test_landing_stores_each_line_once(spark, odd_data, tmp_path):
    lines = read_table(spark, odd_data, "feed_lines")
    paths = str(tmp_path / "statuses.parquet"), str(tmp_path / "rejected")
    for batch_df in (lines.filter("seq < 100"), lines, lines):
        landed_df = land_feed(batch_df, *paths)
    stored_df = read_table(spark, str(tmp_path), "statuses")
    assert_same_rows(
        stored_df.select("seq", "user.*"),
        landed_df.filter("kind = 'status'").select("seq", "status.user.*"),
    )
    rejected_df = (
        landed_df.filter("kind IN ('malformed', 'invalid')")
        .select("seq", "kind")
        .join(lines, "seq")
    )
    assert_same_rows(
        spark.read.parquet(paths[1]),
        rejected_df.select("seq", "received_at", "kind", "line"),
    )


def test_backfill_is_idempotent(spark, odd_data, scorer, tmp_path):
    table = open_point_table(spark, str(tmp_path))
    snapshots = []
    for _ in range(2):
        backfill.rebuild_points(
            read_table(spark, odd_data, "statuses"),
            inputs.keywords(spark, odd_data),
            scorer,
            table,
        )
        snapshots.append(to_sorted_tuples(table.history()))
    assert snapshots[0] and snapshots[0] == snapshots[1]


def test_merge_backlog_is_idempotent(spark, odd_data, tmp_path):
    table = inputs.build_point_table(spark, odd_data)
    quarantine = open_quarantine_table(spark, str(tmp_path))
    for _ in range(2):
        merged_df = backfill.merge_backlog(
            read_table(spark, odd_data, "scored_messages"), table, quarantine
        )
    assert_same_rows(
        table.read(columns=POINT_COLUMNS),
        run_sql(series_sql.MERGED_POINTS, odd_data).drop(["action"]),
    )
    assert to_sorted_tuples(merged_df.select("action").distinct()) == [
        ("kept",),
        ("updated",),
    ]
    invalid_sql = f"""SELECT "partition", "offset", status FROM ({topics_sql.PARSED_SCORES})
        WHERE status NOT IN ('ok', 'untagged')"""
    assert_same_rows(
        quarantine.read(columns=("partition", "offset", "status")),
        run_sql(invalid_sql, odd_data),
    )


def test_dashboard_refresh_overwrites_previous_results(spark, odd_data, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))
    points = inputs.points(spark, odd_data)
    dashboard.refresh(points, DASHBOARD_PERIOD, ["Big Fair"], ["Big Fair"])
    period = Period(
        DASHBOARD_PERIOD.start, DASHBOARD_PERIOD.start + timedelta(seconds=100)
    )
    dashboard.refresh(points, period, ["#Cup"], ["#Cup"], every=30)

    window_ends = [
        period.start + timedelta(seconds=seconds) for seconds in (30, 60, 90, 100)
    ]
    assert to_sorted_tuples(
        dashboard.read("trend_sentiment").select("tag", "time")
    ) == [("#Cup", end) for end in window_ends]
    counts = dashboard.read(
        "engagement_count", "total_count", "score_histogram"
    ).filter("tag = '#Cup'")
    expected_count = points.filter(period.holds("time")).filter("tag = '#Cup'").count()
    assert [
        total for _, total in to_sorted_tuples(counts.groupBy("panel").sum("value"))
    ] == [expected_count] * 3


def test_downsample_rerun_does_not_duplicate_rows(spark, odd_data, tmp_path):
    for _ in range(2):
        tiers = summaries.downsample(inputs.points(spark, odd_data), str(tmp_path))
    assert_same_rows(tiers, run_sql(series_sql.SUMMARY_TIERS, odd_data))


def test_refresh_minutes_is_incremental_and_idempotent(spark, odd_data, tmp_path):
    minute_table = open_minute_table(spark, str(tmp_path))
    writes = inputs.writes(spark, odd_data)
    is_before_cutoff = col("written_at") < DASHBOARD_PERIOD.stop
    summaries.summarize_minutes(writes.filter(is_before_cutoff), minute_table)
    for _ in range(2):
        summaries.refresh_minutes(
            writes, writes.filter(~is_before_cutoff), minute_table, revision=1
        )
    changes = summaries.get_revision_changes(1, minute_table)
    assert_same_rows(changes, run_sql(series_sql.REFRESHED_MINUTES, odd_data))
    assert (
        minute_table.history().filter("revision = 1").count()
        == 2 * changes.filter("change <> 'untouched'").count()
    )
