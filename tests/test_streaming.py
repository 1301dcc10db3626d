"""Test that streaming jobs match their single-batch results regardless of batch boundaries, restarts and crashes."""

import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from moodline import schemas
from moodline.learning.tags import fit_tag_model
from moodline.operators.delivery import committed_positions
from moodline.operators.messages import (
    POST_FIELDS,
    SCORED_FIELDS,
    parse_posts,
    parse_scored,
)
from moodline.operators.panels import series_panel
from moodline.operators.points import POINT_COLUMNS
from moodline.operators.retweets import retweets
from moodline.plans import (
    collection_sql,
    inputs,
    live_sql,
    scoring_sql,
    series_sql,
    topics_sql,
)
from moodline.sources.catalog import open_point_table
from moodline.sources.store import AppendLog
from moodline.sources.tables import read_table, stream_table, stream_text_lines
from moodline.streaming import collector
from moodline.streaming.application import Application
from moodline.streaming.batches import await_all, run_one_batch, start_batches
from moodline.streaming.closed_windows import ClosedMinuteAggregator
from moodline.streaming.deduplicator import start_deduplicator
from moodline.streaming.intake import FeedIntake
from moodline.streaming.loader import Loader
from moodline.streaming.origins import OriginLinker
from moodline.streaming.scorer import start_rescorer, start_scorer
from moodline.streaming.views import AlertView, HistogramView, MinuteView
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.odd_tables import at


@pytest.fixture(scope="module")
def keywords(spark, odd_data):
    return inputs.keywords(spark, odd_data)


def test_collector(rig, keywords):
    for statuses in rig.restarts("statuses"):
        collector.start_collector(
            statuses, keywords, rig.topic, rig.checkpoint
        ).awaitTermination()
    rig.check(
        parse_posts(rig.topic.read()).select(*POST_FIELDS),
        collection_sql.COLLECTED_POSTS,
    )
    assert to_sorted_tuples(rig.topic.read().select("key").distinct()) == [(None,)]


def test_collector_enforces_limit_across_batches_and_restarts(rig, keywords):
    for statuses in rig.restarts("statuses", order=lambda status: status["seq"]):
        collector.collect_up_to(60, statuses, keywords, rig.topic, rig.checkpoint)
    first_posts_sql = collection_sql.FIRST_POSTS.replace(
        "position <= 20", "position <= 60"
    )
    rig.check(
        parse_posts(rig.topic.read()),
        f'SELECT seq AS "offset", tweet_id, tags FROM ({first_posts_sql})',
    )
    assert rig.topic.read().count() == 60


def test_live_collector_stops_at_limit(spark, rig, keywords):
    statuses = rig.deliver("statuses", rig.rows["statuses"], "all")
    collector.collect_up_to(
        3, statuses, keywords, rig.topic, rig.checkpoint, interval=0.1
    )
    assert rig.topic.read().count() == 3 and not spark.streams.active


def test_tagger_uses_current_trend_list(spark, rig):
    tagged_log = AppendLog(spark, f"{rig.folder}/tagged", collector.CURRENT_TAG_SCHEMA)
    trend_lists = read_table(spark, rig.data_dir, "trend_lists")
    for statuses in rig.restarts("statuses"):
        collector.start_current_tagger(
            statuses,
            lambda: trend_lists,
            inputs.PLACE_WOEID,
            tagged_log,
            rig.checkpoint,
        ).awaitTermination()
    rig.check(tagged_log.read(), collection_sql.CURRENT_TAGS)


def test_scorer(rig, scorer):
    for messages in rig.restarts("post_messages"):
        start_scorer(
            messages, scorer, rig.topic, rig.quarantine, rig.checkpoint
        ).awaitTermination()
    rig.check(
        parse_scored(rig.topic.read()).select(*SCORED_FIELDS),
        scoring_sql.PUBLISHED_SCORES,
    )
    unparseable_sql = f"""SELECT "partition", "offset", status, value FROM ({topics_sql.PARSED_POSTS})
        JOIN post_messages USING ("partition", "offset") WHERE status IN ('empty', 'malformed')"""
    rig.check(rig.quarantine.read(), unparseable_sql)


def test_scorer_publishes_backlog_exactly_once_after_failure(spark, rig, scorer):
    class FailingTopic:
        def publish(self, messages, batch_id):
            rig.topic.publish(messages, batch_id)
            if batch_id.endswith("1"):
                raise OSError("The answer was lost.")

    for part in range(4):
        rig.deliver("post_messages", rig.rows["post_messages"][part::4], str(part))
    messages = stream_table(spark, str(rig.inbox), "post_messages", bytes_per_core=1)
    positions = committed_positions(read_table(spark, rig.data_dir, "offset_commits"))
    with pytest.raises(StreamingQueryException):
        start_scorer(
            messages, scorer, FailingTopic(), rig.quarantine, rig.checkpoint, positions
        ).awaitTermination()
    files_per_run = []
    for _ in range(2):
        start_scorer(
            messages, scorer, rig.topic, rig.quarantine, rig.checkpoint, positions
        ).awaitTermination()
        files_per_run.append(sorted(rig.output.glob("**/*.parquet")))
    rig.check(parse_scored(rig.topic.read()), scoring_sql.BACKLOG_SCORES)
    assert files_per_run[0] == files_per_run[1]


def test_position_uses_latest_commit_even_after_offset_rewind(frame):
    commits = frame(
        schemas.OFFSET_COMMIT_SCHEMA,
        [(9, "t", 0, 70, at(0)), (1, "t", 0, 90, at(5)), (2, "t", 0, 80, at(5))],
    )
    assert to_sorted_tuples(committed_positions(commits)) == [("t", 0, 80)]


def test_rescorer(rig, scorer):
    for messages in rig.restarts("scored_messages"):
        start_rescorer(messages, scorer, rig.topic, rig.checkpoint).awaitTermination()
    rig.check(
        parse_scored(rig.topic.read()),
        f'SELECT "offset", tags, new_score AS score FROM ({scoring_sql.RESCORED_POSTS})',
    )


def test_deduplicator(rig):
    for messages in rig.restarts(
        "post_messages", order=lambda message: (message[3], message[1], message[2])
    ):
        start_deduplicator(
            messages, rig.topic, rig.quarantine, rig.checkpoint
        ).awaitTermination()
    rig.check(parse_posts(rig.topic.read()), topics_sql.FIRST_DELIVERIES)
    rig.check(
        rig.quarantine.read(),
        f'SELECT "partition", "offset" FROM ({topics_sql.PARSED_POSTS}) WHERE tweet_id IS NULL',
    )


def test_deduplicator_drops_out_of_order_and_redelivered_duplicates(rig):
    for part, (offset, seconds) in enumerate([(0, 5), (1, 0), (0, 5)]):
        messages = rig.deliver(
            "post_messages",
            [("posts", 0, offset, at(seconds), None, b'{"tweet_id": 1}')],
            str(part),
        )
        start_deduplicator(
            messages, rig.topic, rig.quarantine, rig.checkpoint
        ).awaitTermination()
    assert to_sorted_tuples(rig.topic.read().select("offset")) == [(0,)]


def test_loader_with_histograms_and_compaction(spark, rig):
    histogram_view = HistogramView(spark, rig.folder)
    loader = Loader(rig.points, rig.checkpoint, [histogram_view], tidy_every=2)
    for messages in rig.restarts("scored_messages"):
        loader.start_on_messages(messages, rig.quarantine).awaitTermination()
    rig.check(rig.points.read(columns=POINT_COLUMNS), series_sql.TOPIC_POINTS)
    rig.check(histogram_view.read(), live_sql.HISTOGRAM_PANEL)
    assert len(list((rig.output / "points").iterdir())) > 1


def test_loader_keeps_latest_message_by_time_then_partition_then_offset(rig):
    payload = b'{"created_at": "2024-01-01T00:00:00.000Z", "tags": "a", "score": "0.5"}'
    positions = [(2, 99, at(0)), (0, 50, at(1)), (1, 7, at(1)), (1, 6, at(1))]
    messages = rig.deliver(
        "scored_messages",
        [("sentiment", *position, None, payload) for position in positions],
        "0",
    )
    Loader(rig.points, rig.checkpoint).start_on_messages(
        messages, rig.quarantine
    ).awaitTermination()
    assert to_sorted_tuples(rig.points.read(columns=("partition", "offset"))) == [
        (1, 7)
    ]


@pytest.mark.parametrize(("order", "winner"), [("feed", 1), ("delivery", 3)])
def test_feed_sequence_numbers_are_never_compared_with_delivery_times(
    spark, rig, order, winner
):
    payload = b'{"created_at": "2024-01-01T00:00:00.000Z", "tags": "a", "score": "0.5"}'
    headers_by_day = [
        None,
        [{"key": "seq", "value": b"9"}],
        [{"key": "seq", "value": b"8"}],
        None,
    ]
    rows = [
        ("sentiment", 0, day, at(day * 86_400), None, payload, headers)
        for day, headers in enumerate(headers_by_day)
    ]
    point_table = open_point_table(spark, f"{rig.folder}/ordered", order=order)
    messages = rig.deliver("scored_messages", rows, "0")
    Loader(point_table, rig.checkpoint).start_on_messages(
        messages, rig.quarantine
    ).awaitTermination()
    assert to_sorted_tuples(point_table.read(columns=["offset"])) == [(winner,)]


def test_loader_with_tag_model_keeps_untagged_posts(rig, frame):
    model = fit_tag_model(
        frame("tag string, tweet_body string", [("a", "goal"), ("b", "song")])
    )
    payload = b'{"created_at": "2024-01-01T00:00:00.000Z", "tweet_body": "song", "score": "0.5"}'
    messages = rig.deliver(
        "scored_messages", [("sentiment", 0, 0, at(0), None, payload)], "0"
    )
    Loader(rig.points, rig.checkpoint, tag_model=model).start_on_messages(
        messages, rig.quarantine
    ).awaitTermination()
    assert to_sorted_tuples(rig.points.read(columns=("tag", "time", "score"))) == [
        ("b", at(0), 0.5)
    ]


def test_live_minute_and_alert_views(spark, rig):
    minute_view = MinuteView(spark, rig.folder)
    alert_view = AlertView(spark, rig.folder, minute_view)
    for writes in rig.restarts("point_writes"):
        Loader(rig.points, rig.checkpoint, [minute_view, alert_view]).start_on_writes(
            writes
        ).awaitTermination()
    rig.check(minute_view.read(), live_sql.MINUTE_PANEL)
    rig.check(alert_view.read(), live_sql.ALERTS)


def test_panels_count_every_post_when_table_is_keyed_by_post(spark, rig):
    minute_view = MinuteView(spark, rig.folder)
    post_table = open_point_table(spark, f"{rig.folder}/posts", per_post=True)
    for part in (0, 1):
        writes = rig.deliver(
            "point_writes", rig.rows["point_writes"][part::2], str(part)
        )
        Loader(post_table, rig.checkpoint, [minute_view]).start_on_writes(
            writes
        ).awaitTermination()
    assert_same_rows(
        minute_view.read(), series_panel(inputs.posts(spark, rig.data_dir))
    )


def test_minute_view_includes_writes_with_extreme_timestamps(spark, rig):
    minute_view = MinuteView(spark, rig.folder)
    timestamps = [at(0).replace(year=year) for year in (1, 1500, 2024, 9999)]
    writes = rig.deliver(
        "point_writes",
        [(ts.year, at(0), "sentiment", "a", ts, "", "", 0.5) for ts in timestamps],
        "0",
    )
    Loader(rig.points, rig.checkpoint, [minute_view]).start_on_writes(
        writes
    ).awaitTermination()
    assert to_sorted_tuples(minute_view.read()) == [
        ("a", ts.replace(minute=1), 1, 0.5) for ts in timestamps
    ]


def test_late_write_retracts_alert(spark, rig):
    minute_view = MinuteView(spark, rig.folder)
    alert_view = AlertView(spark, rig.folder, minute_view)
    negative_writes = [
        (second, at(9), "sentiment", "a", at(second), None, None, -0.3)
        for second in range(5)
    ]
    correction = [(9, at(99_999), "sentiment", "a", at(0), None, None, 1.0)]
    for part, (rows, expected) in enumerate(
        [(negative_writes, [("a", at(300), None, 1, -0.3)]), (correction, [])]
    ):
        writes = rig.deliver("point_writes", rows, str(part))
        Loader(rig.points, rig.checkpoint, [minute_view, alert_view]).start_on_writes(
            writes
        ).awaitTermination()
        assert to_sorted_tuples(alert_view.read()) == expected


def test_closed_windows_are_published_once_and_evicted_from_state(spark, rig):
    aggregator = ClosedMinuteAggregator(spark, rig.folder)
    for writes in rig.restarts("point_writes", order=lambda write: write[1]):
        aggregator.start(writes).awaitTermination()
    rig.check(aggregator.read(), live_sql.CLOSED_MINUTES)
    writes = "FROM point_writes WHERE measurement = 'sentiment' AND abs(epoch_us(written_at) - epoch_us(time))"
    rig.check(aggregator.read_set_aside(), f"SELECT * {writes} > 300e6")
    open_state_sql = f"""SELECT DISTINCT tag, time {writes} <= 300e6
        QUALIFY date_trunc('minute', time) + INTERVAL 11 MINUTES > max(time) OVER ()"""
    rig.check(aggregator.open_after(2), open_state_sql)


def test_window_closes_exactly_ten_minutes_after_its_end(spark, rig):
    aggregator = ClosedMinuteAggregator(spark, rig.folder)
    published = []
    for seq, (write_time, event_time) in enumerate(
        [(0, 0), (359.9995, 659.9995), (359.9999, 59.9999), (360, 660)]
    ):
        write = (seq, at(write_time), "sentiment", "a", at(event_time), None, None, 0.5)
        aggregator.start(
            rig.deliver("point_writes", [write], str(seq))
        ).awaitTermination()
        published.append(to_sorted_tuples(aggregator.read()))
    assert published == [[], [], [], [("a", at(60), 2, 0.5)]]


def test_on_time_write_delivered_after_window_closes_goes_to_side_output(spark, rig):
    aggregator = ClosedMinuteAggregator(spark, rig.folder)
    for part, event_times in enumerate([(0, 660), (59, 60)]):
        writes = [
            (seconds, at(seconds), "sentiment", "a", at(seconds), None, None, 0.5)
            for seconds in event_times
        ]
        aggregator.start(
            rig.deliver("point_writes", writes, str(part))
        ).awaitTermination()
    assert to_sorted_tuples(aggregator.read()) == [("a", at(60), 1, 0.5)]
    assert to_sorted_tuples(aggregator.read_set_aside().select("seq")) == [(59,)]
    assert to_sorted_tuples(aggregator.open_after(1).select("seq")) == [(60,), (660,)]


@pytest.mark.parametrize("arrival", [("posts", "copies"), ("copies", "posts")])
def test_origin_lookback_spans_zero_to_six_hours_inclusive(spark, rig, arrival):
    six_hours = 6 * 3600
    rows = {"posts": [], "copies": []}
    for day, (name, age) in enumerate(
        {"ann": six_hours, "bob": 0, "eve": six_hours + 0.001}.items()
    ):
        noon = day * 86_400 + 43_200
        rows["posts"].append(
            (
                day,
                at(0),
                name,
                at(noon - age),
                "hello",
                False,
                "en",
                {"screen_name": name},
            )
        )
        rows["copies"].append((day + 10, at(0), None, at(noon), f"RT @{name}: hel…"))
    linker = OriginLinker(spark, rig.folder)
    for part in arrival:
        linker.start(rig.deliver("statuses", rows[part], part)).awaitTermination()
    assert to_sorted_tuples(linker.read()) == [
        (10, 0, "ann", six_hours),
        (11, 1, "bob", 0),
        (12, None, None, None),
    ]


def test_retweets_link_to_origins_in_earlier_and_later_batches(spark, rig):
    linker = OriginLinker(spark, rig.folder)
    for statuses in rig.restarts("statuses"):
        linker.start(statuses).awaitTermination()
    rig.check(linker.read(), live_sql.RETWEET_ORIGINS)
    account_retweets = retweets(read_table(spark, rig.data_dir, "statuses")).filter(
        "account = 'ann'"
    )
    assert to_sorted_tuples(
        linker.possible_origins(account_retweets).select("account").distinct()
    ) == [("ann",)]


def test_feed_ingestion(spark, rig):
    intake = FeedIntake(spark, rig.folder)
    for lines in rig.restarts("feed_lines"):
        intake.start(lines).awaitTermination()
    rig.check(intake.hourly_log(), collection_sql.INTAKE_LOG)
    lines = f"({collection_sql.LANDED_LINES}) JOIN feed_lines USING (seq)"
    stored_statuses = read_table(spark, rig.folder, "statuses")
    rig.check(
        stored_statuses,
        f"SELECT seq, received_at, text FROM {lines} WHERE kind = 'status'",
    )
    rejected_lines = spark.read.parquet(f"{rig.folder}/rejected_lines.parquet")
    rig.check(
        rejected_lines,
        f"SELECT seq, kind, line FROM {lines} WHERE kind IN ('malformed', 'invalid')",
    )


def test_text_lines_get_sequence_numbers_in_arrival_order(spark, rig):
    rig.inbox.mkdir()
    intake = FeedIntake(spark, rig.folder)
    status_template = (
        '{"id_str": "%s", "text": "", "created_at": "Fri Mar 08 12:00:05 +0000 2024"}\n'
    )
    for files in ({"y": "cab", "z": "ed"}, {"a": "gf"}):
        for name, ids in files.items():
            (rig.inbox / name).write_text(
                "".join(status_template % status_id for status_id in ids) + "\n<html>\n"
            )
        intake.start(stream_text_lines(spark, str(rig.inbox))).awaitTermination()
        rig.crash()
    ids_by_seq = dict(
        to_sorted_tuples(
            read_table(spark, rig.folder, "statuses").select("seq", "id_str")
        )
    )
    assert "".join(ids_by_seq.values()) == "cabedgf"
    assert to_sorted_tuples(
        intake.hourly_log().groupBy().sum("lines", "stored", "malformed", "keep_alives")
    ) == [(13, 7, 3, 3)]


def test_job_can_stop_after_one_batch_and_resume(spark, rig):
    for part in range(3):
        rig.deliver("scored_messages", rig.rows["scored_messages"][part::3], str(part))
    messages = stream_table(spark, str(rig.inbox), "scored_messages", bytes_per_core=1)
    batch_ids = []
    start_query = partial(
        start_batches,
        messages,
        lambda batch: batch_ids.append(batch.number),
        rig.checkpoint,
    )
    run_one_batch(start_query)
    assert batch_ids == [0]
    start_query().awaitTermination()
    assert batch_ids == [0, 1, 2]


def test_application_recovers_from_crash_in_every_stage(spark, rig, keywords, scorer):
    application = Application(spark, rig.folder)
    for statuses in rig.restarts("statuses"):
        application.start(statuses, keywords, scorer)
    rig.check(application.panels(), live_sql.FEED_PANELS)


def test_application_stages_run_concurrently(spark, rig, keywords, scorer):
    application = Application(spark, rig.folder)
    expected = to_sorted_tuples(run_sql(live_sql.FEED_PANELS, rig.data_dir))
    queries = application.start(
        rig.deliver("statuses", rig.rows["statuses"], "all"),
        keywords,
        scorer,
        interval=0.2,
    )
    deadline = time.monotonic() + 120
    await_all(
        queries,
        until=lambda: to_sorted_tuples(application.panels()) == expected
        or time.monotonic() > deadline,
    )
    assert to_sorted_tuples(application.panels()) == expected


def test_latest_starting_offset_applies_only_to_first_run(rig, frame):
    consumed_offsets = []
    for offset in range(3):
        rig.topic.publish(
            frame(schemas.MESSAGE_SCHEMA, [("t", 0, offset)]), str(offset)
        )
        messages = rig.topic.stream(rig.checkpoint, "latest")
        query = start_batches(
            messages,
            lambda batch: consumed_offsets.extend(
                to_sorted_tuples(batch.rows.select("offset"))
            ),
            rig.checkpoint,
        )
        query.awaitTermination()
    assert consumed_offsets == [(1,), (2,)]
