"""Tests that live panels cover the full point table, follow their sliding time range and update incrementally."""

import pytest

from moodline import schemas
from moodline.functions.times import DAY, HOUR, Period
from moodline.jobs.backfill import merge_backlog
from moodline.operators.points import with_seq_write_order
from moodline.plans import live_sql
from moodline.sources.catalog import open_point_table
from moodline.sources.store import SnapshotTable
from moodline.streaming.live_dashboard import LiveDashboard
from moodline.streaming.loader import Loader
from moodline.streaming.views import build_views
from tests.compare import to_sorted_tuples
from tests.odd_tables import at


def write(seq: int, seconds: float, score: float = 0.5, tag: str = "a") -> tuple:
    return seq, at(0), "sentiment", tag, at(seconds), None, None, score


def load(rig, views, writes, batch_id) -> None:
    stream = rig.deliver("point_writes", writes, str(batch_id))
    Loader(rig.points, rig.checkpoint, views).start_on_writes(stream).awaitTermination()


def panel(dashboard, name: str, **period) -> list[tuple]:
    panel_df = dashboard.read(**period).filter(f"panel = '{name}' AND value <> 0")
    return to_sorted_tuples(
        panel_df.select("tag", "bin" if name == "score_histogram" else "time", "value")
    )


def test_live_totals_match_point_table_after_backfill_and_merge(spark, rig, frame):
    minutes, totals, *_ = build_views(spark, rig.folder).values()
    rig.points.replace(
        with_seq_write_order(
            frame(
                schemas.POINT_WRITE_SCHEMA,
                [write(90, 0), write(91, 1), write(92, 0, tag="b")],
            )
        )
    )
    load(rig, [minutes, totals], [write(1, 0, -0.5)], 0)
    assert to_sorted_tuples(minutes.read("backfilled")) == [
        ("a", at(60), 2, 0.0, 1),
        ("b", at(60), 1, 0.5, 1),
    ]

    payload = b'{"created_at": "2024-01-01T00:00:00.000Z", "tags": "c", "score": "1"}'
    merge_backlog(
        frame(schemas.MESSAGE_SCHEMA, [("sentiment", 0, 0, at(0), None, payload)]),
        rig.points,
        rig.quarantine,
    )
    load(rig, [minutes, totals], [write(2, DAY)], 1)
    assert (
        to_sorted_tuples(totals.read())
        == to_sorted_tuples(rig.points.read().groupBy("tag").count())
        == [("a", 3), ("b", 1), ("c", 1)]
    )


def test_single_minute_batch_scans_only_its_date_partition(spark, rig, monkeypatch):
    views = build_views(spark, rig.folder) | {
        "dashboard": LiveDashboard(spark, rig.folder)
    }
    load(
        rig,
        [*views.values()],
        [write(day, day * DAY + HOUR, day / 10) for day in range(3)],
        0,
    )

    scanned_partitions = set()
    original_scan = SnapshotTable._scan

    def spy_scan(table, *args):
        df = original_scan(table, *args)
        scanned_partitions.update(
            file.split("/")[-2] for file in df.inputFiles() if table.dated_by
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "_scan", spy_scan)
        load(rig, [*views.values()], [write(9, 2 * DAY + 2 * HOUR)], 1)
    assert scanned_partitions == {"date=2024-01-03"}
    histogram_totals = views["histograms"].read().groupBy("tag").sum("count")
    assert (
        to_sorted_tuples(views["totals"].read())
        == to_sorted_tuples(histogram_totals)
        == [("a", 4)]
    )
    assert panel(views["dashboard"], "total_count") == [
        ("a", at(2 * DAY + 2 * HOUR + 30), 4)
    ]
    assert panel(
        views["dashboard"], "engagement_count", period=Period(at(0), at(DAY))
    ) == [("a", at(HOUR + 30), 1)]


def test_alert_from_previous_day_extends_closes_and_reopens(spark, rig):
    minutes, _, _, alerts = build_views(spark, rig.folder).values()
    steps = [
        ([(0, -0.3)], [("a", at(300), None, 1, -0.3)]),
        (
            [(DAY, -0.1), (DAY + 300, 0.0), (DAY + 600, -0.4)],
            [
                ("a", at(300), at(DAY + 600), 2, -0.3),
                ("a", at(DAY + 900), None, 1, -0.4),
            ],
        ),
        ([(DAY + 300, -0.1)], [("a", at(300), None, 4, -0.4)]),
    ]
    for batch_id, (windows, expected) in enumerate(steps):
        writes = [
            write(batch_id, start + second, score)
            for start, score in windows
            for second in range(5)
        ]
        load(rig, [minutes, alerts], writes, batch_id)
        assert to_sorted_tuples(alerts.read()) == expected


def test_sliding_dashboard_recovers_after_restarts(spark, rig):
    dashboard = LiveDashboard(spark, rig.folder, past=HOUR)
    post_table = open_point_table(spark, f"{rig.folder}/posts", True)
    for writes in rig.restarts("point_writes"):
        Loader(post_table, rig.checkpoint, [dashboard], tidy_every=2).start_on_writes(
            writes
        ).awaitTermination()
    rig.check(
        LiveDashboard.saved(spark, rig.folder).read(), live_sql.PAST_HOUR_DASHBOARD
    )


def test_points_expire_from_panels_as_time_range_advances(spark, rig):
    dashboard = LiveDashboard(spark, rig.folder, every=45, past=90, tags=["a"])
    load(
        rig,
        [dashboard],
        [write(0, 0, -1.0), write(1, 50, 0.2), write(2, 50, tag="b")],
        0,
    )
    assert panel(dashboard, "trend_sentiment") == [
        ("a", at(45), -1.0),
        ("a", at(90), 0.2),
    ]

    load(rig, [dashboard], [write(3, 89, 0.4), write(4, 90, 1.0)], 1)
    assert panel(dashboard, "engagement_count") == [("a", at(90), 2), ("a", at(135), 1)]
    assert panel(dashboard, "total_count") == [("a", at(135), 3)]
    assert panel(dashboard, "score_histogram") == [
        ("a", 0, 1),
        ("a", 4, 1),
        ("a", 16, 1),
    ]

    wider_dashboard = LiveDashboard(spark, rig.folder, every=600)
    load(rig, [wider_dashboard], [], 2)
    assert panel(wider_dashboard, "engagement_count") == [
        ("a", at(600), 4),
        ("b", at(600), 1),
    ]


def test_time_range_must_be_multiple_of_window_size(spark, tmp_path):
    with pytest.raises(ValueError, match="whole number"):
        LiveDashboard(spark, str(tmp_path), every=30, past=100)
