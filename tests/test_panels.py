"""Test the dashboard panels on small datasets with hand-computed expected results."""

from datetime import datetime

import pytest

from moodline import schemas
from moodline.functions.times import Period
from moodline.operators import dynamics, panels
from moodline.operators.points import get_latest_points, get_latest_posts, filter_writes
from tests.compare import to_records, to_sorted_tuples
from tests.odd_tables import at

PERIOD = Period(at(0), at(210))
POINT_SCHEMA = "tag string, time timestamp, score double"


@pytest.fixture(scope="module")
def writes(frame):
    points = [
        ("A", 0, 0.9),
        ("A", 0, 0.5),
        ("A", 59, -0.25),
        ("A", 60, 1.0),
        ("A", 190, -1.0),
        ("A", 210, 0.7),
    ]
    points += [("B", 0, 0.0)]
    rows = [
        (seq, at(0), "sentiment", tag, at(time), str(seq), None, score)
        for seq, (tag, time, score) in enumerate(points)
    ]
    return filter_writes(frame(schemas.POINT_WRITE_SCHEMA, rows), PERIOD)


def test_window_timestamp_is_window_end_capped_at_period_stop(writes):
    assert to_sorted_tuples(
        panels.series_panel(get_latest_points(writes), stop=PERIOD.stop)
    ) == [
        ("A", at(60), 2, 0.125),
        ("A", at(120), 1, 1.0),
        ("A", at(210), 1, -1.0),
        ("B", at(60), 1, 0.0),
    ]


def test_posts_with_same_tag_and_timestamp_deduplicate_to_one_point(writes):
    assert to_sorted_tuples(panels.total_counts(get_latest_points(writes))) == [
        ("A", 4),
        ("B", 1),
    ]
    assert to_sorted_tuples(panels.total_counts(get_latest_posts(writes))) == [
        ("A", 5),
        ("B", 1),
    ]


def test_histogram_bins_span_score_range_per_tag(writes):
    bins = to_records(
        panels.histograms(panels.score_counts(get_latest_points(writes))).orderBy(
            "tag", "bin"
        )
    )
    non_empty_bins = [(row["tag"], row["bin"]) for row in bins if row["count"]]
    assert non_empty_bins == [("A", 0), ("A", 6), ("A", 12), ("A", 16), ("B", 0)]
    assert [
        bins[0]["bin_start"],
        bins[16]["bin_end"],
        bins[17]["bin_start"],
        bins[33]["bin_end"],
    ] == [-1, 1, 0, 1]


def test_score_on_bin_edge_falls_in_upper_bin(frame):
    points = frame(
        POINT_SCHEMA,
        [("A", at(0), round(0.1 + step * 0.0003, 4)) for step in range(18)]
        + [("A", at(0), 0.10026)],
    )
    counts = panels.histograms(panels.score_counts(points)).orderBy("bin")
    assert [row["count"] for row in to_records(counts)] == [1, 2] + [1] * 14 + [2]


def test_means_do_not_depend_on_partitioning(frame):
    points = frame(
        POINT_SCHEMA,
        [("A", at(i % 120), (i * 7919 % 20001 - 10000) / 10000) for i in range(5000)],
    )
    assert to_sorted_tuples(
        panels.series_panel(points.coalesce(1))
    ) == to_sorted_tuples(panels.series_panel(points.repartition(7)))


def test_alert_stays_open_until_sentiment_recovers(frame):
    means = [-0.1, -0.2, -0.1, -0.5, 0.0, -0.1, -0.3]
    points = [
        ("A", at(300 * window + second), mean)
        for window, mean in enumerate(means)
        for second in range(5)
    ]
    sparse_window = [("A", at(300 * len(means)), 1.0)]
    assert to_sorted_tuples(
        dynamics.alerts(
            panels.window_totals(frame(POINT_SCHEMA, points + sparse_window))
        )
    ) == [
        ("A", at(600), at(1500), 3, -0.5),
        ("A", at(2100), None, 1, -0.3),
    ]


def test_detects_burst_at_exactly_four_times_baseline(frame):
    def make_history(tag: str, baseline_count: int) -> list:
        return [(tag, at(-60), 0.0)] * 4 + [
            (tag, at(60 * (i % 30)), 0.0) for i in range(baseline_count)
        ]

    rows = [
        row
        for tag, count in (("A", 60), ("B", 61))
        for row in make_history(tag, count) + [(tag, at(1800), 0.5)] * 8
    ]
    assert to_sorted_tuples(dynamics.detect_bursts(frame(POINT_SCHEMA, rows))) == [
        ("A", at(1800), at(1860), 8, 8, 0.5)
    ]


def test_change_point_ties_resolve_to_earliest(frame):
    posts = frame(
        POINT_SCHEMA,
        [("A", at(60 * minute), score) for minute, score in enumerate([0.1, 0.7, 0.1])]
        * 20,
    )
    assert to_sorted_tuples(dynamics.detect_change_points(posts)) == [
        ("A", at(60), 20, 40, 0.1, 0.4, pytest.approx(1.2))
    ]


def test_period_rejects_naive_or_reversed_bounds():
    with pytest.raises(ValueError, match="time zone"):
        Period(datetime(2024, 1, 1), at(0))
    with pytest.raises(ValueError, match="before it starts"):
        Period(at(1), at(0))
