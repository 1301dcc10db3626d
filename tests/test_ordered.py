"""Tests for bucketed running aggregates and percentiles, checked against Python reference implementations."""

import math
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from moodline.operators.ordered import exact_percentiles, running_aggregates_as_of
from tests.compare import to_sorted_tuples


@pytest.mark.parametrize("bucket_seconds", [1, 7, 1000])
def test_running_aggregates_are_independent_of_bucket_size(frame, bucket_seconds):
    rng = random.Random(bucket_seconds)
    events = [
        (
            rng.choice("aab"),
            datetime.fromtimestamp(rng.randint(-40, 40), UTC),
            n,
            n % 37,
        )
        for n in range(150)
    ]
    probes = [
        (rng.choice("abc"), datetime.fromtimestamp(rng.randint(-60, 60), UTC))
        for _ in range(120)
    ]
    expected = []
    for key, as_of in sorted(set(probes)):
        history = [event for event in events if event[0] == key and event[1] <= as_of]
        expected.append(
            (
                key,
                as_of,
                sum(e[2] for e in history) if history else None,
                max((e[3] for e in history), default=None),
            )
        )

    result_df = running_aggregates_as_of(
        frame("key string, time timestamp, amount bigint, level bigint", events),
        frame("key string, time timestamp", probes),
        ["key"],
        {"amount": F.sum, "level": F.max},
        bucket_seconds,
    )
    assert to_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("bucket_width", [1, 16, 10_000])
def test_exact_percentiles_match_nearest_rank(frame, bucket_width):
    rng = random.Random(bucket_width)
    values_by_key = {
        size: sorted(rng.choice([0, rng.randint(-99, 999)]) for _ in range(size))
        for size in (1, 2, 20, 100, 701)
    }
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    rows = [(key, value) for key in values_by_key for value in values_by_key[key]]
    bucket_counts = Counter((key, value - value % bucket_width) for key, value in rows)
    sizes_df = frame(
        "key int, bucket bigint, size bigint",
        [(*bucket, size) for bucket, size in bucket_counts.items()],
    )
    result_df = exact_percentiles(
        frame("key int, value bigint", rows), sizes_df, "key", percentiles, bucket_width
    )
    assert to_sorted_tuples(result_df) == [
        (
            size,
            *(
                sorted_values[math.ceil(size * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for size, sorted_values in values_by_key.items()
    ]
