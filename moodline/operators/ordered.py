"""Order-dependent aggregates for keys that are too large for one task: running totals and percentiles.

Both split each key's rows into range buckets, so only the bucket totals are sorted across the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from moodline.functions.times import floor_to, window_start
from moodline.sources.folders import materialize

AggregateFn = Callable[[str], Column]


def running_aggregates_as_of(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, AggregateFn],
    bucket_seconds: int,
) -> DataFrame:
    """For each distinct ``keys`` and ``time`` in ``probes``, aggregate the key's events at or before that time.

    ``measures`` maps an event column to ``F.sum``, ``F.max`` or ``F.min``. A measure is null if no events qualify.
    """

    def build_aggregates(window: WindowSpec | None = None) -> list[Column]:
        return [
            (agg(name).over(window) if window else agg(name)).alias(name)
            for name, agg in measures.items()
        ]

    has_probe = F.max("asked").alias("asked")
    per_timestamp = (
        events.select(*keys, "time", *measures, lit(False).alias("asked"))
        .unionByName(
            probes.select(*keys, "time", lit(True).alias("asked")),
            allowMissingColumns=True,
        )
        .filter(col("time").isNotNull())
        .groupBy(*keys, "time")
        .agg(has_probe, *build_aggregates())
        .withColumn("bucket", window_start("time", bucket_seconds))
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each probed bucket with one synthetic event at its start that aggregates all preceding buckets.
    bucket_seeds = (
        per_timestamp.groupBy(*keys, "bucket")
        .agg(has_probe, *build_aggregates())
        .select(*keys, "bucket", *build_aggregates(preceding_buckets), "asked")
        .filter("asked")
        .withColumns({"time": col("bucket"), "asked": lit(False)})
    )
    running_window = Window.partitionBy(*keys, "bucket").orderBy("time")
    return (
        per_timestamp.unionByName(bucket_seeds)
        .select(*keys, "time", "asked", *build_aggregates(running_window))
        .filter("asked")
        .drop("asked")
    )


def exact_percentiles(
    df: DataFrame,
    bucket_sizes: DataFrame,
    key: str,
    percentiles: Mapping[str, int],
    bucket_width: int,
) -> DataFrame:
    """Compute nearest-rank percentiles of the integer ``value`` per key, with one column per percentile.

    The rank is ceil(n * percent / 100). ``bucket_sizes`` holds the row count (``size``) per key and ``bucket``, where
    a bucket is identified by its lower bound. The counts locate each rank's bucket, so only that bucket is sorted.
    """
    key_window = Window.partitionBy(key)
    targets = materialize(
        bucket_sizes.withColumn(
            "before", F.sum("size").over(key_window.orderBy("bucket")) - col("size")
        )
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("place", expr("(total * percent + 99) div 100") - col("before"))
        .filter(col("place").between(1, col("size")))
        .select(key, "bucket", "percent", "place"),
        "percentiles",
    )
    bucket = floor_to(col("value"), bucket_width)
    # Spark pushes a semi join with a small side below aggregations, so the other buckets are never shuffled.
    target_buckets = targets.select(col(key).alias("wanted_key"), "bucket")
    rank_reached = F.sum("count").over(
        Window.partitionBy(key, "percent").orderBy("value")
    ) >= col("place")
    return (
        df.groupBy(key, "value")
        .count()
        .join(
            target_buckets,
            (col(key) == col("wanted_key")) & (bucket == col("bucket")),
            "left_semi",
        )
        .withColumn("bucket", bucket)
        .join(targets, [key, "bucket"])
        .withColumn("reached", rank_reached)
        .filter("reached")
        .groupBy(key)
        .agg(
            *(
                F.min(when(col("percent") == pct, col("value"))).alias(name)
                for name, pct in percentiles.items()
            )
        )
    )
