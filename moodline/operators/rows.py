"""General-purpose DataFrame helpers that tolerate key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from moodline.functions.times import HOUR, MICROS_PER_SECOND, Period, Periods, utc_date

MAX_BROADCAST_BYTES = 64 << 20

_MAX_PUSHDOWN_VALUES = 1000
_MAX_PARTITIONS_PER_SPLIT = 8
_MAX_HOT_KEYS = 1000
_NUM_SALTS = 1024


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def get_covering_periods(
    df: DataFrame, start_col: Column | str, stop_col: Column | str
) -> Periods:
    """Return periods that cover every row's range from ``start_col`` to ``stop_col``, for pruning a scan.

    Periods are computed per day, so late rows never pull in the days between. Periods under an hour apart are merged.
    """
    by_day = df.filter(isnotnull(start_col)).groupBy(utc_date(start_col).alias("day"))
    spans = []
    for start, stop in sorted(
        by_day.agg(F.min(unix_micros(start_col)), F.max(unix_micros(stop_col)))
        .drop("day")
        .collect()
    ):
        if spans and start - spans[-1][1] < HOUR * MICROS_PER_SECOND:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    return Periods([Period.of_micros(*span) for span in spans])


def isin_pushdown_filter(column: str, values_df: DataFrame) -> Column:
    """Build a pushdown filter that keeps at least the rows whose ``column`` is in the single-column ``values_df``.

    This is only an optimization before an exact join. If there are too many values to push down, every row passes.
    """
    values = [value for (value,) in values_df.distinct().take(_MAX_PUSHDOWN_VALUES + 1)]
    return (
        col(column).isin(values) if len(values) <= _MAX_PUSHDOWN_VALUES else lit(True)
    )


def latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Rows that tie within a key must be exact duplicates.

    Uses an aggregation rather than a window, so every task reduces a hot key to one row before the shuffle. String
    columns force a sort-based aggregation, which is fastest if the highest-cardinality key column comes first.
    """
    return _deduplicate_by_key(df, key_cols, order_cols, F.max, max_by)


def earliest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_cols``; see ``latest``."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.min, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[..., Column],
    agg_by_fn: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    grouped = df.groupBy(*key_cols)
    if len(order_cols) == 1:
        # One aggregate per column lets Spark prune the unused ones and hash-aggregate the numeric ones.
        deduplicated = grouped.agg(
            agg_fn(order_cols[0]).alias(order_cols[0]),
            *(agg_by_fn(name, order_cols[0]).alias(name) for name in value_cols),
        )
    else:
        deduplicated = grouped.agg(
            agg_fn(struct(*order_cols, *value_cols)).alias("_row")
        ).select(*key_cols, "_row.*")
    return deduplicated.select(*df.columns)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows per group, with a 1-based ``rank``.

    Spark limits each group to ``top_n`` rows per task before the shuffle, as long as ``top_n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= top_n)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expression only once per row.

    Spark inlines a column's expression into every downstream filter on it, but never inlines a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than there are cores, ahead of expensive per-row work.

    Large inputs are unchanged. The partition count is capped to avoid tiny partitions on a large cluster.
    """
    num_splits = df.rdd.getNumPartitions()
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        num_splits * _MAX_PARTITIONS_PER_SPLIT,
    )
    return df.repartition(num_partitions) if num_partitions > num_splits else df


def allow_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame so that skew join optimization applies to a join on its grouping keys.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle, and it would not
    otherwise reshuffle this side.
    """
    return lookup_df.hint("rebalance")


def find_hot_keys(key_counts: DataFrame, more_than: int) -> list:
    """Return the keys to salt, given a DataFrame of keys and their row counts.

    The result is capped at the 1,000 most frequent keys, so any key cut by the cap has under 0.1% of the rows.
    """
    hot_key_counts = key_counts.toDF("key", "rows").filter(col("rows") > more_than)
    return [
        key
        for key, _ in hot_key_counts.orderBy(desc("rows"), "key").take(_MAX_HOT_KEYS)
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    hot_keys: Sequence,
    varying: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner join or any kind of left join, salting ``hot_keys`` with a hash of the ``varying`` column.

    Only the hot keys' lookup rows are replicated. The choice of hot keys does not affect the result.
    """
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    num_salts = when(col(join_key).isin(list(hot_keys)), _NUM_SALTS).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(varying), num_salts))
    replicated_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [join_key, "_salt"], how).drop("_salt")


def measure_size_in_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size from its rows serialized as JSON. Triggers a Spark job."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the measured size is within ``max_bytes``, otherwise a skew-aware sort-merge join."""
    return (
        broadcast(df)
        if measure_size_in_bytes(df) <= max_bytes
        else allow_skew_join(df).hint("merge")
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for several actions. Lineage is kept, so blocks lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
