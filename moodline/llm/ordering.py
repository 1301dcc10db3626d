"""Row numbers and prefix sums over data too large to sort in a single task.

Rows are range-partitioned by the sort key and materialized once. Only per-partition totals are globally sorted or
broadcast. Rows with equal sort keys can span several partitions, which avoids skew from hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from moodline.llm.rows import unused_column_name
from moodline.sources.folders import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 0-based row numbers per ``within`` group. The ``within`` columns must have low cardinality."""
    row_id_col, group_col, offset_col = (
        unused_column_name(df, base_name) for base_name in ("place", "run", "shift")
    )
    indexed = _materialize_range_partitions(df, [*within, *order_by], row_id_col)
    indexed = indexed.withColumn(
        group_col, struct(shiftright(row_id_col, _ROW_BITS).alias("_range"), *within)
    )
    group_stats = indexed.groupBy(col(group_col).alias("run")).agg(
        F.min(row_id_col).alias("first"), count("*").alias("rows")
    )
    running_window = Window.partitionBy(*(col("run")[key] for key in within)).orderBy(
        "first"
    )
    offsets = group_stats.select(
        "run", F.sum("rows").over(running_window) - col("rows") - col("first")
    ).toDF(group_col, offset_col)
    return (
        indexed.join(broadcast(offsets), group_col)
        .withColumn(output_col, col(row_id_col) + col(offset_col))
        .drop(row_id_col, group_col, offset_col)
    )


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add a unique row id, ``place``, and exclusive prefix sums. ``sum_cols`` maps output names to input columns."""
    indexed = _materialize_range_partitions(df, order_by, "place").withColumn(
        "_range", shiftright("place", _ROW_BITS)
    )

    def sum_preceding(column: str, window) -> Column:
        return coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    partition_totals = indexed.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    offsets = struct(
        *(
            sum_preceding(name, Window.orderBy("_range")).alias(name)
            for name in sum_cols
        )
    )
    partition_window = Window.partitionBy("_range").orderBy("place")
    return (
        indexed.withColumns(
            {
                name: sum_preceding(column, partition_window)
                for name, column in sum_cols.items()
            }
        )
        .join(
            broadcast(partition_totals.select("_range", offsets.alias("_carried"))),
            "_range",
        )
        .withColumns({name: col(name) + col("_carried")[name] for name in sum_cols})
        .drop("_range", "_carried")
    )


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], row_id_col: str
) -> DataFrame:
    """Range-partition, sort and add row ids, then materialize because the range bounds come from a random sample."""
    partitioned = df.withColumn(row_id_col, spark_partition_id()).repartitionByRange(
        *order_by, row_id_col
    )
    return materialize(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        "order",
    )
