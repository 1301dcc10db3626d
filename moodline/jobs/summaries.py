"""Pre-aggregated summary tables that let panels cover long periods without scanning every point."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from moodline.functions.scores import mean_of_units
from moodline.functions.times import DAY, HOUR, MINUTE, shift
from moodline.operators import panels
from moodline.operators.points import get_latest_points
from moodline.operators.rows import cached, get_covering_periods
from moodline.sources.store import KeyedTable, SnapshotTable

TIERS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

_SUMMARY_SCHEMA = (
    "tag string, period_start timestamp, points bigint, retweets bigint, mean_score double, min_score double, "
    "max_score double, units double"
)


def downsample(points: DataFrame, path: str) -> DataFrame:
    """Overwrite each ``tier``'s summary table and return their union. Each tier is rolled up from the previous one."""
    tier_dfs = {}
    finer_df = None
    for tier, seconds in TIERS.items():
        summary = (
            panels.summarize(points, seconds)
            if finer_df is None
            else panels.roll_up_summary(finer_df, seconds)
        )
        table = SnapshotTable(
            points.sparkSession,
            f"{path}/{tier}",
            _SUMMARY_SCHEMA,
            dated_by="period_start",
        )
        table.replace(
            summary.withColumn("mean_score", mean_of_units(col("units"), col("points")))
        )
        finer_df = tier_dfs[tier] = table.read()
    labeled_dfs = (
        df.select(lit(tier).alias("tier"), "*") for tier, df in tier_dfs.items()
    )
    return reduce(DataFrame.union, labeled_dfs).drop("units")


def summarize_minutes(writes: DataFrame, minute_table: KeyedTable) -> None:
    """Overwrite the minute table with a full aggregation of one measurement's writes, as revision 0."""
    minute_table.replace(
        panels.window_totals(get_latest_points(writes)).withColumn("revision", lit(0))
    )


def refresh_minutes(
    writes: DataFrame, new_writes: DataFrame, minute_table: KeyedTable, revision: int
) -> None:
    """Recompute only the minutes affected by ``new_writes`` from ``writes``, which must already include them."""
    with cached(panels.affected_windows(new_writes, MINUTE)) as windows:
        periods = get_covering_periods(windows, "time", shift("time", MINUTE))
        points = panels.filter_to_windows(
            get_latest_points(writes.filter(periods.holds("time"))), windows, MINUTE
        )
        minute_table.upsert(
            panels.window_totals(points).withColumn("revision", lit(revision))
        )


def get_revision_changes(revision: int, minute_table: KeyedTable) -> DataFrame:
    """Return each minute's latest values alongside its values before ``revision``.

    The ``change`` column is 'new', 'revised' or 'untouched'.
    """
    rev_col = col("revision")
    prior_rev = when(rev_col < revision, rev_col)
    change = (
        when(F.min(rev_col) >= revision, "new")
        .when(F.max(rev_col) >= revision, "revised")
        .otherwise("untouched")
    )
    return (
        minute_table.history()
        .withColumn("mean_score", mean_of_units(col("units"), col("points")))
        .groupBy("tag", shift("start", MINUTE).alias("time"))
        .agg(
            *(max_by(name, rev_col).alias(name) for name in ("points", "mean_score")),
            *(
                max_by(name, prior_rev).alias(f"old_{name}")
                for name in ("points", "mean_score")
            ),
            change.alias("change"),
        )
    )
