"""Match statuses to the trends listed for a place at their arrival time. Trend names are matched literally."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from moodline.functions.scores import mean_score
from moodline.functions.text import clean
from moodline.functions.times import window_start, windows_between
from moodline.operators import trends
from moodline.operators.rows import with_column_evaluated_once
from moodline.operators.sentiment import Scorer
from moodline.operators.statuses import body

_LAST_BUCKET_SALTS = 256


def tag_with_current_list(
    statuses: DataFrame, trend_lists: DataFrame, woeid: int
) -> DataFrame:
    """For each status, find the place's list valid at its arrival and the best-ranked entry its body contains."""
    trend_lists = trend_lists.filter(col("woeid") == woeid)
    buckets = _TimeBuckets(trend_lists)
    bucketed_lists = buckets.repeat(
        trends.top_lists_with_validity(trend_lists), "as_of", "until"
    )
    matching_entries = F.filter(
        "entries", lambda entry: col("lowered").contains(lower(entry["keyword"]))
    )
    return (
        statuses.select("seq", "received_at", lower(body()).alias("lowered"))
        .join(
            bucketed_lists,
            buckets.hold_arrival() & _arrived_during("as_of", "until"),
            "left",
        )
        .select(
            "seq",
            col("as_of").alias("list_as_of"),
            get(matching_entries, 0).alias("best"),
        )
        .select("seq", "list_as_of", col("best.keyword").alias("tag"), "best.rank")
    )


def sentiment_by_place(
    posts: DataFrame, trend_lists: DataFrame, scorer: Scorer
) -> DataFrame:
    """Per place and keyword, compute the count and mean score of posts mentioning it while it was in the top five.

    ``posts`` needs ``received_at`` and ``tweet_body``. Places share most of their trends, so each post is searched
    once per keyword and only then expanded to one row per place.
    """
    buckets = _TimeBuckets(trend_lists)
    keyword_intervals = (
        buckets.repeat(trends.spells(trend_lists), "entered_at", "left_at")
        .groupBy("bucket", "share", "keyword")
        .agg(collect_list(struct("woeid", "entered_at", "left_at")).alias("stays"))
        .withColumn("sought", lower("keyword"))
    )
    scored = scorer.score(
        posts.filter(col("tweet_body").isNotNull()), clean("tweet_body")
    )
    return (
        with_column_evaluated_once(scored, "lowered", lower("tweet_body"))
        .join(
            keyword_intervals,
            buckets.hold_arrival() & col("lowered").contains(col("sought")),
        )
        .select("keyword", "score", "received_at", inline("stays"))
        .filter(_arrived_during("entered_at", "left_at"))
        .groupBy("woeid", "keyword")
        .agg(count("*").alias("posts"), mean_score().alias("mean_score"))
    )


class _TimeBuckets:
    """Time buckets that turn the range join between arrival times and intervals into an equi-join.

    The bucket width is the mean time between a place's fetches, so there are no more buckets than lists. The last
    bucket also covers all later times, which bounds the open-ended intervals. It may therefore hold most arrivals,
    so it is salted to avoid skew.
    """

    def __init__(self, trend_lists: DataFrame):
        fetch_time = unix_seconds("as_of")
        fetches_per_place = try_divide(count("*"), count_distinct("woeid"))
        min_time, max_time, mean_fetches = trend_lists.agg(
            F.min(fetch_time), F.max(fetch_time), fetches_per_place
        ).first()
        self._seconds = (
            math.ceil((max_time - min_time + 1) / mean_fetches) if mean_fetches else 1
        )
        self._last_fetch = timestamp_seconds(lit(max_time or 0))

    def repeat(self, intervals: DataFrame, start_col: str, stop_col: str) -> DataFrame:
        """Replicate each interval for every ``bucket`` it overlaps and every salt (``share``) of that bucket."""
        overlapping_buckets = windows_between(
            start_col, coalesce(col(stop_col), self._last_fetch), self._seconds
        )
        salts = sequence(lit(0), self._shares(col("bucket")) - 1)
        return intervals.withColumn("bucket", explode(overlapping_buckets)).withColumn(
            "share", explode(salts)
        )

    def hold_arrival(self) -> Column:
        bucket = window_start(
            least(col("received_at"), self._last_fetch), self._seconds
        )
        return (col("bucket") == bucket) & (
            col("share") == pmod(F.hash("received_at"), self._shares(bucket))
        )

    def _shares(self, bucket: Column) -> Column:
        return when(
            bucket == window_start(self._last_fetch, self._seconds), _LAST_BUCKET_SALTS
        ).otherwise(1)


def _arrived_during(start_col: str, stop_col: str) -> Column:
    received_at = col("received_at")
    return (col(start_col) <= received_at) & (
        col(stop_col).isNull() | (received_at < col(stop_col))
    )
