"""Trend lists: their top entries, their validity intervals and the keywords that a collector tracks."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    inline,
    lead,
    max_by,
    row_number,
    size,
    struct,
    transform,
)

from moodline.functions.keywords import PATTERN_FLAGS, Keyword
from moodline.functions.text import WHITE_SPACE, is_blank

TOP_N = 5

log = logging.getLogger(__name__)


def top_lists(trend_lists: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return one row per fetched list, with its first ``top_n`` names as ``entries`` of ``rank`` and ``keyword``.

    The rank is the position in the feed, regardless of volume. Blank names leave gaps in the ranks, and lists with
    no remaining entries are dropped.
    """
    ranked = transform(
        F.slice("trends.name", 1, top_n),
        lambda name, i: struct((i + 1).alias("rank"), name.alias("keyword")),
    )
    entries = F.filter(ranked, lambda entry: ~is_blank(entry["keyword"]))
    return (
        trend_lists.select("woeid", "as_of", entries.alias("entries"))
        .filter(size("entries") > 0)
        .distinct()
    )


def top_entries(
    trend_lists: DataFrame, tracked_woeid: int, top_n: int = TOP_N
) -> DataFrame:
    """Return the top entries of every list, flagging those of the tracked place's earliest list as ``followed``."""
    first_fetch = (
        trend_lists.filter(col("woeid") == tracked_woeid).agg(F.min("as_of")).scalar()
    )
    is_tracked = (col("woeid") == tracked_woeid) & col("as_of").eqNullSafe(first_fetch)
    return (
        top_lists(trend_lists, top_n)
        .select("woeid", "as_of", inline("entries"))
        .withColumn("followed", is_tracked)
    )


def get_tracked_keywords(
    trend_lists: DataFrame, woeid: int, top_n: int = TOP_N, literal: bool = False
) -> list[Keyword]:
    """Return the validated keywords for a collector run: the top names in the place's earliest list."""
    place_lists = trend_lists.filter(col("woeid") == woeid)
    first_list = (
        place_lists.orderBy("as_of")
        .select(F.slice("trends.name", 1, top_n).alias("names"))
        .first()
    )
    return build_validated_keywords(
        trend_lists.sparkSession, (first_list and first_list.names) or [], literal
    )


def build_validated_keywords(
    spark: SparkSession, names: Iterable[str | None], literal: bool = False
) -> list[Keyword]:
    """Build keywords ranked in input order, skipping blank names and logging a warning for invalid patterns."""
    keywords = [
        Keyword(rank, name, literal or _is_valid_pattern(spark, name), literal)
        for rank, name in enumerate(names, start=1)
        if name and name.strip(WHITE_SPACE)
    ]
    for keyword in keywords:
        if not keyword.valid:
            log.warning(
                "Keyword %d, %r, is no valid regular expression and tags nothing.",
                keyword.rank,
                keyword.name,
            )
    if not keywords:
        log.warning("There are no keywords to follow.")
    return keywords


def _is_valid_pattern(spark: SparkSession, name: str) -> bool:
    try:
        spark._jvm.java.util.regex.Pattern.compile(PATTERN_FLAGS + name.lower())
    except IllegalArgumentException:
        return False
    return True


def top_lists_with_validity(trend_lists: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return ``top_lists`` with a per-place sequence ``number`` and a validity end, ``until`` (null for the latest).

    A failed fetch has no names, so the previous list remains valid.
    """
    place_window = Window.partitionBy("woeid").orderBy("as_of")
    return top_lists(trend_lists, top_n).withColumns(
        {
            "number": row_number().over(place_window),
            "until": lead("as_of").over(place_window),
        }
    )


def spells(trend_lists: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each keyword's contiguous intervals in a place's top entries. ``left_at`` is null for ongoing ones."""
    entries = top_lists_with_validity(trend_lists, top_n).select(
        "woeid", "as_of", "number", "until", inline("entries")
    )
    island_id = col("number") - dense_rank().over(
        Window.partitionBy("woeid", "keyword").orderBy("number")
    )
    return (
        entries.withColumn("run", island_id)
        .groupBy("woeid", "keyword", "run")
        .agg(
            F.min("as_of").alias("entered_at"),
            max_by("until", "number").alias("left_at"),
            (F.max("number") - F.min("number") + 1).cast("bigint").alias("lists"),
            F.min("rank").alias("best_rank"),
        )
        .drop("run")
    )
