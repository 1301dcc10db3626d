"""Audits of posts that are lost, mistagged or delayed between the feed and the point table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
    when,
)

from moodline.functions.keywords import Keyword, is_tracked, keyword_name_by_rank
from moodline.functions.lookup import let
from moodline.functions.scores import mean_of_units, score_units
from moodline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    truncate_to_millis,
    floor_to,
    window_start,
)
from moodline.operators.ordered import exact_percentiles
from moodline.operators.rows import with_column_evaluated_once
from moodline.operators.statuses import (
    ENGLISH,
    best_tag,
    body,
    first_deliveries,
    matched_keyword_ranks,
)
from moodline.sources.folders import materialize

FUNNEL_STAGES = ("received", "english", "tracked", "tagged", "loadable", "stored")


def compute_funnel(
    statuses: DataFrame, keywords: Sequence[Keyword], languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Count the statuses that reach each successive stage in ``FUNNEL_STAGES``, per arrival hour."""
    flagged = statuses.withColumn("english", col("lang").isin(*languages))
    flagged = with_column_evaluated_once(
        flagged, "tracked", col("english") & is_tracked(body(), keywords)
    )
    flagged = with_column_evaluated_once(
        flagged, "tag", when(col("tracked"), best_tag(keywords))
    )
    is_loadable = (
        col("tag").isNotNull() & col("created_at").isNotNull() & body().isNotNull()
    )
    point_key = when(
        is_loadable, struct("tag", truncate_to_millis("created_at").alias("time"))
    )
    # Null point keys are also aggregated by hour, so no window partition below has more than one row per hour.
    hourly = flagged.groupBy(
        window_start("received_at", HOUR).alias("hour_start"), point_key.alias("point")
    ).agg(
        count("*").alias("received"),
        count_if("english").alias("english"),
        count_if("tracked").alias("tracked"),
        count("tag").alias("tagged"),
        count_if(is_loadable).alias("loadable"),
        F.max("seq").alias("seq"),
    )
    is_latest = col("point").isNotNull() & (
        col("seq") == F.max("seq").over(Window.partitionBy("point"))
    )
    with_stored = hourly.withColumn("stored", is_latest.cast("int"))
    return with_stored.groupBy("hour_start").agg(
        *(F.sum(stage).alias(stage) for stage in FUNNEL_STAGES)
    )


def tag_match_breakdown(statuses: DataFrame, keywords: Sequence[Keyword]) -> DataFrame:
    """Return the count and share of each tag's statuses by match type: 'words', 'loose' or 'other_field'."""
    rank = col("rank")

    def classify_match(lowercased: Column) -> Column:
        def get_match_type(keyword: Keyword) -> Column:
            return when(keyword.has_terms_in(lowercased), "words").when(
                keyword.is_found_in(lowercased), "loose"
            )

        return coalesce(
            *(
                when(rank == keyword.rank, get_match_type(keyword))
                for keyword in keywords
            ),
            lit("other_field"),
        )

    ranked = with_column_evaluated_once(
        statuses, "rank", get(matched_keyword_ranks(keywords), 0)
    )
    return (
        first_deliveries(
            ranked,
            rank=rank,
            evidence=when(rank.isNotNull(), let(F.lower(body()), classify_match)),
        )
        .filter(rank.isNotNull())
        .groupBy(keyword_name_by_rank(rank, keywords).alias("tag"), "evidence")
        .agg(count("*").alias("posts"))
        .withColumn(
            "share", col("posts") / F.sum("posts").over(Window.partitionBy("tag"))
        )
    )


def keyword_overlap(statuses: DataFrame, keywords: Sequence[Keyword]) -> DataFrame:
    """For each co-occurring keyword pair, count statuses matching both and those tagged with the higher-ranked one."""
    ranks = col("ranks")
    match_counts = (
        first_deliveries(statuses, ranks=matched_keyword_ranks(keywords))
        .groupBy("ranks")
        .count()
    )

    def count_statuses(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def build_pair_stats(higher: Keyword, lower: Keyword) -> Column:
        has_higher = array_contains(ranks, higher.rank)
        has_lower = array_contains(ranks, lower.rank)
        shared_count = count_statuses(has_higher & has_lower)
        return struct(
            *map(lit, (higher.rank, lower.rank, higher.name, lower.name)),
            shared_count,
            try_divide(shared_count, count_statuses(has_higher | has_lower)),
            count_statuses((get(ranks, 0) == higher.rank) & has_lower),
        )

    pairs = array(
        *(
            build_pair_stats(*pair)
            for pair in combinations(
                sorted(keywords, key=lambda keyword: keyword.rank), 2
            )
        )
    ).cast(
        "array<struct<rank_a: int, rank_b: int, keyword_a: string, keyword_b: string, "
        "shared: bigint, jaccard: double, taken: bigint>>"
    )
    return (
        match_counts.agg(pairs.alias("pairs"))
        .select(inline("pairs"))
        .filter(col("shared") > 0)
    )


def overwrite_loss(writes: DataFrame) -> DataFrame:
    """Count writes, distinct posts and retained points per tag and hour, with mean scores for posts and points."""
    posts = (
        writes.select("tag", "time", "tweet_id", "seq", "score")
        .distinct()
        .groupBy("tag", "time", "tweet_id")
        .agg(
            count("*").alias("writes"),
            F.max("seq").alias("seq"),
            max_by(score_units(), "seq").alias("units"),
        )
    )
    points = posts.groupBy("tag", "time").agg(
        F.sum("writes").alias("writes"),
        count("*").alias("posts"),
        F.sum("units").alias("post_units"),
        max_by("units", "seq").alias("point_units"),
    )
    return points.groupBy("tag", window_start("time", HOUR).alias("hour_start")).agg(
        F.sum("writes").alias("writes"),
        F.sum("posts").alias("posts"),
        count("*").alias("points"),
        (F.sum("posts") - count("*")).alias("lost"),
        mean_of_units(F.sum("post_units"), F.sum("posts")).alias("mean_posts"),
        mean_of_units(F.sum("point_units"), count("*")).alias("mean_points"),
    )


def arrival_delays(writes: DataFrame, late_after: int = 5 * MINUTE) -> DataFrame:
    """Compute exact percentiles of post-to-write delay in seconds, and early and late counts, per write hour."""
    delay = unix_micros("written_at") - unix_micros("time")
    delays = writes.select(
        "seq",
        window_start("written_at", HOUR).alias("hour_start"),
        delay.alias("value"),
    ).distinct()
    histogram = delays.groupBy(
        "hour_start", floor_to(col("value"), MICROS_PER_SECOND).alias("bucket")
    ).agg(
        count("*").alias("size"),
        F.max("value").alias("max_delay"),
        count_if(col("value") < 0).alias("early"),
        count_if(col("value") > late_after * MICROS_PER_SECOND).alias("late"),
    )
    histogram = materialize(histogram, "delays")
    totals = histogram.groupBy("hour_start").agg(
        F.sum("size").alias("writes"),
        F.max("max_delay").alias("max_delay"),
        F.sum("early").alias("early"),
        F.sum("late").alias("late"),
    )
    percentile_levels = {"p50": 50, "p95": 95, "p99": 99}
    percentiles = exact_percentiles(
        delays,
        histogram,
        "hour_start",
        percentile_levels,
        bucket_width=MICROS_PER_SECOND,
    )
    delays_in_seconds = (
        (col(name) / MICROS_PER_SECOND).alias(name)
        for name in (*percentile_levels, "max_delay")
    )
    return totals.join(percentiles, "hour_start").select(
        "hour_start", "writes", *delays_in_seconds, "early", "late"
    )
