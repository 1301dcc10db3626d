"""Batch backfill of the point table from archived statuses or a backlog of scored messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from moodline.functions.keywords import Keyword
from moodline.functions.times import truncate_to_millis
from moodline.operators.messages import parse_scored, is_invalid_scored_message
from moodline.operators.points import (
    FIELDS,
    POINT_COLUMNS,
    message_writes,
    with_seq_write_order,
    to_points,
)
from moodline.operators.rows import cached, latest
from moodline.operators.sentiment import Scorer
from moodline.operators.statuses import ENGLISH, collect
from moodline.sources.catalog import PointTable
from moodline.sources.store import KeyedTable


def rebuild_points(
    statuses: DataFrame,
    keywords: Sequence[Keyword],
    scorer: Scorer,
    point_table: PointTable,
    languages: Sequence[str] = ENGLISH,
) -> None:
    """Overwrite the point table with the output the collector, scorer and loader would produce for ``statuses``.

    Scoring is the expensive step, so posts are filtered and deduplicated first.
    """
    posts = (
        collect(statuses, keywords, languages)
        .drop("user_name")
        .dropna(subset=["tags", "created_at", "tweet_body"])
    )
    dedup_key = [
        "created_at",
        "tags",
        *(name for name in point_table.key if name in FIELDS),
    ]
    latest_posts = latest(
        posts.withColumn("created_at", truncate_to_millis("created_at")),
        dedup_key,
        ("seq",),
    )
    point_table.claim_era()
    point_table.replace(
        with_seq_write_order(to_points(scorer.clean_and_score(latest_posts), "seq"))
    )


def merge_backlog(
    scored_messages: DataFrame, point_table: PointTable, quarantine_table: KeyedTable
) -> DataFrame:
    """Upsert valid messages as points, ordered after all existing writes, and quarantine invalid messages.

    Returns every point in the table with its merge ``action``: 'inserted', 'updated' or 'kept'.
    """
    era = point_table.claim_era()
    parsed = parse_scored(scored_messages).drop("tweet_body", "user_name")
    with cached(
        parsed.withColumn("value", when(is_invalid_scored_message(), col("value")))
    ) as posts:
        quarantine_table.upsert(
            posts.filter(is_invalid_scored_message()).hint("rebalance")
        )
        point_table.upsert(
            point_table.settle(
                message_writes(posts, era).withColumn("seq", lit(None).cast("bigint"))
            )
        )
    previous_order = when(col("era") < era, struct(*point_table.order))
    writes = point_table.history().select(
        *point_table.key, _write(point_table), previous_order.alias("was")
    )
    return _with_actions(writes, point_table).select(*POINT_COLUMNS, "action")


def changes_since(snapshot: DataFrame, point_table: PointTable) -> DataFrame:
    """Return each point with the ``action`` applied since ``snapshot``, even if the table was compacted in between."""
    previous_writes = snapshot.select(
        *point_table.key, struct(*point_table.order).alias("was")
    )
    writes = point_table.history().select(*point_table.key, _write(point_table))
    return _with_actions(
        writes.unionByName(previous_writes, allowMissingColumns=True), point_table
    )


def _write(point_table: PointTable) -> Column:
    return struct(struct(*point_table.order).alias("place"), *FIELDS).alias("now")


def _with_actions(writes: DataFrame, point_table: PointTable) -> DataFrame:
    """Derive each point's ``action`` by comparing its latest write (``now``) to its previous write order (``was``)."""
    latest_writes = writes.groupBy(*point_table.key).agg(
        F.max("now").alias("now"), F.max("was").alias("was")
    )
    action = (
        when(isnull("was"), "inserted")
        .when(col("was") == col("now.place"), "kept")
        .otherwise("updated")
    )
    return latest_writes.select(
        *point_table.key, "now.*", "now.place.*", action.alias("action")
    ).drop("place")
