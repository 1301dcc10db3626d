"""Parse the feed's statuses and flatten them into tagged posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, from_json, get, struct, transform, when

from moodline import schemas
from moodline.functions.keywords import (
    Keyword,
    is_tracked,
    matching_ranks,
    keyword_name_by_rank,
)
from moodline.functions.payloads import STRICT_JSON, json_object
from moodline.functions.text import is_blank
from moodline.functions.times import parse_feed_time
from moodline.operators.rows import earliest, with_column_evaluated_once

ENGLISH = ("en",)
# A keyword match in any of these fields tags a status, even if only the account name matches.
SEARCHED_FIELDS = (
    "text",
    "extended_tweet.full_text",
    "user.screen_name",
    "lang",
    "id_str",
    "user.id_str",
)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and, for the kinds 'status' and 'invalid', its parsed ``status`` struct.

    The other kinds are 'keep_alive' (blank), 'malformed' (not one JSON object) and 'notice' (a limit or a deletion).
    A status is invalid if it lacks an id, a text or a parsable timestamp.
    """
    wire_schema = schemas.STATUS_FIELDS.replace(
        "created_at timestamp", "created_at string"
    )
    parsed = with_column_evaluated_once(
        lines,
        "_read",
        struct(
            json_object(col("line"), ("limit", "delete")).alias("notice"),
            from_json("line", wire_schema, STRICT_JSON).alias("status"),
        ),
    )
    notice = col("_read.notice")
    raw_status = col("_read.status")
    with_timestamp = parsed.withColumn(
        "status",
        raw_status.withField("created_at", parse_feed_time(raw_status["created_at"])),
    )
    status = col("status")
    kind = (
        when(is_blank(col("line")), "keep_alive")
        .when(notice.isNull(), "malformed")
        .when(notice["limit"].isNotNull() | notice["delete"].isNotNull(), "notice")
        .when(
            status["id_str"].isNull()
            | status["text"].isNull()
            | status["created_at"].isNull(),
            "invalid",
        )
        .otherwise("status")
    )
    classified = with_column_evaluated_once(with_timestamp, "kind", kind)
    has_status = col("kind").isin("status", "invalid")
    return classified.select(
        *lines.columns, "kind", when(has_status, status).alias("status")
    )


def body() -> Column:
    """Return a status's full text. A truncated status always uses its extended text, even if that is null."""
    return when(col("truncated"), col("extended_tweet.full_text")).otherwise(
        col("text")
    )


def is_retweet(strict: bool = False) -> Column:
    """Check whether the text starts with a capital R (so 'Really' also matches) or, if ``strict``, with 'RT @'."""
    return col("text").startswith("RT @" if strict else "R")


def matched_keyword_ranks(
    keywords: Sequence[Keyword], fields: Sequence[str] = SEARCHED_FIELDS
) -> Column:
    """Return the ranks of all keywords found in a status's ``fields``, best first."""
    return matching_ranks([col(name) for name in fields], keywords)


def best_tag(
    keywords: Sequence[Keyword], fields: Sequence[str] = SEARCHED_FIELDS
) -> Column:
    """Return the best-ranked keyword found in a status's ``fields``, as spelled in the trend list, or null."""
    return get(
        transform(
            matched_keyword_ranks(keywords, fields),
            lambda rank: keyword_name_by_rank(rank, keywords),
        ),
        0,
    )


def post_columns(strict_retweets: bool = False) -> list[Column]:
    """Return the columns that map a status's fields to the flat post schema."""
    return [
        col("id_str").alias("tweet_id"),
        col("created_at"),
        col("user.screen_name").alias("user_name"),
        col("user.id_str").alias("user_id"),
        is_retweet(strict_retweets).alias("retweet"),
        body().alias("tweet_body"),
    ]


def filter_by_languages(
    statuses: DataFrame, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    return statuses.filter(col("lang").isin(*languages))


def tracked(statuses: DataFrame, keywords: Sequence[Keyword]) -> DataFrame:
    """Keep the statuses whose body contains every word of at least one keyword."""
    return statuses.filter(is_tracked(body(), keywords))


def all_matches(statuses: DataFrame, keywords: Sequence[Keyword]) -> DataFrame:
    """Return one row per status and matching keyword, with the keyword's ``rank``."""
    matches = statuses.withColumn("rank", explode(matched_keyword_ranks(keywords)))
    return matches.withColumn("keyword", keyword_name_by_rank(col("rank"), keywords))


def collect(
    statuses: DataFrame,
    keywords: Sequence[Keyword],
    languages: Sequence[str] = ENGLISH,
    strict_retweets: bool = False,
) -> DataFrame:
    """Flatten and tag the statuses that match a subscription's keywords and languages, keeping their ``seq``."""
    matched = tracked(filter_by_languages(statuses, languages), keywords)
    tagged = with_column_evaluated_once(matched, "tags", best_tag(keywords))
    return tagged.select("seq", *post_columns(strict_retweets), "tags")


def first_deliveries(statuses: DataFrame, **columns: Column) -> DataFrame:
    """Deduplicate statuses by id, selecting ``columns`` from the first delivery. All statuses without an id are kept."""
    fallback_key = when(col("id_str").isNull(), col("seq")).alias("_without_id")
    projected = statuses.select(
        "id_str",
        fallback_key,
        "seq",
        *(expr.alias(name) for name, expr in columns.items()),
    )
    return earliest(projected, ("id_str", "_without_id"), ("seq",)).select(*columns)
