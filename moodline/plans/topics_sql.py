"""DuckDB reference SQL for the topic queries."""

from moodline.plans.inputs_sql import (
    DELIVERY_ORDER,
    POST_COLUMNS,
    RAW_POSTS,
    SCORED_POSTS,
)

POSITIONS = """
positions AS (
    SELECT topic, "partition", next_offset FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY committed_at DESC, commit_id DESC) = 1
)"""

_MESSAGES = """
messages AS (
    SELECT 'raw' AS stage, * FROM post_messages UNION ALL BY NAME SELECT 'scored' AS stage, * FROM scored_messages
)"""

PARSED_POSTS = f"""WITH {RAW_POSTS} SELECT "partition", "offset", status, {POST_COLUMNS} FROM raw_posts"""

PARSED_SCORES = f"""WITH {SCORED_POSTS} SELECT "partition", "offset", status, {POST_COLUMNS}, score FROM scored_posts"""

UNREAD_MESSAGES = f"""
WITH {POSITIONS},
own AS (SELECT * FROM positions WHERE topic = 'sentiment'),
unread AS (
    SELECT "partition", "offset", true AS has_data, try(decode(value)) AS message
    FROM scored_messages LEFT JOIN own USING ("partition") WHERE next_offset IS NULL OR "offset" >= next_offset
)
SELECT * FROM unread
UNION ALL SELECT "partition", next_offset, false, NULL FROM own ANTI JOIN unread USING ("partition")
"""

CONSUMER_LAG = f"""
WITH {_MESSAGES},
ends AS (
    SELECT DISTINCT topic, "partition", "timestamp",
        1 + max("offset") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp") AS end_offset
    FROM messages
)
SELECT commit_id, c.topic, c."partition", committed_at, end_offset, greatest(end_offset - next_offset, 0) AS lag
FROM offset_commits c
ASOF LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition" AND committed_at >= e."timestamp"
"""

DELIVERY_AUDIT = f"""
WITH {_MESSAGES},
marked AS (
    SELECT *, "offset" - lag("offset") OVER (PARTITION BY stage, "partition" ORDER BY "offset") - 1 AS skipped,
        value IS NOT NULL AND row_number() OVER (PARTITION BY stage, value ORDER BY {DELIVERY_ORDER}) > 1 AS repeated
    FROM messages
)
SELECT stage, "partition", count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
    min("offset") AS first_offset, max("offset") AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS missing,
    count(*) FILTER (skipped > 0) AS gaps, count(*) FILTER (repeated) AS repeats
FROM marked GROUP BY ALL
"""

FIRST_DELIVERIES = f"""
WITH {RAW_POSTS}
SELECT tweet_id, "partition", "offset", created_at, tags, tweet_body FROM raw_posts WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY {DELIVERY_ORDER}) = 1
"""
