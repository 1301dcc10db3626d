"""DuckDB reference SQL for the network queries that have an exact result."""

from moodline.plans.inputs_sql import (
    BODY,
    IS_FIRST_DELIVERY,
    HASHTAG_PATTERN,
    MATCHED_FEED,
)

CONVERSATION_GROUPS = rf"""
WITH RECURSIVE firsts AS (
    SELECT lower("user".screen_name) AS a, {BODY} AS body FROM statuses QUALIFY {IS_FIRST_DELIVERY}
),
mentioned AS (
    SELECT a, lower(unnest(regexp_extract_all(body, '\B@(\w+)', 1))) AS b FROM firsts WHERE body NOT LIKE 'RT @%'
),
links AS (SELECT a, b FROM mentioned WHERE a <> b UNION SELECT b, a FROM mentioned WHERE a <> b),
reached(origin, account) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT origin, b FROM reached JOIN links ON account = a WHERE b > origin
)
SELECT account, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY account
"""

HASHTAG_DISTANCES = f"""
WITH RECURSIVE {MATCHED_FEED},
uses AS (SELECT seq, id_str, tracked, lower(unnest(regexp_extract_all(body, '{HASHTAG_PATTERN}'))) AS hashtag FROM feed),
links AS (SELECT DISTINCT a.hashtag AS a, b.hashtag AS b FROM uses a JOIN uses b USING (seq)),
reached(hashtag, hops) USING KEY (hashtag) AS (
    SELECT DISTINCT hashtag, 0 FROM uses WHERE tracked
    UNION ALL SELECT DISTINCT b, hops + 1 FROM reached JOIN links ON hashtag = a
    WHERE b NOT IN (SELECT hashtag FROM recurring.reached)
)
SELECT hashtag, hops, count(DISTINCT id_str) FILTER (NOT tracked) AS missed_posts
FROM reached JOIN uses USING (hashtag) GROUP BY ALL
"""
