"""DuckDB reference SQL for the collection queries."""

from moodline.plans.inputs_sql import (
    BODY,
    MATCHED_FEED,
    PLACE_WOEID,
    WHITESPACE_CHARS,
    TOP_ENTRIES,
    window_start,
)

LANDED_LINES = rf"""
WITH objects AS (SELECT seq, line, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS doc FROM feed_lines),
sorted AS (
    SELECT seq, CASE
        WHEN line IS NULL OR regexp_full_match(line, '[{WHITESPACE_CHARS}]*') THEN 'keep_alive'
        WHEN doc IS NULL THEN 'malformed'
        WHEN coalesce(doc ->> 'limit', doc ->> 'delete') IS NOT NULL THEN 'notice' END AS other,
        CASE WHEN other IS NULL THEN doc END AS status
    FROM objects
),
fields AS (
    SELECT seq, other, status ->> 'id_str' AS id_str,
        try_strptime(status ->> 'created_at', '%a %b %d %H:%M:%S %z %Y') AS created_at,
        status ->> 'text' AS text,
        CASE WHEN json_type(status, '$.truncated') = 'BOOLEAN' THEN (status ->> 'truncated') = 'true' END AS truncated,
        status ->> 'lang' AS lang, status ->> '$.user.id_str' AS user_id,
        status ->> '$.user.screen_name' AS screen_name,
        status ->> '$.extended_tweet.full_text' AS full_text
    FROM sorted
)
SELECT seq, coalesce(other, if(id_str IS NULL OR text IS NULL OR created_at IS NULL, 'invalid', 'status')) AS kind,
    * EXCLUDE (seq, other)
FROM fields
"""

INTAKE_LOG = f"""
SELECT {window_start("received_at", 3600)} AS hour_start, count(*) AS lines,
    count(*) FILTER (kind = 'status') AS stored, count(*) FILTER (kind = 'malformed') AS malformed,
    count(*) FILTER (kind = 'invalid') AS invalid, count(*) FILTER (kind = 'notice') AS notices,
    count(*) FILTER (kind = 'keep_alive') AS keep_alives,
    min(created_at) FILTER (kind = 'status') AS oldest_post, max(created_at) FILTER (kind = 'status') AS newest_post
FROM ({LANDED_LINES}) JOIN feed_lines USING (seq) GROUP BY 1
"""

TOP_TRENDS = f"WITH {TOP_ENTRIES} SELECT * FROM top_entries"

FLAT_STATUSES = f"""
SELECT seq, id_str AS tweet_id, created_at, "user".screen_name AS user_name, "user".id_str AS user_id,
    text LIKE 'R%' AS retweet, text LIKE 'RT @%' AS strict_retweet, {BODY} AS tweet_body
FROM statuses
"""

TRACKED_STATUSES = (
    f"WITH {MATCHED_FEED} SELECT seq, id_str, lang FROM feed WHERE tracked"
)

FIRST_MATCHES = f"WITH {MATCHED_FEED} SELECT seq, tag FROM feed"

ALL_MATCHES = f"WITH {MATCHED_FEED} SELECT * FROM matches"

COLLECTED_POSTS = f"""
WITH {MATCHED_FEED}
SELECT id_str AS tweet_id, created_at, "user".screen_name AS user_name, "user".id_str AS user_id,
    text LIKE 'R%' AS retweet, body AS tweet_body, tag AS tags
FROM feed WHERE tracked AND lang = 'en'
"""

FIRST_POSTS = f"""
WITH {MATCHED_FEED}
SELECT row_number() OVER (ORDER BY seq)::INT AS position, seq, id_str AS tweet_id, tag AS tags
FROM feed WHERE tracked AND lang = 'en' QUALIFY position <= 20
"""

CURRENT_TAGS = f"""
WITH {TOP_ENTRIES},
entries AS (SELECT * FROM top_entries WHERE woeid = {PLACE_WOEID}),
arrivals AS (
    SELECT seq, as_of, {BODY} AS body
    FROM statuses ASOF LEFT JOIN (SELECT DISTINCT as_of FROM entries) ON received_at >= as_of WHERE lang = 'en'
)
SELECT seq, arrivals.as_of AS list_as_of, arg_min(keyword, rank) AS tag, min(rank) AS rank
FROM arrivals LEFT JOIN entries ON arrivals.as_of = entries.as_of AND contains(lower(body), lower(keyword))
GROUP BY ALL
"""
