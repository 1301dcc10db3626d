"""DuckDB reference SQL for the point table queries."""

from moodline.plans.inputs_sql import (
    DELIVERY_ORDER_DESC,
    LOADED_POINTS,
    MATCHED_FEED,
    POINTS,
    SCORED_POSTS,
    DASHBOARD_POINTS,
    STOP,
    clean_text,
    mean,
    truncate_to_millis,
    scored,
    window_end,
    window_start,
)

STORED_POINTS = """
SELECT measurement, tag, time, tweet_id, user_id, score, retweet, seq, (time AT TIME ZONE 'UTC')::DATE AS date
FROM point_writes QUALIFY row_number() OVER (PARTITION BY measurement, tag, time ORDER BY seq DESC) = 1
"""

TOPIC_POINTS = f"WITH {LOADED_POINTS} SELECT * FROM loaded"

MERGED_POINTS = f"""
WITH {LOADED_POINTS},
existing AS (SELECT * EXCLUDE (seq, date) FROM ({STORED_POINTS}))
SELECT *, 'kept' AS action FROM existing ANTI JOIN loaded USING (measurement, tag, time)
UNION ALL SELECT *, 'updated' FROM loaded SEMI JOIN existing USING (measurement, tag, time)
UNION ALL SELECT *, 'inserted' FROM loaded ANTI JOIN existing USING (measurement, tag, time)
"""

RESUMED_POINTS = f"""
WITH {SCORED_POSTS},
positions AS (
    SELECT topic, "partition", arg_max(next_offset, (committed_at, commit_id)) AS next_offset
    FROM offset_commits GROUP BY ALL
),
writes AS (
    SELECT *, coalesce("offset" < next_offset, false) AS finished
    FROM scored_posts LEFT JOIN positions USING (topic, "partition") WHERE status = 'ok'
)
SELECT 'sentiment' AS measurement, tags AS tag, created_at AS time, tweet_id, user_id, score,
    retweet::BIGINT AS retweet, "partition", "offset",
    CASE WHEN finished THEN 'kept' WHEN bool_or(finished) OVER (PARTITION BY tags, created_at) THEN 'updated'
         ELSE 'inserted' END AS action
FROM writes QUALIFY row_number() OVER (PARTITION BY tags, created_at ORDER BY {DELIVERY_ORDER_DESC}) = 1
"""

FEED_POINTS = f"""
WITH {MATCHED_FEED}, {scored("feed WHERE tracked AND lang = 'en'", clean_text("body"))}
SELECT tag, {truncate_to_millis("created_at")} AS time, score
FROM scored WHERE tag IS NOT NULL AND created_at IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag, {truncate_to_millis("created_at")} ORDER BY seq DESC) = 1
"""

FEED_SENTIMENT = f"""
SELECT tag, {window_end("time", 60)} AS time, {mean()} AS mean_score, count(*) AS points
FROM ({FEED_POINTS}) GROUP BY 1, 2
"""

LONG_FORM = f"""
WITH {DASHBOARD_POINTS}
SELECT tag, time, 'score' AS field, score AS value_number, NULL::VARCHAR AS value_text FROM shown
UNION ALL SELECT tag, time, 'retweet', retweet, NULL FROM shown WHERE retweet IS NOT NULL
UNION ALL SELECT tag, time, 'tweet_id', NULL, tweet_id FROM shown WHERE tweet_id IS NOT NULL
UNION ALL SELECT tag, time, 'user_id', NULL, user_id FROM shown WHERE user_id IS NOT NULL
"""

SUMMARY_TIERS = f"""
WITH {POINTS},
tiered AS (SELECT *, unnest(['minute', 'hour', 'day']) AS tier, unnest([60, 3600, 86400]) AS width FROM points)
SELECT tier, tag, {window_start("time", "width")} AS period_start, count(*) AS points,
    count(*) FILTER (retweet = 1) AS retweets, {mean()} AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM tiered GROUP BY ALL
"""

REFRESHED_MINUTES = f"""
WITH {POINTS},
old_points AS (
    SELECT * FROM point_writes WHERE measurement = 'sentiment' AND written_at < {STOP}
    QUALIFY row_number() OVER (PARTITION BY tag, time ORDER BY seq DESC) = 1
),
recounted AS (
    SELECT tag, {window_end("time", 60)} AS minute_end, count(*) AS points, {mean()} AS mean_score
    FROM points GROUP BY ALL
),
saved AS (
    SELECT tag, {window_end("time", 60)} AS minute_end, count(*) AS old_points, {mean()} AS old_mean_score
    FROM old_points GROUP BY ALL
),
touched AS (
    SELECT DISTINCT tag, {window_end("time", 60)} AS minute_end, true AS revised
    FROM point_writes WHERE measurement = 'sentiment' AND written_at >= {STOP}
)
SELECT tag, minute_end AS time, points, mean_score, old_points, old_mean_score,
    CASE WHEN old_points IS NULL THEN 'new' WHEN revised THEN 'revised' ELSE 'untouched' END AS change
FROM recounted LEFT JOIN saved USING (tag, minute_end) LEFT JOIN touched USING (tag, minute_end)
"""
