"""DuckDB reference SQL for the final state of each live panel."""

from moodline.plans.collection_sql import LANDED_LINES
from moodline.plans.inputs_sql import (
    BODY,
    LOADED_POINTS,
    POINTS,
    POSTS,
    RETWEET_PATTERN,
    clean_text,
    histogram_cte,
    matched_feed_cte,
    mean,
    scored,
    window_end,
)
from moodline.plans.series_sql import FEED_POINTS, FEED_SENTIMENT, TOPIC_POINTS


def _build_dashboard_sql(time_predicate: str) -> str:
    """Build the SQL for all panels, filtering ``posts`` by a predicate on ``time`` and the range end, ``stop``."""
    return f"""
shown AS (
    SELECT * FROM (SELECT *, {window_end("time", 30)} AS window_end, max(window_end) OVER () AS stop FROM posts)
    WHERE {time_predicate}
), {histogram_cte("shown")}
SELECT 'score_histogram' AS panel, tag, (SELECT max(stop) FROM shown) AS time, bin, bin_start, bin_end,
    count::DOUBLE AS value
FROM histogram
UNION ALL SELECT 'trend_sentiment', tag, window_end, 0, NULL, NULL, {mean()} FROM shown GROUP BY 2, 3
UNION ALL SELECT 'engagement_count', tag, window_end, 0, NULL, NULL, count(*) FROM shown GROUP BY 2, 3
UNION ALL SELECT 'total_count', tag, stop, 0, NULL, NULL, count(*) FROM shown GROUP BY 2, 3
"""


PAST_HOUR_DASHBOARD = (
    f"""WITH {POSTS}, {_build_dashboard_sql("time >= stop - INTERVAL 1 HOUR")}"""
)

FEED_DASHBOARD = f"""
WITH landed AS (
    SELECT *, struct_pack(id_str := user_id, screen_name) AS "user", struct_pack(full_text) AS extended_tweet
    FROM ({LANDED_LINES}) WHERE kind = 'status'
), {matched_feed_cte("landed")}, {scored("feed WHERE tracked AND lang = 'en'", clean_text("body"))},
posts AS (
    SELECT tag, created_at AS time, score FROM scored WHERE tag IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tag, created_at, id_str ORDER BY seq DESC) = 1
), {_build_dashboard_sql("true")}
"""

BACKFILLED_PANELS = f"""
WITH points AS (
    SELECT * FROM (
        SELECT *, false AS live FROM ({FEED_POINTS}) UNION ALL SELECT tag, time, score, true FROM ({TOPIC_POINTS})
    )
    QUALIFY row_number() OVER (PARTITION BY tag, time ORDER BY live DESC) = 1
)
SELECT tag, {window_end("time", 60)} AS time, {mean()} AS mean_score, count(*) AS points,
    count(*) FILTER (NOT live) AS backfilled, (sum(count(*)) OVER (PARTITION BY tag))::BIGINT AS total_points
FROM points GROUP BY 1, 2
"""

FEED_PANELS = f"SELECT *, (sum(points) OVER (PARTITION BY tag))::BIGINT AS total_points FROM ({FEED_SENTIMENT})"

MINUTE_PANEL = f"""
WITH {POINTS}
SELECT tag, {window_end("time", 60)} AS time, count(*) AS points, {mean()} AS mean_score FROM points GROUP BY 1, 2
"""

HISTOGRAM_PANEL = (
    f"""WITH {LOADED_POINTS}, {histogram_cte("loaded")} SELECT * FROM histogram"""
)

ALERTS = f"""
WITH {POINTS},
means AS (
    SELECT tag, {window_end("time", 300)} AS window_end, {mean()} AS mean FROM points GROUP BY ALL HAVING count(*) >= 5
),
states AS (
    SELECT *, coalesce(last_value(
        CASE WHEN round(mean, 9) <= -0.2 THEN true WHEN round(mean, 9) >= 0 THEN false END IGNORE NULLS
    ) OVER by_time, false) AS alerting, lead(window_end) OVER by_time AS next_end
    FROM means WINDOW by_time AS (PARTITION BY tag ORDER BY window_end)
),
runs AS (SELECT *, count(*) FILTER (NOT alerting) OVER (PARTITION BY tag ORDER BY window_end) AS run FROM states)
SELECT tag, min(window_end) AS opened_at, arg_max_null(next_end, window_end) AS closed_at, count(*) AS windows,
    min(mean) AS worst_mean
FROM runs WHERE alerting GROUP BY tag, run
"""

CLOSED_MINUTES = f"""
WITH points AS (
    SELECT *, {window_end("time", 60)} AS minute_end FROM point_writes
    WHERE measurement = 'sentiment' AND abs(epoch_us(written_at) - epoch_us(time)) <= 300000000
    QUALIFY row_number() OVER (PARTITION BY tag, time ORDER BY seq DESC) = 1
)
SELECT tag, minute_end AS time, count(*) AS points, {mean()} AS mean_score
FROM points WHERE minute_end <= (SELECT max(time) FROM points) - INTERVAL 10 MINUTES GROUP BY 1, 2
"""

RETWEET_ORIGINS = f"""
WITH bodies AS (SELECT *, {BODY} AS body, regexp_matches(body, '{RETWEET_PATTERN}') AS copied FROM statuses),
retweets AS (
    SELECT seq, created_at, lower(regexp_extract(body, '{RETWEET_PATTERN}', 1)) AS source,
        regexp_replace(regexp_replace(body, '{RETWEET_PATTERN}', ''), '…$', '') AS quoted
    FROM bodies WHERE copied
)
SELECT r.seq, o.seq AS origin_seq, o.id_str AS origin_id,
    (epoch_us(r.created_at) - epoch_us(o.created_at)) // 1000000 AS delay_seconds
FROM retweets r LEFT JOIN bodies o ON NOT o.copied AND lower(o."user".screen_name) = source
    AND starts_with(o.body, quoted) AND o.created_at BETWEEN r.created_at - INTERVAL 6 HOURS AND r.created_at
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY o.created_at DESC, o.seq) = 1
"""
