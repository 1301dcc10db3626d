"""DuckDB reference SQL for the dashboard queries."""

from moodline.plans.inputs_sql import (
    POINTS,
    POSTS,
    DASHBOARD_POINTS,
    STOP,
    TOP_ENTRIES,
    histogram_cte,
    mean,
    units,
    window_end,
)

_MINUTE_END = f"""least({window_end("time", 60)}, {STOP})"""

TREND_SENTIMENT = f"""
WITH {DASHBOARD_POINTS}, {TOP_ENTRIES}
SELECT tag, {_MINUTE_END} AS time, {mean()} AS mean_score
FROM shown WHERE tag IN (SELECT keyword FROM keywords) GROUP BY 1, 2
"""

ENGAGEMENT = f"WITH {DASHBOARD_POINTS} SELECT tag, {_MINUTE_END} AS time, count(*) AS count FROM shown GROUP BY 1, 2"

TOTALS = (
    f"WITH {DASHBOARD_POINTS} SELECT tag, count(*) AS count FROM shown GROUP BY tag"
)

HISTOGRAMS = f"""WITH {DASHBOARD_POINTS}, {histogram_cte("shown")} SELECT * EXCLUDE (total) FROM histogram"""

ALL_PANELS = f"""
SELECT 'trend_sentiment' AS panel, tag, time, 0 AS bin, mean_score AS value FROM ({TREND_SENTIMENT})
UNION ALL SELECT 'engagement_count', tag, time, 0, count FROM ({ENGAGEMENT})
UNION ALL SELECT 'total_count', tag, {STOP}, 0, count FROM ({TOTALS})
UNION ALL SELECT 'score_histogram', tag, {STOP}, bin, count FROM ({HISTOGRAMS})
WHERE tag IN (WITH {TOP_ENTRIES} SELECT keyword FROM keywords WHERE rank IN (2, 3))
"""

VIEW_SERIES = f"""
WITH {POINTS},
chosen AS (
    SELECT view_id, fn, tag, time AS point_time, least({window_end("time", "every_seconds")}, asked_at) AS window_end,
        CASE field WHEN 'score' THEN score WHEN 'retweet' THEN retweet END AS picked
    FROM saved_views JOIN points ON time >= asked_at - to_seconds(past_seconds) AND time < asked_at
    WHERE (coalesce(len(tags), 0) = 0 OR list_contains(tags, tag)) AND every_seconds >= 1
)
SELECT view_id, tag, window_end AS time, CASE fn
    WHEN 'mean' THEN {mean("picked")} WHEN 'count' THEN count(*) WHEN 'min' THEN min(picked) WHEN 'max' THEN max(picked)
    WHEN 'median' THEN median(picked) WHEN 'last' THEN arg_max(picked, point_time) END AS value
FROM chosen WHERE picked IS NOT NULL GROUP BY view_id, fn, tag, window_end HAVING value IS NOT NULL
"""

HALF_MINUTE_SERIES = f"""
WITH {POSTS}
SELECT tag, {window_end("time", 30)} AS time, count(*) AS posts, {mean()} AS mean_score FROM posts GROUP BY 1, 2
"""

SMOOTHED_SERIES = f"""
WITH {DASHBOARD_POINTS},
filled AS (
    SELECT tag, floor(epoch(time) / 60)::BIGINT AS number, count(*) AS n,
        sum({units()}) AS units, {mean()} AS mean_score
    FROM shown GROUP BY ALL
),
grid AS (SELECT tag, unnest(range(min(number), max(number) + 1)) AS number FROM filled GROUP BY tag)
SELECT tag, least(to_timestamp(number * 60 + 60), {STOP}) AS time, coalesce(n, 0) AS points, mean_score,
    last_value(mean_score IGNORE NULLS) OVER (PARTITION BY tag ORDER BY number) AS filled_score,
    sum(units) OVER recent / (sum(n) OVER recent * 10000) AS moving_score
FROM grid LEFT JOIN filled USING (tag, number)
WINDOW recent AS (PARTITION BY tag ORDER BY number ROWS 14 PRECEDING)
"""
