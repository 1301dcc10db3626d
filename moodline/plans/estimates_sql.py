"""DuckDB reference SQL for the exact values used to validate the approximate queries."""

from moodline.plans.inputs_sql import (
    POSTS,
    TAGGED_POSTS,
    clean_text,
    scored,
    window_start,
)

EXACT_REACH = """
SELECT tag, period, count(DISTINCT user_id) AS authors
FROM (SELECT *, unnest(['all', strftime(time AT TIME ZONE 'UTC', '%Y-%m-%d')]) AS period FROM point_writes)
WHERE measurement = 'sentiment' AND user_id IS NOT NULL GROUP BY ALL
"""

SORTED_HOURLY_SCORES = f"""
WITH {POSTS}
SELECT tag, {window_start("time", 3600)} AS hour_start, list(score ORDER BY score) AS scores FROM posts GROUP BY ALL
"""

ALL_SCORES_BY_TAG = f"""
WITH {TAGGED_POSTS}, {scored("tagged_posts", clean_text("tweet_body"))}
SELECT tag, list(score) AS scores FROM scored GROUP BY tag
"""
