"""DuckDB reference SQL for the model-independent columns of the model queries."""

from moodline.plans.inputs_sql import (
    DELIVERY_ORDER,
    POSTS,
    SCORED_POSTS,
    clean_text,
    polarity,
    window_end,
)

HELD_OUT_POLARITY = f"""
SELECT post_id, {polarity("rating")} AS actual FROM rated_posts WHERE held_out AND tweet_body IS NOT NULL
"""

TRAINING_WORDS = rf"""
WITH uses AS (
    SELECT post_id, unnest(regexp_extract_all(lower({clean_text("tweet_body")}), '\pL+')) AS word
    FROM rated_posts WHERE NOT held_out AND rating IS NOT NULL
)
SELECT word, count(DISTINCT post_id) AS posts FROM uses GROUP BY word HAVING posts >= 5
"""

POSTS_TO_TAG = f"""
WITH {SCORED_POSTS}
SELECT tweet_id, tags AS actual FROM scored_posts WHERE tweet_id IS NOT NULL AND tweet_body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY {DELIVERY_ORDER}) = 1 AND (tags IS NULL OR "offset" % 5 = 0)
"""

POLARITY_PROFILES = f"""
WITH {POSTS}
SELECT tag, avg((side = 'positive')::INT) AS positive_share, avg((side = 'neutral')::INT) AS neutral_share,
    avg((side = 'negative')::INT) AS negative_share
FROM (SELECT tag, {polarity("score")} AS side FROM posts) GROUP BY tag HAVING count(*) >= 20
"""

WINDOWS_TO_FORECAST = f"""
WITH {POSTS},
counts AS (SELECT tag, {window_end("time", 300)} AS time, count(*) AS posts FROM posts GROUP BY 1, 2)
SELECT a.*, coalesce(b.posts, 0) AS next_posts
FROM counts a LEFT JOIN counts b ON a.tag = b.tag AND b.time = a.time + INTERVAL 5 MINUTES
WHERE a.time > TIMESTAMPTZ '2024-03-10 00:00:00+00'
"""
