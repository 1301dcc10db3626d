"""DuckDB SQL equivalents of the trend reports."""

from moodline.plans.inputs_sql import (
    BODY,
    DELIVERY_ORDER_DESC,
    IS_FIRST_DELIVERY,
    HASHTAG_PATTERN,
    POSTS,
    RETWEET_PATTERN,
    SCORED_POSTS,
    TAGGED_POSTS,
    TOP_ENTRIES,
    clean_text,
    mean,
    polarity,
    scored,
    units,
    window_start,
)

_MINUTES = f"""{POSTS},
minutes AS (
    SELECT tag, {window_start("time", 60)} AS began, count(*) AS n, sum({units()}) AS units FROM posts GROUP BY ALL
)"""

POLARITY_SHARES = f"""
WITH {POSTS},
kinds AS (
    SELECT *, {polarity("score")} AS side, CASE WHEN side <> 'neutral' THEN score END AS opinion,
        unnest(['all', CASE retweet WHEN 0 THEN 'original' WHEN 1 THEN 'retweet' ELSE 'unknown' END]) AS kind
    FROM posts
)
SELECT tag, {window_start("time", 3600)} AS hour_start, kind, count(*) AS posts,
    count(*) FILTER (side = 'positive') / count(*) AS positive_share,
    count(*) FILTER (side = 'neutral') / count(*) AS neutral_share,
    count(*) FILTER (side = 'negative') / count(*) AS negative_share,
    {mean()} AS mean_score, {mean("opinion")} AS mean_opinion
FROM kinds GROUP BY ALL
"""

BURSTS = f"""
WITH {_MINUTES},
hot AS (
    SELECT * FROM minutes m WHERE n >= 5 AND n * 30 >= 4 * (
        SELECT coalesce(sum(n), 0) FROM minutes e
        WHERE e.tag = m.tag AND e.began < m.began AND e.began >= m.began - INTERVAL 30 MINUTES)
),
runs AS (SELECT *, epoch(began) / 60 - row_number() OVER (PARTITION BY tag ORDER BY began) AS run FROM hot)
SELECT tag, min(began) AS burst_start, max(began) + INTERVAL 1 MINUTE AS burst_end, sum(n)::BIGINT AS posts,
    max(n) AS peak_posts, sum(units) / (sum(n) * 10000) AS mean_score
FROM runs GROUP BY tag, run
"""

CHANGE_POINTS = f"""
WITH {_MINUTES},
splits AS (
    SELECT tag, began AS turned_at,
        (sum(n) OVER earlier)::BIGINT AS posts_before, (sum(n) OVER later)::BIGINT AS posts_after,
        sum(units) OVER earlier / (posts_before * 10000) AS mean_before,
        sum(units) OVER later / (posts_after * 10000) AS mean_after
    FROM minutes
    WINDOW earlier AS (PARTITION BY tag ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY tag ORDER BY began DESC)
)
SELECT *, pow(mean_before - mean_after, 2) * posts_before * posts_after / (posts_before + posts_after) AS strength
FROM splits WHERE posts_before >= 20 AND posts_after >= 20
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY round(strength, 9) DESC, turned_at) = 1
"""

LIFECYCLES = f"""
WITH {_MINUTES},
progress AS (
    SELECT *, count(*) OVER (PARTITION BY tag ORDER BY time) AS so_far, count(*) OVER (PARTITION BY tag) AS total
    FROM posts
),
peaks AS (SELECT * FROM minutes QUALIFY row_number() OVER (PARTITION BY tag ORDER BY n DESC, began) = 1)
SELECT tag, count(*) AS posts, count(DISTINCT user_id) AS authors, {mean()} AS mean_score,
    min(time) AS first_at, max(time) AS last_at, began AS peak_minute, n AS peak_posts,
    min(time) FILTER (so_far * 2 >= total) AS half_at, min(time) FILTER (so_far * 10 >= total * 9) AS ninety_at
FROM progress JOIN peaks USING (tag) GROUP BY ALL
"""

TRENDING_INTERVALS = f"""
WITH {POSTS}, {TOP_ENTRIES},
fetches AS (
    SELECT *, row_number() OVER by_time AS number, lead(as_of) OVER by_time AS next_fetch
    FROM (SELECT DISTINCT woeid, as_of FROM top_entries) WINDOW by_time AS (PARTITION BY woeid ORDER BY as_of)
),
listed AS (
    SELECT *, number - row_number() OVER (PARTITION BY woeid, keyword ORDER BY as_of) AS run
    FROM (SELECT woeid, as_of, keyword, min(rank) AS rank FROM top_entries GROUP BY ALL)
    JOIN fetches USING (woeid, as_of)
),
spells AS (
    SELECT woeid, keyword, min(as_of) AS entered_at, arg_max_null(next_fetch, as_of) AS left_at, count(*) AS lists,
        min(rank) AS best_rank
    FROM listed GROUP BY woeid, keyword, run
)
SELECT spells.*, count(seq) AS posts, {mean()} AS mean_score
FROM spells LEFT JOIN posts ON tag = keyword AND time >= entered_at AND time < coalesce(left_at, 'infinity')
GROUP BY ALL
"""

PLACE_SENTIMENT = f"""
WITH {TOP_ENTRIES},
firsts AS (SELECT *, {BODY} AS body FROM statuses QUALIFY {IS_FIRST_DELIVERY}),
{scored("firsts WHERE lang = 'en'", clean_text("body"))},
fetches AS (
    SELECT *, lead(as_of, 1, 'infinity') OVER (PARTITION BY woeid ORDER BY as_of) AS next_fetch
    FROM (SELECT DISTINCT woeid, as_of FROM top_entries)
)
SELECT woeid, keyword, count(*) AS posts, {mean()} AS mean_score
FROM scored JOIN fetches ON as_of <= received_at AND received_at < next_fetch
JOIN (SELECT DISTINCT woeid, as_of, keyword FROM top_entries) USING (woeid, as_of)
WHERE contains(lower(body), lower(keyword)) GROUP BY ALL
"""

TOP_AUTHORS = f"""
WITH {POSTS},
authors AS (
    SELECT tag, user_id, count(*) AS n, sum({units()}) AS units,
        sum(count(*)) OVER (PARTITION BY tag) AS all_n, sum(sum({units()})) OVER (PARTITION BY tag) AS all_units
    FROM posts GROUP BY tag, user_id
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY n DESC, user_id)::INT AS rank, user_id, n AS posts,
    n / all_n AS share, units / (n * 10000) AS mean_score,
    (all_units - units) / (nullif(all_n - n, 0) * 10000) AS mean_without
FROM authors WHERE user_id IS NOT NULL QUALIFY rank <= 10
"""

AUDIENCE_OVERLAP = f"""
WITH {POSTS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS audience
    FROM (SELECT DISTINCT tag, user_id FROM posts WHERE user_id IS NOT NULL)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared, count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.tag < b.tag GROUP BY a.tag, b.tag, a.audience, b.audience
"""

EXTREME_POSTS = f"""
WITH {SCORED_POSTS},
lasts AS (
    SELECT *, if(score > 0, 'positive', 'negative') AS side
    FROM scored_posts WHERE status = 'ok' AND tweet_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY {DELIVERY_ORDER_DESC}) = 1
)
SELECT tags AS tag, side,
    row_number() OVER (PARTITION BY tags, side ORDER BY abs(score) DESC, created_at, tweet_id)::INT AS rank,
    tweet_id, created_at, tweet_body, score
FROM lasts WHERE score <> 0 QUALIFY rank <= 5
"""

RELATED_HASHTAGS = f"""
WITH {TAGGED_POSTS},
found AS (
    SELECT tag, tweet_id, lower(unnest(regexp_extract_all(tweet_body, '{HASHTAG_PATTERN}'))) AS hashtag FROM tagged_posts
),
uses AS (SELECT tag, hashtag, count(DISTINCT tweet_id) AS posts FROM found WHERE hashtag <> lower(tag) GROUP BY ALL)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY posts DESC, hashtag)::INT AS rank, hashtag, posts,
    posts / total AS share
FROM uses JOIN (SELECT tag, count(*) AS total FROM tagged_posts GROUP BY tag) USING (tag) QUALIFY rank <= 10
"""

MOST_RETWEETED = f"""
WITH {TAGGED_POSTS},
copies AS (
    SELECT tag, lower(regexp_extract(tweet_body, '{RETWEET_PATTERN}', 1)) AS source,
        regexp_replace(tweet_body, '{RETWEET_PATTERN}', '') AS "quote", count(*) AS retweets,
        count(DISTINCT user_id) AS retweeters, min(created_at) AS first_at, max(created_at) AS last_at
    FROM tagged_posts WHERE regexp_matches(tweet_body, '{RETWEET_PATTERN}') GROUP BY ALL
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY retweets DESC, source, "quote")::INT AS rank, * EXCLUDE (tag)
FROM copies QUALIFY rank <= 5
"""
