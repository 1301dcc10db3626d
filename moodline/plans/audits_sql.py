"""DuckDB reference SQL for the audit queries."""

from moodline.plans.inputs_sql import (
    IS_FIRST_DELIVERY,
    MATCHED_FEED,
    POINTS,
    POSTS,
    has_terms,
    mean,
    truncate_to_millis,
    window_start,
)

_HOUR_START = f"""{window_start("time", 3600)} AS hour_start"""

FUNNEL = f"""
WITH {MATCHED_FEED},
usable AS (
    SELECT seq, row_number() OVER (PARTITION BY tag, {truncate_to_millis("created_at")} ORDER BY seq DESC) AS from_last FROM feed
    WHERE lang = 'en' AND tracked AND tag IS NOT NULL AND created_at IS NOT NULL AND body IS NOT NULL
)
SELECT {window_start("received_at", 3600)} AS hour_start, count(*) AS received,
    count(*) FILTER (lang = 'en') AS english,
    count(*) FILTER (lang = 'en' AND tracked) AS tracked, count(tag) FILTER (lang = 'en' AND tracked) AS tagged,
    count(from_last) AS loadable, count(*) FILTER (from_last = 1) AS stored
FROM feed LEFT JOIN usable USING (seq) GROUP BY 1
"""

TAG_EVIDENCE = f"""
WITH {MATCHED_FEED},
firsts AS (SELECT * FROM feed QUALIFY {IS_FIRST_DELIVERY})
SELECT tag,
    CASE WHEN {has_terms("tag", "body")} THEN 'words' WHEN regexp_matches(lower(body), lower(tag)) THEN 'loose'
         ELSE 'other_field' END AS evidence,
    count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY tag) AS share
FROM firsts WHERE tag IS NOT NULL GROUP BY 1, 2
"""

KEYWORD_OVERLAP = f"""
WITH {MATCHED_FEED},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY rank) AS size, min(rank) OVER (PARTITION BY seq) AS best
    FROM matches WHERE seq IN (SELECT seq FROM statuses QUALIFY {IS_FIRST_DELIVERY})
)
SELECT a.rank AS rank_a, b.rank AS rank_b, a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard, count(*) FILTER (a.best = a.rank) AS taken
FROM counted a JOIN counted b ON a.seq = b.seq AND a.rank < b.rank GROUP BY 1, 2, 3, 4, a.size, b.size
"""

OVERWRITE_LOSS = f"""
WITH {POINTS}, {POSTS}
SELECT tag, hour_start, writes, posts, points, posts - points AS lost, mean_posts, mean_points
FROM (SELECT tag, {_HOUR_START}, count(DISTINCT seq) AS writes FROM point_writes WHERE measurement = 'sentiment' GROUP BY ALL)
JOIN (SELECT tag, {_HOUR_START}, count(*) AS posts, {mean()} AS mean_posts FROM posts GROUP BY ALL) USING (tag, hour_start)
JOIN (SELECT tag, {_HOUR_START}, count(*) AS points, {mean()} AS mean_points FROM points GROUP BY ALL) USING (tag, hour_start)
"""

ARRIVAL_DELAYS = f"""
WITH delays AS (
    SELECT DISTINCT seq, {window_start("written_at", 3600)} AS hour_start,
        (epoch_us(written_at) - epoch_us(time)) / 1000000 AS delay
    FROM point_writes WHERE measurement = 'sentiment'
),
hourly AS (
    SELECT hour_start, count(*) AS writes, list(delay ORDER BY delay) AS sorted,
        count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 300) AS late
    FROM delays GROUP BY hour_start
)
SELECT hour_start, writes, sorted[ceil(writes * 50 / 100)::INT] AS p50, sorted[ceil(writes * 95 / 100)::INT] AS p95,
    sorted[ceil(writes * 99 / 100)::INT] AS p99, sorted[writes] AS max_delay, early, late
FROM hourly
"""
