"""DuckDB reference SQL for the scoring queries."""

from moodline.plans.inputs_sql import (
    BODY,
    RAW_POSTS,
    SCORED_POSTS,
    TAGGED_POSTS,
    clean_text,
    mean,
    truncate_to_millis,
    polarity,
    scored,
)
from moodline.plans.topics_sql import POSITIONS

_SCORED_RAW = f"""{RAW_POSTS}, {scored("raw_posts WHERE unreadable IS NULL", clean_text("tweet_body"))}"""
_SCORED_TAGGED = (
    f"""{TAGGED_POSTS}, {scored("tagged_posts", clean_text("tweet_body"))}"""
)

CLEAN_BODIES = f"SELECT seq, {clean_text(BODY)} AS clean_body FROM statuses"

STATUS_SCORES = (
    f"""WITH {scored("statuses", clean_text(BODY))} SELECT seq, score FROM scored"""
)

DOCUMENT_SCORES = f"""
WITH {scored("documents", clean_text("text"))}
SELECT doc_id, length(cleaned) AS clean_chars, tokens, score FROM scored
"""

PUBLISHED_SCORES = f"""
WITH {_SCORED_RAW}
SELECT tweet_id, {truncate_to_millis("created_at")} AS created_at, user_name, user_id, retweet, cleaned AS tweet_body, tags, score
FROM scored
"""

BACKLOG_SCORES = f"""
WITH {_SCORED_RAW}, {POSITIONS}
SELECT "partition", "offset", tweet_id, {truncate_to_millis("created_at")} AS created_at, tags, score
FROM scored LEFT JOIN positions USING (topic, "partition") WHERE next_offset IS NULL OR "offset" >= next_offset
"""

RESCORED_POSTS = f"""
WITH {SCORED_POSTS},
history AS (SELECT * RENAME (score AS old_score) FROM scored_posts WHERE tweet_body IS NOT NULL),
{scored("history", "tweet_body")}
SELECT "partition", "offset", tweet_id, tags, old_score, score AS new_score,
    {polarity("old_score")} <> {polarity("score")} AS class_changed
FROM scored
"""

WORD_CONTRIBUTIONS = f"""
WITH {_SCORED_TAGGED}
SELECT tag, word, count(*) AS uses, count(DISTINCT id) AS posts, sum(value) AS total_valence
FROM valued JOIN numbered USING (id) WHERE value IS NOT NULL GROUP BY ALL
"""

UNKNOWN_WORDS = rf"""
WITH {_SCORED_TAGGED},
unlisted AS (
    SELECT word, count(*) AS posts, {mean()} AS mean_score
    FROM (SELECT DISTINCT id, word FROM valued) JOIN scored USING (id)
    WHERE regexp_full_match(word, '\p{{L}}{{3,}}')
        AND word NOT IN (SELECT token FROM lexicon UNION SELECT term FROM rule_words)
    GROUP BY word
)
SELECT row_number() OVER (ORDER BY posts DESC, word)::INT AS rank, * FROM unlisted QUALIFY rank <= 500
"""

AGREEMENT = f"""
WITH {scored("rated_posts WHERE rating IS NOT NULL AND tweet_body IS NOT NULL", clean_text("tweet_body"))},
cells AS (
    SELECT rated, unnest(['positive', 'neutral', 'negative']) AS verdict
    FROM (SELECT unnest(['positive', 'neutral', 'negative']) AS rated)
)
SELECT rated, verdict AS scored, count(id) AS posts,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY rated), 0) AS share, {mean()} AS mean_score
FROM cells LEFT JOIN scored ON rated = {polarity("rating")} AND verdict = {polarity("score")}
GROUP BY rated, verdict
"""
