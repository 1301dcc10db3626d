"""DuckDB expressions and common table expressions (CTEs) shared by the reference queries."""

from __future__ import annotations

START = "TIMESTAMPTZ '2024-03-08 13:00:00+00'"
STOP = "TIMESTAMPTZ '2024-03-10 11:00:30+00'"
PLACE_WOEID = 23424775

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
TERM_PATTERN = r"[#@]?[\p{L}\p{Nd}_]+"
HASHTAG_PATTERN = r"#[\p{L}\p{Nd}_]+"
RETWEET_PATTERN = "^RT @([A-Za-z0-9_]+): "
BODY = "(CASE WHEN truncated THEN extended_tweet.full_text ELSE text END)"
DELIVERY_ORDER = '"timestamp", "partition", "offset"'
DELIVERY_ORDER_DESC = '"timestamp" DESC, "partition" DESC, "offset" DESC'
POST_COLUMNS = "tweet_id, created_at, user_name, user_id, retweet, tweet_body, tags"


def window_start(time: str, seconds: int | str) -> str:
    return f"to_timestamp(floor(epoch({time}) / {seconds}) * {seconds})"


def window_end(time: str, seconds: int | str) -> str:
    return f"to_timestamp((floor(epoch({time}) / {seconds}) + 1) * {seconds})"


def truncate_to_millis(time: str) -> str:
    return f"date_trunc('millisecond', {time})"


def units(score: str = "score") -> str:
    return f"round({score} * 10000, 6)"


def mean(score: str = "score") -> str:
    return f"(sum({units(score)}) / (count({score}) * 10000))"


def polarity(score: str) -> str:
    when_clauses = (
        f"WHEN {score} >= 0.05 THEN 'positive' WHEN {score} <= -0.05 THEN 'negative'"
    )
    return f"(CASE {when_clauses} WHEN {score} IS NOT NULL THEN 'neutral' END)"


def strip_entities(text: str) -> str:
    return f"regexp_replace({text}, '(RT @|@|https|#)[^{WHITESPACE_CHARS}]+', '', 'g')"


def normalize_whitespace(text: str) -> str:
    return rf"regexp_replace(regexp_replace({text}, '[ \n]+', ' ', 'g'), '[{WHITESPACE_CHARS}]+$', '')"


def clean_text(text: str) -> str:
    return normalize_whitespace(strip_entities(text))


def has_terms(keyword: str, body: str) -> str:
    keyword_terms, body_terms = (
        f"regexp_extract_all(lower({text}), '{TERM_PATTERN}')"
        for text in (keyword, body)
    )
    return f"(len({keyword_terms}) > 0 AND list_has_all({body_terms} || [ltrim(t, '#@') FOR t IN {body_terms}], {keyword_terms}))"


POINTS = """
points AS (
    SELECT * FROM point_writes WHERE measurement = 'sentiment'
    QUALIFY row_number() OVER (PARTITION BY tag, time ORDER BY seq DESC) = 1
)"""

DASHBOARD_POINTS = f"""{POINTS},
shown AS (SELECT * FROM points WHERE time >= {START} AND time < {STOP})"""

POSTS = """
posts AS (
    SELECT * FROM point_writes WHERE measurement = 'sentiment'
    QUALIFY row_number() OVER (PARTITION BY tag, time, tweet_id ORDER BY seq DESC) = 1
)"""

TOP_ENTRIES = f"""
top_entries AS (
    SELECT DISTINCT woeid, as_of, rank::INT AS rank, trends[rank].name AS keyword,
        coalesce(woeid = {PLACE_WOEID} AND as_of = (SELECT min(as_of) FROM trend_lists WHERE woeid = {PLACE_WOEID}), false)
            AS followed
    FROM (SELECT *, unnest(range(1, 6)) AS rank FROM trend_lists)
    WHERE regexp_matches(trends[rank].name, '[^{WHITESPACE_CHARS}]')
),
keywords AS (SELECT rank, keyword FROM top_entries WHERE followed)"""


def matched_feed_cte(source: str) -> str:
    """Build the ``feed`` CTE: the source statuses with ``body``, ``tag`` and ``tracked`` columns added."""
    return f"""{TOP_ENTRIES},
bodies AS (SELECT *, {BODY} AS body FROM {source}),
searched AS (
    SELECT seq, unnest([id_str, text, lang, "user".id_str, "user".screen_name, extended_tweet.full_text]) AS field
    FROM {source}
),
matches AS (
    SELECT DISTINCT seq, rank, keyword FROM searched JOIN keywords ON try(regexp_matches(lower(field), lower(keyword)))
),
feed AS (
    SELECT bodies.*, tag, seq IN (SELECT seq FROM bodies JOIN keywords ON {has_terms("keyword", "body")}) AS tracked
    FROM bodies LEFT JOIN (SELECT seq, arg_min(keyword, rank) AS tag FROM matches GROUP BY seq) USING (seq)
)"""


MATCHED_FEED = matched_feed_cte("statuses")

IS_FIRST_DELIVERY = (
    "(id_str IS NULL OR row_number() OVER (PARTITION BY id_str ORDER BY seq) = 1)"
)


def parsed_messages_cte(table: str) -> str:
    """Build the ``parsed`` CTE: each message's post fields, with ``unreadable`` set for empty or malformed payloads."""
    return rf"""
documents_of_topic AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc
    FROM (SELECT *, try(decode(value)) AS payload FROM {table})
),
written AS (SELECT *, doc ->> 'created_at' AS time_text, doc ->> 'score' AS score_text FROM documents_of_topic),
parsed AS (
    SELECT topic, {DELIVERY_ORDER}, doc, time_text, score_text,
        CASE WHEN value IS NULL OR regexp_full_match(payload, '[ \t-\r]*') THEN 'empty'
             WHEN doc IS NULL THEN 'malformed' END AS unreadable,
        doc ->> 'tweet_id' AS tweet_id,
        CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
             THEN try_cast(regexp_replace(time_text, '([ T][\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS created_at,
        doc ->> 'user_name' AS user_name,
        doc ->> 'user_id' AS user_id,
        CASE WHEN json_type(doc, '$.retweet') = 'BOOLEAN' THEN (doc ->> 'retweet') = 'true' END AS retweet,
        doc ->> 'tweet_body' AS tweet_body,
        doc ->> 'tags' AS tags
    FROM written
)"""


RAW_POSTS = f"""{parsed_messages_cte("post_messages")},
raw_posts AS (
    SELECT *, coalesce(unreadable, CASE
        WHEN time_text IS NOT NULL AND created_at IS NULL THEN 'bad_field'
        WHEN (doc ->> 'retweet') IS NOT NULL AND retweet IS NULL THEN 'bad_field'
        ELSE 'ok' END) AS status
    FROM parsed
)"""

TAGGED_POSTS = f"""{RAW_POSTS},
tagged_posts AS (
    SELECT *, tags AS tag FROM raw_posts WHERE tweet_id IS NOT NULL AND tags IS NOT NULL AND tweet_body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY {DELIVERY_ORDER}) = 1
)"""

SCORED_POSTS = rf"""{parsed_messages_cte("scored_messages")},
typed AS (
    SELECT * REPLACE ({truncate_to_millis("created_at")} AS created_at),
        CASE WHEN regexp_full_match(score_text, '[-+0-9.eE]+') AND try_cast(score_text AS DOUBLE) BETWEEN -1 AND 1
             THEN try_cast(score_text AS DOUBLE) END AS score
    FROM parsed
),
scored_posts AS (
    SELECT *, coalesce(unreadable, CASE
        WHEN tags IS NULL THEN 'untagged' WHEN created_at IS NULL OR score IS NULL THEN 'incomplete' ELSE 'ok'
    END) AS status
    FROM typed
)"""

LOADED_POINTS = f"""{SCORED_POSTS},
loaded AS (
    SELECT 'sentiment' AS measurement, tags AS tag, created_at AS time, tweet_id, user_id, score,
        retweet::BIGINT AS retweet
    FROM scored_posts WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY tags, created_at ORDER BY {DELIVERY_ORDER_DESC}) = 1
)"""


def _lookback_cte(offset: int, weight: float) -> str:
    prev_valence, prev_kind, prev_word = (
        f"lag({name}, {offset}) OVER in_text" for name in ("valence", "kind", "word")
    )
    return f"""
step{offset} AS (
    SELECT * REPLACE (
        CASE WHEN {prev_valence} IS NOT NULL THEN value ELSE
            (value + sign(value) * 0.293 * {weight}
                * CASE {prev_kind} WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END)
            * CASE WHEN {prev_kind} = 'negator' OR contains({prev_word}, 'n''t') THEN -0.74 ELSE 1 END
        END AS value)
    FROM step{offset - 1} WINDOW in_text AS (PARTITION BY id ORDER BY place)
)"""


def scored(source: str, text: str) -> str:
    """Build the sentiment scoring CTEs.

    ``scored`` adds ``cleaned``, ``tokens`` and ``score`` to the source. ``valued`` holds each token's valence.
    """
    return rf"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id, {text} AS cleaned FROM {source}),
pieces AS (
    SELECT id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT id, regexp_extract_all(cleaned, '[\x00-\x7f]+|.') AS parts FROM numbered)
),
spelled AS (
    SELECT id, string_agg(coalesce(' ' || description, piece), '' ORDER BY place) AS plain
    FROM pieces LEFT JOIN emoji_names ON piece = emoji GROUP BY id
),
runs AS (
    SELECT id, unnest(parts) AS run, generate_subscripts(parts, 1) AS place
    FROM (SELECT id, regexp_extract_all(plain, '[^{WHITESPACE_CHARS}]+') AS parts FROM spelled)
),
stripped AS (
    SELECT id, place, regexp_replace(run, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
        lower(CASE WHEN length(core) < 3 THEN run ELSE core END) AS word,
        regexp_matches(run, '\p{{Lu}}') AND NOT regexp_matches(run, '\p{{Ll}}') AS shouted
    FROM runs
),
step0 AS (
    SELECT id, place, word, lexicon.valence, kind,
        min(place) FILTER (word = 'but') OVER (PARTITION BY id) AS but_at,
        CASE WHEN kind IN ('booster', 'dampener') THEN NULL
             WHEN word = 'kind' AND lead(word) OVER (PARTITION BY id ORDER BY place) = 'of' THEN NULL
             WHEN shouted AND NOT bool_and(shouted) OVER (PARTITION BY id)
             THEN lexicon.valence + sign(lexicon.valence) * 0.733
             ELSE lexicon.valence END AS value
    FROM stripped LEFT JOIN lexicon ON word = token LEFT JOIN rule_words ON word = term
),{_lookback_cte(1, 1)},{_lookback_cte(2, 0.95)},{_lookback_cte(3, 0.9)},
valued AS (
    SELECT id, word, value * CASE WHEN place < but_at THEN 0.5 WHEN place > but_at THEN 1.5 ELSE 1 END AS value
    FROM step3
),
sums AS (
    SELECT id, tokens, total + sign(total) * (
        0.292 * least(len(regexp_extract_all(plain, '!')), 4)
        + [0, 0, 0.36, 0.54, 0.96][1 + least(len(regexp_extract_all(plain, '\?')), 4)]) AS s
    FROM (SELECT id, count(*) AS tokens, round(sum(value), 9) AS total FROM valued GROUP BY id) JOIN spelled USING (id)
),
scored AS (
    SELECT numbered.*,
        CASE WHEN cleaned IS NOT NULL THEN coalesce(tokens, 0) END AS tokens,
        CASE WHEN cleaned IS NOT NULL THEN coalesce(round(s / sqrt(s * s + 15), 4), 0) END AS score
    FROM numbered LEFT JOIN sums USING (id)
)"""


def histogram_cte(source: str) -> str:
    """Build the ``histogram`` CTE: 17 score bins per tag, with the tag's ``total`` point count."""
    return f"""
whole AS (SELECT tag, round(score * 10000)::BIGINT AS u FROM {source}),
bins AS (
    SELECT *, unnest(range(17))::INT AS bin FROM (
        SELECT tag, count(*) AS total, min(u) AS lo,
            CASE WHEN max(u) = min(u) THEN 10000 ELSE max(u) - min(u) END AS span
        FROM whole GROUP BY tag)
),
histogram AS (
    SELECT bins.tag, bin, (lo * 17 + bin * span) / 170000 AS bin_start,
        (lo * 17 + (bin + 1) * span) / 170000 AS bin_end,
        count(u) AS count, total
    FROM bins LEFT JOIN whole ON bins.tag = whole.tag AND (u - lo) * 17 >= bin * span
        AND (u - lo) * 17 < (bin + 1) * span + (bin = 16)::INT
    GROUP BY ALL
)"""
