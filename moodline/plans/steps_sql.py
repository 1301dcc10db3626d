"""DuckDB reference SQL for the individual pipeline steps."""

from moodline.plans.collection_sql import FLAT_STATUSES, LANDED_LINES
from moodline.plans.dashboard_sql import TOTALS
from moodline.plans.inputs_sql import (
    BODY,
    MATCHED_FEED,
    POINTS,
    POST_COLUMNS,
    RAW_POSTS,
    SCORED_POSTS,
    DASHBOARD_POINTS,
    START,
    STOP,
    TOP_ENTRIES,
    truncate_to_millis,
    strip_entities,
    normalize_whitespace,
)
from moodline.plans.series_sql import STORED_POINTS

_POSITION_COLUMNS = '"partition", "offset"'
_POINT_COLUMNS = "tag, time, tweet_id, user_id, score, retweet"
_POST_FIELDS = POST_COLUMNS.split(", ")

FEED_POSTS = f"""
SELECT seq, id_str AS tweet_id, created_at, screen_name AS user_name, user_id, text LIKE 'R%' AS retweet,
    CASE WHEN truncated THEN full_text ELSE text END AS tweet_body
FROM ({LANDED_LINES}) WHERE kind = 'status'
"""

ENGLISH_STATUSES = "SELECT seq, id_str, lang FROM statuses WHERE lang = 'en'"

FULL_TEXTS = f"SELECT seq, truncated, {BODY} AS tweet_body FROM statuses"

RETWEET_FLAGS = f"SELECT seq, retweet, strict_retweet FROM ({FLAT_STATUSES})"

TAGGED_STATUSES = f"""
WITH {MATCHED_FEED}
SELECT flat.* EXCLUDE (strict_retweet), tag AS tags FROM ({FLAT_STATUSES}) flat JOIN feed USING (seq)
"""

RAW_WIRE_FORMAT = f"""
SELECT seq AS "offset", '{" ".join(_POST_FIELDS)}' AS keys, id_str AS tweet_id,
    replace(strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS created_at
FROM statuses
"""

MESSAGE_SIZES = (
    f"SELECT {_POSITION_COLUMNS}, octet_length(value) AS bytes FROM post_messages"
)

MESSAGE_TEXTS = (
    f"SELECT {_POSITION_COLUMNS}, try(decode(value)) AS message FROM post_messages"
)

WRITTEN_FIELDS = f"""
WITH {RAW_POSTS} SELECT {_POSITION_COLUMNS}, {", ".join(f"doc ->> '{name}' AS {name}" for name in _POST_FIELDS)} FROM raw_posts
"""

READABLE_POSTS = f"WITH {RAW_POSTS} SELECT {_POSITION_COLUMNS}, {POST_COLUMNS} FROM raw_posts WHERE unreadable IS NULL"

POSTING_TIMES = f"""WITH {RAW_POSTS} SELECT {_POSITION_COLUMNS}, created_at, {truncate_to_millis("created_at")} AS time FROM raw_posts"""

STRIPPED_BODIES = f"SELECT seq, {strip_entities(BODY)} AS tweet_body FROM statuses"

NORMALIZED_BODIES = (
    f"SELECT seq, {normalize_whitespace(BODY)} AS tweet_body FROM statuses"
)

READABLE_SCORES = f"WITH {SCORED_POSTS} SELECT {_POSITION_COLUMNS}, {POST_COLUMNS}, score FROM scored_posts WHERE unreadable IS NULL"

SCORED_WIRE_FORMAT = f"""
SELECT {_POSITION_COLUMNS},
    concat_ws(' ', {", ".join(f"if({name} IS NULL, NULL, '{name}')" for name in (*_POST_FIELDS, "score"))}) AS keys,
    tweet_id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS created_at
FROM ({READABLE_SCORES})
"""

TAGGED_MESSAGES = f"WITH {SCORED_POSTS} SELECT {_POSITION_COLUMNS}, tweet_id, tags FROM scored_posts WHERE tags IS NOT NULL"

MESSAGE_POINTS = f"""
WITH {SCORED_POSTS}
SELECT 'sentiment' AS measurement, tags AS tag, created_at AS time, tweet_id, user_id, score,
    retweet::BIGINT AS retweet, {_POSITION_COLUMNS}
FROM scored_posts WHERE status = 'ok'
"""

NUMBER_FIELDS = f"SELECT {_POSITION_COLUMNS}, score, retweet FROM ({MESSAGE_POINTS})"

STORED_PERIOD = f"SELECT measurement, {_POINT_COLUMNS} FROM ({STORED_POINTS}) WHERE time >= {START} AND time < {STOP}"

PERIOD_POINTS = f"WITH {DASHBOARD_POINTS} SELECT {_POINT_COLUMNS} FROM shown"

TRACKED_POINTS = f"""
WITH {POINTS}, {TOP_ENTRIES} SELECT {_POINT_COLUMNS} FROM points WHERE tag IN (SELECT keyword FROM keywords)
"""

SCORE_SERIES = f"WITH {POINTS} SELECT tag, time, score AS value FROM points"

TOTALS_PANEL = f"SELECT 'total_count' AS panel, tag, {STOP} AS time, 0 AS bin, count::DOUBLE AS value FROM ({TOTALS})"
