"""Explicit schemas for the input tables. Schemas are never inferred, and all fields are nullable."""

STATUS_FIELDS = (
    "id_str string, created_at timestamp, text string, truncated boolean, lang string, "
    "user struct<id_str: string, screen_name: string>, extended_tweet struct<full_text: string>"
)
STATUS_SCHEMA = f"seq bigint, received_at timestamp, {STATUS_FIELDS}"
FEED_LINE_SCHEMA = "seq bigint, received_at timestamp, line string"
TREND_LIST_SCHEMA = "woeid bigint, as_of timestamp, trends array<struct<name: string, tweet_volume: bigint>>"

HEADERS_TYPE = "array<struct<key: string, value: binary>>"
MESSAGE_SCHEMA = f"topic string, partition bigint, offset bigint, timestamp timestamp, key binary, value binary, headers {HEADERS_TYPE}"
OFFSET_COMMIT_SCHEMA = "commit_id bigint, topic string, partition bigint, next_offset bigint, committed_at timestamp"

POINT_SCHEMA = "measurement string, tag string, time timestamp, tweet_id string, user_id string, score double, retweet bigint"
POINT_WRITE_SCHEMA = f"seq bigint, written_at timestamp, {POINT_SCHEMA}"
SAVED_VIEW_SCHEMA = (
    "view_id bigint, field string, tags array<string>, asked_at timestamp, past_seconds int, every_seconds int, "
    "fn string"
)

LEXICON_SCHEMA = "token string, valence double"
RULE_WORD_SCHEMA = "term string, kind string, valence double"
EMOJI_NAME_SCHEMA = "emoji string, description string"
RATED_POST_SCHEMA = "post_id bigint, tweet_body string, rating int, held_out boolean"
DOCUMENT_SCHEMA = "doc_id bigint, text string"

TABLE_SCHEMAS = {
    "feed_lines": FEED_LINE_SCHEMA,
    "statuses": STATUS_SCHEMA,
    "trend_lists": TREND_LIST_SCHEMA,
    "post_messages": MESSAGE_SCHEMA,
    "scored_messages": MESSAGE_SCHEMA,
    "offset_commits": OFFSET_COMMIT_SCHEMA,
    "point_writes": POINT_WRITE_SCHEMA,
    "saved_views": SAVED_VIEW_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "rule_words": RULE_WORD_SCHEMA,
    "emoji_names": EMOJI_NAME_SCHEMA,
    "rated_posts": RATED_POST_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
}
