"""The wire formats. The payloads, broken ones included, are made up for the tests."""

import json
import random
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from moodline import schemas
from moodline.operators import messages
from moodline.operators.statuses import parse_feed_lines
from tests.compare import assert_same_rows, to_records

NOON = datetime(2024, 3, 8, 12, 0, 5, tzinfo=UTC)
POST_SCHEMA = (
    "tweet_id string, created_at timestamp, user_name string, user_id string, retweet boolean, tweet_body string, "
    "tags string"
)
TEXTS = st.none() | st.text()
TIMES = st.none() | st.datetimes(timezones=st.just(UTC))
POSTS = st.tuples(TEXTS, TIMES, TEXTS, TEXTS, st.none() | st.booleans(), TEXTS, TEXTS)


def parse_payloads(frame, parser, payloads, *fields) -> dict:
    parsed_df = parser(
        frame(
            schemas.MESSAGE_SCHEMA,
            [("t", 0, 0, NOON, None, payload) for payload in payloads],
        )
    )
    return {
        row["value"]: tuple(row[field] for field in fields)
        for row in to_records(parsed_df)
    }


def test_payload_must_be_single_utf8_json_object(frame):
    not_single_object = [
        b"null",
        b"[{}]",
        b'"x"',
        b"{} x",
        b"{}{}",
        b"{},{}",
        b"{},null]}",
        b'{}],"a":[1',
        b'{"tags":"a"',
    ]
    not_single_object += [
        b'{},null],"x":[1',
        b'{},null],"closed":true}',
        b'{}],"items":[{}',
        b"{},{}]}",
    ]
    invalid_syntax = [
        b"{'tags':'a'}",
        b'{"tags":"a",}',
        b'{"x":NaN}',
        b'{"x":01}',
        b'{"x":"\t"}',
    ]
    invalid_chars = [
        b'{"tweet_id":"\\x,"tags":"a"}',
        b'{"tags":"\xff"}',
        "\xa0".encode(),
        "\ufeff{}".encode(),
    ]
    expected = {
        **dict.fromkeys([None, b"", b" \t\r\n\v\f"], ("empty", None)),
        **dict.fromkeys(
            not_single_object + invalid_syntax + invalid_chars, ("malformed", None)
        ),
        **dict.fromkeys(
            [b"{}", b' {"TAGS": "a", "broken": 1}\n', b'{"tags":"a","tags":null}'],
            ("ok", None),
        ),
        b'{"tags":"a","tags":" b "}': ("ok", " b "),
        b'{"tags": [\n "a",\n {"b": true}\n]}': ("ok", '["a",{"b":true}]'),
        b'{"tags": 12345678901234567890123}': ("ok", "12345678901234567890123"),
    }
    assert (
        parse_payloads(frame, messages.parse_posts, expected, "status", "tags")
        == expected
    )


def test_fuzzed_payload_validity_matches_python_json_parser(frame):
    rng = random.Random(0)
    valid_payload = json.dumps(
        {"tags": "a\u00e9\n", "retweet": True, "x": [1.5e3, -20, None, {"y": []}]},
        indent=1,
    ).encode()

    def fuzz_payload() -> bytes:
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload) + 1)
            inserted = bytes(
                rng.choices(
                    b'{}[]",:\\/ \t\x00\x0c\xc3\xa901-+.eu', k=rng.randint(0, 2)
                )
            )
            payload = (
                payload[:position]
                + inserted
                + payload[position + rng.choice([0, 1, 1, 7]) :]
            )
        return payload

    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    results = parse_payloads(
        frame, messages.parse_posts, {fuzz_payload() for _ in range(30_000)}, "status"
    )
    assert [
        payload
        for payload, (status,) in results.items()
        if is_json_object(payload) == (status == "malformed")
    ] == []


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(POSTS, min_size=30, max_size=30))
def test_posts_round_trip_through_raw_message_format(frame, posts):
    input_df = frame(
        f"seq bigint, {POST_SCHEMA}", [(seq, *post) for seq, post in enumerate(posts)]
    )
    assert_same_rows(
        messages.parse_posts(messages.encode_posts(input_df)).select(
            *messages.POST_FIELDS
        ),
        input_df.drop("seq"),
    )


def test_invalid_timestamp_does_not_affect_other_fields(frame):
    timestamps = {
        **dict.fromkeys(
            [
                "2024-03-08 12:00:05",
                "2024-03-08T12:00:05Z",
                "2024-03-08 07:00:05-05:00",
            ],
            NOON,
        ),
        "2024-03-08 17:30:05.1234569+0530": NOON.replace(microsecond=123456),
        **dict.fromkeys(
            [
                "2024-03-08",
                "2024-02-30 12:00:05",
                "2024-03-08 24:00:05",
                " 2024-03-08 12:00:05",
                "",
                "now",
                5,
            ]
        ),
    }
    expected = {
        json.dumps({"created_at": raw, "tags": "a"}).encode(): (
            timestamp,
            "ok" if timestamp else "bad_field",
            "a",
        )
        for raw, timestamp in timestamps.items()
    }
    assert (
        parse_payloads(
            frame, messages.parse_posts, expected, "created_at", "status", "tags"
        )
        == expected
    )


def test_retweet_flag_must_be_json_boolean(frame):
    expected = {
        b'{"retweet": true}': (True, "ok"),
        b'{"retweet": false, "tweet_body": "true"}': (False, "ok"),
        b'{"retweet": "maybe", "retweet": true}': (True, "ok"),
        b'{"retweet": null}': (None, "ok"),
        b'{"retweet": true, "retweet": "maybe"}': (None, "bad_field"),
        b'{"retweet": "true"}': (None, "bad_field"),
        b'{"retweet": true, "retweet": "true"}': (None, "bad_field"),
        b'{"retweet": false, "retweet": "\\u0066alse"}': (None, "bad_field"),
        b'{"retweet": "true", "retweet":\n true, "tweet_body": ": true"}': (True, "ok"),
        b'{"retweet": "tru\\u0065"}': (None, "bad_field"),
        b'{"retweet": 1}': (None, "bad_field"),
    }
    assert (
        parse_payloads(frame, messages.parse_posts, expected, "retweet", "status")
        == expected
    )


def test_score_must_be_decimal_number_within_range(frame):
    scores = {
        '"0.25"': 0.25,
        "-1": -1.0,
        '"2.0E-4"': 0.0002,
        "2e-4": 0.0002,
        '"+.5"': 0.5,
    }
    scores |= dict.fromkeys(
        ['"NaN"', '"n/a"', '""', "1.5", '"1d"', '"0x1p-1"', "1e999", "true", "null"]
    )
    expected = {
        f'{{"tags": "a", "created_at": "2024-03-08T12:00:05.000999Z", "score": {raw}}}'.encode(): (
            score,
            NOON,
            "incomplete" if score is None else "ok",
        )
        for raw, score in scores.items()
    }
    assert (
        parse_payloads(
            frame, messages.parse_scored, expected, "score", "created_at", "status"
        )
        == expected
    )


def test_raw_messages_keep_nulls_and_include_utc_offset(frame):
    posts = frame(
        f"seq bigint, {POST_SCHEMA}",
        [
            (1, "1", NOON, None, None, True, 'é "x"\n'),
            (2, None, NOON.replace(microsecond=1)),
        ],
    )
    first, second = (
        json.loads(row["value"])
        for row in to_records(messages.encode_posts(posts).orderBy("offset"))
    )
    assert tuple(first) == messages.POST_FIELDS
    assert tuple(first.values()) == (
        "1",
        "2024-03-08 12:00:05+00:00",
        None,
        None,
        True,
        'é "x"\n',
        None,
    )
    assert second["created_at"] == "2024-03-08 12:00:05.000001+00:00"


def test_scored_messages_omit_nulls_and_serialize_score_as_string(frame):
    schema = f"partition bigint, offset bigint, headers {schemas.HEADERS_TYPE}, score double, {POST_SCHEMA}"
    posts = frame(schema, [(0, 0, None, -0.25, "1", NOON.replace(microsecond=1999))])
    payload = json.loads(messages.encode_scored(posts).first().value)
    assert payload == {
        "tweet_id": "1",
        "created_at": "2024-03-08T12:00:05.001Z",
        "score": "-0.25",
    }


def test_parse_feed_lines_classifies_each_kind(frame):
    status = {"id_str": 7, "text": "hi", "created_at": "Fri Mar 08 08:30:05 -0330 2024"}
    expected = {
        None: ("keep_alive", None),
        " \r": ("keep_alive", None),
        "<html>": ("malformed", None),
        json.dumps(status) + ',null],"closed":true}': ("malformed", None),
        json.dumps({**status, "limit": {"track": 1}}): ("notice", None),
        json.dumps({**status, "text": None}): ("invalid", NOON),
        json.dumps({**status, "created_at": "Fri Mud 08 12:00:05 +0000 2024"}): (
            "invalid",
            None,
        ),
        json.dumps({**status, "delete": None, "user": "ann"}): ("status", NOON),
    }
    parsed_lines = parse_feed_lines(
        frame("line string", [(line,) for line in expected])
    )
    lines = parsed_lines.select("line", "kind", "status.created_at")
    assert {
        row["line"]: (row["kind"], row["created_at"]) for row in to_records(lines)
    } == expected
