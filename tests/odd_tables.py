"""Small edge-case input tables with nulls, duplicates, ties, hot keys and malformed payloads.

All posts, accounts and corrupted messages are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline import schemas
from moodline.plans.inputs import DASHBOARD_PERIOD, PLACE_WOEID

LEXICON = {
    "good": 2.0,
    "great": 3.0,
    "love": 3.25,
    ":)": 1.5,
    "kind": 2.4,
    "meh": -0.1,
    "no": -1.2,
    "bad": -2.5,
    "hate": -2.75,
    "awful": -3.0,
    "super": 2.9,
    "XD": 2.1,
}
RULE_WORDS = [
    ("very", "booster", None),
    ("so", "booster", None),
    ("super", "booster", None),
    ("slightly", "dampener", None),
    ("not", "negator", None),
    ("never", "negator", None),
    ("without", "negator", None),
    ("good grief", "idiom", -1.6),
    ("lost the plot", "idiom", -2.7),
    ("great deal", "idiom", None),
]
EMOJI_NAMES = {"😀": "good grin", "❤": "love mark", "👎": "bad sign!"}

TAGS = [
    "#Cup",
    "#Cup",
    "#Cup",
    "#cup",
    "Big Fair",
    "St. Öl",
    "St. Öl",
    "#Cup ",
    "(Live",
    "",
    "😀",
    "\uffee",
]
NAMES = ["ann", "ANN", "ann", "bob", "cup_fan", "big fair", "d_1", "e", "f", "g"]
WORDS = [
    *LEXICON,
    *(term for term, _, _ in RULE_WORDS),
    *EMOJI_NAMES,
    *TAGS,
    *"GOOD BAD! VERY but BUT, isn't of at the game Game... stxöl fair big #big #CupDay ? ??? !! 'ok' x@y.z # @".split(),
    *'#a #b #c #d #e #f #É https://t.example/1 http://t.example @ann @Bob, @d_1 @e @zed " \\'.split(),
]
HASHTAG_CHAINS = ["#a #c1", "#c1 #c2 #c3", "#C3 #c4", "#apart #aside", "#alone"]
WORD_SEPARATORS = [" "] * 12 + [
    "",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "\u2028",
    "\x1f",
    "\x85",
    "\u200b",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"{}",
    b"[]",
    b"null",
    b"7",
    b'{"tweet_id": "1',
    b"{} x",
    b'{"tags":"\xff"}',
    b"hi",
]


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def write_table(
    data_dir, table_name: str, rows: list, part_name: str | None = None
) -> None:
    """Write tuples or dicts as a Parquet input table, or as one of its part files if ``part_name`` is given."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name]))
    path = data_dir / f"{table_name}.parquet"
    if part_name:
        path.mkdir(parents=True, exist_ok=True)
        path = path / f"{part_name}.parquet"
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list]:
        tables = {
            "lexicon": list(LEXICON.items()),
            "rule_words": list(RULE_WORDS),
            "emoji_names": list(EMOJI_NAMES.items()),
            "trend_lists": self.trend_lists(),
            "statuses": self.statuses(),
            "feed_lines": self.feed_lines(),
            "post_messages": self.messages("posts"),
            "scored_messages": self.messages("sentiment"),
            "offset_commits": self.commits(),
            "point_writes": self.writes(),
            "saved_views": self.views(),
            "rated_posts": [
                (n, self.maybe(self.text()), self.maybe(n % 9 - 4), n % 4 == 0)
                for n in range(80)
            ],
            "documents": [(n, self.maybe(self.text(n * 20))) for n in range(20)],
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def time(self) -> datetime:
        """Return a timestamp, usually near the dashboard's bounds, often on a window boundary, sometimes pre-epoch."""
        start = DASHBOARD_PERIOD.start
        stop = DASHBOARD_PERIOD.stop
        base_time = self.pick(
            start,
            start,
            start,
            start + timedelta(hours=6),
            stop,
            stop,
            datetime(1970, 1, 1, tzinfo=UTC),
        )
        steps = self.pick(self.random.randint(-4, 4), self.random.randint(-40, 80))
        return base_time + timedelta(
            seconds=30 * steps,
            microseconds=self.pick(0, 0, 0, 0, -1, 1, 999, 1000, 7_000_000),
        )

    def text(self, max_words: int = 10) -> str:
        return "".join(
            self.pick(*WORDS) + self.pick(*WORD_SEPARATORS)
            for _ in range(self.random.randint(0, max_words))
        )

    def trend_lists(self) -> list:
        def make_entries(names):
            return [{"name": name, "tweet_volume": self.maybe(7)} for name in names]

        initial_trends = self.random.sample(
            [
                "#Cup",
                "Big Fair",
                "St. Öl",
                "(Live",
                self.pick("#Cup", " ", None, "#CupDay"),
            ],
            5,
        )
        start = DASHBOARD_PERIOD.start
        rows = [
            (
                PLACE_WOEID,
                start - timedelta(minutes=1),
                make_entries([*initial_trends, "game"]),
            )
        ]
        for woeid in (PLACE_WOEID, 1, 2):
            for minutes in self.random.sample(range(40), 12):
                entries = make_entries(
                    self.pick(*TAGS, " ", None)
                    for _ in range(self.random.randint(0, 7))
                )
                rows.append(
                    (
                        woeid,
                        start + timedelta(minutes=minutes),
                        self.maybe([self.maybe(e) for e in entries]),
                    )
                )
        return rows + rows[::5]

    def statuses(self) -> list:
        popular_texts = [self.text() for _ in range(5)]
        rows = []
        for i in range(600):
            body = self.pick(
                self.text(),
                self.text(3),
                self.pick(*popular_texts),
                self.pick(*HASHTAG_CHAINS),
            )
            if self.random.random() < 0.3:
                body = f"RT @{self.pick(*NAMES)}: {body[: self.pick(0, 3, 9, 17, 99)]}{self.pick('', '…', '……')}"
            rows.append(
                {
                    "seq": i * 3 - 50,
                    "received_at": self.time(),
                    "id_str": self.maybe(str(self.pick(1, i, i, i // 2))),
                    "created_at": self.maybe(self.time()),
                    "text": self.maybe(body),
                    "truncated": self.pick(False, False, False, True, None),
                    "lang": self.pick("en", "en", "en", "en", "EN", "fr", None),
                    "user": self.maybe(
                        {
                            "id_str": self.maybe("9"),
                            "screen_name": self.maybe(self.pick(*NAMES)),
                        }
                    ),
                    "extended_tweet": self.maybe(
                        {"full_text": self.maybe(body + self.text())}
                    ),
                }
            )
        return rows

    def feed_lines(self) -> list:
        non_status_lines = [
            None,
            "",
            " \t",
            "<html>",
            '{"limit":{"track":3}}',
            '{"delete":0}',
            '{"limit":null}',
            '{"text":"cut',
            "[]",
        ]
        lines = []
        for status in self.statuses()[:150]:
            created_at = self.time().strftime(
                f"%a %b %d %H:%M:%S {self.pick('+0000', '-0330')} %Y"
            )
            fields = {
                **{
                    name: value
                    for name, value in status.items()
                    if name != "received_at"
                },
                "created_at": self.pick(
                    created_at,
                    created_at,
                    created_at,
                    None,
                    "just now",
                    "Fri Feb 30 12:00:05 +0000 2024",
                ),
                **self.pick(
                    {},
                    {},
                    {},
                    {"id_str": 12},
                    {"truncated": "true"},
                    {"user": "ann"},
                    {"lang": ["en", 1]},
                ),
            }
            lines.append(
                (
                    status["seq"],
                    status["received_at"],
                    self.pick(*[json.dumps(fields)] * 4, self.pick(*non_status_lines)),
                )
            )
        return lines

    def messages(self, topic: str) -> list:
        rows = []
        for i in range(500):
            event_time = self.time()
            post = {
                "tweet_id": self.pick("1", str(i), str(i), i // 2),
                "created_at": self.pick(
                    *[str(event_time)] * 4,
                    event_time.isoformat()[:-6],
                    f"{event_time:%FT%T}-05:00",
                    "soon",
                    5,
                ),
                "user_name": self.pick(*NAMES),
                "user_id": self.pick(*NAMES),
                "retweet": self.pick(True, False, False, False, "true", 1),
                "tweet_body": self.pick(
                    self.text(), self.text(), f"RT @{self.pick(*NAMES)}: {self.text(1)}"
                ),
                "tags": self.pick(*TAGS, ["a", "b"]),
                "score": self.pick(
                    *[str(self.score())] * 8,
                    self.score(),
                    "2.0E-4",
                    "NaN",
                    "",
                    "1.5",
                    True,
                ),
            }
            fields = {
                name: self.maybe(value)
                for name, value in post.items()
                if self.maybe(name)
            }
            value = json.dumps(
                fields, indent=self.pick(None, 2), ensure_ascii=self.pick(True, False)
            ).encode()
            value = self.pick(
                *[value] * 8,
                self.pick(*MALFORMED_PAYLOADS),
                self.pick(*rows)[5] if rows else None,
            )
            rows.append(
                (
                    topic,
                    self.pick(0, 0, 0, 0, 0, 1, 2, 3),
                    i + i // 90 * 40,
                    self.time(),
                    None,
                    value,
                )
            )
        return rows

    def commits(self) -> list:
        return [
            (
                i,
                self.pick("posts", "sentiment", "other"),
                self.pick(0, 1, 2, 4),
                self.pick(0, 99, 300, 900),
                self.time(),
            )
            for i in range(90)
        ]

    def score(self) -> float:
        return self.pick(
            0.0,
            0.05,
            -0.05,
            -0.2,
            -0.2,
            -1.0,
            1.0,
            *[round(self.random.uniform(-1, 0.8), 4)] * 5,
        )

    def writes(self) -> list:
        rows = [
            (
                0,
                DASHBOARD_PERIOD.stop,
                "sentiment",
                "alone",
                DASHBOARD_PERIOD.start,
                None,
                None,
                0.25,
                None,
            )
        ]
        for seq in range(1, 2500):
            event_time = self.time()
            written_at = event_time + timedelta(
                seconds=self.pick(0, 2, 2.5, 17, 300, 300.001, -300, -301, 200_000)
            )
            measurement = self.pick(*["sentiment"] * 9, "trial")
            ids = self.maybe(self.pick("1", "2", str(seq))), self.maybe(
                self.pick("hot", *NAMES, str(seq % 300))
            )
            rows.append(
                (
                    seq * 2,
                    written_at,
                    measurement,
                    self.pick(*TAGS),
                    event_time,
                    *ids,
                    self.score(),
                    self.pick(0, 1, 2, None),
                )
            )
        return rows + rows[::9] + [rows[7]] * 1000

    def views(self) -> list:
        return [
            (
                i,
                self.pick("score", "score", "retweet", "scroe"),
                self.pick(
                    None,
                    [],
                    [None],
                    ["#Cup", "#Cup", None],
                    ["nope", "Big Fair", "St. Öl"],
                ),
                self.time(),
                self.pick(-5, 0, 300, 3600, 604_800, 2_000_000_000),
                self.pick(0, 7, 60, 3600, 604_800),
                self.pick("mean", "count", "median", "last", "min", "max", "sum"),
            )
            for i in range(90)
        ]
