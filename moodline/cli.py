"""Run the collector, scorer, loader, dashboard and reports from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import UTC, datetime

from moodline import commands
from moodline.functions.times import HOUR, MINUTE
from moodline.operators import explorer
from moodline.operators.points import NUMBER_FIELDS
from moodline.operators.statuses import ENGLISH
from moodline.plans import discover_queries
from moodline.plans.inputs import PLACE_WOEID
from moodline.session import build_session
from moodline.sources.catalog import WRITE_ORDER_COLUMNS
from moodline.sources.topics import START_POSITIONS
from moodline.streaming.batches import DEFAULT_INTERVAL
from moodline.streaming.live_dashboard import LIVE_WINDOW
from moodline.streaming.views import VIEW_NAMES

_VIEWS = (*VIEW_NAMES, "dashboard")


def _instant(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "--input": dict(required=True, help="folder of the input tables"),
    "--output": dict(required=True, help="folder for what the job writes"),
    "--table": dict(required=True, help="folder of the point table"),
    "--state": dict(
        required=True, help="folder for the job's checkpoint and quarantine"
    ),
    "--source": dict(
        required=True, help="topic to read: a folder or kafka://host:port/name"
    ),
    "--target": dict(
        required=True, help="topic to publish to: a folder or kafka://host:port/name"
    ),
    "--raw-topic": dict(help="address of the raw topic, if not in the output folder"),
    "--scored-topic": dict(
        help="address of the scored topic, if not in the output folder"
    ),
    "--start-at": dict(
        choices=START_POSITIONS,
        default="earliest",
        help="where the first run starts in the topic",
    ),
    "--commits": dict(
        help="folder with an offset_commits table whose positions to take over"
    ),
    "--interval": dict(
        type=float,
        default=DEFAULT_INTERVAL,
        help="seconds between batches (default %(default)s)",
    ),
    "--once": dict(action="store_true", help="handle what has arrived, then stop"),
    "--place": dict(
        type=int,
        default=PLACE_WOEID,
        help="id of the place whose trends to follow (default %(default)s)",
    ),
    "--keywords": dict(
        nargs="+", help="follow these, best first, instead of a place's trends"
    ),
    "--literal": dict(
        action="store_true",
        help="match keywords as plain text, not as regular expressions",
    ),
    "--languages": dict(
        nargs="+", default=ENGLISH, help="language codes to keep (default en)"
    ),
    "--strict-retweets": dict(
        action="store_true", help="flag only texts that start with 'RT @'"
    ),
    "--limit": dict(type=int, help="stop after this many posts"),
    "--special-cases": dict(
        action="store_true", help="also score idioms, 'no', 'least' and the like"
    ),
    "--word-lists": dict(
        help="folder of the lexicon, rule_words and emoji_names tables (default: built-in lists)"
    ),
    "--lexicon-file": dict(
        help="tab-separated or .parquet lexicon to use in place of the word lists' own"
    ),
    "--plain": dict(
        action="store_true",
        help="the input folder holds plain JSON-lines files, not tables",
    ),
    "--feed": dict(
        choices=("statuses", "feed_lines"),
        default="statuses",
        help="table to follow (default statuses)",
    ),
    "--lines": dict(help="folder of plain JSON-lines files to follow instead"),
    "--archive": dict(
        help="folder with a statuses table to backfill from before the first start"
    ),
    "--count": dict(
        choices=("points", "posts"),
        help="what a new point table keeps one row of (default points)",
    ),
    "--order": dict(
        choices=WRITE_ORDER_COLUMNS,
        help="which write is the last in a new point table (default feed)",
    ),
    "--live-panels": dict(
        action="store_true", help="keep the --views in the state folder"
    ),
    "--views": dict(
        nargs="+",
        choices=_VIEWS,
        default=_VIEWS,
        help="live panels to keep (default all)",
    ),
    "--window": dict(
        type=int,
        default=LIVE_WINDOW,
        help="seconds in a live dashboard window (default %(default)s)",
    ),
    "--range": dict(type=int, help="trailing seconds to cover (default: all time)"),
    "--panels": dict(
        required=True,
        help="the panels folder inside a loader's state or the application's output",
    ),
    "--view": dict(choices=_VIEWS, default="minutes"),
    "--tag-model": dict(help="saved tag model with which to load untagged posts too"),
    "--start": dict(
        type=_instant,
        help="ISO time, UTC unless it says otherwise (default: --past before the stop)",
    ),
    "--stop": dict(
        type=_instant, default="now", help="ISO time, excluded (default now)"
    ),
    "--past": dict(
        type=int,
        default=HOUR,
        help="seconds before the stop to show (default %(default)s)",
    ),
    "--every": dict(
        type=int, default=MINUTE, help="window width in seconds (default %(default)s)"
    ),
    "--tags": dict(nargs="*", default=[], help="trends to show"),
    "--histogram-tags": dict(
        nargs="*", help="trends that get a histogram, if not the same"
    ),
    "--field": dict(choices=NUMBER_FIELDS, default="score"),
    "--fn": dict(choices=explorer.AGGREGATE_FUNCTIONS, default="mean"),
    "--rows": dict(type=int, default=50, help="rows to print (default %(default)s)"),
    "--save-to": dict(help="new folder for the whole result, as Parquet"),
}
_TRIGGER_OPTIONS = ("--interval", "--once")
_TRACKING_OPTIONS = ("--place", "--keywords", "--literal", "--languages")
_SCORING_OPTIONS = ("--word-lists", "--lexicon-file", "--special-cases")
_SUBSCRIPTION_OPTIONS = ("--source", "--start-at", "--state", *_TRIGGER_OPTIONS)
_QUERY_OPTIONS = ("--table", "--tags", "--stop", "--past", "--every")
_LIVE_VIEW_OPTIONS = ("--count", "--views", "--window", "--range", "--tags")
_FEED_OPTIONS = ("--input", "--feed", "--lines", "--archive")
_COMMAND_OPTIONS = {
    commands.land: ("--input", "--plain", "--output", "--rows", *_TRIGGER_OPTIONS),
    commands.collect: (
        "--input",
        "--target",
        "--state",
        *_TRACKING_OPTIONS,
        "--strict-retweets",
        "--limit",
        *_TRIGGER_OPTIONS,
    ),
    commands.deduplicate: (*_SUBSCRIPTION_OPTIONS, "--target"),
    commands.score: (
        *_SUBSCRIPTION_OPTIONS,
        "--target",
        *_SCORING_OPTIONS,
        "--commits",
    ),
    commands.rescore: (*_SUBSCRIPTION_OPTIONS, "--target", *_SCORING_OPTIONS),
    commands.load: (
        *_SUBSCRIPTION_OPTIONS,
        "--commits",
        "--table",
        "--order",
        "--tag-model",
        "--live-panels",
        *_LIVE_VIEW_OPTIONS,
    ),
    commands.run: (
        *_FEED_OPTIONS,
        "--output",
        "--raw-topic",
        "--scored-topic",
        *_TRACKING_OPTIONS,
        *_SCORING_OPTIONS,
        *_LIVE_VIEW_OPTIONS,
        *_TRIGGER_OPTIONS,
    ),
    commands.watch: ("--input", "--output", *_LIVE_VIEW_OPTIONS, *_TRIGGER_OPTIONS),
    commands.show: (
        "--panels",
        "--view",
        "--tags",
        "--start",
        "--stop",
        "--range",
        "--rows",
    ),
    commands.tail: ("--source", "--start-at", "--rows", "--save-to", *_TRIGGER_OPTIONS),
    commands.tag_current: (
        "--input",
        "--output",
        "--place",
        "--languages",
        *_TRIGGER_OPTIONS,
    ),
    commands.link_retweets: ("--input", "--output", *_TRIGGER_OPTIONS),
    commands.close_minutes: ("--input", "--output", *_TRIGGER_OPTIONS),
    commands.backfill: (
        "--input",
        "--table",
        "--count",
        "--order",
        *_TRACKING_OPTIONS,
        *_SCORING_OPTIONS,
    ),
    commands.merge: ("--source", "--table", "--state"),
    commands.compact: ("--table",),
    commands.downsample: ("--table", "--output"),
    commands.dashboard: (*_QUERY_OPTIONS, "--start", "--histogram-tags", "--output"),
    commands.explore: (*_QUERY_OPTIONS, "--field", "--fn", "--rows"),
    commands.learn_polarity: ("--input", "--output"),
    commands.learn_lexicon: ("--input", "--output"),
    commands.learn_tags: ("--source", "--output"),
    commands.queries: (),
    commands.query: ("--input", "--rows", "--save-to"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="moodline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, options in _COMMAND_OPTIONS.items():
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.action(build_session(), args)
