"""CLI command handlers. Each function's name is the command name, and its docstring is the help text."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from moodline import schemas
from moodline.functions.keywords import Keyword
from moodline.functions.payloads import decode_utf8
from moodline.functions.times import Period
from moodline.jobs import backfill as backfilling
from moodline.jobs import summaries
from moodline.jobs.dashboard import Dashboard
from moodline.learning.polarity import PolarityModel
from moodline.learning.tags import TAG_MODEL_SCHEMA, fit_tag_model
from moodline.learning.valences import learn_valences
from moodline.operators import explorer, trends
from moodline.operators.delivery import filter_unread
from moodline.operators.messages import distinct_scored_posts
from moodline.operators.points import NUMBER_FIELDS, filter_writes, filter_by_tags
from moodline.operators.sentiment import Scorer
from moodline.plans import inputs, discover_queries
from moodline.sources.catalog import open_point_table, open_quarantine_table
from moodline.sources.folders import exists, new_scratch_path
from moodline.sources.lexicons import load_scorer
from moodline.sources.store import AppendLog, SnapshotTable, append_batch_once
from moodline.sources.tables import (
    read_table,
    stream_table_unlimited,
    stream_table,
    stream_text_lines,
)
from moodline.sources.topics import open_topic
from moodline.streaming.application import Application
from moodline.streaming.batches import Batch, await_all, start_batches
from moodline.streaming.closed_windows import ClosedMinuteAggregator
from moodline.streaming.collector import (
    CURRENT_TAG_SCHEMA,
    collect_up_to,
    start_collector,
    start_current_tagger,
)
from moodline.streaming.deduplicator import start_deduplicator
from moodline.streaming.intake import FeedIntake
from moodline.streaming.live_dashboard import LiveDashboard
from moodline.streaming.loader import Loader
from moodline.streaming.origins import OriginLinker
from moodline.streaming.scorer import start_rescorer, start_scorer
from moodline.streaming.views import MaterializedView, build_views


def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest statuses from the stream of raw feed lines and quarantine malformed records."""
    intake = FeedIntake(spark, args.output)
    lines = (
        stream_text_lines(spark, args.input)
        if args.plain
        else stream_table(spark, args.input, "feed_lines")
    )
    intake.start(lines, _get_trigger_interval(args)).awaitTermination()
    intake.hourly_log().orderBy(desc("hour_start")).show(args.rows)


def collect(spark: SparkSession, args: Namespace) -> None:
    """Track a place's top trends in the status feed and publish matching posts to the raw topic."""
    job_args = (
        _load_keywords(spark, args),
        open_topic(spark, args.target),
        f"{args.state}/checkpoint",
    )
    options = (args.languages, args.strict_retweets, _get_trigger_interval(args))
    if args.limit is None:
        start_collector(
            stream_table(spark, args.input, "statuses"), *job_args, *options
        ).awaitTermination()
    else:
        collect_up_to(
            args.limit,
            stream_table_unlimited(spark, args.input, "statuses"),
            *job_args,
            *options,
        )


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate one raw topic into another, keeping the first message for each post."""
    quarantine = open_quarantine_table(spark, f"{args.state}/quarantine")
    messages = _subscribe(spark, args, whole_backlogs=True)
    target = open_topic(spark, args.target)
    start_deduplicator(
        messages,
        target,
        quarantine,
        f"{args.state}/checkpoint",
        _get_trigger_interval(args),
    ).awaitTermination()


def score(spark: SparkSession, args: Namespace) -> None:
    """Clean and score posts from the raw topic and publish them to the scored topic."""
    start_scorer(
        _subscribe(spark, args),
        _load_scorer(spark, args),
        open_topic(spark, args.target),
        open_quarantine_table(spark, f"{args.state}/quarantine"),
        f"{args.state}/checkpoint",
        inputs.positions(spark, args.commits) if args.commits else None,
        _get_trigger_interval(args),
    ).awaitTermination()


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore posts from a scored topic and publish them to a new topic."""
    target = open_topic(spark, args.target)
    start_rescorer(
        _subscribe(spark, args),
        _load_scorer(spark, args),
        target,
        f"{args.state}/checkpoint",
        _get_trigger_interval(args),
    ).awaitTermination()


def load(spark: SparkSession, args: Namespace) -> None:
    """Upsert the scored topic into the point table."""
    loader = Loader(
        open_point_table(spark, args.table, _should_count_posts(args), args.order),
        f"{args.state}/checkpoint",
        views=(
            _build_live_views(spark, args, f"{args.state}/panels")
            if args.live_panels
            else ()
        ),
        tag_model=(
            SnapshotTable(spark, args.tag_model, TAG_MODEL_SCHEMA).read()
            if args.tag_model
            else None
        ),
    )
    quarantine = open_quarantine_table(spark, f"{args.state}/quarantine")
    messages = _subscribe(spark, args)
    if args.commits:
        messages = filter_unread(messages, inputs.positions(spark, args.commits))
    loader.start_on_messages(
        messages, quarantine, _get_trigger_interval(args)
    ).awaitTermination()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the intake, collector, scorer and loader together and keep the panels up to date."""
    views = _build_live_views(spark, args, f"{args.output}/panels")
    application = Application(
        spark,
        args.output,
        args.raw_topic,
        args.scored_topic,
        _should_count_posts(args),
        views,
    )
    keywords = _load_keywords(spark, args)
    scorer = _load_scorer(spark, args)
    if args.archive and not application.points.exists():
        archive = read_table(spark, args.archive, "statuses")
        backfilling.rebuild_points(
            archive, keywords, scorer, application.points, args.languages
        )
    feed = (
        stream_text_lines(spark, args.lines)
        if args.lines
        else stream_table(spark, args.input, args.feed)
    )
    await_all(
        application.start(
            feed, keywords, scorer, args.languages, _get_trigger_interval(args)
        )
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Update the panels from a stream of point writes."""
    point_table = open_point_table(
        spark, f"{args.output}/points", _should_count_posts(args)
    )
    loader = Loader(
        point_table,
        f"{args.output}/checkpoint",
        _build_live_views(spark, args, f"{args.output}/panels"),
    )
    loader.start_on_writes(
        stream_table(spark, args.input, "point_writes"), _get_trigger_interval(args)
    ).awaitTermination()


def show(spark: SparkSession, args: Namespace) -> None:
    """Print a live panel, newest rows first. Use --start or --range to limit it to a period ending at --stop."""
    panels_dir = _require_existing_path(spark, args.panels)
    start = args.start or args.range and args.stop - timedelta(seconds=args.range)
    view = {
        **build_views(spark, panels_dir),
        "dashboard": LiveDashboard.saved(spark, panels_dir),
    }[args.view]
    panel = view.read(period=Period(start, args.stop) if start else None)
    newest_first = [desc(name) for name, dtype in panel.dtypes if dtype == "timestamp"]
    filtered_panel = filter_by_tags(panel, args.tags) if args.tags else panel
    filtered_panel.orderBy(*newest_first, *panel.columns).show(
        args.rows, truncate=False
    )


def tail(spark: SparkSession, args: Namespace) -> None:
    """Print per-partition counts and the first messages of each micro-batch of a topic; --save-to saves them all."""
    checkpoint = (
        f"{args.save_to}/_checkpoint"
        if args.save_to
        else new_scratch_path(spark, "tail")
    )
    messages = open_topic(spark, args.source).stream(checkpoint, args.start_at)

    def process_batch(batch: Batch) -> None:
        aggregations = (
            count("*").alias("messages"),
            F.min("offset").alias("first"),
            F.max("offset").alias("last"),
        )
        for row in (
            batch.rows.groupBy("partition")
            .agg(*aggregations)
            .orderBy("partition")
            .toLocalIterator()
        ):
            print(
                f"partition {row.partition}: {row.messages} messages, offsets {row.first} to {row.last}"
            )
        batch.rows.show(args.rows, truncate=False)
        if args.save_to:
            append_batch_once(batch.rows, args.save_to, batch.name)

    decoded_messages = messages.select(
        "partition", "offset", decode_utf8(col("value")).alias("message")
    )
    start_batches(
        decoded_messages, process_batch, checkpoint, _get_trigger_interval(args)
    ).awaitTermination()


def tag_current(spark: SparkSession, args: Namespace) -> None:
    """Tag the status feed with a place's current trends as they change."""
    start_current_tagger(
        stream_table(spark, args.input, "statuses"),
        lambda: read_table(spark, args.input, "trend_lists"),
        args.place,
        AppendLog(spark, f"{args.output}/tagged", CURRENT_TAG_SCHEMA),
        f"{args.output}/checkpoint",
        args.languages,
        _get_trigger_interval(args),
    ).awaitTermination()


def link_retweets(spark: SparkSession, args: Namespace) -> None:
    """Link retweets in the feed to their original posts."""
    feed = stream_table(spark, args.input, "statuses")
    OriginLinker(spark, args.output).start(
        feed, _get_trigger_interval(args)
    ).awaitTermination()


def close_minutes(spark: SparkSession, args: Namespace) -> None:
    """Emit each trend's finalized one-minute windows once, and store late point writes separately."""
    writes = stream_table_unlimited(spark, args.input, "point_writes")
    ClosedMinuteAggregator(spark, args.output).start(
        writes, _get_trigger_interval(args)
    ).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the point table from archived statuses in one batch."""
    statuses = read_table(spark, args.input, "statuses")
    point_table = open_point_table(
        spark, args.table, _should_count_posts(args), args.order
    )
    backfilling.rebuild_points(
        statuses,
        _load_keywords(spark, args),
        _load_scorer(spark, args),
        point_table,
        args.languages,
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a backlog of scored messages into the point table."""
    quarantine = open_quarantine_table(spark, f"{args.state}/quarantine")
    backlog = open_topic(spark, args.source).read()
    merged = backfilling.merge_backlog(
        backlog, open_point_table(spark, args.table), quarantine
    )
    merged.groupBy("action").count().show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the point table's upserts into daily partitions and list obsolete directories. Stop the loader first."""
    point_table = open_point_table(spark, _require_existing_path(spark, args.table))
    point_table.compact()
    for path in point_table.superseded():
        print(path)


def downsample(spark: SparkSession, args: Namespace) -> None:
    """Write minute, hour and day summaries of the point table."""
    summaries.downsample(_read_numeric_fields(spark, args), args.output)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute and save all panels for a period. Includes all tags by default."""
    period = Period(args.start or args.stop - timedelta(seconds=args.past), args.stop)
    tags = args.tags or None
    histogram_tags = args.histogram_tags or args.tags or None
    Dashboard(spark, args.output).refresh(
        _read_numeric_fields(spark, args, period),
        period,
        tags,
        histogram_tags,
        args.every,
    )


def explore(spark: SparkSession, args: Namespace) -> None:
    """Print one field of the point table as a time series over a trailing period. Includes all tags by default."""
    view_row = (0, args.field, args.tags, args.stop, args.past, args.every, args.fn)
    view = spark.createDataFrame([view_row], schemas.SAVED_VIEW_SCHEMA)
    points = _read_numeric_fields(
        spark, args, Period(args.stop - timedelta(seconds=args.past), args.stop)
    )
    explorer.explore(points, view).drop("view_id").orderBy("tag", "time").show(
        args.rows, truncate=False
    )


def learn_polarity(spark: SparkSession, args: Namespace) -> None:
    """Train a polarity classifier on all rated posts and save it."""
    PolarityModel.fit(read_table(spark, args.input, "rated_posts")).save(args.output)


def learn_lexicon(spark: SparkSession, args: Namespace) -> None:
    """Learn word valences from all rated posts and save them as lexicon.parquet."""
    valences = learn_valences(read_table(spark, args.input, "rated_posts"))
    valences.select(col("word").alias("token"), "valence").write.parquet(
        f"{args.output}/lexicon.parquet"
    )


def learn_tags(spark: SparkSession, args: Namespace) -> None:
    """Train a model of word-trend associations on a scored topic and save it for the loader."""
    posts = distinct_scored_posts(open_topic(spark, args.source).read())
    SnapshotTable(spark, args.output, TAG_MODEL_SCHEMA).replace(fit_tag_model(posts))


def queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and print its first rows, or save the full result."""
    result = discover_queries()[args.name](spark, args.input)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.rows)


def _load_keywords(spark: SparkSession, args: Namespace) -> list[Keyword]:
    if args.keywords:
        return trends.build_validated_keywords(spark, args.keywords, args.literal)
    return trends.get_tracked_keywords(
        read_table(spark, args.input, "trend_lists"), args.place, literal=args.literal
    )


def _load_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    return load_scorer(spark, args.word_lists, args.special_cases, args.lexicon_file)


def _subscribe(
    spark: SparkSession, args: Namespace, whole_backlogs: bool = False
) -> DataFrame:
    return open_topic(spark, args.source).stream(
        f"{args.state}/checkpoint", args.start_at, whole_backlogs
    )


def _should_count_posts(args: Namespace) -> bool | None:
    return None if args.count is None else args.count == "posts"


def _build_live_views(
    spark: SparkSession, args: Namespace, panels_dir: str
) -> list[MaterializedView]:
    views = {
        **build_views(spark, panels_dir),
        "dashboard": LiveDashboard(
            spark, panels_dir, args.window, args.range, args.tags
        ),
    }
    # The totals and alerts views depend on the minutes view.
    required_names = (
        {*args.views, "minutes"} if {"totals", "alerts"} & {*args.views} else args.views
    )
    return [view for name, view in views.items() if name in required_names]


def _get_trigger_interval(args: Namespace) -> float | None:
    return None if args.once else args.interval


def _read_numeric_fields(
    spark: SparkSession, args: Namespace, period: Period | None = None
) -> DataFrame:
    point_table = open_point_table(spark, _require_existing_path(spark, args.table))
    return filter_writes(
        point_table.read(period, ("measurement", "tag", "time", *NUMBER_FIELDS))
    )


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or exit if it does not exist. A missing table reads as empty, which would hide a typo."""
    if not exists(spark, path):
        raise SystemExit(f"There is nothing at {path}.")
    return path
