"""End-to-end CLI tests that run commands in sequence, as a user would."""

import pytest

from moodline.cli import build_parser
from moodline.jobs.dashboard import Dashboard
from moodline.learning.polarity import PolarityModel
from moodline.operators.points import POINT_COLUMNS
from moodline.plans import (
    collection_sql,
    dashboard_sql,
    live_sql,
    discover_queries,
    series_sql,
    topics_sql,
)
from moodline.sources import tables
from moodline.sources.catalog import open_point_table
from moodline.sources.store import AppendLog
from moodline.sources.topics import FolderTopic
from moodline.streaming.closed_windows import ClosedMinuteAggregator
from moodline.streaming.collector import CURRENT_TAG_SCHEMA
from moodline.streaming.live_dashboard import LiveDashboard
from moodline.streaming.origins import OriginLinker
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.odd_tables import write_table


@pytest.fixture
def moodline(spark, small_data, tmp_path):
    def run(command: str) -> None:
        args = build_parser().parse_args(
            [arg.format(data=small_data, out=tmp_path) for arg in command.split()]
        )
        args.action(spark, args)

    return run


def test_staged_run_full_pipeline_and_backfill_produce_same_results(
    spark, moodline, small_data, tmp_path, capsys
):
    moodline("collect --input {data} --target {out}/raw --state {out}/collector --once")
    moodline(
        "score --source {out}/raw --target {out}/scored --word-lists {data} --state {out}/scorer --once"
    )
    moodline(
        "load --source {out}/scored --table {out}/points --state {out}/loader --live-panels --once"
    )
    moodline("compact --table {out}/points")
    moodline("run --input {data} --word-lists {data} --output {out}/live --once")
    moodline("backfill --input {data} --word-lists {data} --table {out}/rebuilt")
    staged_df, *other_dfs = (
        open_point_table(spark, str(tmp_path / name)).read(columns=POINT_COLUMNS)
        for name in ("points", "live/points", "rebuilt")
    )
    for other_df in other_dfs:
        assert_same_rows(staged_df, other_df)

    outputs = []
    for job in ("loader", "live"):
        moodline(f"show --panels {{out}}/{job}/panels --view totals --tags Velmorra")
        outputs.append(capsys.readouterr().out)
    assert "Velmorra" in outputs[0] and outputs[0] == outputs[1]

    moodline(
        "show --panels {out}/live/panels --view dashboard --stop 2024-03-10 --range 86400 --rows 999"
    )
    stdout = capsys.readouterr().out
    assert (
        "score_histogram" in stdout
        and "2024-03-09" in stdout
        and "2024-03-08 1" not in stdout
    )

    moodline("dashboard --table {out}/points --output {out}/panels --start 2024-03-01")
    panel_tags_df = (
        Dashboard(spark, str(tmp_path / "panels"))
        .read()
        .select("panel", "tag")
        .distinct()
    )
    tag_counts_df = panel_tags_df.groupBy("panel").count()
    assert [count for _, count in to_sorted_tuples(tag_counts_df)] == [
        staged_df.select("tag").distinct().count()
    ] * 4

    moodline(
        "dashboard --table {out}/points --output {out}/panels --start 2024-03-01 --tags Velmorra"
    )
    expected_sql = f"SELECT time, mean_score AS value FROM ({series_sql.FEED_SENTIMENT}) WHERE tag = 'Velmorra'"
    panel_df = Dashboard(spark, str(tmp_path / "panels")).read("trend_sentiment")
    assert_same_rows(
        panel_df.select("time", "value"), run_sql(expected_sql, small_data)
    )


def test_collects_limited_posts_from_landed_feed_lines(spark, moodline, tmp_path):
    moodline("land --input {data} --output {out} --once")
    moodline(
        "collect --input {out} --keywords the --limit 4 --target {out}/raw --state {out}/collector --once"
    )
    moodline(
        "deduplicate --source {out}/raw --target {out}/firsts --state {out}/deduplicator --once"
    )
    moodline("tail --source {out}/firsts --once")
    assert FolderTopic(spark, str(tmp_path / "firsts")).read().count() == 4


def test_tail_counts_and_saves_all_messages(spark, moodline, tmp_path, capsys):
    write_table(
        tmp_path,
        "post_messages",
        [("posts", offset % 3, offset, None, None, b"text") for offset in range(90)],
    )
    moodline(
        "tail --source {out}/post_messages.parquet --rows 5 --save-to {out}/all --once"
    )
    assert "partition 2: 30 messages, offsets 2 to 89" in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "all")).filter("message = 'text'").count()
        == 90
    )


def test_order_sensitive_jobs_are_independent_of_batch_size_limit(
    spark, moodline, odd_rows, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BYTES_PER_CORE", 1)
    for table_name in ("statuses", "trend_lists", "post_messages", "point_writes"):
        for part in range(3):
            write_table(tmp_path, table_name, odd_rows[table_name][part::3], str(part))
    moodline("close-minutes --input {out} --output {out}/closed --once")
    moodline(
        "collect --input {out} --limit 20 --target {out}/raw --state {out}/a --once"
    )
    moodline(
        "deduplicate --source {out}/post_messages.parquet --target {out}/firsts --state {out}/b --once"
    )

    assert_same_rows(
        ClosedMinuteAggregator(spark, f"{tmp_path}/closed").read(),
        run_sql(live_sql.CLOSED_MINUTES, odd_data),
    )
    offset_sql_by_topic = {
        "raw": f"seq FROM ({collection_sql.FIRST_POSTS})",
        "firsts": f'"offset" FROM ({topics_sql.FIRST_DELIVERIES})',
    }
    for topic, sql_fragment in offset_sql_by_topic.items():
        published_df = FolderTopic(spark, f"{tmp_path}/{topic}").read().select("offset")
        assert to_sorted_tuples(published_df) == to_sorted_tuples(
            run_sql(f"SELECT {sql_fragment}", odd_data)
        )


def test_rescore_merge_downsample_and_explore_historical_data(moodline, capsys):
    moodline(
        "rescore --source {data}/scored_messages.parquet --target {out}/new --word-lists {data} --state {out}/a --once"
    )
    moodline("merge --source {out}/new --table {out}/points --state {out}/b")
    moodline("downsample --table {out}/points --output {out}/summaries")
    moodline(
        "explore --table {out}/points --tags Velmorra --stop 2024-03-11 --past 604800 --every 86400 --fn count"
    )
    stdout = capsys.readouterr().out
    assert "inserted" in stdout and "Velmorra" in stdout


def test_auxiliary_streams_match_reference_sql(spark, moodline, small_data, tmp_path):
    moodline("tag-current --input {data} --output {out}/a --once")
    moodline("link-retweets --input {data} --output {out}/b --once")
    moodline("close-minutes --input {data} --output {out}/c --once")
    moodline(
        "watch --input {data} --output {out}/d --views dashboard --count posts --range 3600 --once"
    )
    outputs = {
        live_sql.PAST_HOUR_DASHBOARD: LiveDashboard.saved(
            spark, f"{tmp_path}/d/panels"
        ),
        collection_sql.CURRENT_TAGS: AppendLog(
            spark, f"{tmp_path}/a/tagged", CURRENT_TAG_SCHEMA
        ),
        live_sql.RETWEET_ORIGINS: OriginLinker(spark, f"{tmp_path}/b"),
        live_sql.CLOSED_MINUTES: ClosedMinuteAggregator(spark, f"{tmp_path}/c"),
    }
    for expected_sql, output in outputs.items():
        assert_same_rows(output.read(), run_sql(expected_sql, small_data))


def test_scorer_and_loader_use_trained_models(spark, moodline, small_data, tmp_path):
    moodline("learn-polarity --input {data} --output {out}/polarity")
    moodline("learn-lexicon --input {data} --output {out}")
    moodline("learn-tags --source {data}/scored_messages.parquet --output {out}/tags")
    moodline(
        "rescore --source {data}/scored_messages.parquet --target {out}/new --lexicon-file {out}/lexicon.parquet "
        "--state {out}/a --once"
    )
    moodline(
        "load --source {out}/new --table {out}/points --tag-model {out}/tags --state {out}/b --once"
    )
    assert PolarityModel.load(f"{tmp_path}/polarity").pipeline.stages
    points_df = open_point_table(spark, f"{tmp_path}/points").read()
    assert (
        points_df.filter("score <> 0").count()
        > run_sql(series_sql.TOPIC_POINTS, small_data).num_rows
    )


def test_saves_builtin_query_result(spark, moodline, small_data, tmp_path):
    moodline("query total_count --input {data} --save-to {out}/totals")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "totals")),
        run_sql(dashboard_sql.TOTALS, small_data),
    )


def test_missing_table_exits_with_error(moodline):
    with pytest.raises(SystemExit, match="nothing at .*misspelt"):
        moodline("explore --table {out}/misspelt")


def test_all_builtin_queries_are_documented_and_listed(moodline, capsys):
    assert all(query.__doc__ for query in discover_queries().values())
    moodline("queries")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
