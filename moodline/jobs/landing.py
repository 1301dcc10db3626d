"""Ingest raw feed lines into the statuses table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from moodline.operators.statuses import parse_feed_lines
from moodline.sources.folders import materialize
from moodline.sources.store import append_missing

REJECTED_KINDS = ("malformed", "invalid")


def land_feed(lines: DataFrame, statuses_path: str, quarantine_path: str) -> DataFrame:
    """Store valid statuses, quarantine malformed and invalid lines, and return every line's ``kind`` and ``status``.

    Lines stored by an earlier run are skipped, so the collector can use the table as a streaming source.
    """
    classified_lines = materialize(classify_lines(lines), "feed")
    append_missing(select_valid_statuses(classified_lines), statuses_path, "seq")
    append_missing(rejected_lines(classified_lines), quarantine_path, "seq")
    return classified_lines.drop("line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` and ``status`` columns, keeping the raw text only for rejected lines."""
    return parse_feed_lines(lines).withColumn(
        "line", when(col("kind").isin(*REJECTED_KINDS), col("line"))
    )


def select_valid_statuses(classified_lines: DataFrame) -> DataFrame:
    return classified_lines.filter(col("kind") == "status").select(
        "seq", "received_at", "status.*"
    )


def rejected_lines(classified_lines: DataFrame) -> DataFrame:
    return classified_lines.filter(col("kind").isin(*REJECTED_KINDS)).select(
        "seq", "received_at", "kind", "line"
    )
