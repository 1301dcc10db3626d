"""Pipeline audits for dropped, mistagged, overwritten and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import audits
from moodline.plans import inputs
from moodline.sources.tables import read_table


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses that pass each stage between the feed and the point table, per hour."""
    return audits.compute_funnel(
        read_table(spark, data_dir, "statuses"), inputs.keywords(spark, data_dir)
    )


def tag_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trend's posts by match type: whole words in the body, a loose regex match, or another field."""
    return audits.tag_match_breakdown(
        read_table(spark, data_dir, "statuses"), inputs.keywords(spark, data_dir)
    )


def trend_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses shared by each pair of tracked trends, and how many are tagged with the higher-ranked one."""
    return audits.keyword_overlap(
        read_table(spark, data_dir, "statuses"), inputs.keywords(spark, data_dir)
    )


def overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the posts lost to (tag, time) key collisions in the point table and the effect on mean scores."""
    return audits.overwrite_loss(inputs.writes(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency from post creation to the point table write, per hour."""
    return audits.arrival_delays(inputs.writes(spark, data_dir))
