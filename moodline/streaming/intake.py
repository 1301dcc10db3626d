"""Streaming ingestion of raw feed lines into the statuses table that the collector reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.times import HOUR, window_start
from moodline.jobs.landing import classify_lines, rejected_lines, select_valid_statuses
from moodline.operators.rows import cached, repartition_if_small
from moodline.sources.folders import make_folder
from moodline.sources.store import KeyedTable, append_batch_once
from moodline.sources.tables import stream_table
from moodline.streaming.batches import Batch, start_batches

# Maps each intake log metric to the kind of line it counts.
_LINE_KIND_BY_METRIC = {
    "stored": "status",
    "malformed": "malformed",
    "invalid": "invalid",
    "notices": "notice",
    "keep_alives": "keep_alive",
}
_INTAKE_LOG_SCHEMA = "hour_start timestamp, batch string, kind string, lines bigint, oldest timestamp, newest timestamp"
# A generated sequence number is the batch ID followed by this many bits for the line's position in the batch.
_LINE_BITS = 36


class FeedIntake:
    """Parses each line once, into ``statuses.parquet``, ``rejected_lines.parquet`` and a log, all in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tallies = KeyedTable(
            spark,
            f"{folder}/intake_log",
            _INTAKE_LOG_SCHEMA,
            ("hour_start", "batch", "kind"),
            ("lines",),
        )

    def start(self, lines: DataFrame, interval: float | None = None) -> StreamingQuery:
        """Ingest rows from the ``feed_lines`` table or from ``stream_text_lines``, assigning ``seq`` to the latter."""
        return start_batches(
            lines, self._land, f"{self._folder}/checkpoints/intake", interval
        )

    def statuses(self) -> DataFrame:
        """Return the ingested statuses as a streaming DataFrame."""
        make_folder(self._spark, f"{self._folder}/statuses.parquet")
        return stream_table(self._spark, self._folder, "statuses")

    def hourly_log(self) -> DataFrame:
        """Return line counts by kind and the oldest and newest stored post timestamps for each arrival hour."""

        def col_if_kind(kind: str, column: str):
            return when(col("kind") == kind, col(column))

        return (
            self._tallies.read()
            .groupBy("hour_start")
            .agg(
                F.sum("lines").alias("lines"),
                *(
                    F.sum(col_if_kind(kind, "lines").otherwise(0)).alias(metric)
                    for metric, kind in _LINE_KIND_BY_METRIC.items()
                ),
                F.min(col_if_kind("status", "oldest")).alias("oldest_post"),
                F.max(col_if_kind("status", "newest")).alias("newest_post"),
            )
        )

    def _land(self, batch: Batch) -> None:
        lines = (
            repartition_if_small(batch.rows)
            if "seq" in batch.rows.columns
            else _add_sequence_numbers(batch)
        )
        with cached(classify_lines(lines)) as classified:
            append_batch_once(
                select_valid_statuses(classified),
                f"{self._folder}/statuses.parquet",
                batch.name,
            )
            append_batch_once(
                rejected_lines(classified).hint("rebalance"),
                f"{self._folder}/rejected_lines.parquet",
                batch.name,
            )
            grouped = classified.groupBy(
                window_start("received_at", HOUR), lit(batch.name), "kind"
            )
            metrics = grouped.agg(
                count("*"), F.min("status.created_at"), F.max("status.created_at")
            )
            self._tallies.upsert(metrics.toDF(*self._tallies.schema.names))
        batch.tidy([self._tallies])


def _add_sequence_numbers(batch: Batch) -> DataFrame:
    """Assign each line a ``seq`` ordered by batch, file and line. The numbering is deterministic across replays."""
    split_offset = F.sum("count").over(Window.orderBy("split")) - col("count")
    split_offsets = (
        batch.rows.groupBy("split")
        .count()
        .select("split", split_offset.alias("earlier"))
    )
    position_in_split = row_number().over(Window.partitionBy("split").orderBy("place"))
    numbered_lines = batch.rows.withColumn(
        "place", monotonically_increasing_id()
    ).withColumn("place", position_in_split)
    seq = col("earlier") + col("place") + (batch.number << _LINE_BITS)
    return numbered_lines.join(split_offsets, "split").select(
        seq.alias("seq"), "received_at", "line"
    )
