"""Helpers for running streaming queries with ``foreachBatch``.

Every job takes an ``interval``: the trigger interval in seconds, or None to process the available data and stop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodline.sources.store import KeyedTable

DEFAULT_INTERVAL = 5.0
# Number of batches between compaction checks: five minutes at the default interval.
CLEANUP_INTERVAL = 60

_POLL_SECONDS = 1
_SINGLE_BATCH_INTERVAL = 1e9


@dataclass(frozen=True)
class Batch:
    """A micro-batch. A replay after a failure has the same rows, ``number`` and ``name``.

    The name includes the query ID, so batches from a new checkpoint are not mistaken for replays.
    """

    rows: DataFrame
    number: int
    name: str

    def tidy(
        self, tables: Iterable[KeyedTable], every_n_batches: int = CLEANUP_INTERVAL
    ) -> None:
        """Compact the tables that need it, once per ``every_n_batches`` batches."""
        if (self.number + 1) % every_n_batches == 0:
            for table in tables:
                table.compact_if_worthwhile()


def build_stream_writer(
    stream: DataFrame, checkpoint: str, interval: float | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{round(interval * 1000)} milliseconds")


def start_batches(
    stream: DataFrame,
    batch_handler: Callable[[Batch], None],
    checkpoint: str,
    interval: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id:010d}"))

    return (
        build_stream_writer(stream, checkpoint, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def run_one_batch(start_query: Callable[[float], StreamingQuery]) -> None:
    """Start a query with a very long trigger interval and stop it after the first batch, even if data remains."""
    query = start_query(_SINGLE_BATCH_INTERVAL)
    await_all(
        [query],
        until=lambda: not query.status["isTriggerActive"]
        and "Waiting" in query.status["message"],
    )


def await_all(
    queries: Sequence[StreamingQuery], until: Callable[[], bool] = lambda: False
) -> None:
    """Wait until all queries terminate or ``until`` returns True. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running and not until():
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
