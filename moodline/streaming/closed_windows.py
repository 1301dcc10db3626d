"""Finalized per-minute aggregates computed with bounded state, for consumers that need append-only output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from moodline import schemas
from moodline.functions.times import MICROS_PER_SECOND, MINUTE, shift, window_end
from moodline.operators.panels import series_panel
from moodline.operators.points import filter_writes
from moodline.operators.rows import cached, latest
from moodline.sources.store import AppendLog
from moodline.streaming.batches import Batch, start_batches

_CLOSED_MINUTE_SCHEMA = "tag string, time timestamp, points bigint, mean_score double"
_OPEN_POINT_SCHEMA = "tag string, time timestamp, seq bigint, score double"


class ClosedMinuteAggregator:
    """Appends one row per tag and minute, rejecting writes made more than ``tolerance`` seconds from their event time.

    A window closes once the maximum event time is at least twice the tolerance past its end. If batches arrive in
    ``written_at`` order, as full backlogs do, no later write within the tolerance can fall in a closed window. Any that
    does is also rejected. A watermark would drop such writes silently, so open-window state is stored in a table.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance: int = 5 * MINUTE):
        self._tolerance = tolerance
        self._checkpoint = f"{folder}/checkpoint"
        self._minutes = AppendLog(spark, f"{folder}/minutes", _CLOSED_MINUTE_SCHEMA)
        self._set_aside = AppendLog(
            spark, f"{folder}/set_aside", schemas.POINT_WRITE_SCHEMA
        )
        self._open_after = AppendLog(spark, f"{folder}/open", _OPEN_POINT_SCHEMA)

    def start(self, writes: DataFrame, interval: float | None = None) -> StreamingQuery:
        return start_batches(
            filter_writes(writes), self._close, self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        return self._minutes.read()

    def read_set_aside(self) -> DataFrame:
        return self._set_aside.read()

    def open_after(self, batch_id: int) -> DataFrame:
        """Return the points in windows still open after a batch. This is the only state passed to the next batch."""
        return self._open_after.read(str(batch_id))

    def _close(self, batch: Batch) -> None:
        previous_state = self.open_after(batch.number - 1)
        is_on_time = col("written_at").between(
            shift("time", -self._tolerance), shift("time", self._tolerance)
        )
        is_accepted = coalesce(
            is_on_time & ~self._is_closed_by(previous_state), lit(False)
        )
        self._set_aside.append(batch.rows.filter(~is_accepted), batch.name)

        writes = previous_state.union(
            batch.rows.filter(is_accepted).select(*previous_state.columns)
        )
        with cached(latest(writes, ("time", "tag"), ("seq",))) as points:
            is_closed = self._is_closed_by(points)
            self._minutes.append(series_panel(points.filter(is_closed)), batch.name)
            self._open_after.append(
                points.filter(~is_closed).hint("rebalance"), str(batch.number)
            )

    def _is_closed_by(self, points: DataFrame) -> Column:
        """Return whether ``points`` close a row's window. The latest point's window is open, so it stays in state."""
        max_event_micros = lit(points.agg(F.max(unix_micros("time"))).first()[0])
        is_closed = (
            unix_micros(window_end("time", MINUTE))
            + 2 * self._tolerance * MICROS_PER_SECOND
            <= max_event_micros
        )
        return coalesce(is_closed, lit(False))
