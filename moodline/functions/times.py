"""Timestamp arithmetic based on the Unix epoch, so results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    pmod,
    regexp_replace,
    sequence,
    substring,
    timestamp_micros,
    timestamp_millis,
    transform,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_ISO_CLOCK = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
# Feed timestamp format: weekday, month, day, time, UTC offset and year.
_FEED_TIME = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) (\d\d) (\d\d:\d\d:\d\d) ([+-]\d{4}) (\d{4})\z"
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: datetime
    stop: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.stop.tzinfo is None:
            raise ValueError("A period's ends need a time zone.")
        if self.stop < self.start:
            raise ValueError("A period cannot stop before it starts.")

    @classmethod
    def of_micros(cls, start: int, stop: int) -> Period:
        """Build a period from epoch microseconds, clamped to the range of Python's ``datetime``."""
        min_micros, max_micros = (
            (bound.replace(tzinfo=UTC) - _EPOCH) // _MICROSECOND
            for bound in (datetime.min, datetime.max)
        )
        return cls(
            *(
                _EPOCH + min(max(bound, min_micros), max_micros) * _MICROSECOND
                for bound in (start, stop)
            )
        )

    def holds(self, time_col: str) -> Column:
        return (col(time_col) >= _timestamp_literal(self.start)) & (
            col(time_col) < _timestamp_literal(self.stop)
        )

    def touches(self, day: date) -> bool:
        """Check whether the period overlaps the given UTC date."""
        midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
        return self.start - midnight < timedelta(days=1) and midnight < self.stop


@dataclass(frozen=True)
class Periods:
    """The union of the time ranges in ``parts``."""

    parts: Sequence[Period]

    def holds(self, time_col: str) -> Column:
        if len(self.parts) < 2:
            return self.parts[0].holds(time_col) if self.parts else lit(False)
        # Build a balanced expression tree, since a long OR chain would nest too deeply.
        middle = len(self.parts) // 2
        return Periods(self.parts[:middle]).holds(time_col) | Periods(
            self.parts[middle:]
        ).holds(time_col)

    def touches(self, day: date) -> bool:
        return any(period.touches(day) for period in self.parts)


def _timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal via epoch microseconds.

    ``F.lit`` would use Java's legacy calendar and shift timestamps before 1582, such as zero-value ones, by days.
    """
    return timestamp_micros(lit((timestamp - _EPOCH) // _MICROSECOND))


def _seconds_to_micros(seconds: int | Column) -> Column:
    return lit(seconds).cast("bigint") * MICROS_PER_SECOND


def floor_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` down (toward negative infinity) to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def shift(timestamp: Column | str, seconds: int | Column) -> Column:
    return timestamp_micros(unix_micros(timestamp) + _seconds_to_micros(seconds))


def window_start(timestamp: Column | str, seconds: int | Column) -> Column:
    """Return the inclusive start of the epoch-aligned window of width ``seconds`` that contains ``timestamp``."""
    return timestamp_micros(
        floor_to(unix_micros(timestamp), _seconds_to_micros(seconds))
    )


def window_end(timestamp: Column | str, seconds: int | Column) -> Column:
    """Return the exclusive end of the epoch-aligned window of width ``seconds`` that contains ``timestamp``."""
    return timestamp_micros(
        floor_to(unix_micros(timestamp), _seconds_to_micros(seconds))
        + _seconds_to_micros(seconds)
    )


def windows_between(first: Column | str, last: Column | str, seconds: int) -> Column:
    """Return all window start times, from the window containing ``first`` through the one containing ``last``."""
    bounds = (
        unix_micros(window_start(timestamp, seconds)) for timestamp in (first, last)
    )
    return transform(
        sequence(*bounds, _seconds_to_micros(seconds)),
        lambda start: timestamp_micros(start),
    )


def truncate_to_millis(timestamp: Column | str) -> Column:
    return timestamp_millis(unix_millis(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def parse_iso_time(text: Column) -> Column:
    """Read '2024-03-08 12:00:05', with a space or T and an optional fraction and offset (else UTC), or give null."""
    text_with_offset = when(text.rlike(rf"{_ISO_CLOCK}{_ISO_OFFSET}\z"), text).when(
        text.rlike(rf"{_ISO_CLOCK}\z"), concat(text, lit("Z"))
    )
    return text_with_offset.try_cast("timestamp")


def parse_feed_time(text: Column) -> Column:
    """Read 'Fri Mar 08 12:00:05 +0000 2024', or give null."""
    month = find_in_set(substring(text, 5, 3), lit(_MONTHS))
    iso_text = regexp_replace(
        text, lit(_FEED_TIME), concat(lit("$5-"), month.cast("string"), lit("-$2 $3$4"))
    )
    return when(text.rlike(_FEED_TIME), iso_text).try_cast("timestamp")
