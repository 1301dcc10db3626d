"""Polarity classes, and mean scores that are deterministic regardless of partitioning or batching.

Scores have four decimal places. Scaled to fixed-point ten-thousandths ("units") they are integers, which sum exactly
as doubles in any order, so partial sums can be merged and subtracted without floating-point drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when

UNITS_PER_SCORE = 10_000.0
NEUTRAL_BAND = 0.05
POLARITIES = ("positive", "neutral", "negative")


def score_units(score_col: str = "score") -> Column:
    """Scale the score to units, preserving the fractional part if it has more than four decimal places."""
    scaled = col(score_col) * UNITS_PER_SCORE
    return when(
        rint(scaled) / UNITS_PER_SCORE == col(score_col), rint(scaled)
    ).otherwise(scaled)


def score_to_units(score_col: str = "score") -> Column:
    """Round the score to four decimal places and scale it to units.

    Decimal rounding is slow, so it is applied only to the few scores that need it.
    """
    nearest = rint(col(score_col) * UNITS_PER_SCORE)
    rounded = rint(F.round(score_col, 4) * UNITS_PER_SCORE)
    return when(nearest / UNITS_PER_SCORE == col(score_col), nearest).otherwise(rounded)


def mean_of_units(total_units: Column, count: Column) -> Column:
    """Return the mean of ``count`` scores that sum to ``total_units``, or null if ``count`` is zero."""
    return try_divide(total_units, count * UNITS_PER_SCORE)


def mean_score(score_col: str = "score") -> Column:
    """Return an aggregate expression for the mean of the non-null scores."""
    return mean_of_units(F.sum(score_units(score_col)), F.count(score_col))


def count_and_units(count_alias: str) -> list[Column]:
    """Return aggregate expressions for the row count, as ``count_alias``, and the total score, as ``units``."""
    return [F.count("*").alias(count_alias), F.sum(score_units()).alias("units")]


def polarity(score: Column) -> Column:
    """Classify a score as 'positive' (>= 0.05), 'negative' (<= -0.05) or 'neutral'. Null scores return null."""
    return (
        when(score >= NEUTRAL_BAND, "positive")
        .when(score <= -NEUTRAL_BAND, "negative")
        .when(score.isNotNull(), "neutral")
    )
