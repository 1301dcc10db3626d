"""Ridge regression on sets of terms. Weights are stored in a DataFrame, so the vocabulary can be any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from moodline.sources.folders import materialize

# Constant term added to every example. Its weight is the intercept, which is not regularized.
_INTERCEPT = ""


def fit_ridge(
    examples: DataFrame,
    penalty: float,
    tolerance: float = 0.02,
    uses_per_shard: int = 100_000,
) -> DataFrame:
    """Fit a ``weight`` per ``term`` so that the sum over an example's distinct ``terms`` approximates its ``label``.

    Solves the normal equations by conjugate gradient with a Jacobi (diagonal) preconditioner, until the relative
    residual is within ``tolerance``. Each iteration runs two joins and materializes the result. To avoid join skew,
    occurrences of a frequent term are salted into shards and the term's value is replicated to each shard.
    """
    indexed_examples = materialize(
        examples.withColumn("example", monotonically_increasing_id()), "examples"
    )
    centered_label = col("label") - indexed_examples.agg(avg("label")).scalar()
    term = explode(array_append("terms", _INTERCEPT))
    occurrences = indexed_examples.select(
        "example", centered_label.alias("label"), term.alias("term")
    )
    term_penalty = when(col("term") == _INTERCEPT, 0.0).otherwise(float(penalty))
    state = occurrences.groupBy("term").agg(
        (floor(count("*") / uses_per_shard) + 1).alias("shards"),
        term_penalty.alias("penalty"),
        (count("*") + term_penalty).alias("scale"),
        lit(0.0).alias("weight"),
        F.sum("label").alias("residual"),
        lit(0.0).alias("direction"),
    )
    state = materialize(state, "weights")
    shard = pmod(xxhash64("example"), "shards") + 1
    occurrences = materialize(
        occurrences.join(state, "term").select("example", "term", shard.alias("shard")),
        "uses",
    )

    residual, direction, matvec, diagonal = map(
        col, ("residual", "direction", "image", "scale")
    )
    initial_error = error = state.agg(F.sum(residual**2 / diagonal)).first()[0] or 0.0
    beta = 0.0
    while error > tolerance**2 * initial_error:
        state = state.withColumn("direction", residual / diagonal + beta * direction)
        state = materialize(_apply_normal_matrix(state, occurrences), "weights")
        products = (
            direction * matvec,
            residual * matvec / diagonal,
            matvec**2 / diagonal,
        )
        curvature, residual_dot_matvec, matvec_norm_sq = state.agg(
            *map(F.sum, products)
        ).first()
        step_size = error / curvature
        updates = {
            "weight": col("weight") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("image")
        beta = 1 - (2 * residual_dot_matvec - step_size * matvec_norm_sq) / curvature
        error *= beta
    return state.filter(col("term") != _INTERCEPT).select("term", "weight")


def _apply_normal_matrix(state: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add ``image``, the matrix-vector product X'X d + penalty * d for the search direction d."""
    replicated = state.select(
        "term", "direction", explode(sequence(lit(1), "shards")).alias("shard")
    )
    predicted = F.sum("direction").over(Window.partitionBy("example"))
    sums = (
        occurrences.join(replicated, ["term", "shard"])
        .withColumn("predicted", predicted)
        .groupBy("term")
        .sum("predicted")
    )
    joined = state.join(sums.toDF("term", "image"), "term")
    return joined.withColumn("image", col("image") + col("penalty") * col("direction"))
