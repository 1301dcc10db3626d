"""UDF and broadcast helpers for processing text with Python in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_text_udf(
    func: Callable[..., object], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes (empty for null) and the corresponding values of ``extra_cols``.

    Texts are transferred in Arrow batches and converted to Python objects one at a time.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    text_bytes = coalesce(text.cast("string"), lit("")).cast("binary")
    return arrow_udf(apply, spark_type)(text_bytes, *extra_cols)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    """Serializes a value with cloudpickle, because broadcasts use plain pickle, which stores classes by reference."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
