"""Persist size-bounded models as single-row Parquet tables. Any shared storage works, and loading executes no code."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def save_row(spark: SparkSession, path: str, schema: str, values: tuple) -> None:
    """Write the values to a new directory as a single-row Parquet table."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, values))], to_arrow_schema(spark_schema)
    )
    spark.createDataFrame(table, spark_schema).write.parquet(path)


def load_row(spark: SparkSession, path: str, schema: str) -> tuple:
    """Read the values written by ``save_row``. Raise ``ValueError`` unless the table has this schema and one row."""
    saved_df = spark.read.parquet(path)
    rows = saved_df.take(2) if saved_df.schema == StructType.fromDDL(schema) else []
    if len(rows) != 1:
        raise ValueError(
            f"{path} does not hold a model of this kind: one row of {schema}."
        )
    return rows[0]
