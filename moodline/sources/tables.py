"""Read input tables with their declared schemas from ``<data_dir>/<name>.parquet``, a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from moodline import schemas

BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def get_batch_limit_options(
    spark: SparkSession, bytes_per_core: int | None = None
) -> dict[str, int]:
    """Return file stream options that cap the micro-batch size in proportion to the cluster's core count."""
    return {
        "maxBytesPerTrigger": (bytes_per_core or BYTES_PER_CORE)
        * spark.sparkContext.defaultParallelism
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_core: int | None = None
) -> DataFrame:
    """Stream a table's files, oldest first, in size-limited micro-batches."""
    return _read_stream(
        spark, data_dir, name, get_batch_limit_options(spark, bytes_per_core)
    )


def stream_table_unlimited(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table with all available data in each micro-batch, for jobs that depend on row order.

    File modification times do not reflect row order, so splitting a backlog by them would change the result.
    """
    return _read_stream(spark, data_dir, name, {})


def stream_text_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream a directory's text files as ``line``, ``received_at`` (file modification time) and input ``split``."""
    split = struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    lines = spark.readStream.options(**get_batch_limit_options(spark)).text(directory)
    return lines.select("value", "_metadata.file_modification_time", split).toDF(
        "line", "received_at", "split"
    )


def _read_stream(
    spark: SparkSession, data_dir: str, name: str, options: dict[str, int]
) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).options(**options)
    # File streams require a directory or a glob. The braces turn the name into a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
