"""Corpus tables, stored as a file or directory at ``<data_dir>/<name>.parquet``. All columns are nullable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from moodline.sources.folders import estimate_read_cost

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
}

_FEW_SPLITS_BYTES = 32 << 20
_MAX_SHARES = 16
_NUM_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with the schema stored in its files, which has at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for expensive per-row processing, repartitioning a table too small to split across cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_small = (
        estimate_read_cost(spark, f"{data_dir}/documents.parquet") < _FEW_SPLITS_BYTES
    )
    return (
        docs.repartition(min(spark.sparkContext.defaultParallelism, _MAX_SHARES))
        if is_small
        else docs
    )


def is_held_out() -> Column:
    """Return whether the row is in the 25% of IDs excluded from all training. Null IDs are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD)
