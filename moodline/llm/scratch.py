"""Intermediate tables for large multi-step jobs that would run out of disk space without cleanup between steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodline.sources.folders import new_scratch_path

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables under ``spark.checkpoint.dir``. Each cuts the lineage, so a lost executor costs one step at most."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._paths: dict[DataFrame, str] = {}

    def save(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Delete its shuffle files and the table ``replacing``, if given."""
        path = new_scratch_path(self._spark, self._purpose)
        with self._freeing_shuffles():
            df.write.parquet(path, compression="zstd")
        if replacing is not None:
            stale_path = self._spark._jvm.org.apache.hadoop.fs.Path(
                self._paths.pop(replacing)
            )
            stale_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                stale_path, True
            )
        saved_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[saved_df] = path
        return saved_df

    @contextmanager
    def _freeing_shuffles(self) -> Iterator[None]:
        previous_value = self._spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
        try:
            yield
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
