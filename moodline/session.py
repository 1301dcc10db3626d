"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, which prevents time range filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of posts, so it must be stored off-heap.
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the call site of every column operation takes several more calls to the JVM than the operation itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("moodline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for streams started in this context, unless a provider is already set."""
    provider_was_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if provider_was_unset:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, SETTINGS[_STATE_STORE_PROVIDER_KEY])
    try:
        yield
    finally:
        if provider_was_unset:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
