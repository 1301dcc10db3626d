"""Schemas, keys and storage layout of the tables shared across jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodline import schemas
from moodline.sources import folders
from moodline.sources.store import KeyedTable, SnapshotTable

POINT_KEY = ("time", "tag", "measurement")
POST_KEY = (*POINT_KEY, "tweet_id")
WRITE_ORDER_COLUMNS = {
    "feed": ("era", "seq", "delivered", "partition", "offset"),
    "delivery": ("era", "delivered", "partition", "offset"),
}

_STORED_POINT_SCHEMA = f"{schemas.POINT_SCHEMA}, era int, seq bigint, delivered timestamp, partition bigint, offset bigint"


class PointTable(KeyedTable):
    """Time series table in which a write with a higher ``era`` (write generation) overrides any with a lower one.

    Backfilled points have era 0. Each merge gets its own era, between those of the loader's preceding and
    subsequent writes.
    """

    def era(self) -> int:
        """Return the loader's current era. It changes on every backfill or merge, signaling views to recompute."""
        return folders.read_metadata(self.spark, f"{self.path}/eras").get("live", 1)

    def claim_era(self) -> int:
        """Reserve and return an era higher than all previous ones, for a write that bypasses the loader."""
        reserved_era = self.era() + 1
        folders.write_metadata(
            self.spark, f"{self.path}/eras", {"live": reserved_era + 1}
        )
        return reserved_era


def open_point_table(
    spark: SparkSession,
    path: str,
    per_post: bool | None = None,
    order: str | None = None,
) -> PointTable:
    """Open the table of the latest write per measurement, tag and time. ``per_post`` adds ``tweet_id`` to the key.

    With ``order='feed'``, the status with the highest ``seq`` wins; messages without a ``seq`` sort first, in
    delivery order. ``order='delivery'`` ignores ``seq`` and suits topics that mix messages with and without it.

    Both options are persisted, and conflicting values are rejected. New tables default to the point key and feed order.
    """
    manifest = SnapshotTable(spark, path, _STORED_POINT_SCHEMA).manifest()
    key = {None: manifest.get("key", POINT_KEY), False: POINT_KEY, True: POST_KEY}[
        per_post
    ]
    order_columns = (
        WRITE_ORDER_COLUMNS[order]
        if order
        else manifest.get("order", WRITE_ORDER_COLUMNS["feed"])
    )
    return PointTable(
        spark, path, _STORED_POINT_SCHEMA, key, order_columns, dated_by="time"
    )


def open_minute_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of point counts and score totals per tag and minute. Recomputed rows get a higher ``revision``."""
    schema = "tag string, start timestamp, points bigint, units double, revision bigint"
    return KeyedTable(
        spark, path, schema, ("tag", "start"), ("revision",), dated_by="start"
    )


def open_quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of rejected messages, with their raw payloads and the rejection reason in ``status``."""
    schema = "topic string, partition bigint, offset bigint, timestamp timestamp, status string, value binary"
    return KeyedTable(
        spark, path, schema, ("topic", "partition", "offset"), ("timestamp",)
    )
