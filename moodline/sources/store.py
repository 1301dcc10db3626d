"""Parquet-backed table types maintained by the jobs.

Files are never modified in place, so a job that fails midway leaves a readable table and can safely be rerun.
On a cluster with a transactional table format, only these classes need to change to use its ``MERGE``.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from moodline.functions.times import HOUR, Period, Periods, utc_date, window_start
from moodline.operators.rows import latest, empty_dataframe
from moodline.sources import folders


def append_missing(df: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` is not already present in a plain Parquet directory.

    Files are staged and then moved into place. A plain append would also commit files left over from an aborted run.
    """
    spark = df.sparkSession
    if folders.exists(spark, path):
        df = df.join(spark.read.schema(df.schema).parquet(path), key, "left_anti")
    _move_files(spark, _write_staging_files(df, path), path)


def append_batch_once(df: DataFrame, path: str, batch_name: str) -> None:
    """Append a named batch to a plain Parquet directory without reading it. A retry only finishes a partial move."""
    staging_log = AppendLog(df.sparkSession, f"{path}/_batches", df.schema.toDDL())
    staging_log.append(df, batch_name)
    _move_files(df.sparkSession, f"{staging_log.path}/{batch_name}", path)


def _move_files(spark: SparkSession, staging_path: str, path: str) -> None:
    for name in folders.list_names(spark, staging_path):
        if name.endswith(".parquet"):
            folders.reveal(spark, f"{staging_path}/{name}", f"{path}/{name}")


def _write_staging_files(df: DataFrame, path: str) -> str:
    staging_path = f"{path}/_{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    return staging_path


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


class _TablePartition(NamedTuple):
    """A directory holding a version's ``rows`` or ``upserts`` for one day. ``day`` is empty in unpartitioned tables."""

    version: str
    kind: str
    day: str

    def may_hold(self, period: Period | Periods | None) -> bool:
        try:
            return period is None or period.touches(
                date.fromisoformat(self.day.removeprefix("date="))
            )
        except ValueError:
            return True


class SnapshotTable:
    """A versioned table that is overwritten in full.

    Each ``replace`` writes the next numbered version, and readers use the latest committed one. With ``dated_by``,
    rows are partitioned by that column's UTC ``date``, and reading a period prunes the other partitions without
    listing their files. Within a file, rows are sorted by ``clustered_by`` and then by time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str | None = None,
        clustered_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.dated_by = dated_by
        self.clustered_by = clustered_by
        self._newest_seen = 0

    def exists(self) -> bool:
        return self._current() is not None

    def replace(self, df: DataFrame) -> None:
        self._add_version(self._by_hour(df))

    def clear(self) -> None:
        if self.exists():
            self._add_version(empty_dataframe(self.spark, self.schema))

    def read(self, period: Period | Periods | None = None) -> DataFrame:
        return self._scan(self._own_parts(self._current(), "rows"), period)

    def manifest(self) -> dict:
        """Return the current version's manifest, which is empty unless a ``KeyedTable`` wrote the version."""
        return self._manifest(self._current())

    def _manifest(self, version: str | None) -> dict:
        return (
            folders.read_metadata(self.spark, f"{self.path}/{version}/manifest")
            if version
            else {}
        )

    def _newest(self) -> int:
        """Return the highest version number, whether committed or not.

        Streaming jobs create many versions, so they are listed once and later calls probe from the cached number.
        """
        version = self._newest_seen
        if not self._has(version):
            version = max(
                map(int, folders.list_numbered_names(self.spark, self.path)), default=0
            )
        while self._has(version + 1):
            version += 1
        self._newest_seen = version
        return version

    def _current(self) -> str | None:
        committed = (
            version
            for version in range(self._newest(), 0, -1)
            if self._has(version, "rows/_SUCCESS")
        )
        return next(map(folders.numbered, committed), None)

    def _has(self, version: int, subpath: str = "") -> bool:
        return folders.exists(
            self.spark, f"{self.path}/{folders.numbered(version)}/{subpath}"
        )

    def _next_folder(self) -> str:
        return f"{self.path}/{folders.numbered(self._newest() + 1)}"

    def _own_parts(self, version: str | None, *kinds: str) -> list[_TablePartition]:
        partitions = []
        for kind in kinds if version else ():
            path = f"{self.path}/{version}/{kind}"
            if self.dated_by:
                partitions += [
                    _TablePartition(version, kind, day)
                    for day in folders.list_names(self.spark, path)
                    if "=" in day
                ]
            elif folders.exists(self.spark, path):
                partitions.append(_TablePartition(version, kind, ""))
        return partitions

    def _folder(self, partition: _TablePartition) -> str:
        return "/".join((self.path, *partition)).rstrip("/")

    def _by_hour(self, df: DataFrame) -> DataFrame:
        if not self.dated_by:
            return df
        return df.withColumn("_hour", window_start(self.dated_by, HOUR)).hint(
            "rebalance", "_hour"
        )

    def _add_version(self, df: DataFrame) -> None:
        self._write(df, f"{self._next_folder()}/rows", "errorifexists")

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        df = _cast_to_schema(df, self.schema)
        if self.dated_by:
            df = df.withColumn("date", utc_date(self.dated_by))
            df = df.sortWithinPartitions("date", *self.clustered_by, self.dated_by)
        # The _SUCCESS marker identifies a committed version, so write it even if the cluster has disabled it.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path, mode, partitionBy="date" if self.dated_by else None)

    def _scan(
        self,
        partitions: Sequence[_TablePartition],
        period: Period | Periods | None = None,
    ) -> DataFrame:
        paths = [self._folder(part) for part in partitions if part.may_hold(period)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.filter(period.holds(self.dated_by)) if period else df


class KeyedTable(SnapshotTable):
    """A merge-on-read table that keeps the latest row per ``key``, as determined by the ``order`` columns.

    Upserts are idempotent and append-only, so their cost depends only on the rows being written.
    Reads deduplicate by key, and ``compact`` persists the result. The rows passed to a single ``replace`` or
    ``upsert`` must have unique keys; use ``settle`` to deduplicate them first.

    Each version has a manifest. It records the key and order columns, so that mismatches are rejected, and the
    partitions inherited from earlier versions, so that compaction rewrites only the days that need it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
        dated_by: str | None = None,
        clustered_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, dated_by, clustered_by)
        self.key = list(key)
        self.order = list(order)

    def upsert(self, df: DataFrame) -> None:
        if version := self._current():
            self._manifest(version)
            self._write(df, f"{self.path}/{version}/upserts", "append")
        else:
            self._add_version(df)

    def settle(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest row."""
        return latest(df.select(*self.schema.names), self.key, self.order)

    def compact(self) -> None:
        """Compact all days with upserts into a new version. No other job may write to the table concurrently."""
        partitions = self._parts()
        self._fold(
            partitions, {part.day for part in partitions if part.kind == "upserts"}
        )

    def compact_if_worthwhile(self) -> None:
        """Compact days whose upserts cost at least as much to read as their base rows, to limit write amplification."""
        partitions, costs = self._parts(), Counter()
        upsert_days = {part.day for part in partitions if part.kind == "upserts"}
        for part in partitions:
            if part.day in upsert_days:
                costs[part.day, part.kind] += folders.estimate_read_cost(
                    self.spark, self._folder(part)
                )
        self._fold(
            partitions,
            {day for day in upsert_days if costs[day, "upserts"] >= costs[day, "rows"]},
        )

    def superseded(self) -> list[str]:
        """Return the partition paths of earlier versions that are no longer referenced and can be expired."""
        current_version = self._current() or ""
        referenced = set(self._parts())
        old_versions = (
            version
            for version in folders.list_numbered_names(self.spark, self.path)
            if version < current_version
        )
        partitions = (
            part
            for version in old_versions
            for part in self._own_parts(version, "rows", "upserts")
        )
        return [self._folder(part) for part in partitions if part not in referenced]

    def read(
        self,
        period: Period | Periods | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the latest row per key. Only days with upserts are shuffled, after pruning unneeded columns."""
        columns = columns or self.schema.names
        partitions = [part for part in self._parts() if part.may_hold(period)]
        upsert_days = {part.day for part in partitions if part.kind == "upserts"}
        compacted_df = self._scan(
            [part for part in partitions if part.day not in upsert_days], period
        ).select(*columns)
        if not upsert_days:
            return compacted_df
        required_columns = dict.fromkeys((*self.key, *self.order, *columns))
        uncompacted_df = self._scan(
            [part for part in partitions if part.day in upsert_days], period
        ).select(*required_columns)
        return (
            latest(uncompacted_df, self.key, self.order)
            .select(*columns)
            .union(compacted_df)
        )

    def history(self, period: Period | Periods | None = None) -> DataFrame:
        """Return all stored rows, including superseded ones not yet removed by compaction."""
        return self._scan(self._parts(), period)

    def _manifest(self, version: str | None) -> dict:
        manifest = super()._manifest(version)
        if manifest and (manifest["key"], manifest["order"]) != (self.key, self.order):
            raise ValueError(
                f"The table at {self.path} has the key {manifest['key']} and the order {manifest['order']}."
            )
        return manifest

    def _parts(self) -> list[_TablePartition]:
        version = self._current()
        inherited = [
            _TablePartition(*part)
            for part in self._manifest(version).get("inherited", ())
        ]
        return inherited + self._own_parts(version, "rows", "upserts")

    def _fold(
        self, partitions: Sequence[_TablePartition], days: Collection[str]
    ) -> None:
        if days:
            compacted_df = self.settle(
                self._scan([part for part in partitions if part.day in days])
            )
            self._add_version(
                self._by_hour(compacted_df),
                [part for part in partitions if part.day not in days],
            )

    def _add_version(
        self, df: DataFrame, inherited: Sequence[_TablePartition] = ()
    ) -> None:
        manifest = self.manifest() | {
            "key": self.key,
            "order": self.order,
            "inherited": inherited,
        }
        version_dir = self._next_folder()
        folders.write_metadata(self.spark, f"{version_dir}/manifest", manifest)
        self._write(df, f"{version_dir}/rows", "errorifexists")


class AppendLog:
    """An append-only table of named batches. Appending a batch is atomic and idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def has(self, batch_name: str) -> bool:
        return folders.exists(self.spark, f"{self.path}/{batch_name}")

    def append(self, df: DataFrame, batch_name: str) -> None:
        if not self.has(batch_name):
            staging_path = _write_staging_files(
                _cast_to_schema(df, self.schema), self.path
            )
            folders.reveal(self.spark, staging_path, f"{self.path}/{batch_name}")

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read the named batch, or all batches if no name is given."""
        path = f"{self.path}/{batch_name}" if batch_name else self.path
        if not folders.exists(self.spark, path):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def stream(self, **options: object) -> DataFrame:
        if not folders.exists(self.spark, self.path):
            folders.make_folder(self.spark, self.path)
        return (
            self.spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, **options)
            .parquet(self.path)
        )
