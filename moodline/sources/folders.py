"""Helpers for the cluster's shared file system. Existing files are never modified or deleted."""

from __future__ import annotations

import json
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FILE_OPEN_COST_BYTES = 4 << 20


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder that every executor can reach, under the one that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/moodline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the rows to a scratch table and read them back, to truncate lineage and survive executor loss."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def estimate_read_cost(spark: SparkSession, path: str) -> int:
    """Estimate the cost of reading a path as its total size in bytes plus a fixed open cost per file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength() + summary.getFileCount() * _FILE_OPEN_COST_BYTES


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def reveal(spark: SparkSession, hidden: str, path: str) -> None:
    """Publish staged output atomically by renaming the ``hidden`` staging path to ``path``."""
    file_system, source = _resolve_hadoop_path(spark, hidden)
    if not file_system.rename(source, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not rename {hidden} to {path}.")


def write_metadata(spark: SparkSession, directory: str, metadata: dict) -> None:
    """Atomically write a small JSON metadata file that supersedes the earlier versions in the directory."""
    staging_path = f"{directory}/_{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(json.dumps(metadata).encode())
    latest_version = max(map(int, list_numbered_names(spark, directory)), default=0)
    reveal(spark, staging_path, f"{directory}/{numbered(latest_version + 1)}")


def read_metadata(spark: SparkSession, directory: str) -> dict:
    """Return the latest metadata in a directory, or an empty dict if there is none."""
    versions = list_numbered_names(spark, directory)
    if not versions:
        return {}
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{directory}/{versions[-1]}"
    )
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def list_numbered_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted numeric entry names in a directory, as produced by ``numbered``."""
    return [name for name in list_names(spark, path) if name.isdigit()]


def numbered(number: int) -> str:
    return f"{number:08d}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
