"""Topics: partitioned logs of unkeyed messages, backed by Kafka or a directory of Parquet files."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from moodline import schemas
from moodline.operators.delivery import POSITION_SCHEMA, end_positions, filter_unread
from moodline.sources.store import AppendLog
from moodline.sources.tables import get_batch_limit_options

KAFKA_SCHEME = "kafka://"
START_POSITIONS = ("earliest", "latest")
MESSAGES_PER_CORE = 500_000


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self, checkpoint: str, start: str = "earliest", whole_backlogs: bool = False
    ) -> DataFrame:
        """Stream the topic's messages. ``start`` applies only to the first run with a given ``checkpoint``.

        The micro-batch size limit scales with the cluster. With ``whole_backlogs``, each micro-batch contains all
        available messages, for jobs that depend on message order across partitions.
        """

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish rows of ``value``, ``headers``, ``partition`` and ``offset``. Kafka assigns the last two itself."""


class FolderTopic:
    """A directory-backed topic. Republishing a batch is a no-op, so delivery is exactly-once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._name = path.rstrip("/").rpartition("/")[2]
        self._log = AppendLog(spark, path, schemas.MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        return self._log.read()

    def stream(
        self, checkpoint: str, start: str = "earliest", whole_backlogs: bool = False
    ) -> DataFrame:
        messages = self._log.stream(
            **({} if whole_backlogs else get_batch_limit_options(self._spark))
        )
        start_offsets = AppendLog(self._spark, f"{checkpoint}/start", POSITION_SCHEMA)
        if _validate_start_position(start) == "latest":
            start_offsets.append(end_positions(self.read()), "latest")
        return (
            filter_unread(messages, start_offsets.read())
            if start_offsets.has("latest")
            else messages
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        envelope = {
            "topic": lit(self._name),
            "timestamp": current_timestamp(),
            "key": lit(None),
        }
        self._log.append(messages.withColumns(envelope), batch_name)


class KafkaTopic:
    """A topic accessed through Spark's Kafka connector. Replayed batches are resent, so delivery is at-least-once."""

    def __init__(
        self, spark: SparkSession, servers: str, name: str, connector: str = "kafka"
    ):
        self._spark = spark
        self._connector = connector
        self.read_options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": name,
            "includeHeaders": "true",
        }
        self.write_options = {"kafka.bootstrap.servers": servers, "topic": name}

    def read(self) -> DataFrame:
        return _to_messages(
            self._spark.read.format(self._connector).options(**self.read_options).load()
        )

    def stream(
        self, checkpoint: str, start: str = "earliest", whole_backlogs: bool = False
    ) -> DataFrame:
        num_cores = self._spark.sparkContext.defaultParallelism
        options = {
            **self.read_options,
            "startingOffsets": _validate_start_position(start),
            "minPartitions": num_cores,
        }
        # Topics have few partitions, so have the connector split them into tasks of bounded size.
        options["maxRecordsPerPartition"] = MESSAGES_PER_CORE
        if not whole_backlogs:
            options["maxOffsetsPerTrigger"] = MESSAGES_PER_CORE * num_cores
        return _to_messages(
            self._spark.readStream.format(self._connector).options(**options).load()
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        records = messages.select("value", "headers")
        records.write.format(self._connector).options(**self.write_options).mode(
            "append"
        ).save()


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or a directory-backed topic otherwise."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/name, not {address!r}.")
    return KafkaTopic(spark, servers, name)


def _validate_start_position(start: str) -> str:
    if start not in START_POSITIONS:
        raise ValueError(
            f"The start position must be one of {START_POSITIONS}, not {start!r}."
        )
    return start


def _to_messages(records: DataFrame) -> DataFrame:
    return records.withColumn("partition", col("partition").cast("bigint")).drop(
        "timestampType"
    )
