"""Tests for KafkaTopic using a file-backed fake connector, so no broker is required."""

import pickle
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from moodline.operators.messages import POST_FIELDS, encode_posts, parse_posts
from moodline.plans.steps import flatten_status
from moodline.sources.topics import MESSAGES_PER_CORE, KafkaTopic
from moodline.streaming.batches import start_batches
from tests.compare import assert_same_rows, to_sorted_tuples

CONNECTOR_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
    "headers array<struct<key: string, value: binary>>"
)


def make_fake_connector(storage_dir):
    """Build a fake Kafka data source. The classes are local so they are pickled by value for Spark's Python workers."""

    def load_records(options):
        paths = sorted(
            storage_dir.glob(
                f"{options['kafka.bootstrap.servers']}-{options['subscribe']}-*"
            )
        )
        records = [
            record for path in paths for record in pickle.loads(path.read_bytes())
        ]
        include_headers = options.get("includeHeaders") == "true"
        return [
            (
                None,
                value,
                options["subscribe"],
                0,
                offset,
                datetime.now(UTC),
                0,
                headers if include_headers else None,
            )
            for offset, (value, headers) in enumerate(records)
        ]

    class OptionsMixin:
        def __init__(self, options):
            self.options = options

    class Reader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return iter(load_records(self.options))

    class StreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            normalized_options = {
                name.lower(): value for name, value in self.options.items()
            }
            (storage_dir / "options").write_bytes(pickle.dumps(normalized_options))
            return {
                "next": (
                    len(load_records(self.options))
                    if self.options["startingOffsets"] == "latest"
                    else 0
                )
            }

        def read(self, start):
            records = load_records(self.options)
            return iter(records[start["next"] :]), {"next": len(records)}

    class Writer(OptionsMixin, DataSourceWriter):
        def write(self, rows):
            filename = f"{self.options['kafka.bootstrap.servers']}-{self.options['topic']}-{uuid.uuid4()}"
            (storage_dir / filename).write_bytes(
                pickle.dumps([(value, headers) for value, headers in rows])
            )
            return WriterCommitMessage()

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return CONNECTOR_SCHEMA

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    return Connector


@pytest.fixture
def topic(spark, tmp_path):
    spark.dataSource.register(make_fake_connector(tmp_path))
    return KafkaTopic(spark, "broker.example:9092", "posts", connector="stand_in")


def test_posts_and_headers_round_trip_through_topic(spark, odd_data, topic, tmp_path):
    posts = flatten_status(spark, odd_data)
    topic.publish(encode_posts(posts), "any")
    assert_same_rows(
        parse_posts(topic.read()).select(*POST_FIELDS), posts.select(*POST_FIELDS)
    )

    def get_sequence_numbers(messages):
        return to_sorted_tuples(messages.selectExpr("headers[0].value"))

    consumed = []
    checkpoint = str(tmp_path / "checkpoint")
    query = start_batches(
        topic.stream(checkpoint),
        lambda batch: consumed.extend(get_sequence_numbers(batch.rows)),
        checkpoint,
    )
    query.awaitTermination()
    assert consumed == get_sequence_numbers(encode_posts(posts))

    options = pickle.loads((tmp_path / "options").read_bytes())
    cores = spark.sparkContext.defaultParallelism
    assert (int(options["maxoffsetspertrigger"]), int(options["minpartitions"])) == (
        MESSAGES_PER_CORE * cores,
        cores,
    )
