"""Test harness for streaming jobs."""

from moodline.sources.catalog import open_point_table, open_quarantine_table
from moodline.sources.tables import stream_table
from moodline.sources.topics import FolderTopic
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import write_table


class StreamingJobHarness:
    """Feed a streaming job's input directory in three batches and expose the job's output sinks."""

    def __init__(self, spark, rows_by_table, data_dir, base_dir):
        self.spark = spark
        self.rows = rows_by_table
        self.data_dir = data_dir
        self.inbox = base_dir / "in"
        self.output = base_dir / "out"
        self.folder, self.checkpoint = str(self.output), str(self.output / "checkpoint")
        self.topic = FolderTopic(spark, f"{self.folder}/topic")
        self.quarantine = open_quarantine_table(spark, f"{self.folder}/quarantine")
        self.points = open_point_table(spark, f"{self.folder}/points")

    def restarts(self, table_name: str, order=None):
        """Yield a stream per run: one per batch, with a simulated crash before the third, then one with no new data."""
        rows = (
            sorted(self.rows[table_name], key=order) if order else self.rows[table_name]
        )
        for batch_index, batch in enumerate((rows[:100], rows[100:350], rows[350:])):
            if batch_index == 2:
                self.crash()
            yield self.deliver(table_name, batch, str(batch_index))
        yield stream_table(self.spark, str(self.inbox), table_name)

    def deliver(self, table_name: str, rows: list, part_name: str):
        write_table(self.inbox, table_name, rows, part_name)
        return stream_table(self.spark, str(self.inbox), table_name)

    def crash(self) -> None:
        """Simulate every job crashing after writing its last batch but before committing it to the checkpoint."""
        for commits_dir in self.output.glob("**/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)

    def check(self, result_df, expected_sql: str) -> None:
        expected = run_sql(expected_sql, self.data_dir)
        assert expected.num_rows
        assert_same_rows(result_df.select(*expected.column_names), expected)
