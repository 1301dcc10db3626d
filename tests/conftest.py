import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline import schemas
from moodline.session import build_session
from moodline.sources.lexicons import load_scorer
from tests.odd_tables import EdgeCaseTableGenerator, write_table
from tests.rig import StreamingJobHarness


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session whose time zone has a half-hour offset and a DST change in the data. Neither may affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return EdgeCaseTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def odd_data(spark, odd_rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows.items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in schemas.TABLE_SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture(scope="module", params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    """Parametrize a test over the typical, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def rig(spark, odd_rows, odd_data, tmp_path):
    return StreamingJobHarness(spark, odd_rows, odd_data, tmp_path)


@pytest.fixture(scope="session")
def scorer(spark, odd_data):
    return load_scorer(spark, odd_data)


@pytest.fixture(scope="session")
def frame(spark):
    """Factory that builds a DataFrame from tuples, using Arrow to avoid starting Python workers."""

    def create_df(schema: str, rows):
        spark_schema = StructType.fromDDL(schema)
        records = [dict(zip(spark_schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_df
