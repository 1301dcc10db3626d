import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.llm.tables import SCHEMAS
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Factory that builds a multi-partition documents DataFrame with extra columns to expose name collisions."""

    def create_documents_df(rows, schema: str = DOCUMENT_SCHEMA):
        extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
            "notes": create_map(lit("a"), lit(1))
        }
        return frame(schema, rows).repartition(3).withColumns(extra_columns)

    return create_documents_df


@pytest.fixture(scope="session")
def corpus_folder(spark, tmp_path_factory):
    """Factory that writes the corpus tables to Parquet from tuples. Omitted tables are written empty."""

    def write_corpus(**tables) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return str(folder)

    return write_corpus
