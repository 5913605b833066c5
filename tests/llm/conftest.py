from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwise.llm.queries import read_documents
from shelfwise.session import create_local_df
from shelfwise.sources.tables import table_path
from tests.llm.corpora import CLASHING_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes rows as a table in a new or given folder.

    Extra columns are added to test for collisions with the operators' internal column names.
    """

    def write_table(
        rows, name="documents", schema=DOCUMENTS_SCHEMA, folder=None
    ) -> str:
        folder = folder or str(tmp_path_factory.mktemp("corpus"))
        df = create_local_df(spark, rows, schema)
        extra_columns = {
            name: lit("extra") for name in CLASHING_NAMES if name not in df.columns
        }
        df.withColumns(extra_columns).coalesce(3).write.parquet(
            table_path(folder, name)
        )
        return folder

    return write_table


@pytest.fixture(scope="session")
def docs_from(spark, folder_of) -> Callable[[list[tuple]], DataFrame]:
    return lambda rows: read_documents(spark, folder_of(rows))
