import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfwise.queries.outputs import OUTPUT_DIR_KEY
from shelfwise.session import build_session, create_local_df
from shelfwise.sources.schemas import LINE_SCHEMA, TABLE_SCHEMAS
from tests import folders

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        OUTPUT_DIR_KEY: str(tmp_path_factory.mktemp("results")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return folders.write_data_dir(
        tmp_path_factory.mktemp("awkward"), folders.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    tables = {"model_info": [("blank", 3, 5.0)]}
    return folders.write_data_dir(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def ratings_from(spark) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds ratings from (user_id, isbn, rating) rows, adding ``seq``."""
    return lambda rows: create_local_df(
        spark, [(seq, *row) for seq, row in enumerate(rows)], TABLE_SCHEMAS["ratings"]
    )


@pytest.fixture
def lines_from(spark) -> Callable[[dict[str, list[str]]], DataFrame]:
    """Return a factory that builds a line table from a mapping of file names to lines."""
    return lambda files: create_local_df(
        spark, folders.build_line_rows(files), LINE_SCHEMA
    )


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
