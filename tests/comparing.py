"""Helpers for inspecting Spark results and comparing them with DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.sources.publishing import current_version
from shelfwise.sources.schemas import TABLE_SCHEMAS
from shelfwise.sources.tables import table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().to_pylist() == right.is_null().to_pylist(), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-7, err_msg=field.name
            )
        else:
            differences = [
                p for p in zip(left.to_pylist(), right.to_pylist()) if p[0] != p[1]
            ]
            assert not differences, f"{field.name}: {differences[:5]}"


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def spark_to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def report(spark, output_dir: Path | str, name: str = "") -> pd.DataFrame:
    """Read the current version of a published report directly with pandas."""
    folder = Path(
        current_version(spark, str(Path(output_dir, name))).removeprefix("file:")
    )
    parts = sorted(folder.glob("*.csv"))
    return pd.concat(pd.read_csv(part, dtype={"isbn": str}) for part in parts)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written by its own physical plan."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.toArrow()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
