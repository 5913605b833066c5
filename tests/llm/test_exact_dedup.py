from collections import Counter

import duckdb
import pytest

from shelfwise.llm import queries, queries_sql
from shelfwise.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.comparing import collect_row_counts
from tests.llm.corpora import build_edge_case_rows, generate_typical_rows

DUPLICATE_ROWS = [
    (501, "a b c", ""),
    (502, "a  b\nc", ""),
    (503, " abc\t\r", ""),
    (500, "A b c", ""),
]
ROWS = (
    generate_typical_rows(200)
    + build_edge_case_rows()
    + DUPLICATE_ROWS
    + [(1000 + i, "hot", "") for i in range(100)]
)


def run_reference_sql(folder: str) -> Counter:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        return Counter(connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS).fetchall())


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_duplicate_groups_match_reference_sql(spark, folder_of, rows):
    folder = folder_of(rows)
    assert collect_row_counts(
        queries.exact_duplicates(spark, folder)
    ) == run_reference_sql(folder)


def test_filter_exceeding_broadcast_limit_is_probed_in_ranges(spark, folder_of):
    folder = folder_of(ROWS)
    result = find_duplicates(
        queries.read_documents(spark, folder), words_per_broadcast=2
    )
    assert collect_row_counts(result.drop("compared", "row_key")) == run_reference_sql(
        folder
    )


def test_few_unique_rows_are_shuffled(spark):
    docs = spark.range(30_000, numPartitions=5).selectExpr(
        "id AS doc_id", "string(id % 29000) AS text"
    )
    counts = collect_row_counts(find_duplicates(docs).select("group_size", "compared"))
    assert (counts[2, True], counts[2, False]) == (2000, 0)
    assert counts[1, True] < 0.003 * 28_000


def test_drop_duplicates_keeps_one_row_per_group(spark, folder_of):
    folder = folder_of(ROWS)
    docs = queries.read_documents(spark, folder)
    deduped = drop_duplicates(docs)
    assert deduped.columns == docs.columns and collect_row_counts(
        deduped
    ) <= collect_row_counts(docs)
    assert collect_row_counts(deduped.select("doc_id")) == Counter(
        row[:1] for row in run_reference_sql(folder) if row[3]
    )
