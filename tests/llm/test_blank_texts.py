"""Tests for a corpus of only null or empty texts, where no batch contains any tokens."""

import pytest

from shelfwise.llm import queries

ROWS = [(1, None, None), (2, "", "a"), (3, "", "a")]


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (queries.language_model_scores, "n_known", [1, 1, 1]),
        (queries.token_file_checksums, "start", [0, 1, 2]),
        (queries.personal_data_spans, "spans", ["", "", ""]),
        (queries.sentence_pieces, "n_tokens", [0, 0, 0]),
        (queries.exact_duplicates, "keep_id", [1, 1, 1]),
        (queries.repeated_passages, "n_removed", [0, 0, 0]),
        (queries.near_duplicates, "component_id", [1, 2, 3]),
        (queries.toxicity_scores, "predicted", [0, 0, 0]),
        (queries.source_mix, "taken", [0, 0, 0]),
    ],
)
def test_query_handles_all_blank_texts(spark, folder_of, query, column, expected):
    labels = [(1, 0), (2, 1), (3, 0)]
    folder = folder_of(labels, "labels", "doc_id bigint, toxic int", folder_of(ROWS))
    actual = sorted(query(spark, folder).select("doc_id", column).collect())
    assert [row[column] for row in actual] == expected
