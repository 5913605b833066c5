"""Tests that salted joins, used for tables too large to broadcast, give the same results."""

import random
from collections import Counter

import pytest

from shelfwise.llm import frames, queries
from shelfwise.llm.exact_dedup import drop_duplicates
from tests.comparing import get_executed_plan
from tests.llm.corpora import build_edge_case_rows, generate_typical_rows, generate_text


def surviving_ids(spark, folder):
    return drop_duplicates(queries.read_documents(spark, folder)).select("doc_id")


@pytest.mark.parametrize(
    "query", [surviving_ids, queries.repeated_passages, queries.source_mix]
)
def test_salted_join_matches_broadcast_join_on_skewed_keys(
    spark, folder_of, set_conf, monkeypatch, query
):
    hot_text = generate_text(random.Random(0), 30)
    folder = folder_of(
        generate_typical_rows(600)
        + [(1000 + i, hot_text, None) for i in range(300)]
        + build_edge_case_rows()
    )
    expected = Counter(map(str, query(spark, folder).collect()))

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = query(spark, folder)
    assert Counter(map(str, result.collect())) == expected
    assert "SortMergeJoin" in get_executed_plan(result)
