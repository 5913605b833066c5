"""End-to-end tests for the five-stage corpus pipeline. The abusive sentence is synthetic."""

import random
from collections import Counter

import corpus_pipeline
from shelfwise.llm.queries import read_documents
from shelfwise.scratch import materialize
from tests.llm.corpora import replace_random_words, build_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_processes_previous_stage_output(spark, folder_of):
    rng = random.Random(0)
    rows = [(i, generate_text(rng, 150), "abc"[i % 3]) for i in range(60)]
    rows += [
        (100, "You total idiot. You moron.", "a"),
        (101, rows[1][1].replace(" ", "\t"), "a"),
        (102, replace_random_words(rng, rows[2][1], 1), "a"),
        *build_edge_case_rows(),
    ]
    labels = [(i, int(i == 100)) for i in range(103)]
    data_dir = folder_of(labels, "labels", LABELS_SCHEMA, folder_of(rows))
    stage_dfs = [read_documents(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert raw - non_toxic == {100: 1}
    assert non_toxic - exact_deduped == {101: 1, 9001: 1, 9002: 1, 9005: 1, None: 2}
    assert exact_deduped - near_deduped == {102: 1}
    assert (
        set(mixed) < set(near_deduped)
        and max(mixed[i] / near_deduped[i] for i in near_deduped) == 2
    )
    assert encoded == mixed and stage_dfs[-1].filter("NOT round_trip").isEmpty()
    mixed_rows = corpus_pipeline.mix_sources(spark, stage_dfs[3], data_dir).collect()
    training_order = stage_dfs[-1].orderBy("step").select("step", "doc_id").collect()
    assert training_order == [(step, row.doc_id) for step, row in enumerate(mixed_rows)]


def test_empty_corpus(spark, folder_of):
    data_dir = folder_of([], "labels", LABELS_SCHEMA, folder_of([]))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
