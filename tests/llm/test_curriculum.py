from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import curriculum, queries
from shelfwise.llm.curriculum import plan_mix, to_training_order, with_training_step
from shelfwise.session import create_local_df
from tests.llm.corpora import build_edge_case_rows, generate_typical_rows, split_words

SCHEDULES_SCHEMA = "source string, weights array<double>"


def compute_reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source for source in weights if rate * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]
    return targets


def test_sources_meet_capped_targets_regardless_of_slice_size(
    spark, folder_of, monkeypatch
):
    sources = ["a", "a", "a", "b", "Z", "é", "c", "c", None]
    rows = [
        (i, text, sources[i % len(sources)])
        for i, text, _ in generate_typical_rows(2000)
    ] + build_edge_case_rows()
    rows.append((8000, None, "wordless"))
    source_by_doc = {
        (i, len(split_words(text))): source for i, text, source in rows if i != 9005
    }
    sizes = defaultdict(list)
    for _, text, source in rows:
        sizes[source].append(len(split_words(text)))
    source_by_size = {sum(doc_sizes): source for source, doc_sizes in sizes.items()}
    targets = compute_reference_targets(
        {source: size for size, source in source_by_size.items()}
    )

    folder = folder_of(rows)
    actual = queries.source_mix(spark, folder).collect()
    sampled = Counter()
    assert len(actual) == len(rows)
    for row in actual:
        source = source_by_size[row.source_size]
        assert source_by_doc.get((row.doc_id, row.size), source) == source
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled[source] += row.taken
    assert all(
        abs(sampled[source] - targets[source]) <= max(sizes[source]) / 2
        for source in sizes
    )

    monkeypatch.setattr(curriculum, "DOCS_PER_SLICE", 3)
    with_small_slices = queries.source_mix(spark, folder).collect()
    assert Counter(map(str, with_small_slices)) == Counter(map(str, actual))


def test_training_order_follows_schedules(spark, docs_from):
    docs = docs_from(
        [(i, "w w", ("early", "late", "unlisted")[i % 3]) for i in range(3000)]
    )
    schedules = create_local_df(
        spark, [("early", [2, 2, 0]), ("late", [0, 0, 2])], SCHEDULES_SCHEMA
    )
    ordered = to_training_order(plan_mix(docs, schedules, volume=2 / 3))
    assert ordered.columns == docs.columns
    rows = ordered.collect()
    assert Counter(row.source for row in rows) == {"early": 1500, "late": 500}
    progress = np.arange(1, 2001) / 2000
    cumulative_late = np.cumsum([row.source == "late" for row in rows])
    assert cumulative_late == pytest.approx(
        500 * np.maximum(2 * progress - 1, 0) ** 2, abs=1.5
    )
    assert len({row.doc_id for row in rows[:1000]}) == 1000


def test_rejects_negative_weight(spark, docs_from):
    with pytest.raises(Exception, match="non-negative weights"):
        plan_mix(
            docs_from([(1, "w", "a")]),
            create_local_df(spark, [("a", [1, -1])], SCHEDULES_SCHEMA),
        )


def test_empty_table(spark, folder_of):
    assert queries.source_mix(spark, folder_of([])).collect() == []


def test_steps_follow_stored_order_regardless_of_scan_order(spark, tmp_path):
    # Later files are larger, so a scan reads them first.
    df = spark.range(0, 6000, numPartitions=12).filter("id % 500 < id / 12")
    df = df.selectExpr("id AS doc_id", "'old' AS step", "1 AS _metadata", "2 AS file")
    df.write.parquet(str(tmp_path / "mix"))
    expected = [(row.doc_id, step, 1, 2) for step, row in enumerate(df.collect())]

    for input_df in (spark.read.parquet(str(tmp_path / "mix")), df):
        assert sorted(with_training_step(input_df).collect()) == expected
