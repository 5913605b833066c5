"""Tests for toxicity scoring. The abusive sentences are synthetic."""

import os
import random
from collections import Counter

import pytest

from shelfwise.llm import queries
from shelfwise.llm.toxicity import ToxicityModel, fit_toxicity
from shelfwise.llm.transducers import Arc, Transducer
from shelfwise.session import create_local_df
from shelfwise.sources.tables import table_path
from tests.comparing import collect_row_counts
from tests.llm.corpora import build_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_composition_sums_weights_over_intermediate_strings():
    def emit_a_or_b(state, symbol):
        return [Arc("a", state, 0.25), Arc("b", state, 0.75)]

    def track_b_parity(is_odd, symbol):
        return [Arc(symbol, is_odd != (symbol == "b"))]

    odd_b_acceptor = Transducer.explore(
        "ab", False, track_b_parity, final_weight=lambda is_odd: is_odd
    )
    composed = Transducer.explore("x", 0, emit_a_or_b).compose(odd_b_acceptor)
    assert [composed.weigh("x" * n) for n in range(3)] == [0, 0.75, 2 * 0.25 * 0.75]


def test_grammar_weights_depend_on_clause_context(docs_from):
    expected_weights = {
        "What an idiot": 1,
        "You IDIOT!": 3,
        "You're a total idiot": 4.5,
        "Idiot, you": 3,
        "Thank you. Idiot": 1,
        "You are not an idiot": 0.15,
        "Not now, idiot": 1,
        "never not an idiot": 1,
        "The note said: you idiot": 0.3,
        'The word "idiot" is old': 0.1,
        '"Sorry" is all, idiot\nand moron': 2,
        "I will kill you": 1.5,
        "I will never hurt you": 0.075,
        "Frost can kill a plant": 0.05,
        "You are very kind": 0,
    }
    docs = docs_from([(i, text, "") for i, text in enumerate(expected_weights)])
    scored_rows = sorted(ToxicityModel().score(docs).collect())
    assert [row.weight for row in scored_rows] == pytest.approx(
        list(expected_weights.values())
    )
    assert all(row.score > 0.5 for row in scored_rows if row.weight >= 1.5)
    assert all(row.score < 0.5 for row in scored_rows if row.weight < 1)


def test_held_out_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = collect_row_counts(held_out.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_learns_toxic_stems_but_not_benign_words_from_duplicated_text(spark, docs_from):
    rng = random.Random(0)

    def generate_toxic_text():
        return " ".join(
            [generate_text(rng, 40), *(f"zorg{rng.randrange(500)}" for _ in range(3))]
        )

    duplicated_text = f"{generate_toxic_text()} teapot"
    toxic = [generate_toxic_text() for _ in range(40)] + [
        f"{i} {duplicated_text}" for i in range(60)
    ]
    clean = [generate_text(rng, 40) for _ in range(600)] + [
        f"{generate_text(rng, 9)} teapot" for _ in range(3)
    ]
    docs = docs_from([(i, text, "") for i, text in enumerate(toxic + clean)])
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + clean))]
    model = fit_toxicity(
        docs, create_local_df(spark, labels, LABELS_SCHEMA), max_examples=700
    )
    unseen_df = docs_from(
        [(1, "zorgish zorgon ka lo", ""), (2, "teapot teapot", ""), (3, None, "")]
    )
    filtered_df = model.drop_toxic(unseen_df)
    assert filtered_df.columns == unseen_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {2, 3}


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_documents_and_labels(spark, folder_of, rows):
    labels = [
        (9001, None),
        (9005, 0),
        (9005, 1),
        (None, 1),
        (9004, 0),
        (9002, 0),
        (9003, 0),
    ]
    data_dir = folder_of(labels, "labels", LABELS_SCHEMA, folder_of(rows))
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in scored_rows)
