"""Tests comparing tiled pair scoring with broadcast scoring. All rows are synthetic."""

from dataclasses import replace

import pytest

from shelfwise.recommender import evaluation, pair_scores
from shelfwise.scratch import materialize
from tests.comparing import assert_same_rows, measure_shuffle_bytes
from tests.test_skew import generate_random_model

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def model(spark):
    return generate_random_model(spark, 500, 8000, 100)


@pytest.fixture(scope="module")
def pairs(spark):
    """Return (user, book) pairs with a hot key on each side, unknown IDs and nulls."""
    df = spark.range(100_000).selectExpr(
        "id AS seq",
        "nullif(if(id % 5 = 0, 0, pmod(hash(id, 1), 520)), 7) AS user_id",
        "string(nullif(if(id % 7 = 0, 0, pmod(hash(id, 2), 8200)), 7)) AS isbn",
        "1 + id % 10 AS rating",
    )
    return materialize(df)


def assert_tiled_result_matches(set_conf, build_df):
    expected = build_df().toArrow()
    set_conf(
        {
            BROADCAST_THRESHOLD_KEY: "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "333",
        }
    )
    actual = build_df().toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_larger_side_is_not_replicated_to_every_task(model, pairs, set_conf):
    set_conf({BROADCAST_THRESHOLD_KEY: "-1"})
    single_shuffle_bytes = sum(
        measure_shuffle_bytes(df.repartition(8, "isbn")) for df in (pairs, model.books)
    )
    assert measure_shuffle_bytes(model.score(pairs)) < 2 * single_shuffle_bytes


@pytest.mark.parametrize("n_pairs", [9000, 100_000])
def test_small_tiles_match_broadcast_scores(
    model, pairs, set_conf, monkeypatch, n_pairs
):
    monkeypatch.setattr(pair_scores, "block_bytes", lambda _: 20_000)
    assert_tiled_result_matches(
        set_conf, lambda: model.score(pairs.filter(pairs.seq < n_pairs))
    )


def test_computing_rating_errors_shuffles_model_about_once(model, pairs, set_conf):
    assert_tiled_result_matches(
        set_conf, lambda: evaluation.compute_rating_errors(model.score(pairs))
    )
    assert (
        measure_shuffle_bytes(evaluation.compute_rating_errors(model.score(pairs)))
        < 12e6
    )


def test_ranking_shuffles_model_about_once(model, pairs, set_conf):
    assert_tiled_result_matches(
        set_conf, lambda: evaluation.rank_by_score(model.score(pairs))
    )
    assert measure_shuffle_bytes(evaluation.rank_by_score(model.score(pairs))) < 14e6


def test_shuffle_bytes_per_pair_are_bounded(spark, pairs, set_conf):
    set_conf({BROADCAST_THRESHOLD_KEY: "-1"})
    scored_df = generate_random_model(spark, 500, 8000, 1).score(pairs)
    assert (
        measure_shuffle_bytes(evaluation.compute_rating_errors(scored_df))
        < 14 * pairs.count()
    )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_small_book_batches_match_broadcast_scores(
    model, pairs, set_conf, monkeypatch, kind
):
    monkeypatch.setattr(pair_scores, "LOT_BYTES", 20_000)
    scaled_factors_expr = f"transform(factors, f -> {kind}(f / 3)) AS factors"
    model = replace(
        model,
        books=materialize(model.books.selectExpr("isbn", "bias", scaled_factors_expr)),
    )
    assert_tiled_result_matches(set_conf, lambda: model.score(pairs))


@pytest.mark.parametrize("side", ["users", "books"])
def test_tiled_scoring_handles_empty_factor_table(model, pairs, set_conf, side):
    partial_model = replace(model, **{side: materialize(getattr(model, side).limit(0))})
    assert_tiled_result_matches(
        set_conf, lambda: partial_model.score(pairs.filter("seq < 9000"))
    )
