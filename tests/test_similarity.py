"""Test book similarity against brute-force pairwise comparison, using synthetic factors."""

import numpy as np
import pytest

from shelfwise.recommender.similarity import find_similar_books
from shelfwise.session import create_local_df
from tests.comparing import spark_to_pandas, measure_shuffle_bytes


def create_book_factors(spark, factors):
    rows = [(f"{index:05}", vector) for index, vector in enumerate(factors)]
    return create_local_df(spark, rows, "isbn string, factors array<float>")


def test_ranking_is_exact_for_cosine_differences_below_float32_precision(spark):
    rng = np.random.default_rng(0)
    factors = rng.normal(size=(4000, 8)).astype(np.float32)
    factors[:400] = factors[0] + 1e-4 * rng.normal(size=(400, 8))
    factors[400:900] = factors[400]
    result = spark_to_pandas(
        find_similar_books(create_book_factors(spark, factors))
    ).sort_values(["isbn", "rank"])
    actual_ids = result.similar_isbn.astype(int).to_numpy().reshape(4000, 10)

    factors_f64 = factors.astype(float)
    norms = np.sqrt((factors_f64 * factors_f64).sum(axis=1))
    for book in range(0, 4000, 7):
        cosines = (factors_f64 * factors_f64[book]).sum(axis=1) / (norms * norms[book])
        cosines[book] = -np.inf
        expected_ids = np.argsort(-cosines, kind="stable")[:10]
        assert actual_ids[book].tolist() == expected_ids.tolist()
        assert result.similarity.iloc[10 * book] == pytest.approx(
            cosines[expected_ids[0]], abs=1e-14
        )


def test_each_block_pair_is_shuffled_once(spark):
    factors = np.random.default_rng(0).normal(size=(1200, 200)).astype(np.float32)
    similar_df = find_similar_books(
        create_book_factors(spark, factors), n=1, tile_side=150
    )
    assert measure_shuffle_bytes(similar_df) < 11 * factors.nbytes
