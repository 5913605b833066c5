"""Test top-N retrieval against brute-force scoring of all pairs."""

import numpy as np
import pytest
from shelfwise.queries import scoring, scoring_sql
from shelfwise.queries.inputs import read_core_ratings
from shelfwise.recommender.model import FactorModel, read_model
from shelfwise.recommender.similarity import find_similar_books
from shelfwise.session import create_local_df
from shelfwise.sources.schemas import TABLE_SCHEMAS
from tests.comparing import assert_matches_sql, spark_to_pandas, sql_to_pandas

PAIRS_SCHEMA = "user_id bigint, isbn string"


def build_factor_model(spark, users, books, global_bias=7.0) -> FactorModel:
    return FactorModel(
        create_local_df(spark, users, TABLE_SCHEMAS["user_factors"]),
        create_local_df(spark, books, TABLE_SCHEMAS["book_factors"]),
        global_bias,
        n_factors=len(users[0][2]),
    )


def generate_random_weights(rng, ids, n_factors):
    """Generate multiples of 1/4 at several scales, so that scores are exact and often tie."""
    shape = (len(ids), 1 + n_factors)
    values = rng.integers(-4, 5, shape) / 4 * rng.choice([0, 1, 1, 2, 4], (len(ids), 1))
    return [(key, row[0], list(row[1:])) for key, row in zip(ids, values)]


def test_similar_books_are_exact_across_tiles(spark, awkward_dir):
    similar_df = find_similar_books(read_model(spark, awkward_dir).books, tile_side=7)
    assert_matches_sql(similar_df, scoring_sql.MOST_SIMILAR_BOOKS, awkward_dir)


def assert_near_optimal(recs_df, exact, model, seen_df):
    rescored = spark_to_pandas(
        model.score(recs_df.withColumnRenamed("score", "listed"))
    )
    assert (
        rescored.groupby("user_id")
        .isbn.nunique()
        .equals(exact.groupby("user_id").size())
    )
    assert recs_df.join(seen_df, ["user_id", "isbn"]).isEmpty()
    assert rescored.listed.to_numpy() == pytest.approx(rescored.score.to_numpy())
    ordered = rescored.sort_values(["score", "isbn"], ascending=[False, True])
    assert (ordered.groupby("user_id").cumcount() + 1 == ordered["rank"]).all()
    is_hit = rescored.score >= rescored.user_id.map(
        exact.groupby("user_id").score.min()
    )
    assert is_hit.sum() >= 0.94 * len(rescored)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approximate_recommendations_are_near_optimal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    recs_df = scoring.approx_recommend_all_users(spark, data_dir)
    exact = sql_to_pandas(scoring_sql.TOP_UNSEEN_BOOKS, data_dir)
    assert_near_optimal(
        recs_df, exact, read_model(spark, data_dir), read_core_ratings(spark, data_dir)
    )
