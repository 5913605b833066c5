"""Test fitted models against brute-force solutions and held-out ratings."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from shelfwise.queries import preparation_sql, scoring
from shelfwise.queries.outputs import output_path
from shelfwise.recommender.biases import fit_biases
from shelfwise.recommender.blocks import RatingBlocks
from shelfwise.recommender.evaluation import compute_rating_errors
from shelfwise.recommender.fold_in import fold_in_users
from shelfwise.recommender.model import load_model, read_model, save_model
from shelfwise.sources.tables import read_table
from tests import brute_force
from tests.comparing import spark_to_pandas, sql_to_pandas


def weights(factors_df, key_col) -> dict:
    return {
        row[key_col]: np.array([row.bias, *row.factors]) for row in factors_df.collect()
    }


@pytest.mark.parametrize("rows_per_block", [None, 3000])
def test_biases_converge_on_dense_disconnected_components(ratings_from, rows_per_block):
    rows = [(1, "a", 9), (1, "b", 10), (2, "c", 2), (3, "c", 5), (4, "d", 6)] * 2000
    ratings = ratings_from(rows)
    expected_biases, _ = brute_force.solve_biases(spark_to_pandas(ratings), 5)
    model = fit_biases(ratings, rows_per_block=rows_per_block)
    fitted_biases = dict(model.users.select("user_id", "bias").collect())
    assert fitted_biases == pytest.approx(expected_biases.to_dict(), abs=1e-7)


def test_fold_in_matches_ridge_solution(spark, data_dir):
    base_model = read_model(spark, data_dir)
    book_weights = weights(base_model.books, "isbn")
    new_user_ratings = sql_to_pandas(
        f"""SELECT * FROM ({preparation_sql.EXPLICIT_RATINGS})
            SEMI JOIN book_factors USING (isbn) ANTI JOIN user_factors USING (user_id)""",
        data_dir,
    )
    expected = {}
    for user, rows in new_user_ratings.groupby("user_id"):
        x = np.array([book_weights[isbn] for isbn in rows.isbn])
        y = rows.rating - base_model.global_bias - x[:, 0]
        x[:, 0] = 1
        coefs = brute_force.solve_ridge(x, y, np.full(x.shape[1], 0.1 * len(rows)))
        rmse = np.sqrt(np.mean((x @ coefs - y) ** 2))
        fit_stats = (base_model.global_bias + coefs[0], np.linalg.norm(coefs[1:]), rmse)
        expected[user] = pytest.approx((len(rows), *fit_stats), abs=1e-9)
    report = scoring.fold_in_new_users(spark, data_dir).collect()
    assert {row.user_id: row[1:] for row in report} == expected
    saved_model = load_model(spark, output_path(spark, data_dir, "fold_in_new_users"))
    biases = dict(saved_model.users.select("user_id", "bias").collect())
    assert len(biases) == base_model.users.count() + len(report)
    for row in report:
        assert saved_model.global_bias + biases[row.user_id] == pytest.approx(
            row.expected_rating
        )


def test_fold_in_shards_hot_users_and_preserves_existing_weights(spark, awkward_dir):
    base_model = read_model(spark, awkward_dir)
    ratings = read_table(spark, awkward_dir, "ratings")
    base_model = replace(base_model, users=base_model.users.filter("user_id > 10"))
    unsharded = fold_in_users(base_model, ratings)
    sharded = fold_in_users(base_model, ratings, rows_per_block=100)
    pd.testing.assert_frame_equal(
        *(
            spark_to_pandas(fit.report.orderBy("user_id"))
            for fit in (unsharded, sharded)
        )
    )
    assert sharded.model.users.dtypes == base_model.users.dtypes
    assert (
        sharded.model.users.count()
        == base_model.users.count() + unsharded.report.count()
    )
    assert base_model.users.exceptAll(sharded.model.users).isEmpty()


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (scoring.fold_in_new_users, 0),
    ],
)
def test_training_handles_empty_input(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
