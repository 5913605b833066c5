"""Tests that sketch-based approximations stay within their documented error bounds."""

import numpy as np
import pytest

from shelfwise.queries import preparation_sql, profiling
from tests.comparing import collect_row_counts, sql_to_pandas

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir"]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_matrix_stats_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = sql_to_pandas(
        "SELECT * FROM ratings WHERE COLUMNS(*) IS NOT NULL", data_dir
    )
    groups = {
        "all": ratings,
        "implicit": ratings[ratings.rating == 0],
        "explicit": ratings[ratings.rating > 0],
    }
    for stats in profiling.approx_matrix_stats(spark, data_dir).collect():
        group = groups.pop(stats.feedback)
        assert stats.n_rows == len(group)
        assert stats.n_users == pytest.approx(group.user_id.nunique(), rel=0.03)
        assert stats.n_books == pytest.approx(group.isbn.nunique(), rel=0.03)
        assert stats.sparsity == pytest.approx(
            1 - stats.n_rows / (stats.n_users * stats.n_books)
        )
    assert not groups


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_quantiles_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = sql_to_pandas(preparation_sql.EXPLICIT_RATINGS, data_dir)
    series = {
        "ratings_per_user": ratings.groupby("user_id").size(),
        "ratings_per_book": ratings.groupby("isbn").size(),
        "book_mean_rating": ratings.groupby("isbn").rating.mean(),
    }
    quantiles = profiling.approx_activity_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 15
    for name, pct, n, value in quantiles:
        ranks = 1 + np.flatnonzero(np.sort(series[name]) == value)
        assert n == len(series[name])
        assert np.abs(ranks - n * pct / 100).min() <= n / 10_000 + 1


def test_approximations_handle_empty_input(spark, empty_dir):
    stats_df = profiling.approx_matrix_stats(spark, empty_dir).drop("feedback")
    assert collect_row_counts(stats_df) == {(0, 0, 0, None): 3}
    assert profiling.approx_activity_quantiles(spark, empty_dir).isEmpty()
