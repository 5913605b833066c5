"""End-to-end job tests that run on Latin-1 files on disk."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shelfwise import cli
from shelfwise.queries import rankings_sql, scoring, scoring_sql
from shelfwise.queries.inputs_sql import PARSED_RATINGS_CTES
from shelfwise.queries.outputs import output_path
from shelfwise.recommender.model import load_model, read_model
from shelfwise.segmentation.features import FEATURES, deduplicate_points, standardize
from shelfwise.segmentation.kmeans import fit_kmeans
from shelfwise.sources.publishing import read_published
from shelfwise.sources.tables import table_path
from tests import brute_force
from tests.comparing import assert_matches_sql, report, sql_to_pandas


@pytest.fixture(scope="module")
def delivery(small_dir, tmp_path_factory) -> dict[str, str]:
    """Write the small book, rating and reader line tables as raw files and return their directories."""
    paths = {}
    for dataset in ("book", "rating", "reader"):
        input_dir = tmp_path_factory.mktemp(dataset)
        lines = pd.read_parquet(table_path(small_dir, f"{dataset}_lines")).sort_values(
            "line_no"
        )
        for file_name, file_lines in lines.groupby("file_name").line_text:
            (input_dir / file_name).write_bytes(
                "".join(file_lines + "\n").encode("latin-1")
            )
        paths[f"{dataset}s"] = str(input_dir)
    return paths


def test_reports_requests_from_unknown_users(spark, small_dir):
    scoring.recommend_for_requests(spark, small_dir)
    reported_df = read_published(
        spark, output_path(spark, small_dir, "recommend_for_requests")
    )
    assert_matches_sql(reported_df, scoring_sql.UNKNOWN_USER_REQUESTS, small_dir)


def test_segment_command(spark, small_dir, delivery, tmp_path):
    input_args = [f"--{dataset}={path}" for dataset, path in delivery.items()]
    cli.main(["segment", *input_args, "--output", str(tmp_path)])

    segments_df = read_published(spark, str(tmp_path / "segments"))
    features_sql = f"""
        WITH {PARSED_RATINGS_CTES}
        SELECT user_id, count(isbn) AS n_rated, avg(rating) AS avg_rating,
               coalesce(stddev_samp(rating), 0) AS rating_std
        FROM parsed WHERE n_fields <= 3 AND user_id IS NOT NULL
        GROUP BY user_id HAVING n_rated >= 5 AND avg_rating IS NOT NULL"""
    assert_matches_sql(segments_df.drop("cluster", "persona"), features_sql, small_dir)
    segment_sizes = (
        report(spark, tmp_path, "segment_profile")
        .set_index("persona")
        .n_users.to_dict()
    )
    assert (
        segment_sizes == dict(segments_df.groupBy("persona").count().collect())
        and len(segment_sizes) == 4
    )
    assert (
        report(spark, tmp_path, "segment_scatter").n_users.sum() == segments_df.count()
    )
    assert len(report(spark, tmp_path, "input_profile")) == 6

    elbow_curve, silhouette_curve = (
        report(spark, tmp_path, f"{name}_curve") for name in ("elbow", "silhouette")
    )
    assert (elbow_curve.k.tolist(), silhouette_curve.k.tolist()) == (
        list(range(2, 11)),
        list(range(2, 7)),
    )
    features = sql_to_pandas(features_sql, small_dir)[list(FEATURES)].to_numpy(float)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    expected_inertias = [brute_force.best_inertia(points, k) for k in elbow_curve.k]
    assert elbow_curve.inertia.tolist() == pytest.approx(expected_inertias, rel=0.05)
    models_by_k = fit_kmeans(deduplicate_points(standardize(segments_df)), range(2, 11))
    for k, silhouette in zip(silhouette_curve.k, silhouette_curve.silhouette):
        labels = brute_force.pairwise_distances(points, models_by_k[k].centres).argmin(
            axis=1
        )
        assert silhouette == pytest.approx(
            brute_force.silhouette_samples(points, labels).mean(), abs=1e-7
        )


def test_query_and_list_commands(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "popular_books " in capsys.readouterr().out
    cli.main(["query", "popular_books", "--data", small_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        read_published(spark, str(tmp_path)), rankings_sql.POPULAR_BOOKS, small_dir
    )
