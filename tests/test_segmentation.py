"""Test clustering and silhouette scores against in-memory references and synthetic segments."""

import random

import numpy as np
import pytest

from shelfwise.plans.segmentation import segment_readers
from shelfwise.queries import segments, segments_sql
from shelfwise.queries.outputs import output_path
from shelfwise.segmentation import selection
from shelfwise.segmentation.features import (
    Z_SCORE_COLUMNS,
    deduplicate_points,
    build_reader_points,
)
from shelfwise.segmentation.kmeans import (
    assign_clusters,
    fit_kmeans,
    run_lloyd_iterations,
)
from shelfwise.segmentation.silhouette import estimated_silhouettes, exact_silhouettes
from shelfwise.session import create_local_df
from shelfwise.sources.publishing import read_published
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    spark_to_pandas,
    collect_row_counts,
    sql_to_pandas,
)

POINTS_SCHEMA = "z_rated double, z_avg double, z_std double, weight bigint"


def create_collinear_points(spark, *x_coords):
    return create_local_df(spark, [(x, 0, 0, 1) for x in x_coords], POINTS_SCHEMA)


def compute_reference_points(data_dir) -> np.ndarray:
    readers = sql_to_pandas(segments_sql.READER_POINTS, data_dir).sort_values("user_id")
    return readers[list(Z_SCORE_COLUMNS)].to_numpy()


@pytest.fixture
def planted(ratings_from):
    """Return synthetic ratings for 30 readers per persona and a user-to-persona mapping."""
    rng = random.Random(0)
    persona_params = {
        "generous": (6, 9),
        "mainstream": (6, 6),
        "harsh": (6, 2),
        "heavy": (100, 5),
    }
    personas = dict(enumerate(list(persona_params) * 30))
    rows = []
    for user, persona in personas.items():
        count, rating = persona_params[persona]
        rows += [(user, "book", rating)] * (count + rng.randint(0, 9))
    return ratings_from(rows), personas


def test_recovers_and_labels_synthetic_segments(planted, tmp_path):
    ratings, personas = planted
    labelled = segment_readers(ratings, str(tmp_path))
    assert dict(labelled.select("user_id", "persona").collect()) == personas


def test_selects_true_number_of_clusters(planted):
    points = deduplicate_points(build_reader_points(planted[0]))
    curve = selection.silhouette_curve(
        points, fit_kmeans(points, range(2, 11)), exact=False
    )
    assert [
        row.k for row in selection.select_best_k(curve).collect() if row.is_chosen
    ] == [4]


@pytest.mark.parametrize("n_points", [1, 2, 4])
def test_few_distinct_points_each_get_a_segment(ratings_from, tmp_path, n_points):
    rng = random.Random(0)
    rows = [
        (user, "book", rating + user % n_points)
        for user in range(40)
        for rating in rng.sample([0, 1, 1, 3, 4, 6, 7], 7)
    ]
    assert collect_row_counts(
        build_reader_points(ratings_from(rows)).select("z_rated", "z_std")
    ) == {(0, 0): 40}
    sizes = collect_row_counts(
        segment_readers(ratings_from(rows), str(tmp_path)).select("cluster")
    )
    assert sizes == {(cluster,): 40 // n_points for cluster in range(n_points)}


def test_near_duplicate_points_leave_no_empty_clusters(spark):
    fits = fit_kmeans(create_collinear_points(spark, 1, 1.0001, 1.0002, 50), [4, 5])
    assert {k: fit.sizes.tolist() for k, fit in fits.items()} == {4: [1, 1, 1, 1]}


def test_centroid_initialization_is_independent_of_partitioning(spark, medium_dir):
    points = deduplicate_points(segments.standardize_features(spark, medium_dir))
    single_partition_fit, multi_partition_fit = (
        fit_kmeans(points.repartition(n), [7], starts=2)[7] for n in (1, 5)
    )
    assert multi_partition_fit.centres == pytest.approx(single_partition_fit.centres)


def test_ties_use_lowest_cluster_id_and_empty_cluster_keeps_centroid(spark):
    centroids = [(1, 0, 0), (-1, 0, 0)]
    assert (
        assign_clusters(create_collinear_points(spark, 0), centroids).first().cluster
        == 0
    )
    (fit,) = run_lloyd_iterations(create_collinear_points(spark, 0), [centroids])
    assert (fit.sizes.tolist(), fit.centres[:, 0].tolist()) == ([1, 0], [0, -1])


def test_refine_segments_matches_reference_lloyd_iterations(spark, data_dir):
    points = compute_reference_points(data_dir)
    labels, centroids = brute_force.run_lloyd(points, segments.FIXED_CENTROIDS)
    for cluster, n_users, *centroid, inertia in segments.refine_segments(
        spark, data_dir
    ).collect():
        members = points[labels == cluster]
        assert n_users == len(members)
        assert centroid == pytest.approx(centroids[cluster], abs=1e-9)
        assert inertia == pytest.approx(
            np.sum((members - centroids[cluster]) ** 2), abs=1e-7
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_segment_inertia_is_close_to_reference_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = compute_reference_points(data_dir)
    labels = spark_to_pandas(
        segments.segment_users(spark, data_dir).orderBy("user_id")
    ).cluster.to_numpy()
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in range(4)])
    assert (
        np.mean(brute_force.pairwise_distances(points, means).argmin(axis=1) == labels)
        >= 0.995
    )
    assert brute_force.inertia(points, labels) <= 1.02 * brute_force.best_inertia(
        points, 4
    )


def test_elbow_curve_matches_reference_fits(spark, data_dir):
    points = compute_reference_points(data_dir)
    curve = spark_to_pandas(segments.elbow_curve(spark, data_dir)).set_index("k")
    assert list(curve.index) == list(range(2, 11))
    assert (
        curve.inertia.is_monotonic_decreasing and (curve.n_users == len(points)).all()
    )
    for k, inertia in curve.inertia.items():
        assert inertia == pytest.approx(brute_force.best_inertia(points, k), rel=0.05)


def test_silhouette_curve_matches_brute_force_on_published_labels(spark, data_dir):
    points = compute_reference_points(data_dir)
    curve = segments.silhouette_curve(spark, data_dir).collect()
    published = read_published(spark, output_path(spark, data_dir, "silhouette_curve"))
    labelled = spark_to_pandas(published).sort_values("user_id")
    assert [row.k for row in curve] == [2, 3, 4, 5, 6]
    for row in curve:
        labels = labelled[f"cluster_of_{row.k}"].to_numpy()
        assert row.inertia == pytest.approx(brute_force.inertia(points, labels))
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_samples(points, labels).mean()
        )


def test_silhouettes_use_unsquared_euclidean_distance(spark):
    silhouettes = exact_silhouettes(
        create_collinear_points(spark, 0, 1, 4, 6), [[(0, 0, 0), (5, 0, 0)]]
    )
    assert silhouettes.first().overall == pytest.approx(0.653734)


@pytest.mark.parametrize("measure", [exact_silhouettes, estimated_silhouettes])
def test_silhouette_is_zero_for_singletons_and_single_cluster(spark, measure):
    centroid_sets = [[(0, 0, 0), (99, 0, 0)], [(0, 0, 0), (3, 0, 0), (99, 0, 0)]]
    assert set(
        collect_row_counts(measure(create_collinear_points(spark, 0, 3), centroid_sets))
    ) == {
        (2, 0, 2, 0, 0),
        (3, 0, 1, 0, 0),
        (3, 1, 1, 0, 0),
    }


def test_silhouettes_are_exact_with_small_tiles(spark, small_dir):
    points = deduplicate_points(segments.standardize_features(spark, small_dir))
    silhouettes = exact_silhouettes(points, [segments.FIXED_CENTROIDS], tile_side=60)
    assert_matches_sql(
        silhouettes.drop("k"), segments_sql.SEGMENT_SILHOUETTES, small_dir
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_estimated_silhouettes_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = (
        sql_to_pandas(segments_sql.SEGMENT_SILHOUETTES, data_dir)
        .sort_values("cluster")
        .to_numpy()
    )
    points = deduplicate_points(segments.standardize_features(spark, data_dir))
    precise_estimate = estimated_silhouettes(
        points, [segments.FIXED_CENTROIDS], tolerance=1e-5
    ).drop("k")
    default_estimate = segments.approx_silhouette(spark, data_dir)
    assert spark_to_pandas(default_estimate).to_numpy() == pytest.approx(
        exact, abs=0.01
    )
    assert spark_to_pandas(precise_estimate).to_numpy() == pytest.approx(
        exact, abs=1e-5
    )


def test_selects_elbow_candidate_with_highest_silhouette(spark, small_dir):
    candidates = spark_to_pandas(segments.choose_cluster_count(spark, small_dir))
    silhouettes = candidates.estimated_silhouette
    assert (
        silhouettes[candidates.is_chosen].item()
        == silhouettes[candidates.at_elbow].max()
    )


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (segments.segmentation_run, 0),
        (segments.approx_silhouette, 0),
        (segments.refine_segments, 4),
        (segments.silhouette_curve, 0),
        (segments.choose_cluster_count, 0),
    ],
)
def test_segmentation_handles_empty_input(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
