"""Queries that segment readers by behaviour."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.segmentation import (
    run_segmentation,
    segment_readers,
    track_migration,
)
from shelfwise.queries.outputs import output_path
from shelfwise.segmentation import profiles, selection
from shelfwise.segmentation.features import (
    deduplicate_points,
    compute_reader_features,
    build_reader_points,
)
from shelfwise.segmentation.kmeans import (
    assign_clusters,
    fit_kmeans,
    run_lloyd_iterations,
)
from shelfwise.segmentation.silhouette import estimated_silhouettes, exact_silhouettes
from shelfwise.session import create_local_df
from shelfwise.sources.publishing import publish_table
from shelfwise.sources.tables import read_table, table_path

# Centroids of the fixed segments, as z-scores of rating count, mean rating and standard deviation:
# light readers with low, medium and high mean ratings, followed by heavy readers.
FIXED_CENTROIDS = (
    (-0.5, -1.0, 0.0),
    (-0.5, 0.0, 0.0),
    (-0.5, 1.0, 0.0),
    (1.5, 0.0, 0.0),
)


def segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four named segments from the raw input files and publish the supporting tables."""
    paths = [
        table_path(data_dir, name)
        for name in ("book_lines", "rating_lines", "reader_lines")
    ]
    return run_segmentation(
        spark, *paths, output_path(spark, data_dir, "segmentation_run")
    )


def segment_migration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's fixed segment before and after ingesting a new batch of ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    batch_path = table_path(data_dir, "rating_lines")
    output_dir = output_path(spark, data_dir, "segment_migration_run")
    return track_migration(spark, ratings, batch_path, FIXED_CENTROIDS, output_dir)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's rating count, mean rating and rating standard deviation."""
    return compute_reader_features(read_table(spark, data_dir, "ratings"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of readers with five or more ratings to z-scores."""
    return build_reader_points(read_table(spark, data_dir, "ratings"))


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each eligible reader to the nearest fixed centroid."""
    return _assign_fixed_segments(spark, data_dir).select(
        "user_id", "cluster", "distance"
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, feature means and inertia of each fixed segment."""
    return profiles.profile_clusters(_assign_fixed_segments(spark, data_dir))


def segment_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fixed segment with a persona based on its current members' behaviour."""
    profile = cluster_profile(spark, data_dir)
    summary = profile.select("cluster", "n_users", "mean_n_rated", "mean_avg_rating")
    return profiles.with_personas(summary, profile)


def cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each fixed segment's readers by rating count and mean rating for a scatter plot."""
    return profiles.compute_scatter_bins(_assign_fixed_segments(spark, data_dir))


def segment_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 books in each fixed segment by popularity score."""
    ratings = read_table(spark, data_dir, "ratings")
    return profiles.top_books_per_segment(
        _assign_fixed_segments(spark, data_dir), ratings
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette scores of the fixed segments."""
    return exact_silhouettes(
        _load_distinct_points(spark, data_dir), [FIXED_CENTROIDS]
    ).drop("k")


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette scores of the fixed segments to within 0.01, in linear time."""
    return estimated_silhouettes(
        _load_distinct_points(spark, data_dir), [FIXED_CENTROIDS]
    ).drop("k")


def refine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the current readers from the fixed centroids, preserving cluster ids."""
    (fit,) = run_lloyd_iterations(
        _load_distinct_points(spark, data_dir), [FIXED_CENTROIDS]
    )
    clusters = enumerate(zip(fit.sizes, fit.centres, fit.inertias))
    return create_local_df(
        spark,
        [
            (cluster, size, *centroid, inertia)
            for cluster, (size, centroid, inertia) in clusters
        ],
        "cluster int, n_users bigint, z_rated double, z_avg double, z_std double, inertia double",
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the eligible readers from scratch into four named segments."""
    ratings = read_table(spark, data_dir, "ratings")
    return segment_readers(ratings, output_path(spark, data_dir, "segment_users"))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means inertia for k from 2 to 10."""
    fits = fit_kmeans(_load_distinct_points(spark, data_dir), selection.ELBOW_K_RANGE)
    return selection.inertia_curve(spark, fits)


def silhouette_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score for k from 2 to 6 and publish the labels for each k."""
    readers = standardize_features(spark, data_dir)
    points = deduplicate_points(readers)
    fits = fit_kmeans(points, selection.SILHOUETTE_K_RANGE)
    labels = selection.assign_clusters_per_k(readers, fits)
    publish_table(labels, output_path(spark, data_dir, "silhouette_curve"))
    return selection.silhouette_curve(points, fits)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the k with the best estimated silhouette score among the elbow candidates."""
    points = _load_distinct_points(spark, data_dir)
    fits = fit_kmeans(points, selection.ELBOW_K_RANGE)
    return selection.select_best_k(
        selection.silhouette_curve(points, fits, exact=False)
    )


def _assign_fixed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_clusters(standardize_features(spark, data_dir), FIXED_CENTROIDS)


def _load_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_points(standardize_features(spark, data_dir))
