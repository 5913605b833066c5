"""End-to-end segmentation pipeline, from raw input files to labelled readers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfwise.operators.parsing import with_delimiter
from shelfwise.operators.profiling import rating_distribution
from shelfwise.plans.catalog import clean_book_files
from shelfwise.plans.preparation import parse_rating_lines, profile_inputs
from shelfwise.scratch import frees_scratch, scratch_scope
from shelfwise.segmentation import selection
from shelfwise.segmentation.features import (
    Z_SCORE_COLUMNS,
    FEATURES,
    deduplicate_points,
    build_reader_points,
)
from shelfwise.segmentation.kmeans import (
    Centroids,
    Clustering,
    assign_clusters,
    fit_kmeans,
    run_lloyd_iterations,
)
from shelfwise.segmentation.migration import compute_segment_migration
from shelfwise.segmentation.profiles import (
    PERSONAS,
    profile_clusters,
    compute_scatter_bins,
    with_personas,
)
from shelfwise.session import run_concurrently
from shelfwise.sources.csv_files import publish_report
from shelfwise.sources.lines import read_lines
from shelfwise.sources.publishing import publish_table
from shelfwise.sources.schemas import RATING_FIELDS
from shelfwise.storage import join_path

N_SEGMENTS = len(PERSONAS)

# The published model uses a tighter convergence tolerance than models fitted only for comparison.
_LABEL_TOLERANCE = 2e-7


@frees_scratch
def run_segmentation(
    spark: SparkSession,
    books_path: str,
    ratings_path: str,
    readers_path: str,
    output_dir: str,
    exact_silhouettes: bool = True,
) -> DataFrame:
    """Validate and profile the input files, and return the active readers in four segments.

    Publishes the outputs of ``clean_book_files`` and ``segment_readers``, plus the reports
    ``input_profile``, ``rating_distribution``, ``elbow_curve``, ``silhouette_curve`` and
    ``segment_scatter``. Exact silhouette scores take quadratic time in the number of distinct
    points; if ``exact_silhouettes`` is false, they are estimated in linear time and their column
    is marked as an estimate.
    """
    rating_lines = with_delimiter(read_lines(spark, ratings_path))
    reader_lines = read_lines(spark, readers_path)

    def write_report(name: str, df: DataFrame) -> None:
        publish_report(df.repartition(1), join_path(output_dir, name))

    def publish_labels(labelled_df: DataFrame) -> DataFrame:
        return run_concurrently(
            spark,
            lambda: _publish_segments(labelled_df, output_dir),
            lambda: write_report("segment_scatter", compute_scatter_bins(labelled_df)),
        )[0]

    def build_segments() -> DataFrame:
        ratings = _parse_well_formed_ratings(rating_lines)
        readers = build_reader_points(ratings)
        points = deduplicate_points(readers)
        models = fit_kmeans(points, selection.ELBOW_K_RANGE)
        silhouette_models = {
            k: model for k, model in models.items() if k in selection.SILHOUETTE_K_RANGE
        }
        compute_silhouettes = partial(
            selection.silhouette_curve, points, silhouette_models, exact_silhouettes
        )
        return run_concurrently(
            spark,
            lambda: publish_labels(_assign_segments(readers, points, models)),
            lambda: write_report("rating_distribution", rating_distribution(ratings)),
            lambda: write_report("elbow_curve", selection.inertia_curve(spark, models)),
            lambda: write_report("silhouette_curve", compute_silhouettes()),
        )[0]

    return run_concurrently(
        spark,
        build_segments,
        lambda: clean_book_files(spark, books_path, output_dir),
        lambda: write_report(
            "input_profile", profile_inputs(reader_lines, rating_lines)
        ),
    )[0]


def segment_readers(ratings: DataFrame, output_dir: str) -> DataFrame:
    """Cluster the active readers into four named segments, and return them.

    Publishes the table ``segments`` and the report ``segment_profile``.
    """
    with scratch_scope(ratings.sparkSession):
        readers = build_reader_points(ratings)
        points = deduplicate_points(readers)
        models = fit_kmeans(points, [N_SEGMENTS]) or fit_kmeans(
            points, range(2, N_SEGMENTS)
        )
        return _publish_segments(_assign_segments(readers, points, models), output_dir)


@frees_scratch
def track_migration(
    spark: SparkSession,
    ratings: DataFrame,
    new_ratings_path: str,
    centroids: Centroids,
    output_dir: str,
) -> DataFrame:
    """Assign readers to existing segments before and after a new batch of ratings.

    Both assignments use the feature scaling from before the batch. Publishes and returns the
    table ``migration``, and publishes the report ``segment_moves``.
    """
    new_ratings = _parse_well_formed_ratings(read_lines(spark, new_ratings_path))
    assignments = compute_segment_migration(ratings, new_ratings, centroids)
    migration_df = publish_table(assignments, join_path(output_dir, "migration"))
    transition_counts = migration_df.groupBy("cluster_before", "cluster_after").agg(
        count("*").alias("n_users")
    )
    publish_report(
        transition_counts.repartition(1), join_path(output_dir, "segment_moves")
    )
    return migration_df


def _parse_well_formed_ratings(lines: DataFrame) -> DataFrame:
    return parse_rating_lines(lines).filter(col("n_fields") <= len(RATING_FIELDS))


def _assign_segments(
    readers: DataFrame, points: DataFrame, models: Mapping[int, Clustering]
) -> DataFrame:
    """Assign readers to four segments, or one per distinct point if there are fewer than four."""
    candidate_ks = [k for k in models if k <= N_SEGMENTS]
    centroids = (
        models[max(candidate_ks)].centres
        if candidate_ks
        else [[0.0] * len(Z_SCORE_COLUMNS)]
    )
    (refined_model,) = run_lloyd_iterations(points, [centroids], _LABEL_TOLERANCE)
    return assign_clusters(readers, refined_model.centres)


def _publish_segments(labelled_df: DataFrame, output_dir: str) -> DataFrame:
    profile = profile_clusters(labelled_df)
    persona_profile = with_personas(profile, profile).coalesce(1)
    publish_report(persona_profile, join_path(output_dir, "segment_profile"))
    segments = with_personas(
        labelled_df.select("user_id", *FEATURES, "cluster"), profile
    )
    return publish_table(segments, join_path(output_dir, "segments"))
