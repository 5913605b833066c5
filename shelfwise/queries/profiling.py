"""Queries that profile the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.operators import distributions, profiling
from shelfwise.operators.catalog import untitled_books
from shelfwise.operators.joins import union_by_name
from shelfwise.operators.support import sweep_thresholds
from shelfwise.queries.inputs import read_core_ratings, read_explicit_ratings
from shelfwise.scratch import materialize
from shelfwise.sources.tables import read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's row and column counts, and each column's data type and null count."""
    return union_by_name(
        profiling.profile_columns(read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("ratings", "books", "readers")
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the numeric columns and core ratings."""
    sources = {
        "ratings": (read_table(spark, data_dir, "ratings"), ["user_id", "rating"]),
        "readers": (read_table(spark, data_dir, "readers"), ["user_id", "age"]),
        "core": (read_core_ratings(spark, data_dir), ["rating"]),
    }
    series_dfs, series_names = [], []
    for source, (df, columns) in sources.items():
        series_columns = {f"{source}.{column}": column for column in columns}
        series_dfs.append(distributions.unpivot_to_series(df, series_columns))
        series_names.extend(series_columns)
    return distributions.describe(union_by_name(series_dfs), series_names)


def feedback_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implicit (zero) and explicit (positive) feedback among the complete ratings."""
    return profiling.feedback_breakdown(read_table(spark, data_dir, "ratings"))


def key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count explicit ratings per user and per book."""
    explicit_df = read_explicit_ratings(spark, data_dir)
    return profiling.union_users_and_books(
        profiling.count_ratings_by(explicit_df, "user_id"),
        profiling.count_ratings_by(explicit_df, "isbn"),
    )


def user_activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users with 1, 2-5, 6-10 and 11+ explicit ratings."""
    return profiling.count_users_by_activity_band(
        read_explicit_ratings(spark, data_dir)
    )


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and sparsity of the user-item matrix before and after the support filter."""
    stages = {
        "explicit": read_explicit_ratings(spark, data_dir),
        "core": read_core_ratings(spark, data_dir),
    }
    return profiling.compute_matrix_sizes(stages)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per rating value."""
    return profiling.rating_distribution(read_table(spark, data_dir, "ratings"))


def rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of core ratings, ratings per user, ratings per book and mean book rating."""
    return distributions.rating_histograms(
        materialize(read_core_ratings(spark, data_dir).drop("seq"))
    )


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five ratings, ordered by ``seq``."""
    return profiling.preview(read_table(spark, data_dir, "ratings"), "seq")


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matrix size after support filtering for 16 pairs of user and book thresholds."""
    return sweep_thresholds(read_table(spark, data_dir, "ratings"))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated books that are missing from the catalog or have a null title."""
    books_df = read_table(spark, data_dir, "books")
    return untitled_books(read_table(spark, data_dir, "ratings"), books_df)


def approx_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, distinct books and sparsity in one scan, without shuffling IDs."""
    return profiling.estimate_matrix_sizes(read_table(spark, data_dir, "ratings"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of user activity, book activity and mean book rating to show the long tail."""
    series_df = distributions.activity_series(read_explicit_ratings(spark, data_dir))
    return distributions.approx_quantiles(series_df)
