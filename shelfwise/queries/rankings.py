"""Queries that rank books, authors and users without a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.operators import popularity, readers
from shelfwise.operators.catalog import with_details
from shelfwise.plans.recommender import publish_popular_books
from shelfwise.queries.inputs import read_core_ratings, read_explicit_ratings
from shelfwise.queries.outputs import output_path
from shelfwise.recommender.retrieval import DEFAULT_TOP_N
from shelfwise.scratch import materialize
from shelfwise.sources.csv_files import publish_report, read_report
from shelfwise.sources.tables import read_table, table_path


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each book with at least 20 core ratings by its mean rating and rating count."""
    return popularity.popularity_scores(read_core_ratings(spark, data_dir))


def popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 books by popularity score, with title, author and publication year."""
    books_df = read_table(spark, data_dir, "books")
    return popularity.popular_books(read_core_ratings(spark, data_dir), books_df)


def popular_books_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20 most popular books from the raw input files and publish them."""
    input_paths = table_path(data_dir, "book_lines"), table_path(
        data_dir, "rating_lines"
    )
    return publish_popular_books(
        spark, *input_paths, output_path(spark, data_dir, "popular_books_run")
    )


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all popularity scores with book details as CSV, and read the files back."""
    scores_df = popularity_scores(spark, data_dir)
    books_df = read_table(spark, data_dir, "books")
    report_df = with_details(scores_df, books_df, ["title", "author", "pub_year"])
    path = output_path(spark, data_dir, "write_report_csv")
    publish_report(report_df, path)
    return read_report(spark, path, report_df.schema)


def most_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 books by core rating count, with title and author."""
    books_df = read_table(spark, data_dir, "books")
    return popularity.most_rated_books(read_core_ratings(spark, data_dir), books_df)


def most_rated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by core rating count across their books."""
    books_df = read_table(spark, data_dir, "books")
    return popularity.most_rated_authors(read_core_ratings(spark, data_dir), books_df)


def popular_unseen_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the ten most popular books they have not explicitly rated."""
    users_df = read_table(spark, data_dir, "readers").filter("user_id IS NOT NULL")
    return popularity.popular_unseen(
        users_df.withColumn("top_n", lit(DEFAULT_TOP_N)),
        popularity_scores(spark, data_dir),
        read_explicit_ratings(spark, data_dir),
    )


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by core rating count."""
    return readers.most_active(read_core_ratings(spark, data_dir))


def user_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five highest core ratings, with title and author."""
    return readers.best_rated(
        read_core_ratings(spark, data_dir), read_table(spark, data_dir, "books")
    )


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each user's core ratings."""
    return readers.rating_summary(read_core_ratings(spark, data_dir))


def requested_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core ratings of users who requested recommendations."""
    requests_df = read_table(spark, data_dir, "rec_requests")
    return readers.ratings_of(read_core_ratings(spark, data_dir), requests_df)


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core books that each of the ten most active users has not rated."""
    core_df = read_core_ratings(spark, data_dir).select("user_id", "isbn")
    return readers.candidates_of_most_active(materialize(core_df))


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's rated core books and remaining recommendation candidates."""
    return readers.candidate_counts(read_core_ratings(spark, data_dir))
