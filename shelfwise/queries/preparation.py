"""Queries that clean, filter, index and split the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import cleaning, splitting
from shelfwise.operators.catalog import with_details
from shelfwise.operators.indexing import build_dictionaries
from shelfwise.operators.support import filter_k_core_ratings
from shelfwise.queries.inputs import read_core_ratings, read_explicit_ratings
from shelfwise.queries.outputs import output_path
from shelfwise.scratch import materialize
from shelfwise.sources.publishing import publish_table
from shelfwise.sources.tables import read_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove double quotes and trim whitespace in the text columns of the books table."""
    return cleaning.clean_text_columns(read_table(spark, data_dir, "books"))


def drop_incomplete_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop books with a null ISBN or title, since reports need both."""
    return cleaning.filter_complete_books(read_table(spark, data_dir, "books"))


def explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explicit ratings: rows with a user ID, an ISBN and a positive rating."""
    return read_explicit_ratings(spark, data_dir)


def support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core ratings: explicit ratings whose user and book each have at least ten."""
    return read_core_ratings(spark, data_dir)


def stable_support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply k-core filtering until every remaining user and book has at least ten explicit ratings."""
    return filter_k_core_ratings(read_table(spark, data_dir, "ratings"))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add dense user and book indexes to the core ratings, in order of first appearance."""
    core_df = materialize(read_core_ratings(spark, data_dir))
    return build_dictionaries(core_df).encode(core_df)


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index-to-ID mappings for users and books, after verifying that all indexes decode."""
    core_df = materialize(read_core_ratings(spark, data_dir))
    dictionaries = build_dictionaries(core_df)
    dictionaries.verify(core_df)
    return dictionaries.as_table()


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the core ratings, then decode their indexes back to user IDs and ISBNs."""
    core_df = materialize(read_core_ratings(spark, data_dir))
    dictionaries = build_dictionaries(core_df)
    encoded_df = dictionaries.encode(core_df).drop("user_id", "isbn")
    return dictionaries.decode(encoded_df).select(*core_df.columns)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join book details onto the ratings, keeping ratings with no matching book."""
    books_df = read_table(spark, data_dir, "books")
    return with_details(read_table(spark, data_dir, "ratings"), books_df)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's core ratings 80/20 into train and test sets; publish and return both."""
    split_df = splitting.holdout_split(materialize(read_core_ratings(spark, data_dir)))
    path = output_path(spark, data_dir, "holdout_split")
    return splitting.recombine_sides(
        *splitting.separate_sides(publish_table(split_df, path, "side"))
    )


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and users in the train and test sets, and the users present in both."""
    return splitting.audit_split(
        splitting.holdout_split(materialize(read_core_ratings(spark, data_dir)))
    )
