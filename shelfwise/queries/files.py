"""Queries that read, validate and load raw input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.operators import parsing, validation
from shelfwise.operators.joins import union_by_name
from shelfwise.plans import catalog, preparation
from shelfwise.queries.outputs import output_path
from shelfwise.sources.lines import read_lines
from shelfwise.sources.publishing import publish_table
from shelfwise.sources.schemas import BOOK_FIELDS, RATING_FIELDS, READER_FIELDS
from shelfwise.sources.tables import read_table, table_path


def read_auto_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rating files as string columns, detecting each file's delimiter from its header."""
    lines = read_lines(spark, table_path(data_dir, "rating_lines"))
    records = parsing.parse_quoted_records(lines, RATING_FIELDS)
    return records.select("file_name", "delimiter", *RATING_FIELDS)


def read_skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read semicolon-delimited reader files, skipping malformed lines and padding short ones."""
    lines = read_lines(spark, table_path(data_dir, "reader_lines"))
    return parsing.parse_quoted_records(lines, READER_FIELDS, ";").select(
        *READER_FIELDS
    )


def validate_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the book lines without exactly eight fields, so that they can be fixed upstream."""
    return validation.find_rejected_lines(
        read_table(spark, data_dir, "book_lines"), len(BOOK_FIELDS)
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, valid and rejected lines of every input file."""

    def audit_source(source: str, table_name: str, expected_fields: int) -> DataFrame:
        lines = parsing.with_delimiter(read_table(spark, data_dir, table_name))
        counts = validation.count_lines_per_file(
            lines, expected_fields, col("delimiter")
        )
        return counts.select(lit(source).alias("source"), "*")

    return union_by_name(
        [
            audit_source("books", "book_lines", len(BOOK_FIELDS)),
            audit_source("ratings", "rating_lines", len(RATING_FIELDS)),
            audit_source("readers", "reader_lines", len(READER_FIELDS)),
        ]
    )


def split_packed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the semicolon-delimited rating files, which a default CSV reader loads as one column."""
    lines = parsing.with_delimiter(read_table(spark, data_dir, "rating_lines"))
    packed_df = (
        parsing.filter_data_lines(lines)
        .filter("delimiter = ';'")
        .select("line_id", "line_text")
    )
    return parsing.unpack_column(packed_df, "ratings", keep=["line_id"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each rating line's user id and rating as numbers; invalid values become null."""
    lines = read_lines(spark, table_path(data_dir, "rating_lines"))
    return parsing.parse_unquoted_ratings(lines).select("line_id", "user_id", "rating")


def catalog_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the book files into a clean, typed catalog table."""
    books_path = table_path(data_dir, "book_lines")
    return catalog.load_catalog(
        spark, books_path, output_path(spark, data_dir, "catalog_load_run")
    )


def books_file_cleanup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the book files with only their eight-field lines, and read the result back."""
    books_path = table_path(data_dir, "book_lines")
    output_dir = output_path(spark, data_dir, "books_file_cleanup_run")
    return catalog.clean_book_files(spark, books_path, output_dir)


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the book files into a published copy of the stored catalog."""
    catalog_path = output_path(spark, data_dir, "catalog_upsert")
    publish_table(read_table(spark, data_dir, "books"), catalog_path)
    return catalog.merge_delivery(
        spark, table_path(data_dir, "book_lines"), catalog_path
    )


def input_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the reader and rating files."""
    paths = table_path(data_dir, "reader_lines"), table_path(data_dir, "rating_lines")
    return preparation.profile_inputs(*[read_lines(spark, path) for path in paths])


def preparation_funnel_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the rating data each preparation stage retains."""
    parsed_df = preparation.parse_rating_files(
        spark, table_path(data_dir, "rating_lines")
    )
    return preparation.preparation_funnel(parsed_df)


def training_table_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clean, filtered and densely indexed training table from the rating files."""
    ratings_path = table_path(data_dir, "rating_lines")
    output_dir = output_path(spark, data_dir, "training_table_run")
    return preparation.build_training_table(spark, ratings_path, output_dir)


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of core ratings, user activity, book activity and mean book rating."""
    ratings_path = table_path(data_dir, "rating_lines")
    output_dir = output_path(spark, data_dir, "exploration_run")
    return preparation.explore_ratings(spark, ratings_path, output_dir)
