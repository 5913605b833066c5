"""Input DataFrames shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cleaning import filter_explicit_ratings
from shelfwise.operators.support import filter_core_ratings
from shelfwise.sources.tables import read_table


def read_explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ratings that have a user id, an ISBN and an explicit score."""
    return filter_explicit_ratings(read_table(spark, data_dir, "ratings"))


def read_core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the explicit ratings whose user and book each have at least ten explicit ratings."""
    return filter_core_ratings(read_table(spark, data_dir, "ratings"))
