"""Row-level cleaning of loaded tables. None of these transformations triggers a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfwise.functions.text import tidy


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Remove double quotes and surrounding whitespace from all string columns, preserving nulls."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: tidy(col(name)) for name in string_cols})


def filter_complete_books(books: DataFrame) -> DataFrame:
    """Return the books with a non-null ISBN and title."""
    return books.filter("isbn IS NOT NULL AND title IS NOT NULL")


def filter_ratings_with_ids(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null user id and ISBN."""
    return ratings.filter("user_id IS NOT NULL AND isbn IS NOT NULL")


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null user id, ISBN and rating."""
    return filter_ratings_with_ids(ratings).filter("rating IS NOT NULL")


def filter_explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Return the complete rows with a positive rating. A rating of 0 is implicit feedback."""
    return filter_ratings_with_ids(ratings).filter("rating > 0")
