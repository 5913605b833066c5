"""Profiling statistics for tables and rating matrices."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nanvl,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfwise.operators.cleaning import filter_complete_ratings
from shelfwise.operators.joins import union_by_name

# Label, minimum and maximum rating count (inclusive) of each activity band.
ACTIVITY_BANDS = (
    ("1", 1, 1),
    ("2-5", 2, 5),
    ("6-10", 6, 10),
    ("11+", 11, float("inf")),
)

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal, type and null/NaN count, in a single scan."""
    non_null_counts = [
        count(nanvl(name, lit(None)) if data_type in ("float", "double") else name)
        for name, data_type in df.dtypes
    ]
    column_stats = [
        struct(
            lit(name.lower()).alias("column_name"),
            lit(i + 1).alias("ordinal"),
            lit(data_type).alias("data_type"),
            lit(len(non_null_counts)).alias("n_columns"),
            count("*").alias("n_rows"),
            non_null_counts[i].alias("n_filled"),
        )
        for i, (name, data_type) in enumerate(df.dtypes)
    ]
    profile = df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    return profile.withColumn("n_null", col("n_rows") - col("n_filled"))


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``."""
    return df.orderBy(order_by).limit(n)


def count_ratings_by(ratings: DataFrame, key: str) -> DataFrame:
    """Count the ratings for each distinct value of ``key``, as ``n_ratings``."""
    return ratings.groupBy(key).agg(count("*").alias("n_ratings"))


def union_users_and_books(users: DataFrame, books: DataFrame) -> DataFrame:
    """Union a per-user and a per-book DataFrame, keyed by ``kind`` and a string ``id``."""
    return union_by_name(
        df.select(
            lit(kind).alias("kind"),
            col(key).cast("string").alias("id"),
            *[name for name in df.columns if name != key],
        )
        for kind, key, df in (("user", "user_id", users), ("book", "isbn", books))
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count the rows for each non-null rating value, including zero."""
    return (
        ratings.filter("rating IS NOT NULL")
        .groupBy("rating")
        .agg(count("*").alias("n"))
    )


def feedback_breakdown(ratings: DataFrame) -> DataFrame:
    """Count the complete ratings: total, implicit (zero) and explicit (positive)."""
    return filter_complete_ratings(ratings).agg(
        count("*").alias("n_total"),
        count_if(col("rating") == 0).alias("n_zero"),
        count_if(col("rating") > 0).alias("n_positive"),
    )


def count_users_by_activity_band(ratings: DataFrame) -> DataFrame:
    """Count the users in each rating-count band. Empty bands report 0."""
    band_counts = [
        struct(
            lit(name).alias("band"),
            count_if(col("n_ratings").between(min_ratings, max_ratings)).alias(
                "n_users"
            ),
        )
        for name, min_ratings, max_ratings in ACTIVITY_BANDS
    ]
    user_counts = count_ratings_by(ratings, "user_id")
    return user_counts.agg(array(*band_counts).alias("bands")).select(inline("bands"))


def sparsity() -> Column:
    """Return the fraction of empty cells in the user-book matrix, or null if it has no cells."""
    n_cells = col("n_users").cast("double") * col("n_books")
    return 1 - try_divide(col("n_rows"), n_cells)


def compute_matrix_sizes(ratings_by_stage: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, user and book counts and the sparsity of each stage's ratings."""
    sizes = union_by_name(
        ratings.agg(
            lit(stage).alias("stage"),
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("isbn").alias("n_books"),
        )
        for stage, ratings in ratings_by_stage.items()
    )
    return sizes.withColumn("sparsity", sparsity())


def estimate_matrix_sizes(ratings: DataFrame) -> DataFrame:
    """Estimate matrix sizes for all, implicit and explicit feedback, shuffling only HLL sketches."""
    # HyperLogLog sketches ignore empty strings, so hash the ISBNs first.
    sketches = (
        filter_complete_ratings(ratings)
        .groupBy(signum("rating").alias("sign"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
            hll_sketch_agg(xxhash64("isbn"), _HLL_LG_CONFIG_K).alias("books"),
        )
    )

    def estimate_size(feedback: str, condition: Column) -> Column:
        return struct(
            lit(feedback).alias("feedback"),
            coalesce(F.sum(when(condition, col("n"))), lit(0)).alias("n_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(when(condition, col(name)))).alias(
                    f"n_{name}"
                )
                for name in ("users", "books")
            ],
        )

    sign = col("sign")
    estimates = [
        estimate_size("all", lit(True)),
        estimate_size("implicit", sign == 0),
        estimate_size("explicit", sign > 0),
    ]
    sizes = sketches.agg(array(*estimates).alias("groups")).select(inline("groups"))
    return sizes.withColumn("sparsity", sparsity())
