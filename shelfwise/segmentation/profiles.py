"""Segment profiling. The input is readers with their features, z-scores and ``cluster``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, var_pop, when

from shelfwise.functions.numbers import bin_index, bin_range
from shelfwise.operators.cleaning import filter_explicit_ratings
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.popularity import most_popular_first, popularity_scores
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.segmentation.features import Z_SCORE_COLUMNS, FEATURES
from shelfwise.session import create_local_df

# The segment with the most ratings per reader comes first, then the rest by descending mean rating.
PERSONAS = ("heavy", "generous", "mainstream", "harsh")

_PROFILE_SCHEMA = (
    "cluster int, n_users bigint, size_rank int, mean_n_rated double, mean_avg_rating double, "
    "mean_rating_std double, inertia double"
)


def profile_clusters(readers: DataFrame) -> DataFrame:
    """Return each segment's size, feature means and inertia (within-cluster sum of squares)."""
    cluster_stats = readers.groupBy("cluster").agg(
        count("*").alias("n_users"),
        *map(avg, FEATURES),
        count("*") * sum(var_pop(col_name) for col_name in Z_SCORE_COLUMNS),
    )
    sorted_by_size = sorted(
        cluster_stats.collect(), key=lambda row: (-row.n_users, row.cluster)
    )
    rows = [
        (cluster, n_users, size_rank, *metrics)
        for size_rank, (cluster, n_users, *metrics) in enumerate(
            sorted_by_size, start=1
        )
    ]
    return create_local_df(readers.sparkSession, rows, _PROFILE_SCHEMA)


def with_personas(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the ``persona`` of each row's ``cluster``, based on a profile of up to four segments."""
    segments = sorted(
        profile.collect(), key=lambda row: (-row.mean_n_rated, row.cluster)
    )
    if len(segments) > len(PERSONAS):
        raise ValueError(f"Personas describe at most {len(PERSONAS)} segments")
    segments[1:] = sorted(
        segments[1:], key=lambda row: (-row.mean_avg_rating, row.cluster)
    )
    persona = lit(None).cast("string")
    for segment, name in zip(segments, PERSONAS):
        persona = when(col("cluster") == segment.cluster, name).otherwise(persona)
    return df.withColumn("persona", persona)


def compute_scatter_bins(
    readers: DataFrame, x_bins: int = 50, y_bins: int = 20
) -> DataFrame:
    """Count readers by segment, rating-count bin and mean-rating bin, to bound the plot's size."""
    axes = {"x_bin": ("n_rated", x_bins), "y_bin": ("avg_rating", y_bins)}
    range_exprs = [
        struct(*bin_range(F.min(col_name), F.max(col_name)))
        for col_name, _ in axes.values()
    ]
    bin_cols = [
        bin_index(col(col_name), lit(low), lit(high), lit(n_bins)).alias(axis)
        for (axis, (col_name, n_bins)), (low, high) in zip(
            axes.items(), readers.agg(*range_exprs).first()
        )
    ]
    return readers.groupBy("cluster", *bin_cols).agg(count("*").alias("n_users"))


def top_books_per_segment(
    readers: DataFrame, ratings: DataFrame, n: int = 20
) -> DataFrame:
    """Return each segment's ``n`` most popular books, based on its members' explicit ratings."""
    assignments = readers.select("user_id", "cluster")
    segment_ratings = lookup_join(
        filter_explicit_ratings(ratings), assignments, "user_id", "inner"
    )
    scores = popularity_scores(segment_ratings, within=["cluster"])
    return top_n_per_group(scores, "cluster", most_popular_first(), n).selectExpr(
        "cluster",
        "rank",
        "isbn",
        "rating_count",
        "avg_rating AS book_avg",
        "popularity_score",
    )
