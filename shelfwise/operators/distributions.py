"""Summary statistics, quantiles and histograms for named numeric series.

The input is in long format (``series``, ``value``), so several series share one job. Series names
are defined by the calling code, which bounds the size of every per-series table broadcast here.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    create_map,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfwise.functions.numbers import bin_index, bin_range
from shelfwise.operators.joins import union_by_name
from shelfwise.operators.numbering import with_offset
from shelfwise.session import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot_to_series(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Unpivot numeric ``columns``, keyed by series name, to long format and drop null values."""
    values = [
        col(column) if isinstance(column, str) else column
        for column in columns.values()
    ]
    pairs = [
        struct(lit(name).alias("series"), value.cast("double").alias("value"))
        for name, value in zip(columns, values)
    ]
    return df.select(inline(array(*pairs))).filter("value IS NOT NULL")


def activity_series(ratings: DataFrame) -> DataFrame:
    """Return series for the rating count per user, and the rating count and mean per book."""
    user_stats = ratings.groupBy("user_id").count()
    book_stats = ratings.groupBy("isbn").agg(
        F.count("*").alias("count"), avg("rating").alias("mean")
    )
    return unpivot_to_series(user_stats, {"ratings_per_user": "count"}).unionByName(
        unpivot_to_series(
            book_stats, {"ratings_per_book": "count", "book_mean_rating": "mean"}
        )
    )


def describe(series_df: DataFrame, series_names: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles per series.

    Spark's exact ``percentile`` collects a series' distinct values in a single task. To avoid that,
    quartiles are derived from a distributed cumulative sum of the value counts.
    """
    value, count = col("value"), col("count")
    value_counts = series_df.groupBy("series", "value").count()
    offsets_df = with_offset(value_counts, ["series", "value"], "offset", weight=count)
    totals = offsets_df.groupBy("series").agg(F.sum(count), F.sum(value * count))

    stats_rows, start = [], 0
    for series, n, total in sorted(totals.collect()):
        stats_rows.append((series, start, n, total / n))
        start += n
    spark = series_df.sparkSession
    stats_df = create_local_df(
        spark, stats_rows, "series string, start bigint, n bigint, mean double"
    )
    empty_series = [
        (name, 0) for name in set(series_names) - {row[0] for row in stats_rows}
    ]

    sum_of_squares = F.sum(count * F.pow(value - col("mean"), 2))
    summary = (
        offsets_df.join(broadcast(stats_df), "series")
        .groupBy("series", "n", "mean")
        .agg(
            sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *[
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )
    return union_by_name(
        [summary, create_local_df(spark, empty_series, "series string, n bigint")]
    )


def _quantile(probability: float) -> Column:
    position = (col("n") - 1) * probability
    lower, upper = (
        F.max(when(col("offset") - col("start") <= rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))


def approx_quantiles(
    series_df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles from mergeable sketches, with a rank error of at most ``n / accuracy``."""
    estimates = series_df.groupBy("series").agg(
        F.count("*").alias("n"),
        percentile_approx("value", [p / 100 for p in percentiles], accuracy).alias(
            "values"
        ),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return estimates.select("series", "n", by_percentile.alias("pct", "value")).select(
        "series", "pct", "n", "value"
    )


def histograms(series_df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count values in equal-width bins between each series' min and max, including empty bins."""
    low = col("low")
    high = col("high")
    n_bins = col("n_bins")
    bin_id = col("bin")
    n_bins_by_series = create_map(
        *[lit(item) for pair in bins.items() for item in pair]
    )
    lower_bound, upper_bound = bin_range(F.min("value"), F.max("value"))
    bounds_df = (
        series_df.groupBy("series")
        .agg(lower_bound.alias("low"), upper_bound.alias("high"))
        .withColumn("n_bins", n_bins_by_series[col("series")])
    )
    binned_df = series_df.join(broadcast(bounds_df), "series").withColumn(
        "bin", bin_index(col("value"), low, high, n_bins)
    )
    all_bins = bounds_df.withColumn("bin", explode(sequence(lit(0), n_bins - 1)))
    counts = (
        union_by_name([binned_df, all_bins])
        .groupBy(all_bins.columns)
        .agg(F.count("value").alias("n"))
    )
    return counts.select(
        "series",
        "bin",
        (low + bin_id * (high - low) / n_bins).alias("bin_low"),
        (low + (bin_id + 1) * (high - low) / n_bins).alias("bin_high"),
        "n",
    )


def rating_histograms(ratings: DataFrame) -> DataFrame:
    """Compute histograms of ratings, ratings per user, ratings per book and mean book rating."""
    bins = {
        "rating": 10,
        "ratings_per_user": 50,
        "ratings_per_book": 50,
        "book_mean_rating": 20,
    }
    series_df = unpivot_to_series(ratings, {"rating": "rating"}).unionByName(
        activity_series(ratings)
    )
    return histograms(series_df, bins).withColumnRenamed("series", "panel")
