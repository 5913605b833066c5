"""Minimum-support filters that keep the users and books with enough ratings for training."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from shelfwise.operators.cleaning import filter_explicit_ratings
from shelfwise.operators.joins import (
    HotKeys,
    lookup_join,
    lookup_join_all,
    materialize_unless_small,
    union_by_name,
)
from shelfwise.operators.profiling import count_ratings_by, sparsity
from shelfwise.scratch import materialize
from shelfwise.session import create_local_df

MIN_SUPPORT = 10
_CHECKPOINT_SHRINK_RATIO = 0.75


def filter_core_ratings(
    ratings: DataFrame, min_user: int = MIN_SUPPORT, min_book: int = MIN_SUPPORT
) -> DataFrame:
    """Keep the explicit ratings whose user and book both meet their minimum explicit rating count.

    Both counts are taken before filtering, so a retained user or book may end below its threshold.
    """
    explicit_ratings = filter_explicit_ratings(ratings)
    frequent_keys = {
        key: materialize_unless_small(
            count_ratings_by(explicit_ratings, key).filter(
                col("n_ratings") >= min_count
            )
        )
        for key, min_count in (("user_id", min_user), ("isbn", min_book))
    }
    return lookup_join_all(
        explicit_ratings,
        frequent_keys,
        "semi",
        HotKeys(explicit_ratings, frequent_keys),
    )


def filter_k_core_ratings(
    ratings: DataFrame, min_user: int = MIN_SUPPORT, min_book: int = MIN_SUPPORT
) -> DataFrame:
    """Return the largest set of explicit ratings in which every user and book meets its threshold.

    Alternately recounts books over the retained users and users over the retained books, until no
    more users are removed. Both sets shrink monotonically. The user-book pairs are checkpointed
    again whenever more than a quarter of their ratings have been pruned.
    """
    explicit_ratings = filter_explicit_ratings(ratings)
    pair_counts = materialize(explicit_ratings.groupBy("user_id", "isbn").count())

    def find_frequent_keys(df: DataFrame, key: str, min_count: int) -> DataFrame:
        totals = df.groupBy(key).agg(F.sum("count").alias("total"))
        return materialize(totals.filter(col("total") >= min_count))

    def semi_join(df: DataFrame, retained_keys: dict[str, DataFrame]) -> DataFrame:
        return lookup_join_all(df, retained_keys, "semi", hot_keys)

    def count_ratings(key_totals: DataFrame) -> int:
        return key_totals.agg(F.sum("total")).first()[0] or 0

    hot_keys, users = HotKeys(pair_counts), find_frequent_keys(
        pair_counts, "user_id", min_user
    )
    n_checkpointed = pair_counts.agg(F.sum("count")).first()[0] or 0
    n_remaining = count_ratings(users)
    n_previous = None
    while n_remaining != n_previous:
        books = find_frequent_keys(
            semi_join(pair_counts, {"user_id": users}), "isbn", min_book
        )
        users = find_frequent_keys(
            semi_join(pair_counts, {"isbn": books}), "user_id", min_user
        )
        n_remaining, n_previous = count_ratings(users), n_remaining
        if n_remaining < _CHECKPOINT_SHRINK_RATIO * n_checkpointed:
            pair_counts = materialize(
                semi_join(pair_counts, {"user_id": users, "isbn": books})
            )
            hot_keys, n_checkpointed = HotKeys(pair_counts), n_remaining
    return lookup_join_all(explicit_ratings, {"user_id": users, "isbn": books}, "semi")


def sweep_thresholds(
    ratings: DataFrame, thresholds: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Compute the ``filter_core_ratings`` output size for every threshold pair, in two joins."""
    explicit_ratings = filter_explicit_ratings(ratings)
    thresholds = sorted(set(thresholds))
    threshold_grid = create_local_df(
        ratings.sparkSession,
        [
            (min_user, min_book, 0, 0, 0)
            for min_user, min_book in product(thresholds, repeat=2)
        ],
        "min_user int, min_book int, n_rows bigint, n_users bigint, n_books bigint",
    )
    user_counts = _count_retained_by_threshold(
        explicit_ratings, "user_id", "isbn", thresholds
    )
    book_counts = _count_retained_by_threshold(
        explicit_ratings, "isbn", "user_id", thresholds
    ).drop("n_rows")
    partial_counts = [
        threshold_grid,
        user_counts.toDF("min_user", "min_book", "n_users", "n_rows"),
        book_counts.toDF("min_book", "min_user", "n_books"),
    ]
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_users", "n_books")]
    sizes = union_by_name(partial_counts).groupBy("min_user", "min_book").agg(*totals)
    return sizes.withColumn("sparsity", sparsity())


def _count_retained_by_threshold(
    explicit_ratings: DataFrame, key: str, other_key: str, thresholds: list[int]
) -> DataFrame:
    """Count the ``key`` values and rows retained per threshold pair on ``key`` and ``other_key``."""
    other_key_counts = count_ratings_by(explicit_ratings, other_key).withColumnRenamed(
        "n_ratings", "n_partner"
    )
    retained_counts = [
        struct(
            lit(t).alias("min_partner"), count_if(col("n_partner") >= t).alias("n_kept")
        )
        for t in thresholds
    ]
    return (
        lookup_join(
            explicit_ratings,
            materialize_unless_small(other_key_counts),
            other_key,
            "inner",
        )
        .groupBy(key)
        .agg(count("*").alias("n_own"), array(*retained_counts).alias("kept"))
        .select("n_own", inline("kept"))
        .withColumn("min_own", explode(lit(thresholds)))
        .filter("n_kept > 0 AND n_own >= min_own")
        .groupBy("min_own", "min_partner")
        .agg(count("*").alias("n_keys"), F.sum("n_kept").alias("n_rows"))
    )
