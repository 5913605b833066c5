"""Test that a hot key with a third of all rows is spread across tasks without broadcast joins."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shelfwise.operators.joins import lookup_join, lookup_join_skewed_table
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.support import filter_core_ratings
from shelfwise.recommender.model import FactorModel
from shelfwise.recommender.serving import serve_requests
from shelfwise.scratch import checkpoint, materialize
from shelfwise.session import create_local_df
from tests.comparing import assert_same_rows, get_executed_plan, measure_shuffle_bytes

N_ROWS = 120_000


@pytest.fixture
def ratings(spark, set_conf) -> DataFrame:
    """Return ratings with a hot user and a hot book. Disable broadcast and AQE skew joins."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    df = spark.range(N_ROWS, numPartitions=24).selectExpr(
        "id AS seq",
        "if(pmod(hash(id), 3) = 0, 0, pmod(hash(id, 1), 4000)) AS user_id",
        "string(if(pmod(hash(id, 2), 3) = 0, 0, pmod(hash(id, 3), 2000))) AS isbn",
        "1 + rand(0) * 9 AS rating",
    )
    return checkpoint(df)


def get_max_task_rows(df: DataFrame) -> int:
    pdf = df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    return pdf.task.value_counts().max()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("hot_isbn", ["0", "unlisted", None])
def test_salted_lookup_join_matches_regular_join(spark, ratings, how, hot_isbn):
    fact_df = ratings.replace({"0": hot_isbn}, subset=["isbn"])
    lookup_rows = [
        (isbn, copy) for isbn in [None, *map(str, range(1000))] for copy in (1, 2)
    ]
    lookup_df = create_local_df(spark, lookup_rows, "isbn string, copy int")
    salted_df = lookup_join(fact_df, lookup_df, "isbn", how)
    assert_same_rows(
        salted_df.toArrow(),
        fact_df.join(lookup_df, "isbn", how)[salted_df.columns].toArrow(),
    )
    assert get_max_task_rows(salted_df) < salted_df.count() / 10


def test_splits_hot_key_in_lookup_table(spark, ratings):
    fact_df = create_local_df(
        spark, [("0",), ("0",), ("1",), ("unrated",), (None,)], "isbn string"
    )
    joined_df = lookup_join_skewed_table(fact_df, ratings, "isbn")
    assert_same_rows(
        joined_df.toArrow(), fact_df.join(ratings, "isbn", "left").toArrow()
    )
    assert get_max_task_rows(joined_df) < joined_df.count() / 4


def test_support_filter_splits_hot_keys(ratings):
    assert (
        get_max_task_rows(ratings.join(ratings.groupBy("isbn").count(), "isbn"))
        > N_ROWS / 3
    )
    assert get_max_task_rows(filter_core_ratings(ratings)) < N_ROWS / 10


def test_top_n_applies_map_side_limit_after_join_on_group_key(ratings):
    joined_df = lookup_join(ratings, ratings.groupBy("user_id").count(), "user_id")
    assert get_max_task_rows(joined_df) < N_ROWS / 10
    assert "5, Partial" in get_executed_plan(
        top_n_per_group(joined_df, "user_id", ["seq"], 5)
    )


def generate_random_model(
    spark, n_users: int, n_books: int, n_factors: int
) -> FactorModel:
    factors_expr = (
        f"transform(sequence(1, {n_factors}), i -> float(hash(id, i) / 2e9)) AS factors"
    )
    users, books = (
        materialize(
            spark.range(n).selectExpr(
                key_expr, "float(hash(id) / 2e9) AS bias", factors_expr
            )
        )
        for n, key_expr in ((n_users, "id AS user_id"), (n_books, "string(id) AS isbn"))
    )
    return FactorModel(users, books, 5.0, n_factors)


def test_scoring_shuffles_vectors_per_block_and_not_per_rating(
    spark, ratings, set_conf
):
    model = generate_random_model(spark, 3900, 1900, 100)
    block_scores = model.score(ratings)
    naive_join_df = ratings.join(model.users, "user_id").join(
        model.books.select("isbn"), "isbn"
    )
    assert (
        measure_shuffle_bytes(block_scores) < measure_shuffle_bytes(naive_join_df) / 2
    )
    assert (
        get_max_task_rows(block_scores)
        < N_ROWS * 1.5 / spark.sparkContext.defaultParallelism + 8000
    )
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert_same_rows(block_scores.toArrow(), model.score(ratings).toArrow())


def test_scoring_few_pairs_with_large_model(spark, ratings, set_conf):
    model = generate_random_model(spark, 30_000, 10, 2)
    rows = [(1, "1"), (1, "1"), (2, "unknown"), (-1, "2"), (None, None)]
    pairs_df = create_local_df(spark, rows, "user_id bigint, isbn string")
    block_scores = model.score(pairs_df).toArrow()
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert_same_rows(block_scores, model.score(pairs_df).toArrow())
