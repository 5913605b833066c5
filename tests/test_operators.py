"""Operator tests covering hand-computed cases and code paths specific to large groups."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, desc

from shelfwise.operators import distributions
from shelfwise.operators.numbering import with_offset
from shelfwise.operators.profiling import profile_columns
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.support import filter_core_ratings, filter_k_core_ratings
from shelfwise.queries import preparation, preparation_sql
from shelfwise.session import create_local_df
from tests.comparing import assert_matches_sql, spark_to_pandas, collect_row_counts

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def series(spark, **values):
    rows = [(name, value) for name in values for value in values[name]]
    return create_local_df(spark, rows, "series string, value double")


def test_core_filter_runs_once_and_k_core_filter_runs_to_convergence(ratings_from):
    rows = [
        (1, "a", 8),
        (1, "b", 7),
        (2, "a", 9),
        (2, "c", 6),
        (3, "b", 5),
        (3, "c", 0),
    ]
    single_pass_df = filter_core_ratings(ratings_from(rows), 2, 2).select(
        "user_id", "isbn"
    )
    assert set(collect_row_counts(single_pass_df)) == {(1, "a"), (1, "b"), (2, "a")}
    assert filter_k_core_ratings(ratings_from(rows), 2, 2).isEmpty()


def test_k_core_filter_prunes_long_chain(ratings_from):
    core_rows = [(user, isbn, 5) for user in (100, 101) for isbn in ("0", "x")]
    chain_rows = [
        (user, str(user + offset), 5) for user in range(12) for offset in (0, 1)
    ]
    k_core_df = filter_k_core_ratings(ratings_from(core_rows + chain_rows), 2, 2)
    assert collect_row_counts(k_core_df.drop("seq")) == Counter(core_rows)


def test_offsets_accumulate_across_partitions(spark, set_conf):
    set_conf(NO_COALESCE_CONF)
    df = spark.range(1000).repartition(5)
    unweighted_df = with_offset(df, [desc("id")], "before")
    weighted_df = with_offset(df, ["id"], "before", weight=col("id"))
    assert dict(unweighted_df.collect()) == {i: 999 - i for i in range(1000)}
    assert dict(weighted_df.collect()) == {i: sum(range(i)) for i in range(1000)}


def test_top_n_per_group_above_window_limit(spark):
    df = spark.range(9000, numPartitions=3).withColumn("odd", col("id") % 2)
    top_n_df = top_n_per_group(df, "odd", ["id"], 1200)
    assert collect_row_counts(top_n_df) == Counter(
        (i, i % 2, i // 2 + 1) for i in range(2400)
    )


def test_quartiles_are_interpolated(spark, set_conf):
    set_conf(NO_COALESCE_CONF)
    values = series(spark, four=[10, 1, 3, 2], one=[5], tied=[1, 1, 1, 9])
    summary = distributions.describe(values, ["four", "none", "one", "tied"])
    assert {row.series: row[1:] for row in summary.collect()} == {
        "four": pytest.approx((4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10)),
        "none": (0, *[None] * 7),
        "one": (1, 5, None, 5, 5, 5, 5, 5),
        "tied": (4, 3, 4, 1, 1, 1, 3, 9),
    }


def test_histograms_include_max_in_last_bin_and_pad_constant_range(spark):
    values = series(spark, spread=[0, 1, 4], constant=[5, 5])
    assert set(
        collect_row_counts(
            distributions.histograms(values, {"spread": 4, "constant": 2})
        )
    ) == {
        ("spread", 0, 0, 1, 1),
        ("spread", 1, 1, 2, 1),
        ("spread", 2, 2, 3, 0),
        ("spread", 3, 3, 4, 1),
        ("constant", 0, 4.5, 5, 0),
        ("constant", 1, 5, 5.5, 2),
    }


def test_profiles_count_nan_as_missing(spark):
    df = create_local_df(
        spark, [(1.0, ""), (float("nan"), "x"), (None, None)], "x double, t string"
    )
    assert dict(profile_columns(df).select("column_name", "n_null").collect()) == {
        "x": 2,
        "t": 1,
    }


def test_holdout_split_covers_all_core_ratings_without_bias(spark, medium_dir):
    result = preparation.holdout_split(spark, medium_dir)
    assert_matches_sql(
        result.drop("n_user_rows", "side"), preparation_sql.CORE_RATINGS, medium_dir
    )
    split = spark_to_pandas(result).eval("held_out = side == 'test'")
    by_user = split.groupby("user_id")
    assert split.n_user_rows.equals(by_user.seq.transform("size"))
    assert by_user.held_out.sum().equals((by_user.size() // 5).clip(lower=1))
    assert abs(split.held_out.corr(split.rating)) < 0.03
    assert abs(split.held_out.corr(by_user.seq.rank(pct=True))) < 0.03
