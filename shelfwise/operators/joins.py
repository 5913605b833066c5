"""Joins for skewed tables, where a single key may account for a large fraction of the rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    grouping,
    lit,
    spark_partition_id,
)

from shelfwise.scratch import materialize

# Fraction of rows sampled to detect hot keys. It affects only load balancing, never results.
_SAMPLE_FRACTION = 0.02
# Hot keys are split into salt buckets of half the average shuffle partition size.
_SALTS_PER_PARTITION = 2


class HotKeys:
    """Lazily detect and cache the skewed keys of a table that would overload a single task.

    ``counts`` optionally maps a column name to precomputed (value, row count) pairs, saving a scan.
    """

    def __init__(self, rows: DataFrame, counts: Mapping[str, DataFrame] | None = None):
        self._rows = rows
        self._counts = counts or {}
        self._found: dict[str, pa.Table] = {}

    def pieces(self, key: str) -> pa.Table:
        """Return each hot value of ``key`` (``_hot``) with its number of salt buckets (``_pieces``).

        There are at most two hot values per shuffle partition, regardless of table size.
        """
        if key not in self._found:
            n_partitions = int(
                self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            max_salts = n_partitions * _SALTS_PER_PARTITION
            sample_df = self._rows.select(key, lit(1)).sample(_SAMPLE_FRACTION, seed=0)
            key_counts = self._counts.get(key, sample_df).toDF("_hot", "n")
            # The cast makes struct fields nullable, which Arrow requires for the rollup total's null key.
            nullable_key = col("_hot").cast(key_counts.dtypes[0][1])
            counts = (
                key_counts.withColumn("_hot", nullable_key)
                .rollup("_hot")
                .agg(grouping("_hot").alias("is_total"), F.sum("n").alias("n"))
            )
            top_counts = (
                counts.orderBy(desc("is_total"), desc("n")).limit(max_salts).toArrow()
            )
            n = top_counts["n"].to_numpy()
            n_salts = np.ceil(n[1:] / n[:1] * max_salts).astype(np.int32)
            salt_counts = pa.table({"_hot": top_counts["_hot"][1:], "_pieces": n_salts})
            self._found[key] = salt_counts.filter(n_salts > 1)
        return self._found[key]

    def is_hot(self, key: str) -> Column:
        """Return a boolean column that is true where ``key`` is a hot value, and false for null."""
        return (
            col(key)
            .isin(self.pieces(key)["_hot"].drop_null().to_pylist())
            .eqNullSafe(True)
        )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``lookup_df`` onto ``fact_df`` (left, inner, semi or anti), spreading hot keys across tasks.

    A lookup table under Spark's broadcast threshold is broadcast, which avoids shuffling the facts.
    Otherwise the join is salted: a hot key's fact rows are split into buckets and its lookup rows are
    replicated to each bucket. Pass ``hot_keys`` when calling in a loop to detect them only once.
    """
    return lookup_join_all(fact_df, {key: lookup_df}, how, hot_keys)


def lookup_join_all(
    fact_df: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` for each entry of ``lookups``, a mapping of join key to lookup table."""
    if how in ("semi", "anti"):
        lookups = {key: df.select(key) for key, df in lookups.items()}
    shuffle_keys = [
        key
        for key, df in lookups.items()
        if not (is_broadcastable(df) or is_broadcastable(fact_df))
    ]
    if shuffle_keys and hot_keys is None:
        fact_df = materialize_unless_scan(fact_df)
        hot_keys = HotKeys(fact_df)
    for key, lookup_df in lookups.items():
        columns = [
            *fact_df.columns,
            *(name for name in lookup_df.columns if name != key),
        ]
        if key in shuffle_keys and len(salt_counts := hot_keys.pieces(key)):
            fact_df = _salted_join(fact_df, lookup_df, key, how, salt_counts).select(
                columns
            )
        else:
            fact_df = fact_df.join(lookup_df, key, how).select(columns)
    return fact_df


def lookup_join_skewed_table(
    fact_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left-join a lookup table that may itself be skewed, swapping the join sides for its hot keys."""
    lookup_df = lookup_df.dropna(subset=[key])
    if is_broadcastable(lookup_df) or not len(
        salt_counts := HotKeys(lookup_df).pieces(key)
    ):
        return lookup_join(fact_df, lookup_df, key)
    fact_df = materialize_unless_scan(fact_df)
    is_hot = col(key).isin(salt_counts["_hot"].to_pylist()).eqNullSafe(True)
    non_hot_df = lookup_join(fact_df.filter(~is_hot), lookup_df.filter(~is_hot), key)
    return non_hot_df.unionByName(
        lookup_join(lookup_df.filter(is_hot), fact_df.filter(is_hot), key, "inner")
    )


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str, salt_counts: pa.Table
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        hot_keys_df = broadcast(fact_df.sparkSession.createDataFrame(salt_counts))
        is_hot = col(key).eqNullSafe(col("_hot"))
        return df.join(hot_keys_df, is_hot, "left").fillna({"_pieces": 1})

    # Salt by partition id, which spreads even identical rows and is stable across task retries.
    salted_df = with_salt_count(fact_df).withColumn(
        "_salt", spark_partition_id() % col("_pieces")
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0, _pieces - 1))")
    )
    return salted_df.join(replicated_df.drop("_hot", "_pieces"), [key, "_salt"], how)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_unless_scan(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be read twice, unless it is only a filtered or projected scan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return df if plan.children().isEmpty() else materialize(df)


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is broadcastable, so it is computed once and its size is known.

    Spark estimates an aggregate to be as large as its input and would shuffle the fact table to join it.
    """
    return df if is_broadcastable(df) else materialize(df)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
