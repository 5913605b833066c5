"""Top-N selection, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

Ordering = Sequence[Column | str]


def top_n_overall(df: DataFrame, order_by: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows, 1-based ``rank`` first. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_key: str, order_by: Ordering, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    To avoid skew from hot keys, every input partition is first limited to ``n`` rows per group.
    Spark does this before the shuffle for ``n`` up to ``windowGroupLimitThreshold``; for a larger
    ``n``, the same limit is applied here by salting with the partition id.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n > int(threshold):
        salted_df = df.withColumn("_salt", spark_partition_id())
        df = _rank_and_limit(salted_df, [group_key, "_salt"], order_by, n).drop(
            "_salt", "rank"
        )
    return _rank_and_limit(df, [group_key], order_by, n)


def _rank_and_limit(
    df: DataFrame, partition_keys: list[str], order_by: Ordering, n: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
