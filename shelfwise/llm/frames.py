"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    xxhash64,
)

from shelfwise.llm.batches import BATCH_BYTES
from shelfwise.operators.joins import lookup_join
from shelfwise.scratch import distill

WHITE_SPACE = r"\x20\x09-\x0D"

# Broadcast threshold in rows: tens of megabytes for a table with a few fixed-width columns.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the user has configured a size.

    Text data fills Spark's default 64 MB batches, and the JVM and the Python worker each hold
    several copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and a non-null ``text``."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Return a join key that is stable across scans, even if ``doc_id`` is null or duplicated."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias("row_key")


def is_in_first_fold(num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string is 0 mod ``num_folds``; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if nested lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame on shared storage and clean up its shuffle files."""
    return materialize_with_cleanup(df.sparkSession, lambda: df)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it wrote."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return distill(spark, build_fn)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join a narrow, materialized lookup table to ``rows``, whose join key may be skewed.

    A table of up to ``BROADCAST_ROWS`` is broadcast to avoid shuffling ``rows``; a larger one uses
    a salted join. Pass ``size`` to override the table's row count if it is already known, or if
    its rows contain arrays.
    """
    if (lookup_df.count() if size is None else size) <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, how)
    return lookup_join(rows, lookup_df, key, how)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, size: int, target_size: int) -> int:
    """Return enough partitions to average at most ``target_size``, or more to fill the cluster."""
    return max(
        1,
        ceil(size / target_size),
        min(get_shuffle_partitions(spark), 16 * size // target_size),
    )


def group_by_partition_id(
    df: DataFrame, parts: int, column: str = "part"
) -> GroupedData:
    """Group by a column of partition ids below ``parts``, spreading groups evenly across tasks."""
    return repartition_by_partition_id(df, parts, column).groupBy(column)


def repartition_by_partition_id(
    df: DataFrame, parts: int, column: str = "part"
) -> DataFrame:
    """Repartition by explicit partition id. Hash partitioning so few keys would skew the tasks."""
    return df.repartitionById(
        min(parts, get_shuffle_partitions(df.sparkSession)), column
    )


def apply_in_arrow(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``applyInArrow`` with any callable; Spark itself requires a function with type hints."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return grouped.applyInArrow(apply, schema)


def drop_flagged_duplicates(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``flags_df`` (``row_key``, ``kept``) marks as not kept.

    Rows with the same id and text share a key. If only some of them are marked as kept, they are
    deduplicated to a single row.
    """
    flags_by_key = flags_df.groupBy("row_key").agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    duplicate_keys = materialize(flags_by_key.filter(~col("all_stay")))
    keyed_df = docs.select(struct("*").alias("doc"), row_key())
    retained_df = skew_safe_join(keyed_df, duplicate_keys, "row_key", "anti")
    keep_one_keys = duplicate_keys.filter("one_stays")
    if not keep_one_keys.isEmpty():
        duplicates_df = skew_safe_join(keyed_df, keep_one_keys, "row_key", "semi")
        retained_df = retained_df.unionByName(duplicates_df.dropDuplicates(["row_key"]))
    return retained_df.select("doc.*")
