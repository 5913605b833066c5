"""Distributed row numbering that avoids moving a whole table or group into a single partition."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfwise.functions.numbers import element_at_or_null
from shelfwise.operators.joins import lookup_join, materialize_unless_small
from shelfwise.operators.ranking import Ordering
from shelfwise.scratch import checkpoint

ROWS_PER_SLICE = 100_000

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def with_offset(
    df: DataFrame, order_by: Ordering, name: str, weight: Column | None = None
) -> DataFrame:
    """Add the count of preceding rows, or their total ``weight``. ``order_by`` must have no ties.

    Rows are shuffled once into sorted range partitions. Each partition numbers its own rows and adds
    the totals of earlier ones. They are checkpointed because Spark resamples range bounds on every run.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_weight = lit(1) if weight is None else weight
    sorted_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), name: row_weight.cast("long")}
    )
    if weight is None:
        sorted_df = sorted_df.withColumn(
            name, monotonically_increasing_id() % _IDS_PER_PARTITION + 1
        )
    else:
        sorted_df = sorted_df.mapInArrow(
            partial(_cumulative_sum_batches, name), sorted_df.schema
        )
    sorted_df = checkpoint(sorted_df)
    partition_totals = dict(sorted_df.groupBy("_range").max(name).collect())
    offsets = accumulate(
        (partition_totals.get(i, 0) for i in range(max(partition_totals, default=0))),
        initial=0,
    )
    return sorted_df.withColumn(
        name, element_at_or_null(offsets, col("_range")) + col(name) - row_weight
    ).drop("_range")


def _cumulative_sum_batches(
    name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        cumulative_sums = pc.cumulative_sum(batch[name], start=running_total)
        yield batch.set_column(batch.column_names.index(name), name, cumulative_sums)
        running_total = cumulative_sums[-1]


def with_rank_in_group(df: DataFrame, group_col: str, order_by: Ordering) -> DataFrame:
    """Add a 1-based ``rank`` within each non-null group, even if it spans several partitions."""
    indexed_df = with_offset(df, [group_col, *order_by], "_place")
    group_offsets = materialize_unless_small(
        indexed_df.groupBy(group_col).agg(F.min("_place").alias("_first"))
    )
    rank = (col("_place") - col("_first") + 1).cast("int").alias("rank")
    return lookup_join(indexed_df, group_offsets, group_col, "inner").select(
        *df.columns, rank
    )


def with_row_number_in_group(
    df: DataFrame,
    group_col: str,
    order_by: Ordering,
    name: str,
    slice_number: Column,
    is_sliced: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, sorting one bounded slice of a group at a time.

    ``slice_number`` must be non-decreasing in ``order_by`` order. ``is_sliced`` optionally flags the
    rows of groups with multiple slices, which avoids counting the other groups.
    """
    sliced_df = df.withColumn("_slice", slice_number)
    rows_to_count = sliced_df if is_sliced is None else sliced_df.filter(is_sliced)
    cumulative_window = Window.partitionBy(group_col).orderBy("_slice")
    slice_offsets = (
        rows_to_count.groupBy(group_col, "_slice")
        .count()
        .select(
            group_col,
            "_slice",
            (F.sum("count").over(cumulative_window) - col("count")).alias("_start"),
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    )
    row_number = coalesce("_start", lit(0)) + slice_row_number
    return sliced_df.join(slice_offsets, [group_col, "_slice"], "left").select(
        *df.columns, row_number.alias(name)
    )
