"""Dense linear algebra over tiles of bounded size.

Both inputs have an integer ``tile`` column. Spark cogroups the two sides of each tile and passes
them to a NumPy function, which returns a reduced result rather than every pair it evaluated.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, sequence, xxhash64

_TASKS_PER_CORE = 4


def choose_num_blocks(
    spark: SparkSession, n_rows: int, max_block_rows: int, min_block_rows: int
) -> int:
    """Choose a block count that averages at most ``max_block_rows`` rows per block.

    Blocks may shrink to ``min_block_rows`` rows in order to use every core.
    """
    n_cores = spark.sparkContext.defaultParallelism
    min_blocks = math.ceil(n_rows / max_block_rows)
    if min_blocks > n_cores:
        return math.ceil(min_blocks / n_cores) * n_cores
    return max(1, min_blocks, min(n_cores, n_rows // min_block_rows))


def hash_block_id(n_blocks: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a 0-based block id."""
    return pmod(xxhash64(*keys), lit(n_blocks)).cast("int")


def choose_num_tasks(spark: SparkSession, n_tiles: int) -> int:
    """Choose the task count for ``n_tiles``, assuming a tile is much smaller than task memory."""
    max_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return max(1, min(n_tiles, max_tasks))


def repartition_by_tile(df: DataFrame, n_tiles: int) -> DataFrame:
    """Distribute tiles evenly. Spark would size partitions by bytes, not by compute cost."""
    return df.repartitionById(choose_num_tasks(df.sparkSession, n_tiles), "tile")


def combine_tiles(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by tile and apply ``func``. Both inputs must come from ``repartition_by_tile``."""
    # Fresh column ids avoid self-join ambiguity when both sides derive from the same DataFrame.
    left = left.toDF(*left.columns)
    right = right.toDF(*right.columns)
    return (
        left.groupBy("tile").cogroup(right.groupBy("tile")).applyInArrow(func, schema)
    )


def tiles_in_row(row_index: Column, n_columns: Column | int) -> Column:
    """Return the tile ids in one row of a row-major grid."""
    return sequence(row_index * n_columns, (row_index + 1) * n_columns - 1)


def tiles_in_column(
    column_index: Column, n_rows: Column | int, n_columns: Column | int
) -> Column:
    """Return the tile ids in one column of a row-major grid."""
    return sequence(
        column_index, column_index + (n_rows - 1) * n_columns, lit(n_columns)
    )
