"""Read raw text files into a table of numbered lines.

A line table has the columns ``line_id`` (unique), ``file_name``, ``line_no`` (1-based) and
``line_text``. All parsing starts from one, so a file of any size can be processed in parallel.
"""

import posixpath
import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    decode,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from shelfwise.operators.numbering import with_offset
from shelfwise.scratch import materialize
from shelfwise.sources.schemas import LINE_SCHEMA
from shelfwise.sources.tables import repartition_small_scan
from shelfwise.storage import enclosing_folder, join_path, glob_paths

LATIN_1 = "ISO-8859-1"

# At Spark's default split size, this many splits cover over 100 TB.
_MAX_BROADCAST_SPLITS = 1_000_000
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read Latin-1 text files, or a stored line table if ``path`` ends in ``.parquet``."""
    if str(path).rstrip("/").endswith(".parquet"):
        return repartition_small_scan(
            spark.read.schema(LINE_SCHEMA).parquet(str(path)), "line_id"
        )
    return read_text_files(spark, str(path))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode and number the lines of a Latin-1 file, directory or glob.

    Only CR and LF end a line. File names are relative to ``path`` if it is a directory, otherwise
    to its enclosing directory. The first scan counts the lines in each file split. The second reads
    the lines and offsets them by the counts of the preceding splits, so line numbers don't depend
    on split boundaries. Both scans must produce the same splits; the read fails if they don't.
    """
    _warn_of_skipped_files(spark, path)
    # If unset, this depends on the number of executors, which may change between the scans.
    if spark.conf.get(_MIN_PARTITION_NUM_KEY, None) is None:
        spark.conf.set(_MIN_PARTITION_NUM_KEY, spark.sparkContext.defaultParallelism)
    split_keys = ["file_path", "file_block_start", "file_block_length"]
    raw_lines = spark.read.text(path).select(
        *(f"_metadata.{name}" for name in split_keys),
        monotonically_increasing_id().alias("scan_id"),
        decode(col("value").cast("binary"), LATIN_1).alias("line_text"),
    )
    split_sizes = raw_lines.groupBy(split_keys).agg(
        count("*").alias("n"), F.min("scan_id").alias("first_id")
    )
    named_splits = materialize(
        split_sizes.withColumn(
            "file_name", _relative_file_path(enclosing_folder(spark, path))
        )
    )
    splits = with_offset(
        named_splits, ["file_name", "file_block_start"], "start", weight=col("n")
    )
    file_start = F.min("start").over(Window.partitionBy("file_name"))
    splits = materialize(splits.withColumn("file_start", file_start))
    if splits.count() <= _MAX_BROADCAST_SPLITS:
        splits = broadcast(splits)

    position_in_split = col("scan_id") - col("first_id") + 1
    mismatch_error = raise_error(
        lit(f"The files or splits of {path} changed while it was read")
    )
    line_id = when(
        position_in_split.between(1, col("n")), col("start") + position_in_split
    ).otherwise(mismatch_error)
    return raw_lines.join(splits, split_keys, "left").select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - col("file_start")).alias("line_no"),
        "line_text",
    )


def _relative_file_path(base_dir: str) -> Column:
    """Return the URL-decoded path of the ``file_path`` URI, relative to ``base_dir``."""
    encoded_path = regexp_replace("file_path", "^[^:/]+:(//[^/]*)?", "")
    absolute_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(absolute_path, lit(len(base_dir.rstrip("/")) + 2))


def _warn_of_skipped_files(spark: SparkSession, path: str) -> None:
    paths = glob_paths(spark, path) + glob_paths(spark, join_path(path, "_*"))
    hidden_names = {
        name for name in map(posixpath.basename, paths) if name.startswith("_")
    }
    if skipped := sorted(hidden_names - {"_SUCCESS"}):
        warnings.warn(
            f"Spark skips names that start with '_'; rename {skipped}", stacklevel=3
        )
