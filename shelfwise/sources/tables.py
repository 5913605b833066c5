"""Read the Parquet tables stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import TABLE_SCHEMAS
from shelfwise.storage import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small scan across all cores for costly per-row work; leave large ones as is."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > n_cores:
        return df
    return df.repartition(n_cores, unique_key)
