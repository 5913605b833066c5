"""Exactly-once table sinks for streaming micro-batches."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from shelfwise.scratch import scratch_scope
from shelfwise.session import create_local_df
from shelfwise.sources.publishing import current_versions, new_version
from shelfwise.storage import folder_bytes, join_path

_SNAPSHOT_SUFFIX = "-snapshot"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Batches are published by batch ID, so replays are idempotent."""

    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        _publish_batch(df, _batch_path(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        folders = current_versions(spark, join_path(self.path, "batch-*")).values()
        if not folders:
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*folders)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``key``.

    The row from the latest batch wins, unless ``combine`` is given to aggregate the rows of all
    batches to one per key. Each batch publishes only a delta, so its cost doesn't grow with the
    table. Every ``snapshot_every`` batches, if the accumulated deltas are at least as large as the
    last snapshot, the table is compacted into a new snapshot instead. This bounds what a read has
    to merge, and keeps the total size of all snapshots within twice that of all deltas.
    """

    path: str
    schema: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 32

    def write(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        path = _batch_path(self.path, batch_id)
        if batch_id % self.snapshot_every == 0:
            previous = self._folders(spark, before=posixpath.basename(path))
            sizes = [folder_bytes(spark, folder) for folder in previous]
            if sizes and sum(sizes[1:]) >= sizes[0]:
                latest = updates.withColumn("_batch", lit(batch_id))
                df = self._versions(spark, previous).unionByName(
                    latest, allowMissingColumns=True
                )
                _publish_batch(self._merge(df), path + _SNAPSHOT_SUFFIX)
                return
        _publish_batch(self.combine(updates) if self.combine else updates, path)

    def read(self, spark: SparkSession) -> DataFrame:
        folders = self._folders(spark)
        if not folders:
            return create_local_df(spark, [], self.schema)
        return self._merge(self._versions(spark, folders))

    def _folders(self, spark: SparkSession, before: str | None = None) -> list[str]:
        """List the folders of the latest snapshot (or the first batch) and all later batches."""
        folders: list[str] = []
        for path, folder in current_versions(
            spark, join_path(self.path, "batch-*")
        ).items():
            if before is None or posixpath.basename(path) < before:
                folders = [] if path.endswith(_SNAPSHOT_SUFFIX) else folders
                folders.append(folder)
        return folders

    def _versions(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        batch_id = regexp_extract("_metadata.file_path", r".*/batch-(\d+)", 1).cast(
            "long"
        )
        return (
            spark.read.schema(self.schema)
            .parquet(*folders)
            .withColumn("_batch", batch_id)
        )

    def _merge(self, versions: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(versions.drop("_batch"))
        columns = versions.drop("_batch").columns
        latest = [
            max_by(name, "_batch").alias(name)
            for name in columns
            if name not in self.key
        ]
        return versions.groupBy(*self.key).agg(*latest).select(*columns)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch.

    The query triggers every ``interval``. Without one, it processes all available input and stops.
    The checkpoint is stored in ``output_dir``, next to the tables that depend on its batch IDs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", join_path(output_dir, "checkpoint"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def _batch_path(table_path: str, batch_id: int) -> str:
    return join_path(table_path, f"batch-{batch_id:010d}")


def _publish_batch(df: DataFrame, path: str) -> None:
    with new_version(df.sparkSession, path) as folder:
        df.write.parquet(folder)
