"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has one entry per key and never expires, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_NON_ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    # Otherwise the shuffle files of every iteration stay on disk until a garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_non_adaptive_sessions: WeakKeyDictionary = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` overrides them."""
    builder = SparkSession.builder.appName("shelfwise")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_non_adaptive_session(spark: SparkSession) -> SparkSession:
    """Return a copy of ``spark`` with AQE disabled, for iterative jobs that balance their own load.

    A checkpoint preserves its partitioning only when adaptive query execution is off. This lets an
    iterative job reuse its large static input without reshuffling it in every iteration.
    """
    if spark not in _non_adaptive_sessions:
        _non_adaptive_sessions.setdefault(spark, spark.newSession())
    session = _non_adaptive_sessions[spark]
    target_conf = spark.conf.getAll | _NON_ADAPTIVE_SETTINGS
    for key, value in target_conf.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return ``df`` bound to ``spark``, another session on the same SparkContext."""
    # A union belongs to its first input's session, and the optimizer drops that empty input.
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    return spark.range(1).select(columns).limit(0).union(df)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently, so one job's last tasks overlap with another's first."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
