"""Persist intermediate results on shared storage, so that they survive executor loss.

Everything is written under ``spark.checkpoint.dir``. Only a local session may leave that unset, in
which case a temporary directory is used. Each intermediate result gets its own new directory, which
is deleted when the application ends or when an enclosing ``scratch_scope`` exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfwise.storage import hadoop_path, join_path

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the configured checkpoint directory, which may be unset only in local mode."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir or spark.sparkContext.master.partition("[")[0] == "local":
        return checkpoint_dir
    if checkpoint_dir := spark.sparkContext.getCheckpointDir():
        return checkpoint_dir
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that every executor can read and write."""
    sc = spark.sparkContext
    shared_dir = get_configured_checkpoint_dir(spark) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = tempfile.mkdtemp(prefix="shelfwise-")
        _delete_on_exit(spark, shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, label: str = "scratch") -> str:
    """Create an empty directory that is cleaned up with the other intermediate results."""
    path = join_path(get_shared_dir(spark), f"shelfwise-{label}-{uuid4().hex}")
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    _register_for_cleanup(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage, enables column pruning and gives the join planner accurate sizes.
    """
    return _write_and_reload(df, create_scratch_dir(df.sparkSession))


def distill(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it wrote."""
    path = create_scratch_dir(spark)
    with scratch_scope(spark):
        return _write_and_reload(build_df(), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitions."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_for_cleanup(
        df.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written inside the block when it exits."""
    paths: list[str] = []
    try:
        with _track_scratch_tables(paths):
            yield
    finally:
        _delete_tables(spark, paths)


def frees_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate a job, whose first argument is the session, to run in a ``scratch_scope``.

    The job's return value must not depend on intermediate results: it must be published or local.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> R:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


class RollingCheckpoints:
    """Manages intermediate results for a loop where each step reads only the previous step's."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: list[str] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Retain this step's intermediate results and, on success, delete the previous step's."""
        paths: list[str] = []
        try:
            with _track_scratch_tables(paths):
                yield
        finally:
            for path in paths:
                _register_for_cleanup(self._spark, path)
        _delete_tables(self._spark, self._previous)
        self._previous = paths


@contextmanager
def _track_scratch_tables(paths: list[str]) -> Iterator[None]:
    token = _scoped_tables.set(paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)


def _write_and_reload(df: DataFrame, empty_dir: str) -> DataFrame:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.mode("append").parquet(empty_dir)
    return df.sparkSession.read.schema(df.schema).parquet(empty_dir)


def _register_for_cleanup(spark: SparkSession, scratch_path: str) -> None:
    scoped_paths = _scoped_tables.get()
    if scoped_paths is None:
        _delete_on_exit(spark, scratch_path)
    else:
        scoped_paths.append(scratch_path)


def _delete_on_exit(spark: SparkSession, scratch_path: str) -> None:
    fs, fs_path = hadoop_path(spark, scratch_path)
    fs.deleteOnExit(fs_path)


def _delete_tables(spark: SparkSession, scratch_paths: list[str]) -> None:
    for path in scratch_paths:
        fs, fs_path = hadoop_path(spark, path)
        fs.delete(fs_path, True)
