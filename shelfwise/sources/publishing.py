"""Publish results atomically, so readers never see a partial write.

Each write goes to a new version directory under the result's path and commits by creating a marker
file. Readers use the highest committed version. A rerun therefore replaces a result without
deleting or renaming anything, so it is also safe on object stores. Cleanup of old versions is left
to the storage retention policy.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfwise.storage import create_empty_file, join_path, glob_paths

COMMIT_MARKER = "_PUBLISHED"
_VERSION_DIGITS = 8
_VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS + "-*"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block exits without error."""
    existing_dirs = glob_paths(spark, join_path(path, _VERSION_PATTERN))
    last_version = (
        int(posixpath.basename(existing_dirs[-1])[1 : 1 + _VERSION_DIGITS])
        if existing_dirs
        else 0
    )
    version_dir = join_path(
        path, f"v{last_version + 1:0{_VERSION_DIGITS}d}-{uuid4().hex[:8]}"
    )
    yield version_dir
    create_empty_file(spark, join_path(version_dir, COMMIT_MARKER))


def current_versions(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map each published path matching a glob pattern to its current version directory."""
    markers = glob_paths(spark, join_path(pattern, _VERSION_PATTERN, COMMIT_MARKER))
    version_dirs = map(posixpath.dirname, markers)
    return {posixpath.dirname(version_dir): version_dir for version_dir in version_dirs}


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a committed version."""
    return bool(current_versions(spark, path))


def current_version(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version of ``path``."""
    for version_dir in current_versions(spark, path).values():
        return version_dir
    raise FileNotFoundError(f"Nothing has been published at {path}")


def publish_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Publish ``df`` as Parquet, partitioned by ``partition_cols``, and read it back."""
    with new_version(df.sparkSession, path) as version_dir:
        df.write.partitionBy(*partition_cols).parquet(version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table."""
    return spark.read.parquet(current_version(spark, path))
