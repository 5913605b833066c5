"""File system helpers that work on any Hadoop-compatible storage."""

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jvm_path.getFileSystem(hadoop_conf), jvm_path


def enclosing_folder(spark: SparkSession, path: str) -> str:
    """Return the nearest directory at or above ``path``, as an absolute path without scheme or host."""
    file_system, jvm_path = hadoop_path(spark, path)
    jvm_path = file_system.makeQualified(jvm_path)
    while not jvm_path.isRoot() and not file_system.isDirectory(jvm_path):
        jvm_path = jvm_path.getParent()
    return jvm_path.toUri().getPath()


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    )


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.create(jvm_path, False).close()
