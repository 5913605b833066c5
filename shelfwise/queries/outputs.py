"""Output paths for the reports, tables and models published by the built-in queries."""

import posixpath
import tempfile
from hashlib import sha256

from pyspark.sql import SparkSession

from shelfwise.scratch import get_configured_checkpoint_dir
from shelfwise.storage import join_path

OUTPUT_DIR_KEY = "spark.shelfwise.output.dir"


def output_path(spark: SparkSession, data_dir: str, query_name: str) -> str:
    """Return the output path for a query and data directory.

    The path is stable across Spark applications, so reruns overwrite earlier output. Its root is
    ``spark.shelfwise.output.dir``. If that is unset, it falls back to the shared checkpoint
    directory or, for a local session without one, the system temp directory.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or join_path(
        get_configured_checkpoint_dir(spark) or tempfile.gettempdir(),
        f"shelfwise-results-{spark.sparkContext.sparkUser()}",
    )
    source_dir = str(data_dir).rstrip("/")
    digest = sha256(source_dir.encode()).hexdigest()[:8]
    return join_path(
        root, f"data-{posixpath.basename(source_dir)}-{digest}", query_name
    )
