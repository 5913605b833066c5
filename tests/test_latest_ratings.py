"""Tests for merging rating versions across many (user, book) keys. All ratings are synthetic."""

from pyspark.sql.functions import spark_partition_id

from shelfwise.streaming import aggregates
from tests.comparing import spark_to_pandas


def test_version_merge_bounds_keys_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(aggregates, "VERSIONS_PER_TASK", 1000)
    versions = spark.range(40_000).selectExpr(
        "if(id < 10000, 0, id DIV 2) AS user_id",
        "'a' AS isbn",
        "id AS seq",
        "int(id % 11) AS rating",
        "1L AS n_versions",
    )
    table = aggregates.live_ratings(str(tmp_path)).table
    table.write(versions.filter("seq % 3 = 0"), 1)
    table.write(versions.filter("seq % 3 > 0"), 2)

    latest = spark_to_pandas(
        table.read(spark).withColumn("task", spark_partition_id())
    ).sort_values("seq")

    assert latest.task.value_counts().max() <= 1000
    assert latest.seq.tolist() == list(range(9999, 40_000, 2))
    assert latest.n_versions.tolist() == [10_000] + [2] * 15_000
    assert (latest.rating == latest.seq % 11).all()
