"""Test that streams match batch results for any micro-batching and recover from mid-batch crashes."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.queries import scoring_sql
from shelfwise.queries.inputs import read_core_ratings
from shelfwise.recommender.model import read_model
from shelfwise.session import create_local_df
from shelfwise.sources.tables import read_table, stream_table
from shelfwise.streaming.aggregates import live_features, live_popularity, live_ratings
from shelfwise.streaming.ingest import RatingIngest
from shelfwise.streaming.requests import RequestHandler
from shelfwise.streaming.sink import AppendTable, UpsertTable
from tests.comparing import assert_matches_sql, assert_same_rows, collect_row_counts


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Stream rows in three micro-batches. The second fails after its write and is replayed."""

    def inject_crash(write):
        def write_and_crash(table, df, batch_id):
            write(table, df, batch_id)
            if batch_id == 1:
                raise InterruptedError("crash on purpose")

        return write_and_crash

    def run(job, df, table_name):
        input_dir = str(tmp_path / "inbox")
        df.repartition(3).write.parquet(input_dir)
        with monkeypatch.context() as patch:
            for sink in (AppendTable, UpsertTable):
                patch.setattr(sink, "write", inject_crash(sink.write))
            with pytest.raises(StreamingQueryException, match="crash on purpose"):
                job.start(
                    stream_table(spark, input_dir, table_name, 1)
                ).awaitTermination()
        restarted_query = job.start(stream_table(spark, input_dir, table_name, 1))
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run


@pytest.mark.parametrize("live_table", [live_popularity, live_features])
def test_stream_equals_batch(
    spark, awkward_dir, tmp_path, run_with_a_crash, live_table
):
    ratings = read_table(spark, awkward_dir, "ratings")
    job = live_table(str(tmp_path / "out"))
    run_with_a_crash(job, ratings, "ratings")
    assert_same_rows(job.table.read(spark).toArrow(), job.changes(ratings).toArrow())


def test_current_ratings_count_each_version_once(
    spark, awkward_dir, tmp_path, run_with_a_crash
):
    ratings = read_table(spark, awkward_dir, "ratings")
    job = live_ratings(str(tmp_path / "out"))
    run_with_a_crash(job, ratings, "ratings")
    versions = defaultdict(list)
    for seq, user, isbn, rating in ratings.dropna().collect():
        versions[user, isbn].append((seq, rating))
    expected = Counter((*key, *max(rows), len(rows)) for key, rows in versions.items())
    assert collect_row_counts(job.table.read(spark)) == expected


def test_late_row_does_not_overwrite_newer_rating(spark, ratings_from, tmp_path):
    ratings = ratings_from([(1, "a", 9), (1, "a", 0), (1, "a", None)])
    input_dir = str(tmp_path / "inbox")
    job = live_ratings(str(tmp_path / "out"))
    for batch_filter in ("seq > 0", "seq = 0"):
        ratings.filter(batch_filter).write.mode("append").parquet(input_dir)
        job.start(stream_table(spark, input_dir, "ratings", 100)).awaitTermination()
    assert collect_row_counts(job.table.read(spark)) == {(1, "a", 1, 0, 2): 1}


def test_each_line_is_accepted_or_quarantined_once(
    spark, lines_from, tmp_path, run_with_a_crash
):
    # Synthetic malformed lines, mapped to their expected quarantine status.
    rejected = {
        "1;a": "bad_field_count",
        "x;;y": "bad_user",
        "1;N/A;y": "bad_isbn",
        "1,a,7d": "bad_rating",
    }
    lines = ["u;i;r", '"007";" a,b ";"1e1"', "7.0,c,-3", "7.0,c,-3", " ", *rejected]
    job = RatingIngest(str(tmp_path / "out"))
    run_with_a_crash(job, lines_from({"f": lines}), "rating_lines")
    assert collect_row_counts(job.ratings.read(spark).drop("line_id")) == {
        (7, "a,b", 10): 1,
        (7, "c", -3): 2,
    }
    quarantined = job.quarantine.read(spark).select("line_text", "status")
    assert collect_row_counts(quarantined) == Counter(rejected.items())


def test_each_request_is_answered_or_reported_once(
    spark, awkward_dir, tmp_path, run_with_a_crash
):
    model = read_model(spark, awkward_dir)
    seen_df = read_core_ratings(spark, awkward_dir)
    handler = RequestHandler(model, seen_df, str(tmp_path / "out"))
    run_with_a_crash(
        handler, read_table(spark, awkward_dir, "rec_requests"), "rec_requests"
    )
    assert_matches_sql(
        handler.answers.read(spark), scoring_sql.RECOMMENDATIONS, awkward_dir
    )
    unknown_users_sql = "SELECT DISTINCT request_id FROM rec_requests ANTI JOIN user_factors USING (user_id)"
    assert_matches_sql(
        handler.unknown_users.read(spark).select("request_id"),
        unknown_users_sql,
        awkward_dir,
    )


def test_deduplicates_retried_requests(spark, awkward_dir, tmp_path, run_with_a_crash):
    model = read_model(spark, awkward_dir)
    seen_df = read_core_ratings(spark, awkward_dir)
    handler = RequestHandler(model, seen_df, str(tmp_path / "out"))
    retries = spark.range(3000).selectExpr(
        "1L AS request_id", "1000L AS user_id", "2 AS top_n"
    )
    run_with_a_crash(handler, retries, "rec_requests")
    assert collect_row_counts(
        handler.answers.read(spark).select("request_id", "rank")
    ) == {(1, 1): 1, (1, 2): 1}


def test_upserts_are_correct_across_snapshots_and_replays(spark, tmp_path):
    table = UpsertTable(str(tmp_path), "id int, value int", ["id"], snapshot_every=3)
    assert table.read(spark).isEmpty()
    expected = {}
    for batch_id in (0, 1, 2, 3, 3, 4, 4):
        changes = {batch_id: None, batch_id + 1: batch_id, 100: batch_id}
        table.write(create_local_df(spark, changes.items(), table.schema), batch_id)
        expected |= changes
        assert collect_row_counts(table.read(spark)) == Counter(expected.items())
    assert not any(
        "batch-0000000002" in path for path in table.read(spark).inputFiles()
    )
