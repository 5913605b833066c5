"""Serve a stream of recommendation requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shelfwise.recommender.model import FactorModel
from shelfwise.recommender.retrieval import DEFAULT_TOP_N, Recommender
from shelfwise.recommender.serving import serve_requests, filter_unknown_user_requests
from shelfwise.scratch import materialize
from shelfwise.session import bind_to_session
from shelfwise.sources.schemas import TABLE_SCHEMAS
from shelfwise.storage import join_path
from shelfwise.streaming.sink import AppendTable, start_foreach_batch


class RequestHandler:
    """Appends recommendations to ``answers``, and requests from unknown users to ``unknown_users``.

    Request IDs are kept in streaming state indefinitely, so retries are deduplicated however late
    they arrive. ``seen`` holds the (reader, book) pairs to exclude, and is materialized once.
    """

    def __init__(self, model: FactorModel, seen: DataFrame, output_dir: str):
        self.recommender = Recommender(
            model, materialize(seen.select("user_id", "isbn"))
        )
        self.output_dir = output_dir
        self.answers = AppendTable(
            join_path(output_dir, "answers"),
            "request_id bigint, user_id bigint, rank int, isbn string, score double",
        )
        self.unknown_users = AppendTable(
            join_path(output_dir, "unknown_users"), TABLE_SCHEMAS["rec_requests"]
        )

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of requests, resuming from the checkpoint if there is one."""
        new_requests = _deduplicate_request_stream(requests)
        return start_foreach_batch(
            new_requests, self._answer, self.output_dir, "update", interval
        )

    def _answer(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rebind the batch because the streaming query's own session has AQE disabled.
        requests = bind_to_session(
            materialize(batch_df), self.recommender.seen.sparkSession
        )
        self.answers.write(serve_requests(requests, self.recommender), batch_id)
        self.unknown_users.write(
            filter_unknown_user_requests(requests, self.recommender.model), batch_id
        )


def _deduplicate_request_stream(requests: DataFrame) -> DataFrame:
    """Emit each request once, in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would send a retry storm to a single task, while an aggregation merges the
    duplicates before the shuffle. Each batch has a single timestamp that is preserved on replay,
    so a request is new as long as its minimum and maximum timestamps are equal.
    """
    return (
        requests.fillna({"top_n": DEFAULT_TOP_N})
        .withColumn("batch_time", current_timestamp())
        .groupBy("request_id", "user_id", "top_n")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
