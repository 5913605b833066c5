"""Parse and validate a stream of raw rating lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.parsing import parse_unquoted_ratings, rating_status
from shelfwise.sources.schemas import LINE_SCHEMA, RATING_FIELDS
from shelfwise.storage import join_path
from shelfwise.streaming.sink import AppendTable, start_foreach_batch


class RatingIngest:
    """Appends valid lines to ``ratings``, and invalid ones to ``quarantine`` with text and reason."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir
        self.ratings = AppendTable(
            join_path(output_dir, "ratings"),
            "line_id bigint, user_id bigint, isbn string, rating double",
        )
        self.quarantine = AppendTable(
            join_path(output_dir, "quarantine"), f"{LINE_SCHEMA}, status string"
        )

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of lines, resuming from the checkpoint if there is one."""
        # A file's header may arrive after its data lines, so detect the delimiter per line.
        delimiter = when(col("line_text").contains(";"), ";").otherwise(",")
        parsed_df = parse_unquoted_ratings(lines, delimiter).withColumn(
            "status", rating_status()
        )
        return start_foreach_batch(
            parsed_df, self._write, self.output_dir, "append", interval
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("status") == "accepted"
        batch_df.persist()
        try:
            accepted_df = batch_df.filter(is_accepted).select("line_id", *RATING_FIELDS)
            rejected_df = batch_df.filter(~is_accepted).drop("n_fields", *RATING_FIELDS)
            self.ratings.write(accepted_df, batch_id)
            self.quarantine.write(rejected_df, batch_id)
        finally:
            batch_df.unpersist()
