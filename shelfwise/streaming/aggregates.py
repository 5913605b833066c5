"""Tables derived from ratings, updated incrementally as ratings arrive.

Ratings have no event time and late data is never dropped, so there is no watermark: state keeps a
few values per key indefinitely. Each batch is pre-aggregated before its shuffle, so a hot key
contributes only one row per task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.cleaning import (
    filter_complete_ratings,
    filter_explicit_ratings,
)
from shelfwise.operators.joins import HotKeys
from shelfwise.operators.popularity import popularity_scores
from shelfwise.operators.tiles import choose_num_blocks
from shelfwise.segmentation.features import (
    filter_eligible_readers,
    compute_reader_features,
)
from shelfwise.storage import join_path
from shelfwise.streaming.sink import UpsertTable, start_foreach_batch

VERSIONS_PER_TASK = 1_000_000
_MIN_VERSIONS_PER_TASK = 20_000


@dataclass(frozen=True)
class IncrementalTable:
    """Upserts the rows that ``changes`` derives from each batch of ratings into ``table``.

    Rows are never deleted, so once a key passes a filter in ``changes`` it must keep passing it.
    """

    output_dir: str
    table: UpsertTable
    changes: Callable[[DataFrame], DataFrame]

    def start(self, ratings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of ratings, resuming from the checkpoint if there is one."""
        changes = self.changes(ratings)
        return start_foreach_batch(
            changes, self.table.write, self.output_dir, "update", interval
        )


def live_popularity(output_dir: str) -> IncrementalTable:
    """Build an incremental table of popularity scores for books with enough explicit ratings."""
    schema = (
        "isbn string, rating_count bigint, avg_rating double, popularity_score double"
    )
    table = UpsertTable(join_path(output_dir, "popularity"), schema, ["isbn"])
    return IncrementalTable(
        output_dir, table, lambda df: popularity_scores(filter_explicit_ratings(df))
    )


def live_features(output_dir: str) -> IncrementalTable:
    """Build an incremental table of segmentation features for eligible readers."""
    schema = "user_id bigint, n_rated bigint, avg_rating double, rating_std double"
    table = UpsertTable(join_path(output_dir, "features"), schema, ["user_id"])
    return IncrementalTable(
        output_dir,
        table,
        lambda df: filter_eligible_readers(compute_reader_features(df)),
    )


def live_ratings(output_dir: str) -> IncrementalTable:
    """Build an incremental table of the latest rating per reader and book.

    The row with the highest ``seq`` is kept, regardless of arrival order. There are nearly as many
    keys as ratings, so streaming state would duplicate the whole dataset. The versions of each key
    are merged in the table instead.
    """
    schema = "user_id bigint, isbn string, seq bigint, rating int, n_versions bigint"
    path = join_path(output_dir, "current_ratings")
    table = UpsertTable(path, schema, ["user_id", "isbn"], combine=_get_latest_versions)
    return IncrementalTable(output_dir, table, _to_rating_versions)


def _to_rating_versions(ratings: DataFrame) -> DataFrame:
    columns = ("user_id", "isbn", "seq", "rating", "1L AS n_versions")
    return filter_complete_ratings(ratings).selectExpr(*columns)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version and the version count for each ``(user_id, isbn)`` key.

    Most keys occur once, so map-side aggregation would only waste task memory. Rows are first
    repartitioned into partitions of bounded size; only the few hot keys are pre-aggregated.
    """
    keyed_df = versions.withColumn("_pair", xxhash64("user_id", "isbn"))
    hot_keys = HotKeys(keyed_df)
    is_hot = hot_keys.is_hot("_pair")
    n_partitions = choose_num_blocks(
        keyed_df.sparkSession,
        keyed_df.count(),
        VERSIONS_PER_TASK,
        _MIN_VERSIONS_PER_TASK,
    )
    non_hot_df = _merge_versions(
        keyed_df.filter(~is_hot)
        .drop("_pair")
        .repartition(n_partitions, "user_id", "isbn")
    )
    return (
        non_hot_df.union(_merge_versions(keyed_df.filter(is_hot)))
        if len(hot_keys.pieces("_pair"))
        else non_hot_df
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("user_id", "isbn").agg(
        F.max("seq").alias("seq"),
        max_by("rating", "seq").alias("rating"),
        F.sum("n_versions").alias("n_versions"),
    )
