"""Command line: run a job on delivered files, keep a stream running, or run a ready-made query."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.parsing import select_valid_ratings
from shelfwise.plans.catalog import read_catalog
from shelfwise.plans.preparation import parse_rating_files
from shelfwise.plans.recommender import (
    recommend_to_reader,
    run_recommender,
    run_walkthrough,
)
from shelfwise.plans.retraining import retrain_on_delivery
from shelfwise.plans.segmentation import run_segmentation
from shelfwise.queries import (
    files,
    preparation,
    profiling,
    rankings,
    scoring,
    segments,
    training,
)
from shelfwise.recommender.retrieval import DEFAULT_TOP_N
from shelfwise.recommender.training import DEFAULT_SETTINGS, TrainingSettings
from shelfwise.session import build_session
from shelfwise.sources.publishing import publish_table
from shelfwise.sources.tables import stream_table
from shelfwise.streaming.aggregates import live_features, live_popularity, live_ratings
from shelfwise.streaming.ingest import RatingIngest

BOOK_DELIMITERS = {"semicolon": ";", "comma": ",", "detect": None}

# Maps each stream name to its job and source table.
STREAMING_JOBS = {
    "ingest": (RatingIngest, "rating_lines"),
    "popularity": (live_popularity, "ratings"),
    "features": (live_features, "ratings"),
    "current-ratings": (live_ratings, "ratings"),
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            files,
            preparation,
            profiling,
            rankings,
            scoring,
            training,
            segments,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        if "books" in path_options and name != "segment":
            subparser.add_argument(
                "--book-delimiter", choices=BOOK_DELIMITERS, default="semicolon"
            )
        return subparser

    recommend = add_command("recommend", _recommend, "books", "ratings", "output")
    recommend.add_argument(
        "--walkthrough", action="store_true", help="report on every stage"
    )
    recommend.add_argument("--factors", type=int, default=DEFAULT_SETTINGS.n_factors)
    recommend.add_argument("--passes", type=int, default=DEFAULT_SETTINGS.passes)
    recommend.add_argument("--penalty", type=float, default=DEFAULT_SETTINGS.penalty)
    suggest = add_command("suggest", _suggest, "model", "books", "ratings", "output")
    suggest.add_argument("--user", type=int, required=True)
    suggest.add_argument("--top", type=int, default=DEFAULT_TOP_N)
    add_command("retrain", _retrain, "data", "books", "ratings", "output")
    segment = add_command("segment", _segment, "books", "ratings", "readers", "output")
    segment.add_argument(
        "--estimate-silhouettes", action="store_true", help="in linear time"
    )
    stream = add_command("stream", _stream, "inbox", "output")
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    query = add_command("query", _query, "data")
    query.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query.add_argument(
        "--output", metavar="PATH", help="also publish the result as Parquet"
    )
    add_command("list", _list)
    return parser


def _recommend(args: argparse.Namespace) -> None:
    """Train, evaluate and save the recommender."""
    job = run_walkthrough if args.walkthrough else run_recommender
    settings = TrainingSettings(args.factors, args.passes, args.penalty)
    delimiter = BOOK_DELIMITERS[args.book_delimiter]
    job(
        build_session(), args.books, args.ratings, args.output, settings, delimiter
    ).show()


def _suggest(args: argparse.Namespace) -> None:
    """List one reader's best unseen books from a saved model."""
    spark = build_session()
    ratings = select_valid_ratings(parse_rating_files(spark, args.ratings))
    books = read_catalog(spark, args.books, BOOK_DELIMITERS[args.book_delimiter])
    top_books = recommend_to_reader(
        args.model, ratings, books, args.user, args.output, args.top
    )
    top_books.orderBy("rank").show()


def _retrain(args: argparse.Namespace) -> None:
    """Add a delivery to a data folder's ratings, retrain, and keep the better model."""
    paths = (args.data, args.books, args.ratings)
    delimiter = BOOK_DELIMITERS[args.book_delimiter]
    retrain_on_delivery(
        build_session(), *paths, args.output, book_delimiter=delimiter
    ).show()


def _segment(args: argparse.Namespace) -> None:
    """Label the active readers with four segments."""
    paths = args.books, args.ratings, args.readers, args.output
    run_segmentation(build_session(), *paths, not args.estimate_silhouettes).show()


def _stream(args: argparse.Namespace) -> None:
    """Keep a table current from Parquet files that arrive in an inbox."""
    job, table = STREAMING_JOBS[args.name]
    stream_df = stream_table(build_session(), args.inbox, table, args.files_per_batch)
    job(args.output).start(stream_df, args.interval).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = get_builtin_queries()[args.name](build_session(), args.data)
    (publish_table(result, args.output) if args.output else result).show()


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")
