"""Check queries against their reference SQL on typical, edge-case and empty datasets."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelfwise.queries import (
    files,
    files_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    rankings,
    rankings_sql,
    scoring,
    scoring_sql,
    segments,
    segments_sql,
)
from tests.comparing import assert_matches_sql, get_executed_plan

REFERENCE_SQL = {
    files.read_auto_dialect: files_sql.RATING_RECORDS,
    files.read_skip_bad_lines: files_sql.READER_RECORDS,
    files.validate_field_count: files_sql.REJECTED_BOOK_LINES,
    files.ingest_audit: files_sql.LINE_COUNTS,
    files.split_packed_column: files_sql.UNPACKED_RATINGS,
    files.coerce_numeric: files_sql.NUMERIC_RATINGS,
    files.catalog_load_run: files_sql.PARSED_CATALOG,
    files.books_file_cleanup_run: files_sql.CLEAN_BOOK_LINES,
    files.catalog_upsert: files_sql.MERGED_CATALOG,
    files.input_profile_run: files_sql.INPUT_PROFILE,
    files.preparation_funnel_run: files_sql.PREPARATION_STAGE_SIZES,
    files.training_table_run: files_sql.TRAINING_TABLE,
    files.exploration_run: files_sql.RAW_CORE_HISTOGRAMS,
    preparation.clean_text: preparation_sql.CLEANED_BOOKS,
    preparation.drop_incomplete_books: preparation_sql.COMPLETE_BOOKS,
    preparation.explicit_ratings: preparation_sql.EXPLICIT_RATINGS,
    preparation.support_filter: preparation_sql.CORE_RATINGS,
    preparation.stable_support_filter: preparation_sql.K_CORE_RATINGS,
    preparation.encode_ids: preparation_sql.INDEXED_RATINGS,
    preparation.id_dictionaries: preparation_sql.ID_MAPPINGS,
    preparation.decode_ids: preparation_sql.CORE_RATINGS,
    preparation.enrich_ratings: preparation_sql.RATINGS_WITH_DETAILS,
    preparation.split_audit: preparation_sql.SPLIT_COUNTS,
    profiling.table_profile: profiling_sql.COLUMN_PROFILES,
    profiling.describe_numeric: profiling_sql.NUMERIC_SUMMARIES,
    profiling.feedback_breakdown: profiling_sql.FEEDBACK_COUNTS,
    profiling.key_frequencies: profiling_sql.RATINGS_PER_ID,
    profiling.user_activity_bands: profiling_sql.ACTIVITY_BANDS,
    profiling.matrix_stats: profiling_sql.MATRIX_SIZES,
    profiling.rating_distribution: profiling_sql.RATING_DISTRIBUTION,
    profiling.rating_histograms: profiling_sql.CORE_HISTOGRAMS,
    profiling.preview_ratings: profiling_sql.RATINGS_PREVIEW,
    profiling.support_threshold_sweep: profiling_sql.SIZES_BY_THRESHOLD,
    profiling.catalog_gaps: profiling_sql.UNTITLED_BOOKS,
    rankings.popularity_scores: rankings_sql.POPULARITY_SCORES,
    rankings.popular_books: rankings_sql.POPULAR_BOOKS,
    rankings.popular_books_run: rankings_sql.RAW_POPULAR_BOOKS,
    rankings.write_report_csv: rankings_sql.POPULARITY_REPORT_READ_BACK,
    rankings.most_rated_books: rankings_sql.MOST_RATED_BOOKS,
    rankings.most_rated_authors: rankings_sql.MOST_RATED_AUTHORS,
    rankings.popular_unseen_books: rankings_sql.POPULAR_UNSEEN_BOOKS,
    rankings.most_active_users: rankings_sql.MOST_ACTIVE_USERS,
    rankings.user_top_rated: rankings_sql.TOP_RATED_PER_USER,
    rankings.user_summary: rankings_sql.USER_SUMMARIES,
    rankings.requested_user_ratings: rankings_sql.REQUESTING_USER_RATINGS,
    rankings.unseen_candidates: rankings_sql.MOST_ACTIVE_USER_CANDIDATES,
    rankings.candidate_counts: rankings_sql.CANDIDATE_COUNTS,
    scoring.save_model: scoring_sql.PARAMETER_SUMMARY,
    scoring.mapping_integrity: scoring_sql.ID_COVERAGE,
    scoring.score_pairs: scoring_sql.PAIR_SCORES,
    scoring.rank_heldout: scoring_sql.TOP_SCORED_RATINGS,
    scoring.rating_errors: scoring_sql.RATING_ERRORS,
    scoring.precision_recall_at_k: scoring_sql.PRECISION_AND_RECALL,
    scoring.metrics_report: scoring_sql.QUALITY_METRICS,
    scoring.recommend_for_requests: scoring_sql.RECOMMENDATIONS_WITH_DETAILS,
    scoring.recommend_with_fallback: scoring_sql.RECOMMENDATIONS_WITH_FALLBACK,
    scoring.recommend_all_users: scoring_sql.TOP_UNSEEN_BOOKS,
    segments.user_features: segments_sql.READER_FEATURES,
    segments.standardize_features: segments_sql.READER_POINTS,
    segments.assign_segments: segments_sql.NEAREST_SEGMENTS,
    segments.cluster_profile: segments_sql.SEGMENT_PROFILES,
    segments.segment_personas: segments_sql.SEGMENT_PERSONAS,
    segments.cluster_scatter: segments_sql.SCATTER_BINS,
    segments.segment_favourites: segments_sql.SEGMENT_TOP_BOOKS,
    segments.segment_silhouette: segments_sql.SEGMENT_SILHOUETTES,
    segments.segment_migration_run: segments_sql.SEGMENT_MIGRATIONS,
    scoring.recommend_for_user: scoring_sql.MOST_ACTIVE_USER_RECOMMENDATIONS,
    scoring.similar_books: scoring_sql.MOST_SIMILAR_BOOKS,
    scoring.backtest_recommendations: scoring_sql.BACKTEST_QUALITY,
}

# (data fixture, broadcast threshold). Disabling broadcasts exercises the large-table code paths.
SCENARIOS = {
    "ordinary": ("small_dir", "10m"),
    "awkward": ("awkward_dir", "10m"),
    "unbroadcast": ("awkward_dir", "-1"),
    "empty": ("empty_dir", "10m"),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def checks(spark, request) -> Iterator[dict[Callable, Future]]:
    """Submit a check for each query. The Spark jobs are small, so they run concurrently."""
    fixture_name, broadcast_threshold = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)

    def check_query(query: Callable) -> None:
        result = query(spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", get_executed_plan(result)
        )
        assert_matches_sql(result, REFERENCE_SQL[query], data_dir)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {query: pool.submit(check_query, query) for query in REFERENCE_SQL}
    pool.shutdown(cancel_futures=True)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_without_cross_join(checks, query):
    checks[query].result()
