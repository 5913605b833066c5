"""Brute-force DuckDB reference SQL for the queries that use the stored model."""

from shelfwise.queries.inputs_sql import CORE_CTES, POPULARITY_CTE, TITLED_BOOKS_CTE

_SCORE_EXPR = """
    (SELECT global_bias::DOUBLE FROM model_info) + coalesce(u.bias, 0) + coalesce(b.bias, 0)
    + coalesce(list_dot_product(u.factors::DOUBLE[], b.factors::DOUBLE[]), 0)"""

_FACTOR_JOINS = (
    "LEFT JOIN user_factors u USING (user_id) LEFT JOIN book_factors b USING (isbn)"
)

_RANKED_CORE_CTES = f"""{CORE_CTES},
    scored AS (SELECT core.*, {_SCORE_EXPR} AS score FROM core {_FACTOR_JOINS}),
    ranked AS (
        SELECT *, (row_number() OVER by_user)::INTEGER AS rank FROM scored
        WINDOW by_user AS (PARTITION BY user_id ORDER BY score DESC, isbn, seq))"""

_REQUESTS_CTE = """
    requests AS (
        SELECT DISTINCT request_id, user_id, coalesce(top_n, 10) AS top_n FROM rec_requests)"""


def _build_ranked_unseen_ctes(seen_table: str) -> str:
    return f"""
    every_pair AS (SELECT user_id, isbn, {_SCORE_EXPR} AS score FROM user_factors u, book_factors b),
    unseen AS (
        SELECT user_id, (row_number() OVER by_user)::INTEGER AS rank, isbn, score
        FROM every_pair ANTI JOIN {seen_table} USING (user_id, isbn)
        WINDOW by_user AS (PARTITION BY user_id ORDER BY score DESC, isbn))"""


PARAMETER_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{component}' AS component, count(x) AS n_values, coalesce(sum(x * x), 0) AS sum_squares,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {value_expr}::DOUBLE AS x FROM {table})"""
    for component, value_expr, table in (
        ("user_factors", "unnest(factors)", "user_factors"),
        ("book_factors", "unnest(factors)", "book_factors"),
        ("user_bias", "bias", "user_factors"),
        ("book_bias", "bias", "book_factors"),
        ("global_bias", "global_bias", "model_info"),
    )
)

ID_COVERAGE = f"""
    WITH {CORE_CTES}
    SELECT count(*) AS n_rows, count(*) FILTER (u.bias IS NULL) AS rows_without_user,
           count(*) FILTER (b.bias IS NULL) AS rows_without_book,
           count(DISTINCT user_id) FILTER (u.bias IS NULL) AS unknown_users,
           count(DISTINCT isbn) FILTER (b.bias IS NULL) AS unknown_books,
           unknown_users + unknown_books = 0 AS is_complete
    FROM core {_FACTOR_JOINS}"""

PAIR_SCORES = f"""
    SELECT seq, user_id, isbn, {_SCORE_EXPR} AS score, u.bias IS NOT NULL AS user_known,
           b.bias IS NOT NULL AS book_known
    FROM ratings {_FACTOR_JOINS} WHERE user_id IS NOT NULL AND isbn IS NOT NULL"""

TOP_SCORED_RATINGS = f"""
    WITH {_RANKED_CORE_CTES}
    SELECT user_id, rank, seq, isbn, rating, score FROM ranked WHERE rank <= 10"""

RATING_ERRORS = f"""
    WITH {_RANKED_CORE_CTES}
    SELECT count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM (SELECT least(greatest(score, 1), 10) - rating AS miss FROM scored)"""

PRECISION_AND_RECALL = f"""
    WITH {_RANKED_CORE_CTES}
    SELECT user_id, k, count(*) AS n_test, count(*) FILTER (rating >= 7) AS n_relevant,
           count(*) FILTER (rating >= 7 AND rank <= k) AS hits,
           hits / k AS precision_at_k, hits / n_relevant AS recall_at_k
    FROM (SELECT *, unnest([5, 10]) AS k FROM ranked)
    GROUP BY user_id, k HAVING n_test >= k AND n_relevant > 0"""

QUALITY_METRICS = f"""
    WITH errors AS ({RATING_ERRORS}), per_user AS ({PRECISION_AND_RECALL}),
    means AS (
        SELECT k, coalesce(avg(precision_at_k), 0) AS p, coalesce(avg(recall_at_k), 0) AS r
        FROM (SELECT unnest([5, 10]) AS k) LEFT JOIN per_user USING (k) GROUP BY k)
    SELECT 'RMSE' AS metric, rmse AS value FROM errors
    UNION ALL SELECT 'MAE', mae FROM errors
    UNION ALL SELECT 'Precision@' || k, p FROM means
    UNION ALL SELECT 'Recall@' || k, r FROM means"""

TOP_UNSEEN_BOOKS = f"WITH {CORE_CTES}, {_build_ranked_unseen_ctes('core')} SELECT * FROM unseen WHERE rank <= 10"

RECOMMENDATIONS = f"""
    WITH {CORE_CTES}, {_build_ranked_unseen_ctes("core")}, {_REQUESTS_CTE}
    SELECT request_id, unseen.* FROM requests JOIN unseen USING (user_id) WHERE rank <= top_n"""

UNKNOWN_USER_REQUESTS = (
    f"WITH {_REQUESTS_CTE} FROM requests ANTI JOIN user_factors USING (user_id)"
)

RECOMMENDATIONS_WITH_DETAILS = f"""
    WITH answers AS ({RECOMMENDATIONS}), {TITLED_BOOKS_CTE}
    SELECT answers.*, title, author, pub_year, publisher
    FROM answers LEFT JOIN titled USING (isbn)"""

RECOMMENDATIONS_WITH_FALLBACK = f"""
    WITH {CORE_CTES}, {POPULARITY_CTE}, {_build_ranked_unseen_ctes("explicit")}, {_REQUESTS_CTE},
    cold AS (SELECT * FROM requests ANTI JOIN user_factors USING (user_id))
    SELECT request_id, user_id, 'model' AS source, rank, isbn, score
    FROM requests JOIN unseen USING (user_id) WHERE rank <= top_n
    UNION ALL
    SELECT request_id, user_id, 'popularity', (row_number() OVER by_request)::INTEGER AS rank,
           isbn, popularity_score
    FROM (SELECT * FROM cold, popularity) ANTI JOIN explicit USING (user_id, isbn)
    WINDOW by_request AS (PARTITION BY request_id ORDER BY popularity_score DESC, isbn)
    QUALIFY rank <= top_n"""

MOST_ACTIVE_USER_RECOMMENDATIONS = f"""
    WITH {CORE_CTES}, {_build_ranked_unseen_ctes("core")}, {TITLED_BOOKS_CTE},
    reader AS (
        SELECT user_id FROM user_factors LEFT JOIN core USING (user_id)
        GROUP BY user_id ORDER BY count(seq) DESC, user_id LIMIT 1)
    SELECT unseen.*, title, author, pub_year, publisher
    FROM unseen SEMI JOIN reader USING (user_id) LEFT JOIN titled USING (isbn) WHERE rank <= 10"""

MOST_SIMILAR_BOOKS = """
    WITH vectors AS (
        SELECT isbn, factors::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
        FROM book_factors WHERE norm > 0),
    pairs AS (
        SELECT a.isbn, b.isbn AS similar_isbn,
               list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
        FROM vectors a JOIN vectors b ON a.isbn <> b.isbn)
    SELECT isbn, (row_number() OVER by_book)::INTEGER AS rank, similar_isbn, similarity FROM pairs
    WINDOW by_book AS (PARTITION BY isbn ORDER BY similarity DESC, similar_isbn)
    QUALIFY rank <= 10"""

BACKTEST_QUALITY = f"""
    WITH {CORE_CTES},
    split AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC)
                  <= greatest(1, count(*) OVER (PARTITION BY user_id) // 5) AS hidden
        FROM core),
    history AS (FROM split WHERE NOT hidden),
    targets AS (
        SELECT DISTINCT user_id, isbn, true AS is_hit
        FROM split ANTI JOIN history USING (user_id, isbn) SEMI JOIN user_factors USING (user_id)
        WHERE hidden AND rating >= 7),
    graded AS (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY user_id),
    popular AS (
        SELECT isbn, avg(rating) * ln(1 + count(*)) AS score
        FROM history GROUP BY isbn HAVING count(*) >= 20),
    {_build_ranked_unseen_ctes("history")},
    lists AS (
        SELECT 'model' AS recommender, user_id, isbn, rank FROM unseen
        UNION ALL
        SELECT 'popularity', user_id, isbn,
               row_number() OVER (PARTITION BY user_id ORDER BY score DESC, isbn)
        FROM (FROM graded, popular) ANTI JOIN history USING (user_id, isbn)),
    cutoffs AS (SELECT unnest([5, 10]) AS k, (SELECT count(*) FROM graded) AS n_users),
    listed AS (
        SELECT recommender, k, isbn, is_hit, n_targets
        FROM lists JOIN graded USING (user_id) LEFT JOIN targets USING (user_id, isbn)
        JOIN cutoffs ON rank <= k)
    SELECT recommender, k, n_users, count(DISTINCT isbn) AS n_books,
           count(is_hit) / k / greatest(n_users, 1) AS precision_at_k,
           coalesce(sum(1 / n_targets) FILTER (is_hit), 0) / greatest(n_users, 1) AS recall_at_k
    FROM (SELECT unnest(['model', 'popularity']) AS recommender, * FROM cutoffs)
    LEFT JOIN listed USING (recommender, k) GROUP BY recommender, k, n_users"""
