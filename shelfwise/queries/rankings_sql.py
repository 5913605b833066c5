"""DuckDB reference SQL for the ranking queries."""

from shelfwise.queries.inputs_sql import (
    CORE_CTES,
    RAW_BOOKS_CTES,
    RAW_CORE_CTES,
    POPULARITY_CTE,
    TITLED_BOOKS_CTE,
    parse_decimal,
    clean_text,
)

_MOST_POPULAR_CTE = """
    best AS (
        SELECT (row_number() OVER (ORDER BY popularity_score DESC, isbn))::INTEGER AS rank, *
        FROM popularity QUALIFY rank <= 20)"""

POPULARITY_SCORES = f"WITH {CORE_CTES}, {POPULARITY_CTE} SELECT * FROM popularity"

POPULAR_BOOKS = f"""
    WITH {CORE_CTES}, {POPULARITY_CTE}, {_MOST_POPULAR_CTE}, {TITLED_BOOKS_CTE}
    SELECT best.*, title, author, pub_year FROM best LEFT JOIN titled USING (isbn)"""

RAW_POPULAR_BOOKS = f"""
    WITH {RAW_CORE_CTES}, {POPULARITY_CTE}, {_MOST_POPULAR_CTE}, {RAW_BOOKS_CTES}
    SELECT best.*, title, author, {parse_decimal("pub_year")} AS pub_year
    FROM best LEFT JOIN delivered USING (isbn)"""

POPULARITY_REPORT = f"""
    WITH {CORE_CTES}, {POPULARITY_CTE}, {TITLED_BOOKS_CTE}
    SELECT popularity.*, title, author, pub_year FROM popularity LEFT JOIN titled USING (isbn)"""

POPULARITY_REPORT_READ_BACK = f"""
    SELECT * REPLACE (nullif(isbn, '') AS isbn, nullif(title, '') AS title,
                      nullif(author, '') AS author)
    FROM ({POPULARITY_REPORT})"""

MOST_RATED_BOOKS = f"""
    WITH {CORE_CTES}, {TITLED_BOOKS_CTE},
    best AS (
        SELECT (row_number() OVER (ORDER BY count(*) DESC, isbn))::INTEGER AS rank, isbn,
               count(*) AS rating_count
        FROM core GROUP BY isbn QUALIFY rank <= 20)
    SELECT best.*, title, author FROM best LEFT JOIN titled USING (isbn)"""

MOST_RATED_AUTHORS = f"""
    WITH {CORE_CTES}, {TITLED_BOOKS_CTE},
    authors AS (SELECT DISTINCT isbn, {clean_text("author")} AS author FROM titled)
    SELECT (row_number() OVER (ORDER BY count(*) DESC, author))::INTEGER AS rank, author,
           count(*) AS rating_count, count(DISTINCT isbn) AS n_books, avg(rating) AS avg_rating
    FROM core JOIN authors USING (isbn) WHERE author <> '' GROUP BY author QUALIFY rank <= 20"""

POPULAR_UNSEEN_BOOKS = f"""
    WITH {CORE_CTES}, {POPULARITY_CTE},
    accounts AS (SELECT DISTINCT user_id FROM readers WHERE user_id IS NOT NULL)
    SELECT user_id, (row_number() OVER by_user)::INTEGER AS rank, isbn, popularity_score
    FROM (SELECT * FROM accounts, popularity) ANTI JOIN explicit USING (user_id, isbn)
    WINDOW by_user AS (PARTITION BY user_id ORDER BY popularity_score DESC, isbn)
    QUALIFY rank <= 10"""

MOST_ACTIVE_USERS = f"""
    WITH {CORE_CTES}
    SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id))::INTEGER AS rank, user_id,
           count(*) AS n_ratings
    FROM core GROUP BY user_id QUALIFY rank <= 10"""

TOP_RATED_PER_USER = f"""
    WITH {CORE_CTES}, {TITLED_BOOKS_CTE},
    best AS (
        SELECT user_id, (row_number() OVER by_user)::INTEGER AS rank, isbn, rating FROM core
        WINDOW by_user AS (PARTITION BY user_id ORDER BY rating DESC, isbn, seq) QUALIFY rank <= 5)
    SELECT best.*, title, author FROM best LEFT JOIN titled USING (isbn)"""

USER_SUMMARIES = f"""
    WITH {CORE_CTES}
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, min(rating) AS min_rating,
           max(rating) AS max_rating
    FROM core GROUP BY user_id"""

REQUESTING_USER_RATINGS = (
    f"WITH {CORE_CTES} SELECT * FROM core SEMI JOIN rec_requests USING (user_id)"
)

MOST_ACTIVE_USER_CANDIDATES = f"""
    WITH {CORE_CTES}
    SELECT user_id, isbn FROM ({MOST_ACTIVE_USERS}), (SELECT DISTINCT isbn FROM core)
    EXCEPT SELECT user_id, isbn FROM core"""

CANDIDATE_COUNTS = f"""
    WITH {CORE_CTES}
    SELECT user_id, count(DISTINCT isbn) AS n_seen,
           (SELECT count(DISTINCT isbn) FROM core) - count(DISTINCT isbn) AS n_candidates
    FROM core GROUP BY user_id"""
