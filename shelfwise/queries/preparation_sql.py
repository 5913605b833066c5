"""DuckDB reference SQL for the preparation queries."""

from shelfwise.queries.inputs_sql import CORE_CTES, TITLED_BOOKS_CTE, clean_text

CLEANED_BOOKS = f"""
    SELECT {clean_text("isbn")} AS isbn, {clean_text("title")} AS title, {clean_text("author")} AS author,
           pub_year, {clean_text("publisher")} AS publisher, {clean_text("image_url_s")} AS image_url_s,
           {clean_text("image_url_m")} AS image_url_m, {clean_text("image_url_l")} AS image_url_l
    FROM books"""

COMPLETE_BOOKS = "SELECT * FROM books WHERE isbn IS NOT NULL AND title IS NOT NULL"

EXPLICIT_RATINGS = f"WITH {CORE_CTES} SELECT * FROM explicit"

CORE_RATINGS = f"WITH {CORE_CTES} SELECT * FROM core"

K_CORE_RATINGS = f"""
    WITH RECURSIVE {CORE_CTES},
    thinned AS (
        SELECT *, 0 AS pass, -1::BIGINT AS rows_before FROM explicit
        UNION ALL
        SELECT seq, user_id, isbn, rating, pass + 1, count(*) OVER () FROM thinned
        QUALIFY count(*) OVER (PARTITION BY user_id) >= 10
            AND count(*) OVER (PARTITION BY isbn) >= 10 AND count(*) OVER () <> rows_before)
    SELECT seq, user_id, isbn, rating FROM thinned
    QUALIFY count(*) OVER (PARTITION BY pass) = rows_before"""

INDEXED_RATINGS = f"""
    WITH {CORE_CTES},
    firsts AS (
        SELECT *, min(seq) OVER (PARTITION BY user_id) AS user_first,
               min(seq) OVER (PARTITION BY isbn) AS book_first
        FROM core)
    SELECT seq, user_id, isbn, rating, dense_rank() OVER (ORDER BY user_first) - 1 AS user_idx,
           dense_rank() OVER (ORDER BY book_first) - 1 AS item_idx
    FROM firsts"""

ID_MAPPINGS = f"""
    WITH indexed AS ({INDEXED_RATINGS})
    SELECT 'user' AS kind, user_idx AS idx, user_id, NULL AS isbn FROM indexed
    UNION SELECT 'book', item_idx, NULL, isbn FROM indexed"""

RATINGS_WITH_DETAILS = f"""
    WITH {TITLED_BOOKS_CTE}
    SELECT seq, user_id, isbn, rating, title, author, pub_year, publisher
    FROM ratings LEFT JOIN titled USING (isbn)"""

SPLIT_COUNTS = f"""
    WITH {CORE_CTES},
    sizes AS (SELECT count(*) AS n, greatest(1, count(*) // 5) AS held FROM core GROUP BY user_id)
    SELECT coalesce(sum(n - held), 0)::BIGINT AS train_rows,
           coalesce(sum(held), 0)::BIGINT AS test_rows,
           count(*) FILTER (n > held) AS train_users, count(*) AS test_users,
           train_users AS shared_users, train_rows + test_rows AS total_rows
    FROM sizes"""
