"""DuckDB reference SQL for the profiling queries."""

from shelfwise.queries.inputs_sql import (
    CORE_CTES,
    HISTOGRAM_CTES,
    TITLED_BOOKS_CTE,
    select_matrix_size,
)

_COMPLETE_RATINGS_CTE = """
    complete AS (
        SELECT * FROM ratings
        WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rating IS NOT NULL)"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, (cid + 1)::INTEGER AS ordinal,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END
               AS data_type,
           (count(*) OVER ())::INTEGER AS n_columns, (SELECT count(*) FROM {table}) AS n_rows,
           n_filled, (SELECT count(*) FROM {table}) - n_filled AS n_null
    FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (n_filled FOR column_name IN (*))
    JOIN pragma_table_info('{table}') ON name = column_name"""
    for table in ("ratings", "books", "readers")
)

NUMERIC_SUMMARIES = f"WITH {CORE_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{series}' AS series, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT {series}::DOUBLE AS x FROM {series.split(".")[0]})"""
    for series in "ratings.user_id ratings.rating readers.user_id readers.age core.rating".split()
)

FEEDBACK_COUNTS = f"""
    WITH {_COMPLETE_RATINGS_CTE}
    SELECT count(*) AS n_total, count(*) FILTER (rating = 0) AS n_zero,
           count(*) FILTER (rating > 0) AS n_positive
    FROM complete"""

RATINGS_PER_ID = f"""
    WITH {CORE_CTES}
    SELECT 'user' AS kind, user_id::VARCHAR AS id, count(*) AS n_ratings FROM explicit GROUP BY ALL
    UNION ALL SELECT 'book', isbn, count(*) FROM explicit GROUP BY ALL"""

ACTIVITY_BANDS = f"""
    WITH {CORE_CTES},
    users AS (
        SELECT CASE WHEN count(*) = 1 THEN '1' WHEN count(*) <= 5 THEN '2-5'
                    WHEN count(*) <= 10 THEN '6-10' ELSE '11+' END AS band, user_id
        FROM explicit GROUP BY user_id)
    SELECT band, count(user_id) AS n_users
    FROM (SELECT unnest(['1', '2-5', '6-10', '11+']) AS band) LEFT JOIN users USING (band)
    GROUP BY band"""

MATRIX_SIZES = f"""
    WITH {CORE_CTES} {select_matrix_size("explicit", "explicit")} UNION ALL {select_matrix_size("core", "core")}"""

RATING_DISTRIBUTION = """
    SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating"""

CORE_HISTOGRAMS = f"WITH {CORE_CTES}, {HISTOGRAM_CTES} SELECT * FROM histograms"

RATINGS_PREVIEW = "SELECT * FROM ratings ORDER BY seq LIMIT 5"

SIZES_BY_THRESHOLD = f"""
    WITH {CORE_CTES},
    counted AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS of_user,
               count(*) OVER (PARTITION BY isbn) AS of_book
        FROM explicit),
    thresholds AS (
        SELECT min_user, unnest([1, 5, 10, 20]) AS min_book
        FROM (SELECT unnest([1, 5, 10, 20]) AS min_user))
    SELECT min_user, min_book, count(seq) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT isbn) AS n_books, 1 - n_rows / nullif(n_users * n_books, 0) AS sparsity
    FROM thresholds LEFT JOIN counted ON of_user >= min_user AND of_book >= min_book
    GROUP BY min_user, min_book"""

UNTITLED_BOOKS = f"""
    WITH {_COMPLETE_RATINGS_CTE}, {TITLED_BOOKS_CTE}
    SELECT isbn, count(*) AS n_ratings, count(*) FILTER (rating > 0) AS n_explicit,
           count(DISTINCT user_id) AS n_users
    FROM complete ANTI JOIN titled USING (isbn) GROUP BY isbn"""
