"""DuckDB reference SQL for the file queries."""

from shelfwise.queries.inputs_sql import (
    RAW_BOOKS_CTES,
    RAW_CORE_CTES,
    HISTOGRAM_CTES,
    PARSED_RATINGS_CTES,
    parse_decimal,
    select_matrix_size,
    is_not_blank,
    null_if_missing,
    parse_quoted_lines,
    clean_text,
    trim_whitespace,
    parse_integer,
    with_delimiter,
)

RATING_RECORDS = f"""
    SELECT file_name, delimiter, {null_if_missing("f[1]")} AS user_id, {null_if_missing("f[2]")} AS isbn,
           {null_if_missing("f[3]")} AS rating
    FROM {parse_quoted_lines(with_delimiter("rating_lines"), 3)}"""

READER_RECORDS = f"""
    SELECT {null_if_missing("f[1]")} AS user_id, {null_if_missing("f[2]")} AS place, {null_if_missing("f[3]")} AS age
    FROM {parse_quoted_lines("(SELECT *, ';' AS delimiter FROM reader_lines)", 3)}"""

REJECTED_BOOK_LINES = f"""
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_position,
           len(string_split(line_text, ';'))::INTEGER AS n_fields, line_text
    FROM book_lines WHERE {is_not_blank("line_text")} QUALIFY n_fields <> 8"""

LINE_COUNTS = f"""
    WITH lines AS (
        SELECT 'books' AS source, 8 AS expected, * FROM {with_delimiter("book_lines")}
        UNION ALL SELECT 'ratings', 3, * FROM {with_delimiter("rating_lines")}
        UNION ALL SELECT 'readers', 3, * FROM {with_delimiter("reader_lines")})
    SELECT source, file_name, count(*) FILTER ({is_not_blank("line_text")}) AS n_lines,
           count(*) FILTER (len(string_split(line_text, delimiter)) = expected) AS n_valid,
           n_lines - n_valid AS n_rejected
    FROM lines GROUP BY source, file_name"""

UNPACKED_RATINGS = f"""
    WITH packed AS (
        SELECT line_id, string_split({clean_text("line_text")}, ';') AS p
        FROM {with_delimiter("rating_lines")}
        WHERE delimiter = ';' AND line_no <> 1 AND {is_not_blank("line_text")})
    SELECT line_id, p[1] AS user_id, p[2] AS isbn, p[3] AS rating, len(p)::INTEGER AS n_pieces
    FROM packed"""

NUMERIC_RATINGS = (
    f"WITH {PARSED_RATINGS_CTES} SELECT line_id, user_id, rating FROM parsed"
)

PARSED_CATALOG = f"""
    WITH {RAW_BOOKS_CTES}
    SELECT * EXCLUDE (file_name, line_no) REPLACE ({parse_decimal("pub_year")} AS pub_year)
    FROM delivered"""

CLEAN_BOOK_LINES = f"""
    WITH pieces AS (
        SELECT list_transform(string_split(line_text, ';'), lambda x: {null_if_missing("x")}) AS p
        FROM book_lines)
    SELECT p[1] AS isbn, p[2] AS title, p[3] AS author, p[4] AS pub_year, p[5] AS publisher,
           p[6] AS image_url_s, p[7] AS image_url_m, p[8] AS image_url_l
    FROM pieces WHERE len(p) = 8"""

MERGED_CATALOG = f"""
    WITH {RAW_BOOKS_CTES},
    latest AS (
        SELECT * EXCLUDE (file_name, line_no) REPLACE ({parse_integer("pub_year", "INTEGER")} AS pub_year)
        FROM delivered
        QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY file_name DESC, line_no DESC) = 1)
    SELECT *, if(isbn IN (SELECT isbn FROM books), 'replaced', 'inserted') AS outcome FROM latest
    UNION ALL SELECT *, 'kept' FROM books ANTI JOIN latest USING (isbn)"""

INPUT_PROFILE = f"""
    WITH records AS (
        SELECT 'readers' AS source, ['user_id', 'place', 'age'] AS names, f
        FROM {parse_quoted_lines(with_delimiter("reader_lines"), 3)}
        UNION ALL
        SELECT 'ratings', ['user_id', 'isbn', 'rating'], f
        FROM {parse_quoted_lines(with_delimiter("rating_lines"), 3)}),
    fields AS (
        SELECT source, unnest(names) AS column_name, unnest(f) AS field, 1 AS line FROM records),
    wanted(source, column_name, is_numeric) AS (VALUES
        ('readers', 'user_id', true), ('readers', 'place', false), ('readers', 'age', true),
        ('ratings', 'user_id', true), ('ratings', 'isbn', false), ('ratings', 'rating', true)),
    numbers AS (
        SELECT *, CASE WHEN is_numeric THEN {parse_decimal(trim_whitespace("field"))} END AS x
        FROM wanted LEFT JOIN fields USING (source, column_name))
    SELECT source, column_name, count(line) AS n_rows,
           n_rows - count({null_if_missing("field")}) AS n_null,
           CASE WHEN is_numeric THEN count(x) END AS n_numeric,
           avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM numbers GROUP BY source, column_name, is_numeric"""

PREPARATION_STAGE_SIZES = f"""
    WITH {RAW_CORE_CTES}
    {select_matrix_size("valid", "valid")}
    UNION ALL {select_matrix_size("implicit", "valid WHERE rating = 0")}
    UNION ALL {select_matrix_size("explicit", "explicit")}
    UNION ALL {select_matrix_size("core", "core")}
    UNION ALL SELECT 'read', count(*), NULL, NULL, NULL FROM parsed"""

TRAINING_TABLE = f"""
    WITH {RAW_CORE_CTES},
    placed AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS place FROM core),
    firsts AS (
        SELECT *, min(place) OVER (PARTITION BY user_id) AS user_first,
               min(place) OVER (PARTITION BY isbn) AS book_first
        FROM placed)
    SELECT user_id, isbn, rating, dense_rank() OVER (ORDER BY user_first) - 1 AS user_idx,
           dense_rank() OVER (ORDER BY book_first) - 1 AS item_idx
    FROM firsts"""

RAW_CORE_HISTOGRAMS = f"WITH {RAW_CORE_CTES}, {HISTOGRAM_CTES} SELECT * FROM histograms"
