"""Reusable DuckDB SQL expressions and CTEs for building expected query results."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(text: str) -> str:
    return trim_whitespace(f"""replace({text}, '"', '')""")


def is_not_blank(text: str) -> str:
    return f"NOT regexp_full_match({text}, '{_WHITESPACE_PATTERN}*')"


def null_if_missing(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ('', 'NULL', 'N/A') THEN {text} END"


def parse_decimal(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    is_decimal = (
        f"regexp_full_match({text}, '{_DECIMAL_PATTERN}') AND isfinite({value})"
    )
    return f"CASE WHEN {is_decimal} THEN {value} END"


def parse_integer(text: str, integer_type: str = "BIGINT") -> str:
    return f"CASE WHEN ({parse_decimal(text)}) % 1 = 0 THEN try_cast({text} AS {integer_type}) END"


def with_delimiter(table: str) -> str:
    """Build a subquery that adds a ``delimiter`` column, detected from each file's header line."""
    return f"""(
        SELECT *, if(bool_or(line_no = 1 AND contains(line_text, ','))
                     OVER (PARTITION BY file_name), ',', ';') AS delimiter
        FROM {table})"""


def parse_quoted_lines(table: str, max_fields: int) -> str:
    """Build a subquery that parses well-formed data lines into a list ``f`` of unquoted fields.

    ``table`` must have a ``delimiter`` column.
    """
    field_pattern = (
        """'("(?:[^"]|"")*"|[^"' || delimiter || '][^' || delimiter || ']*|)'"""
    )
    return f"""(
        SELECT * FROM (
            SELECT *, list_transform(
                regexp_extract_all(line_text || delimiter, {field_pattern} || delimiter, 1),
                lambda x: if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)) AS f
            FROM {table}
            WHERE line_no <> 1 AND {is_not_blank("line_text")}
              AND regexp_full_match(line_text || delimiter, '(' || {field_pattern} || delimiter || ')*'))
        WHERE len(f) <= {max_fields})"""


def build_core_ctes(ratings_table: str) -> str:
    """Build the ``explicit`` and ``core`` CTEs over the given ratings table."""
    return f"""
    explicit AS (
        SELECT * FROM {ratings_table} WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rating > 0),
    core AS (
        SELECT * FROM explicit
        QUALIFY count(*) OVER (PARTITION BY user_id) >= 10
            AND count(*) OVER (PARTITION BY isbn) >= 10)"""


def select_matrix_size(stage: str, table: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT isbn) AS n_books, 1 - n_rows / nullif(n_users * n_books, 0) AS sparsity
    FROM {table}"""


def bin_index(value: str, low: str, high: str, bins: str) -> str:
    return f"least(floor(({value} - {low}) * {bins} / ({high} - {low})), {bins} - 1)::INTEGER"


def bin_bounds(value: str, low_alias: str, high_alias: str) -> str:
    margin = f"if(min({value}) = max({value}), 0.5, 0)::DOUBLE"
    return f"min({value}) - {margin} AS {low_alias}, max({value}) + {margin} AS {high_alias}"


CORE_CTES = build_core_ctes("ratings")

TITLED_BOOKS_CTE = "titled AS (SELECT * FROM books WHERE title IS NOT NULL)"

POPULARITY_CTE = """
    popularity AS (
        SELECT isbn, count(*) AS rating_count, avg(rating) AS avg_rating,
               avg(rating) * ln(1 + count(*)) AS popularity_score
        FROM core GROUP BY isbn HAVING count(*) >= 20)"""

PARSED_RATINGS_CTES = f"""
    pieces AS (
        SELECT *, list_transform(string_split(replace(line_text, '"', ''), delimiter),
                                 lambda x: {trim_whitespace("x")}) AS p
        FROM {with_delimiter("rating_lines")} WHERE line_no <> 1 AND {is_not_blank("line_text")}),
    parsed AS (
        SELECT line_id, file_name, line_no, len(p) AS n_fields, {parse_integer("p[1]")} AS user_id,
               {null_if_missing("p[2]")} AS isbn, {parse_decimal("p[3]")} AS rating
        FROM pieces),
    valid AS (
        SELECT * FROM parsed
        WHERE n_fields = 3 AND user_id IS NOT NULL AND isbn IS NOT NULL AND rating IS NOT NULL)"""

RAW_CORE_CTES = f"{PARSED_RATINGS_CTES}, {build_core_ctes('valid')}"

RAW_BOOKS_CTES = f"""
    book_fields AS (
        SELECT file_name, line_no, list_transform(f, lambda x: {null_if_missing(clean_text("x"))}) AS v
        FROM {parse_quoted_lines("(SELECT *, ';' AS delimiter FROM book_lines)", 8)}),
    delivered AS (
        SELECT file_name, line_no, v[1] AS isbn, v[2] AS title, v[3] AS author, v[4] AS pub_year,
               v[5] AS publisher, v[6] AS image_url_s, v[7] AS image_url_m, v[8] AS image_url_l
        FROM book_fields WHERE v[1] IS NOT NULL AND v[2] IS NOT NULL)"""

HISTOGRAM_CTES = f"""
    panels AS (
        SELECT 'rating' AS panel, 10 AS bins, rating::DOUBLE AS x FROM core
        UNION ALL SELECT 'ratings_per_user', 50, count(*) FROM core GROUP BY user_id
        UNION ALL SELECT 'ratings_per_book', 50, count(*) FROM core GROUP BY isbn
        UNION ALL SELECT 'book_mean_rating', 20, sum(rating) / count(*) FROM core GROUP BY isbn),
    spans AS (SELECT panel, bins, {bin_bounds("x", "lo", "hi")} FROM panels GROUP BY ALL),
    filled AS (
        SELECT panel, {bin_index("x", "lo", "hi", "bins")} AS bin, count(*) AS n
        FROM panels JOIN spans USING (panel, bins) GROUP BY ALL),
    histograms AS (
        SELECT panel, bin, lo + bin * (hi - lo) / bins AS bin_low,
               lo + (bin + 1) * (hi - lo) / bins AS bin_high, coalesce(n, 0) AS n
        FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM spans)
        LEFT JOIN filled USING (panel, bin))"""

ELIGIBLE_READERS_CTES = """
    features AS (
        SELECT user_id, count(isbn) AS n_rated, sum(rating) / count(rating) AS avg_rating,
               stddev_samp(rating) AS rating_std
        FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id),
    eligible AS (
        SELECT * REPLACE (coalesce(rating_std, 0) AS rating_std)
        FROM features WHERE n_rated >= 5 AND avg_rating IS NOT NULL)"""
