"""Parse a DataFrame of raw lines into records.

There are two parsing modes. *Quoted* parsing respects quotes and skips malformed lines; it suits
files with free text. *Unquoted* parsing removes the quotes and splits on every delimiter; it
suits rating files, where it recovers lines with an unbalanced quote.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    when,
)

from shelfwise.functions.delimited import quoted_fields, unquote
from shelfwise.functions.numbers import to_decimal, to_whole
from shelfwise.functions.text import (
    remove_quotes,
    has_content,
    null_if_missing,
    tidy,
    trim,
)
from shelfwise.operators.cleaning import filter_complete_books
from shelfwise.operators.joins import lookup_join
from shelfwise.session import create_local_df
from shelfwise.sources.schemas import BOOK_FIELDS, RATING_FIELDS

MAX_BROADCAST_FILES = 100_000
PACKED_LAYOUTS = {"ratings": RATING_FIELDS, "books": BOOK_FIELDS}


def with_delimiter(
    lines: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES
) -> DataFrame:
    """Add each file's ``delimiter``: a comma if its header contains one, otherwise a semicolon.

    Input that already has the column is returned unchanged, so a job need only scan headers once.
    """
    if "delimiter" in lines.columns:
        return lines
    is_comma_header = (col("line_no") == 1) & col("line_text").contains(",")
    comma_files = lines.filter(is_comma_header).select(
        "file_name", lit(",").alias("delimiter")
    )
    # Spark can't estimate the header filter's selectivity and would shuffle every line to join.
    comma_file_rows = comma_files.limit(max_broadcast_files + 1).collect()
    if len(comma_file_rows) <= max_broadcast_files:
        lookup_df = create_local_df(
            lines.sparkSession, comma_file_rows, "file_name string, delimiter string"
        )
        joined_df = lines.join(broadcast(lookup_df), "file_name", "left")
    else:
        joined_df = lookup_join(lines, comma_files, "file_name")
    return joined_df.fillna({"delimiter": ";"})


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and blank lines."""
    return lines.filter((col("line_no") != 1) & has_content(col("line_text")))


def parse_quoted_records(
    lines: DataFrame, field_names: Sequence[str], delimiter: str | None = None
) -> DataFrame:
    """Add one string column per field, respecting quotes. By default, detect each file's delimiter.

    Malformed lines and lines with too many fields are skipped; short lines are padded with nulls.
    """
    line = col("line_text")
    if delimiter is None:
        lines = with_delimiter(lines)
        is_comma = col("delimiter") == ","
        fields = when(is_comma, quoted_fields(line, ",")).otherwise(
            quoted_fields(line, ";")
        )
    else:
        lines = lines.withColumn("delimiter", lit(delimiter))
        fields = quoted_fields(line, delimiter)
    valid_df = _with_columns_no_pushdown(
        filter_data_lines(lines), fields=fields
    ).filter(
        (size("fields") <= len(field_names))
        & (expr("array_join(fields, delimiter)") == line)
    )
    records = _with_columns_no_pushdown(
        valid_df, **{n: unquote(get("fields", i)) for i, n in enumerate(field_names)}
    )
    return records.withColumns({n: null_if_missing(col(n)) for n in field_names}).drop(
        "fields"
    )


def parse_book_records(lines: DataFrame, delimiter: str | None = ";") -> DataFrame:
    """Parse and clean the eight book fields, keeping only records with an ISBN and a title."""
    records = parse_quoted_records(lines, BOOK_FIELDS, delimiter)
    return filter_complete_books(
        _with_columns_no_pushdown(
            records, **{n: null_if_missing(tidy(col(n))) for n in BOOK_FIELDS}
        )
    )


def parse_unquoted_ratings(
    lines: DataFrame, delimiter: Column | None = None
) -> DataFrame:
    """Add ``n_fields`` and typed rating columns to each data line; invalid values become null.

    By default, the delimiter is detected per file.
    """
    if delimiter is None:
        lines = with_delimiter(lines)
        delimiter = col("delimiter")
    fields = split(remove_quotes(col("line_text")), delimiter)
    records = _with_columns_no_pushdown(
        _with_columns_no_pushdown(filter_data_lines(lines), pieces=fields),
        **{name: trim(get("pieces", i)) for i, name in enumerate(RATING_FIELDS)},
    )
    return _with_columns_no_pushdown(
        records,
        n_fields=size("pieces"),
        user_id=to_whole(col("user_id")),
        isbn=null_if_missing(col("isbn")),
        rating=to_decimal(col("rating")),
    ).drop("pieces")


def rating_status() -> Column:
    """Return the first validation error of a ``parse_unquoted_ratings`` row, or 'accepted'."""
    return (
        when(col("n_fields") != len(RATING_FIELDS), "bad_field_count")
        .when(col("user_id").isNull(), "bad_user")
        .when(col("isbn").isNull(), "bad_isbn")
        .when(col("rating").isNull(), "bad_rating")
        .otherwise("accepted")
    )


def select_valid_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return valid ``parse_unquoted_ratings`` rows as ratings, renaming ``line_id`` to ``seq``."""
    valid_df = parsed_df.filter(col("n_fields") == len(RATING_FIELDS)).dropna(
        subset=RATING_FIELDS
    )
    return valid_df.withColumnRenamed("line_id", "seq").drop(
        "n_fields", "line_text", "delimiter"
    )


def unpack_column(df: DataFrame, layout: str, keep: Sequence[str] = ()) -> DataFrame:
    """Split a single semicolon-delimited string column into the fields of a known layout.

    Columns in ``keep`` are preserved. Input with several other columns is already unpacked and is
    returned unchanged. ``n_pieces`` holds the field count, to identify rows with too few or many.
    """
    if layout not in PACKED_LAYOUTS:
        raise ValueError(
            f"Unknown layout {layout!r}; choose from {sorted(PACKED_LAYOUTS)}"
        )
    data_columns = [name for name in df.columns if name not in keep]
    if len(data_columns) != 1:
        return df
    packed_df = df.withColumnRenamed(data_columns[0], "packed")
    fields = split(tidy(col("packed")), ";")
    field_columns = [
        get(fields, i).alias(name) for i, name in enumerate(PACKED_LAYOUTS[layout])
    ]
    return packed_df.select(*keep, *field_columns, size(fields).alias("n_pieces"))


def _with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so filters don't re-parse.

    The optimizer inlines a projection's expressions into each filter that it pushes past it. It
    can't push these filters past a generator, so the values are generated from a one-row array.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[c for c in df.columns if c not in columns], inline(array(values))
    )
