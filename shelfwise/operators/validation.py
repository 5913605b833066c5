"""Validate that input lines have the expected number of fields.

The count deliberately ignores quoting: a line is valid only if any tool can split it safely.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, floor, get, lit, split, when

from shelfwise.functions.delimited import count_pieces
from shelfwise.functions.text import has_content
from shelfwise.operators.numbering import ROWS_PER_SLICE, with_row_number_in_group


def find_rejected_lines(
    lines: DataFrame, expected_fields: int, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the semicolon-delimited lines with the wrong field count.

    ``line_position`` is the line's position among the non-blank lines of its file.
    """
    line = col("line_text")
    n_fields = count_pieces(line, lit(";"))
    # Valid lines are only needed for row numbering, so null out their text to shrink the shuffle.
    pruned_df = lines.filter(has_content(line)).select(
        "file_name",
        "line_no",
        when(n_fields != expected_fields, line).alias("line_text"),
    )
    slice_id = floor(col("line_no") / rows_per_slice)
    numbered_df = with_row_number_in_group(
        pruned_df, "file_name", ["line_no"], "line_position", slice_id
    )
    return numbered_df.filter(line.isNotNull()).select(
        "file_name", "line_position", n_fields.alias("n_fields"), "line_text"
    )


def split_valid_lines(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Split the semicolon-delimited lines with exactly one field per name into raw columns."""
    line = col("line_text")
    valid_df = lines.filter(
        has_content(line) & (count_pieces(line, lit(";")) == len(field_names))
    )
    fields = split(line, ";")
    return valid_df.select(
        [get(fields, i).alias(name) for i, name in enumerate(field_names)]
    )


def count_lines_per_file(
    lines: DataFrame, expected_fields: int, delimiter: Column
) -> DataFrame:
    """Count each file's non-blank lines, and how many pass and fail the field count check."""
    line = col("line_text")
    is_valid = count_pieces(line, delimiter) == expected_fields
    counts = lines.groupBy("file_name").agg(
        count_if(has_content(line)).alias("n_lines"),
        count_if(has_content(line) & is_valid).alias("n_valid"),
    )
    return counts.withColumn("n_rejected", col("n_lines") - col("n_valid"))
