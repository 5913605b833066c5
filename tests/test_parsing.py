"""Tests for parsing delimited lines into records. The malformed lines are synthetic."""

import csv
from collections import Counter
from itertools import product

import pytest

from shelfwise.operators.parsing import (
    parse_quoted_records,
    unpack_column,
    with_delimiter,
)
from shelfwise.operators.validation import find_rejected_lines
from shelfwise.session import create_local_df
from shelfwise.sources.schemas import BOOK_FIELDS
from tests.comparing import collect_row_counts


def test_quoted_parsing_matches_strict_csv_reader_on_all_short_lines(lines_from):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('";a \\', repeat=length)
    ]
    expected = Counter()
    for line in filter(str.strip, lines):
        try:
            (fields,) = csv.reader([line], delimiter=";", strict=True)
        except csv.Error:
            continue
        if len(fields) <= 3:
            expected[line, *[field or None for field in (fields + ["", ""])[:3]]] += 1

    records = parse_quoted_records(
        lines_from({"f": ["header", *lines]}), ["x", "y", "z"], ";"
    )

    assert collect_row_counts(records.select("line_text", "x", "y", "z")) == expected
    assert records.select("z").count() == expected.total()


@pytest.mark.parametrize("max_broadcast_files", [1, 100])
def test_detects_delimiter_per_file(lines_from, max_broadcast_files):
    lines = lines_from(
        {"a": ["x,y", "1;2"], "b": ["x;y", "1,2"], "c": ["", "1,2"], "d": ["x;y,z"]}
    )
    delimiters_df = with_delimiter(lines, max_broadcast_files).select(
        "file_name", "delimiter"
    )
    assert collect_row_counts(delimiters_df) == {
        ("a", ","): 2,
        ("b", ";"): 2,
        ("c", ";"): 2,
        ("d", ","): 1,
    }


@pytest.mark.parametrize("rows_per_slice", [2, 1000])
def test_rejected_line_numbers_exclude_blank_lines(lines_from, rows_per_slice):
    lines = [
        "k;t;y",
        '1;"a &amp; b";1',
        "2;short",
        "",
        " ",
        "\xa0",
        "3;x;2;",
        "4;plain;3",
        "5",
    ]
    rejected_df = find_rejected_lines(
        lines_from({"f": lines, "g": ["", "x"]}), 3, rows_per_slice
    )
    assert set(collect_row_counts(rejected_df.drop("line_text"))) == {
        ("f", 2, 4),
        ("f", 3, 2),
        ("f", 4, 4),
        ("f", 6, 1),
        ("g", 1, 1),
    }


def test_unpack_column_splits_fields_by_layout(spark):
    packed_df = create_local_df(spark, [(' "7";"00X"; 9 ',), ("8;",)], "`a;b.c` string")
    ratings_df = unpack_column(packed_df, "ratings")
    assert set(collect_row_counts(ratings_df)) == {
        ("7", "00X", " 9", 3),
        ("8", "", None, 2),
    }
    assert unpack_column(packed_df, "books").columns == [*BOOK_FIELDS, "n_pieces"]
    assert unpack_column(ratings_df, "ratings") is ratings_df
    with pytest.raises(ValueError, match="Unknown layout"):
        unpack_column(packed_df, "readers")
