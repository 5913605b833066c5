"""Tests for the text, number and vector column functions."""

import sys
import unicodedata

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfwise.functions.numbers import to_decimal, to_whole
from shelfwise.functions.text import WHITE_SPACE, has_content, tidy
from shelfwise.functions.vectors import dot
from shelfwise.session import create_local_df


def evaluate(spark, column_fn, texts) -> dict:
    df = create_local_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_whitespace_matches_unicode_definition(spark):
    separators = {
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] == "Z"
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")
    expected = {WHITE_SPACE: False, "": False, "\x1f": True, WHITE_SPACE + '"': True}
    assert evaluate(spark, has_content, expected) == expected


def test_tidy_removes_quotes_before_trimming(spark):
    expected = {
        '\t" A "b"\xa0" ': "A b",
        '""': "",
        "it's &amp; \\": "it's &amp; \\",
        None: None,
    }
    assert evaluate(spark, tidy, expected) == expected


def test_decimal_parsing(spark):
    expected = {
        "7": 7,
        "007": 7,
        "+7.0": 7,
        ".5": 0.5,
        "7.": 7,
        "-1E-2": -0.01,
        "1e-999": 0,
    }
    expected |= dict.fromkeys(["7d", "nan", "Infinity", "0x8", "1e999"])
    expected |= dict.fromkeys(["", ".", "1e", "7\x85", None])
    assert evaluate(spark, to_decimal, expected) == expected


def test_integer_parsing_is_exact(spark):
    max_long = 2**63 - 1
    expected = {
        "007": 7,
        "+7.000": 7,
        "1.5e1": 15,
        "150e-1": 15,
        "-0.0": 0,
        "0e999999999999": 0,
        f"{max_long}.0": max_long,
        f"{-max_long - 1}": -max_long - 1,
        "9.007199254740993e15": 2**53 + 1,
        "1" + "0" * 60 + "e-60": 1,
        "0" * 60 + "1.0": 1,
        "0." + "0" * 60 + "1e61": 1,
    }
    non_integers = [
        "7." + "0" * 50 + "1",
        "0." + "9" * 50,
        "1e-999999999",
        f"{2**60}.5",
        "0.5",
    ]
    expected |= dict.fromkeys(
        [f"{max_long + 1}", "1e19", "1e999999999", "7d", "", *non_integers]
    )
    assert evaluate(spark, to_whole, expected) == expected


def test_dot_product_is_zero_for_null_vector(spark):
    rows = [(1, [1.0, 2.0], [3.0, 0.5]), (2, None, [1.0, 1.0]), (3, [1.0, 1.0], None)]
    df = create_local_df(
        spark, rows, "id int, a array<float>, b array<float>"
    ).coalesce(1)
    assert dict(df.select("id", dot("a", "b", 2)).collect()) == {1: 4, 2: 0, 3: 0}
