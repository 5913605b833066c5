"""Column expressions for parsing and binning numbers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_replace,
    try_divide,
    when,
)

# Spark's casts also accept "7d", "nan" and "Infinity", so text is validated before it is cast.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"


def to_decimal(text: Column) -> Column:
    """Parse a finite decimal such as 7, +7.0, .5 or 1e1 as a double, or return null."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN), when(F.abs(value) < float("inf"), value))


def to_whole(text: Column) -> Column:
    """Parse an integer-valued number such as 007, 7.0 or 1e1 as a bigint, or return null.

    Ids can exceed double precision, so a number with a decimal point or an exponent is cast to
    decimal, and is accepted only if that cast preserves all its significant digits.
    """
    rounded = text.try_cast("decimal(19, 0)").try_cast("bigint")
    digits = _significant_digits(text)
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(digits == "", 0)
        .when(F.abs(text.try_cast("double")) < 1, None)
        .when(F.abs(text.try_cast("double")) > 1e19, None)
        .when(digits == _significant_digits(rounded.cast("string")), rounded)
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|[^0-9]", ""), lit("0"))


def element_at_or_null(values: Iterable[int], index: Column) -> Column:
    """Look up a zero-based ``index`` in a short list of integers; null if out of bounds."""
    return get(
        expr(f"array({', '.join(map(str, values))})").cast("array<bigint>"), index
    )


def bin_range(low: Column, high: Column) -> tuple[Column, Column]:
    """Return the range for equal-width bins, padded by 0.5 on each side if ``low == high``."""
    margin = when(low == high, 0.5).otherwise(0.0)
    return low - margin, high + margin


def bin_index(value: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return a value's zero-based equal-width bin index. The last bin includes its upper edge."""
    position = coalesce(try_divide((value - low) * n_bins, high - low), lit(0.0))
    return least(floor(position), n_bins - 1).cast("int")
