"""Column expressions for cleaning text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace, when

# Every character with Unicode's White_Space property. Spark's own trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders for missing values in input files.
MISSING_TOKENS = ("", "NULL", "N/A")


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def remove_quotes(text: Column) -> Column:
    """Remove all double quotes."""
    return replace(text, lit('"'))


def tidy(text: Column) -> Column:
    """Remove all double quotes, then trim whitespace."""
    return trim(remove_quotes(text))


def has_content(text: Column) -> Column:
    """Check whether the text contains any character other than Unicode whitespace."""
    return text.rlike(r"(?U)\S")


def null_if_missing(text: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~text.isin(*MISSING_TOKENS), text)
