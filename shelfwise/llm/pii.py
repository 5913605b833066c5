"""Detect PII using only column expressions, with no shuffle and no Python on executors.

For each PII type, a regular expression finds candidate spans, a validator confirms them, and nearby
context words raise or lower their confidence score. The patterns run in linear time and constant
stack space, even on very long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    forall,
    get,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfwise.llm.frames import select_id_and_text, let

# Scores are percentages. The context window extends this many characters to each side of a span.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 35
CONTEXT_PENALTY = 25
MIN_SCORE = 40

# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT = "version|release|build|order|invoice|serial|sku|isbn|tracking"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``context`` is a regex for words that raise the score."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: int
    context: str


def passes_luhn(match: Column) -> Column:
    """Check that a string contains 12 to 19 digits with a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    is_valid = _checksum(reverse(digits), luhn_term) % 10 == 0
    return when(length(digits).between(12, 19), is_valid).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    """Check that an IBAN, rotated by four characters and with A-Z as 10-35, is 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(match, lit(5)), left(match, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def passes_routing_check(match: Column) -> Column:
    """Check that a US bank routing number's digits, weighted 3, 7, 1, sum to a multiple of 10."""
    weights = array(lit(3), lit(7), lit(1))
    return _checksum(match, lambda digit, index: digit * weights[index % 3]) % 10 == 0


def _has_valid_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _has_phone_length(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _checksum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, index: term_fn(digit.cast("int"), index)
    )
    return aggregate(terms, lit(0), lambda acc, value: acc + value)


_PHONE_CONTEXT = "phone|tel|telephone|mobile|cell|call|fax"

# Countries whose IBAN ends in a full group of four, keyed by group count after the check digits.
# Only that count distinguishes the last group from a trailing short word or number, such as "BIC".
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_FULL_GROUPS_PATTERN = "|".join(
    rf"(?<=(?:{countries})..)(?:\x20[A-Z0-9]{{4}}){{{n}}}"
    for n, countries in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
)

# These are reported regardless of context: they reach MIN_SCORE even with the penalty.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        85,
        "e-?mail|mailto|contact|write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        65,
        "ip|ipv4|address|host|server|client",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        passes_luhn,
        75,
        "card|credit|debit|visa|mastercard|amex|payment",
    ),
    Recognizer(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _has_phone_length, 65, _PHONE_CONTEXT
    ),
)

# Except for IBAN, the added types are prone to false positives and require a context word.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        rf"(?:{_IBAN_FULL_GROUPS_PATTERN}|"
        r"[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        passes_mod_97,
        85,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issuable_ssn,
        30,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing",
        r"[0-9](?<!\w.)[0-9]{8}(?!\w)",
        passes_routing_check,
        20,
        "routing|aba",
    ),
    Recognizer(
        "local_phone",
        r"[0-9(](?<![\w+(.-].)(?<![0-9)]\x20.)[0-9]{2,4}\)?(?:[\x20.-][0-9]{2,8}){1,4}+(?!\w)",
        _has_phone_length,
        20,
        _PHONE_CONTEXT,
    ),
)

_SPAN_ARRAY_TYPE = (
    "array<struct<start: int, priority: int, end: int, kind: string, score: double>>"
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and ``spans`` (see ``find_pii_spans``)."""
    spans = find_pii_spans(col("text"), recognizers, min_score)
    return select_id_and_text(docs).withColumn("spans", spans)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the validated spans scoring at least ``min_score`` percent; empty for null text.

    Each span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``score`` from
    0 to 1 and a ``priority`` (its recognizer's index in the list). Spans are sorted by start, then
    priority. Matches of one kind are leftmost and non-overlapping, and substrings of a match that
    fails validation are not retried. Spans of different kinds may overlap.
    """
    span_arrays = (
        _validated_spans(text, recognizer, i)
        for i, recognizer in enumerate(recognizers)
    )
    return sort_array(
        F.filter(concat(*span_arrays), lambda span: span.score >= min_score / 100)
    )


def _validated_spans(text: Column, recognizer: Recognizer, priority: int) -> Column:
    """Return one span per match (null if invalid), or an empty array if no match is valid.

    Offsets are prefix sums of the lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, i: Column, ends: Column) -> Column:
            return struct(
                (ends[i] - length(match)).alias("start"),
                lit(priority).alias("priority"),
                ends[i].alias("end"),
                lit(recognizer.kind).alias("kind"),
                _confidence_score(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )

        def build_spans(ends: Column) -> Column:
            return transform(
                matches,
                lambda m, i: when(recognizer.is_valid(m), build_span(m, i, ends)),
            )

        strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return let(let(strides, _prefix_sums), build_spans)

    def locate_if_any_valid(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        any_valid = exists(matches, recognizer.is_valid)
        return when(any_valid, spans).otherwise(array().cast(_SPAN_ARRAY_TYPE))

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), locate_if_any_valid
    )


def _confidence_score(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context_chars = lit(CONTEXT_CHARS)
    context = concat_ws(
        " ", right(text_before, context_chars), left(text_after, context_chars)
    )
    bonus = (
        context.rlike(rf"(?i)\b(?:{recognizer.context})\b").cast("int") * CONTEXT_BONUS
    )
    penalty = (
        context.rlike(rf"(?i)\b(?:{NEGATIVE_CONTEXT})\b").cast("int") * CONTEXT_PENALTY
    )
    return least(recognizer.score + bonus - penalty, lit(100)) / 100


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array by doubling; repeated appends would be quadratic."""

    def add_shifted(sums: Column, step: Column) -> Column:
        shift = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - shift), lit(0))
        )

    steps = sequence(lit(0), ceil(log2(size(values))).cast("int"))
    return aggregate(steps, values, add_shifted)
