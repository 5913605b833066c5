"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

import random
import re
from collections import Counter
from hashlib import sha256

from shelfwise.llm import queries
from shelfwise.llm.pii import find_pii
from tests.comparing import get_executed_plan
from tests.llm.corpora import build_edge_case_rows


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def compute_reference_digest(doc_id, text, _):
    spans = sorted(
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = (sum(span[1] == priority for span in spans) for priority in range(4))
    return (
        doc_id,
        *counts,
        sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def detect_spans(docs_from, *texts):
    pii_df = find_pii(docs_from([(i, text, "") for i, text in enumerate(texts)]))
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in sorted(pii_df.collect())
    ]


def test_base_spans_match_reference_regexes(spark, folder_of):
    rng = random.Random(0)
    parts = "a@b.c _ @ . - + ( ) 1 0 25 256 é 😀 10.0.0.1 0001.2.3.4 +1-555-010-0199 version".split()
    parts += [
        " ",
        " ",
        "\n",
        "4111 1111 1111 1111",
        "378282246310005",
        "x.y@mail.example.org",
    ]
    rows = [
        (i, "".join(rng.choices(parts, k=rng.randrange(25))), "") for i in range(1500)
    ]
    rows += [
        (1500, "a@b.c_d@e.f 99999999999.1.1.1 1.2.3.4.5.6.7.8", ""),
        *build_edge_case_rows(),
    ]
    result = queries.personal_data_spans(spark, folder_of(rows))
    assert Counter(row[:6] for row in result.collect()) == Counter(
        compute_reference_digest(*r) for r in rows
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_checksum_validation_and_context_scoring(docs_from):
    cases = {
        "😀 GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
        ],
        "IBAN: DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "BE68 5390 0754 7034 BIC": [("iban", "BE68 5390 0754 7034", 0.85)],
        "AT61 1904 3002 3457 3201 EURO": [("iban", "AT61 1904 3002 3457 3201", 0.85)],
        "BE69 5390 0754 7034 BIC": [],
        "my Card is 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
        "4111-1111-1111-1112 is my card": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.4)],
        "SSN 219-09-9999": [("ssn", "219-09-9999", 0.65)],
        "219-09-9999": [],
        "SSN 666-09-9999": [],
        "routing 123456780": [("routing", "123456780", 0.55)],
        "routing 123456781": [],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143", 0.55)],
        "call +1 202 555 0143": [("phone", "+1 202 555 0143", 1.0)],
        "we sold 202 555 0143": [],
    }
    assert detect_spans(docs_from, *cases) == list(cases.values())


def test_handles_long_character_runs_and_many_spans(docs_from):
    long_runs = "7" * 300_000 + " x " + "a" * 300_000 + " " + "1 " * 100_000
    run_spans, ip_spans, email_spans = detect_spans(
        docs_from, long_runs, "é 1.2.3.4," * 20_000, "a@" + "b." * 50_000
    )
    assert run_spans == [] and ip_spans == [("ip", "1.2.3.4", 0.65)] * 20_000
    assert len(email_spans[0][1]) == 100_001


def test_empty_table(spark, folder_of):
    assert queries.personal_data_spans(spark, folder_of([])).collect() == []
