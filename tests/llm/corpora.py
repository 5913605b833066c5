"""Small test corpora. All text is synthetic."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc row_key key word mask digest length kept score size spans ids part node root row count "
    "slice lot start weight weights target positions toxic matches parcel sender shard removed"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic words with a long-tailed frequency distribution."""
    syllables = "ka lo mi ren tu sha vo ni é ßo".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def build_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, blanks, a very long text, duplicate rows and IDs, and rare Unicode."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 40)
    other_text = generate_text(rng, 40)
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n\x0b\x0c\r", "a"),
        (9004, generate_text(rng, 60_000), "b"),
        (9005, duplicate_text, "a"),
        (9005, duplicate_text, "a"),
        (9005, other_text, "b"),
        (None, other_text, None),
        (None, generate_text(rng, 30), "é"),
        (None, None, None),
        (-7, "İ ǅ ẞ Å 😀 nul\x00byte \x1c\x85 ▁   END. End, e.g., ,.", "a"),
        (2**62, "x" * 5000, ""),
    ]


def generate_typical_rows(n: int, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (i, generate_text(rng, rng.randint(1, 120)), "abc"[i % 3]) for i in range(n)
    ]
