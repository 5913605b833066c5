"""Small test datasets. All rows, including the malformed lines, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.sources.schemas import TABLE_SCHEMAS

HOT_USER, HOT_BOOK = 7, "000000000X"

_USER_IDS = [0, -5, 2**62, 2**62 + 1, *range(1, 45)]
# The last two ISBNs sort in opposite order by code point and by UTF-16 code unit.
_ISBNS = ["", " 01", "01", "0x", "0X", "NULL", *map("{:010d}".format, range(30))]
_ISBNS += [chr(0xFF5E), chr(0x1F4D6)]
_TEXT_VALUES = [None, "", " ", "Plain", ' "Padded"\xa0', 'a,"b";c\\', '\\"', '""']
_TEXT_VALUES += ["two\nlines", "cr\r\nlf", "#hash", "café &amp; thé", "N/A", "x" * 5000]
_NUMERIC_STRINGS = [
    "007",
    "7.0",
    "+7",
    "1e1",
    ".5",
    "7.",
    "7d",
    "nan",
    "1e999",
    "",
    "NULL",
    " 9\t",
    "-0",
]
_NUMERIC_STRINGS += ["9223372036854775807", "9223372036854775808", "8,5", "8\x85"]
_MALFORMED_LINES = ["", " \t", "\xa0", "\x85", '"', '""', '"1";"2', '"1"x;"2";"3"']
_MALFORMED_LINES += [";;", ",,", ";" * 7, "1;2;3;"]


def write_data_dir(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def build_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Build line-table rows whose IDs sort in reverse line order."""
    lines = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    return [(-line_id, *line) for line_id, line in enumerate(lines)]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, malformed values and skewed keys.

    One hot user and one hot book each account for about a third of the ratings.
    """
    rng = random.Random(1)
    ratings = [
        (3 * seq - 100, *row) for seq, row in enumerate(_generate_ratings(rng, 3000))
    ]
    requests = [
        (request_id, rng.choice([None, HOT_USER, 999, *_USER_IDS[::3]]), top_n)
        for request_id, top_n in enumerate([None, -1, 0, 1, 3, 10, 2**31 - 1] * 8)
    ]
    years = [None, 0, 1999]
    books = [
        (
            isbn,
            *rng.choices(_TEXT_VALUES, k=2),
            rng.choice(years),
            *rng.sample(_TEXT_VALUES, 4),
        )
        for isbn in rng.choices([None, HOT_BOOK, *_ISBNS], k=70)
    ]
    tables = {
        "ratings": ratings,
        "books": books + books[:5],
        "readers": [
            (user, rng.choice(_TEXT_VALUES), rng.choice([None, 0, 30, 244]))
            for user in [None, 999, HOT_USER, *_USER_IDS]
        ],
        "rating_lines": _generate_rating_lines(rng),
        "book_lines": _generate_text_lines(rng, [HOT_BOOK, *_ISBNS[:-2]], n_fields=8),
        "reader_lines": _generate_text_lines(rng, _NUMERIC_STRINGS, n_fields=3),
        "user_factors": _generate_weights(rng, _USER_IDS[::2] + [1000]),
        "book_factors": _generate_weights(
            rng, [HOT_BOOK, "unrated", *_ISBNS[:12], *_ISBNS[18:]]
        ),
        "model_info": [("tied", 3, 6.5)],
        "rec_requests": requests + requests[:20],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_ratings(rng: random.Random, n_rows: int) -> list[tuple]:
    rows = []
    for _ in range(n_rows):
        user = rng.choice([HOT_USER, *rng.sample(_USER_IDS, 2)])
        isbn = rng.choice([HOT_BOOK, *rng.sample(_ISBNS, 2)])
        affinity = 2 if (user + sum(isbn.encode())) % 2 else -2
        row = [user, isbn, 6 + user % 3 + affinity + rng.randint(-1, 0)]
        if rng.random() < 0.1:
            row[0] = rng.choice([None, *range(100, 160)])
        if rng.random() < 0.05:
            row[1] = rng.choice([None, *map(str, range(20))])
        if rng.random() < 0.15:
            row[2] = rng.choice([None, -1, 0, 0, 0, 0, 0, 12])
        rows.append(tuple(row))
    return rows


def _generate_weights(rng: random.Random, ids: list) -> list[tuple]:
    values = [-1.0, 0.0, 2.0]
    return [(key, rng.choice(values), rng.choices(values, k=3)) for key in ids]


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    files = {"only_header.csv": ["u,i,r"], "blank.csv": ["", " "]}
    templates = {"B.csv": '"{}";"{}";"{}"', "a.csv": "{},{},{}", "c.csv": "{};{};{}"}
    for name, template in templates.items():
        rows = [row for row in _generate_ratings(rng, 700) if (row[1] or "").isascii()]
        rows += [(rng.choice(_NUMERIC_STRINGS), HOT_BOOK, 8) for _ in range(40)]
        rows += [
            (HOT_USER, HOT_BOOK, number)
            for number in _NUMERIC_STRINGS
            if len(number) < 9
        ]
        lines = [template.format(*row) for row in rows] + _MALFORMED_LINES
        rng.shuffle(lines)
        files[name] = [
            template.format("u", "i", "r"),
            *lines,
            template.format("u", "i", "r"),
        ]
    return build_line_rows(files)


def _generate_text_lines(
    rng: random.Random, keys: list[str], n_fields: int
) -> list[tuple]:
    texts = [
        text for text in _TEXT_VALUES if text is not None and "\n" not in text
    ] + _NUMERIC_STRINGS

    def generate_line() -> str:
        field_count = n_fields + rng.choice([-1, 0, 0, 0, 0, 1])
        fields = [rng.choice(keys), *rng.choices(texts, k=field_count - 1)]
        quoted = ['"{}"'.format(field.replace('"', '""')) for field in fields]
        return ";".join(
            rng.choice([raw, escaped, escaped]) for raw, escaped in zip(fields, quoted)
        )

    header = ";".join(["name"] * n_fields)
    return build_line_rows(
        {
            name: [header, *_MALFORMED_LINES, *(generate_line() for _ in range(60))]
            for name in "aB"
        }
    )
