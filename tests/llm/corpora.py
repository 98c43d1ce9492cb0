"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "word",
    "two words",
    "  padded   with\tspace \n",
    "no break em space \u0085next line",
    "null\x00byte and \x1c separator",
    "ÉCOLE École école 😀 漢字 é",
    "▁ marked▁▁spaces <s> </s> <unk> <0x41> <|endoftext|>",
    "1234 567.89 !!!",
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "block",
    "serial",
    "rank",
    "carried",
    "size",
    "digest",
    "content",
    "lot",
    "words",
    "a.b",
    "x `y`",
]


def split_words(text):
    """Split text on ASCII whitespace, treating null as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def rank(doc_id):
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def random_text(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def with_edge_case_rows(texts):
    """Return shuffled (id, text) rows, adding edge-case texts, null ids, duplicate rows and a duplicate id."""
    rng = random.Random(5)
    texts = [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-5, 5 * len(texts)), len(texts)), texts))
    rows += [
        rows[0],
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (None, texts[3]),
        (None, None),
    ]
    rng.shuffle(rows)
    return rows


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (id, text) rows, optionally followed by language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(partitions)


def row_multiset(df, *columns):
    """Collect the given columns (all by default) into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
