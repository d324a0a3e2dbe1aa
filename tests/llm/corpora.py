"""Small test corpora. All text is synthetic."""

import hashlib
import random
import re
import string
from itertools import accumulate, product

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tallyhouse.llm.corpus import DOCUMENTS
from tallyhouse.sources.tables import create_literal_df

_SYLLABLES = [
    "ba",
    "co",
    "di",
    "fu",
    "ga",
    "he",
    "jo",
    "ki",
    "lu",
    "me",
    "no",
    "pa",
    "ri",
    "su",
    "té",
    "vo",
]
_VOCABULARY = [
    "the",
    "of",
    "and",
    "a",
    "to",
    "in",
    *map("".join, product(_SYLLABLES, repeat=3)),
]
_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1)))
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed, n_words):
    """Generate sentences with Zipf-distributed word frequencies to mimic natural language."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, cum_weights=_WEIGHTS, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def make_document_rows(texts, start_id=0):
    """Build one document row per text, with sequential IDs from ``start_id``."""
    return [
        (i, text, "en", f"source{i % 7}", text and len(text) or 0)
        for i, text in enumerate(texts, start_id)
    ]


def make_edge_case_rows():
    """Build rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (9005, generate_prose("twice", 80), "en", "source0", 1)
    return [
        (None, None, None, None, None),
        (None, generate_prose("nameless", 70), "en", "source0", 1),
        (None, generate_prose("also nameless", 70), "en", "source0", 1),
        (9000, None, "en", "source0", 0),
        (9001, "", None, "source0", 0),
        (9002, " \t\n\r\n\v\f ", "en", None, None),
        (
            9003,
            "\U0001f600 İK\u212a\u00a0x\x00y \u2028 e\u0301\x1c 中文",
            "zh",
            "source1",
            1,
        ),
        (9004, generate_prose("long", 60_000), "en", "source1", 1),
        duplicate_row,
        duplicate_row,
        (9005, generate_prose("same id", 80), "en", "source2", 1),
        (-1, "z" * 200_000, "en", "source3", 1),
    ]


def documents(spark, rows):
    return create_literal_df(spark, rows, DOCUMENTS.schema).repartition(3)


def read_sample_rows(data_dir, table="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def with_conflicting_columns(df, *names):
    """Add ``extra``, ``names`` and some of the operators' internal column names as constant string columns."""
    internal_columns = (
        "text_hash",
        "count",
        "hash",
        "node",
        "root",
        "range",
        "digest",
        "language",
        "tokens",
        "value",
        "col",
    )
    return df.withColumns(
        dict.fromkeys(["extra", *internal_columns, *names], lit("clash"))
    )


def as_dicts(df):
    return df.toArrow().to_pylist()


def same_rows(actual, expected):
    return sorted(map(repr, actual)) == sorted(map(repr, expected))
