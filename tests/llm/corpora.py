"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba de ki lo mu na pe ri so tu va ze an el in or us é ß".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "rows",
    "copies",
    "copy",
    "identity",
    "size",
    "count",
    "words",
    "label",
    "score",
    "verdict",
    "fingerprint",
    "first",
    "position",
    "spans",
    "block",
    "host",
    "path",
    "key",
    "_0",
    "_lookup_doc_id",
    "a.b",
)


def generate_text(seed: int, num_words: int, words_per_line: int = 25) -> str:
    """Generate text from random synthetic words, with one sentence per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, num_words, words_per_line)
    )


# Covers nulls in every column, blank and very long texts, a duplicate row, a duplicate ID and special characters.
EDGE_CASE_ROWS = [
    (900, None, "en", "a"),
    (901, "", None, None),
    (902, " \t\n\x0b\x0c\r ", "en", "a"),
    (903, "One", "en", "b"),
    (
        904,
        "ÉCOLE İstanbul \u212a ΟΔΟΣ a\xa0b c\x1cd e\x85f 😀 \x00 日本語\r\nx\n\nx\n",
        "fr",
        "É",
    ),
    (905, generate_text(905, 70_000), "en", "a"),
    (906, "x" * 200_000, "en", "b"),
    (907, generate_text(907, 60), "de", "b"),
    (907, generate_text(907, 60), "de", "b"),
    (907, generate_text(908, 60), "de", None),
    (None, generate_text(909, 60), "en", "a"),
    (None, generate_text(907, 60), "en", "a"),
    (None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with conflicting columns. ``lang`` defaults to ``en`` and ``source`` to ``a``."""
    return with_conflicting_columns(
        values(
            spark, DOCUMENT_SCHEMA, *((*row, "en", "a")[:4] for row in rows)
        ).coalesce(2)
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, or of each combination of values in ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
