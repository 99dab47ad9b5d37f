"""Synthetic documents for testing the training-data operators."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof.operators.reshape import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row counts kept quality votes score features best known sketch digest class_id bucket word bits leaks item_id "
    "chunks spans key n_tokens epoch weight total blocks point bytes group size shard slot span _slice odd.name"
).split()

_FUNCTION_WORDS = ("the", "of", "and", "to", "in", "a", "is", "it")
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(seed: float | str, count: int = 120) -> str:
    return " ".join(words(random.Random(seed), count))


def make_unspaced_text(seed: float | str, count: int = 120) -> str:
    """Generate text without spaces from Han (three and four bytes in UTF-8), kana and Thai characters."""
    characters = [
        chr(start + offset)
        for start in (0x4E00, 0x20000, 0x3041, 0x0E01)
        for offset in range(40)
    ]
    return "".join(random.Random(seed).choices(characters, k=count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
    tokens = text.split()
    for index in sorted(rng.sample(range(len(tokens)), num_edits), reverse=True):
        tokens[index : index + 1] = rng.choice(
            [words(rng, 1), [], [tokens[index], *words(rng, 1)]]
        )
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, DOCUMENT_SCHEMA, rows).coalesce(2)


EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web", 700),
    (1, prose(1), "en", "web", 700),
    (2, prose(1), None, None, None),
    (3, None, "en", "web", None),
    (4, "", "de", None, 0),
    (5, " \t\n\r", None, "books", 4),
    (6, prose(6, 150_000), "en", "books", 900_000),
    (7, "字" * 50_000, "zh", "books", 50_000),
    (None, prose(8), "en", "web", 700),
    (None, None, None, None, None),
]


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, empty and very long texts, a duplicate, and conflicting extra columns."""
    return table(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )
