"""Language-independent statistics on text structure and repetition."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pennyproof.llm.texts import (
    CONTINUATION_BYTES,
    LETTERS,
    WHITESPACE,
    TextBlock,
    ngram_hashes,
    count_occurrences,
    apply_text_kernel,
    to_struct_array,
)

# Words are delimited by ASCII whitespace and lines by line feeds. Blank lines are not counted.
STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines equal to an earlier line",
    "n_repeat_words": "words in a three-word window that the text has twice or more",
    "n_lines": "lines",
    "n_distinct_words": "different words",
    "n_echoes": "words equal to the word before",
    "n_plain_words": "words of letters only",
    "n_short_words": "plain words of up to three letters, as most function words are",
    "n_nonletters": "ASCII characters in words that are no letters",
    "n_capitals": "letters A to Z",
    "n_exclamations": "exclamation marks",
}

# DuckDB query that computes the first five statistics for each row of `documents`.
BASE_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS words
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words
FROM texts LEFT JOIN covered USING (doc_id)
"""


def text_statistics(text: Column | str = "text") -> Column:
    """Compute a struct of `STATISTICS` over the full text. All counts are zero for null, empty or blank text."""
    return apply_text_kernel(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS), text
    )


def _compute_statistics(block: pa.Array) -> pa.StructArray:
    texts = TextBlock(block)
    words = texts.words()
    text_indices = words.owners()
    # Add the text index so that the same word gets a different key in each text.
    keys = words.hashes() + text_indices.view(np.uint64)
    char_counts = (
        words.ends - words.starts - words.count(texts.among(CONTINUATION_BYTES))
    )
    nonletter_counts = words.count(~texts.among(LETTERS + WHITESPACE))

    lines = texts.runs(~texts.among(b"\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    prior_counts, _ = count_occurrences(lines.hashes() + lines.owners().view(np.uint64))

    order = np.argsort(keys)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=words.total(char_counts),
        n_symbols=texts.count(b"#*$%&|<>"),
        n_dup_lines=lines.total(has_word & (prior_counts > 0)),
        n_repeat_words=words.total(_in_repeated_window(keys, text_indices)),
        n_lines=lines.total(has_word),
        n_distinct_words=np.bincount(
            text_indices[order][~_equals_previous(keys[order])], minlength=len(block)
        ),
        n_echoes=words.total(_equals_previous(keys)),
        n_plain_words=words.total(nonletter_counts == 0),
        n_short_words=words.total((nonletter_counts == 0) & (char_counts <= 3)),
        n_nonletters=words.total(nonletter_counts),
        n_capitals=texts.count(string.ascii_uppercase.encode()),
        n_exclamations=texts.count(b"!"),
    )


def _equals_previous(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=~keys[:1]) == 0


def _in_repeated_window(keys: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigrams = ngram_hashes(keys, 3)[starts]
    order = np.argsort(trigrams)
    duplicate_indices = np.flatnonzero(_equals_previous(trigrams[order]))
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[
        starts[order[np.concatenate([duplicate_indices - 1, duplicate_indices])], None]
        + np.arange(3)
    ] = True
    return is_repeated
