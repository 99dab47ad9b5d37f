"""Tests that text block helpers match pure Python references and process each text independently of adjacent rows."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pennyproof.llm.alignment import align_within_band, find_closest_passage
from pennyproof.llm.statistics import text_statistics
from pennyproof.llm.texts import BLOCK_BYTES, TextBlock, iter_blocks, count_occurrences

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
symbols = st.lists(st.integers(0, 3), max_size=14).map(
    lambda values: np.array(values, np.uint64)
)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row, row = row, [0]
        for j, right_symbol in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_symbol == right_symbol
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_symbol in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@hypothesis_settings
@given(st.lists(st.text("ab\0é \n\t\x0b\xa0", max_size=30), max_size=6))
def test_words_split_on_ascii_whitespace_and_hashes_match_only_for_equal_words(texts):
    words = TextBlock(pa.array(["skipped", *texts])[1:]).words()
    expected = [text.encode().split() for text in texts]
    flattened = [word for doc_words in expected for word in doc_words]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert [
        words.raw[start:end] for start, end in zip(words.starts, words.ends)
    ] == flattened
    assert (
        len(set(words.hashes()))
        == len(set(zip(flattened, words.hashes())))
        == len(set(flattened))
    )


def test_blocks_cover_all_texts_and_fit_size_limit_excluding_last_text():
    texts = pa.array(
        ["x" * size for size in (0, 5, 3 * BLOCK_BYTES, 0, *[BLOCK_BYTES // 3] * 9)]
    )
    blocks = [texts[block_slice].to_pylist() for block_slice in iter_blocks(texts)]
    assert sum(blocks, []) == texts.to_pylist()
    assert all(sum(map(len, block[:-1])) <= BLOCK_BYTES for block in blocks)


def test_count_occurrences_returns_prior_and_total_counts():
    prior_counts, total_counts = count_occurrences(np.array([7, 2, 7, 7, 5, 2]))
    assert (prior_counts.tolist(), total_counts.tolist()) == (
        [0, 0, 1, 2, 0, 1],
        [3, 2, 3, 3, 1, 2],
    )


def test_banded_alignment_matches_full_lcs_table(monkeypatch):
    monkeypatch.setattr("pennyproof.llm.alignment._STRIPE_ROWS", 3)

    @hypothesis_settings
    @given(symbols, symbols)
    def assert_matches_lcs(left, right):
        expected_length = lcs_length(left, right)
        assert [
            align_within_band(left, right, min_matches) for min_matches in range(16)
        ] == [n <= expected_length for n in range(16)]

    assert_matches_lcs()


@hypothesis_settings
@given(symbols, symbols)
def test_closest_passage_has_minimum_edit_distance_over_all_substrings(pattern, text):
    spans = [
        (start, end)
        for start in range(len(text) + 1)
        for end in range(start, len(text) + 1)
    ]
    assert find_closest_passage(pattern, text) == min(
        (edit_distance(pattern, text[start:end]), start, end) for start, end in spans
    )


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF2062")).cast("string").alias("text")
    )
    counts = invalid_df.select(text_statistics()).first()[0]
    assert (counts.n_words, counts.word_chars) == (2, 3)
