"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) and the similarity measure it estimates.

A text is represented as a sequence of word shingles, each labelled with its occurrence index. A signature selects
the few shingles ranked lowest by a random permutation and hashes them in text order. Two texts therefore share a
signature only if those shingles match in content, occurrence index and order.
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pennyproof.llm.alignment import align_within_band
from pennyproof.llm.texts import (
    TextBlock,
    iter_blocks,
    ngram_hashes,
    count_occurrences,
    apply_text_kernel,
    sanitise_text,
    to_struct_array,
    mix64,
)

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Text sketching and similarity checks for near-duplicate detection.

    Texts are lowercased and split into words on ASCII whitespace. If the best alignment of two sequences of n and
    m shingles has `a` matches, their similarity is a / (n + m - a). This equals the Jaccard similarity when nothing
    is reordered, and is lower otherwise. Texts with similarity s share a signature with probability about
    s ** picks, so the defaults give a false negative rate below 0.1% even at the threshold.

    In scripts without spaces, such as Chinese, Japanese and Thai, each character counts as a word.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 6
    signatures: int = 32
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.picks, self.signatures) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all counts positive."
            )

    def sketch(self, text: Column | str = "text") -> Column:
        """Return a struct with the `digest` of a text's words, its `length` in shingles and its `signatures`."""
        rng = np.random.default_rng(self.seed)
        odd_coefficients = rng.integers(
            1 << 64, size=(self.signatures, 1 + self.picks), dtype=np.uint64
        ) | np.uint64(1)
        multipliers = odd_coefficients[:, :1]
        position_weights = odd_coefficients[:, 1:]

        def compute_signatures(shingles: np.ndarray) -> np.ndarray:
            # A full signature covers most of a short text and tolerates no edits, so add two-shingle signatures.
            sizes = (
                [self.picks, min(2, self.picks)]
                if len(shingles) < 4 * self.picks
                else [self.picks]
            )
            labelled_hashes = _label_occurrences(shingles)
            signatures_by_size = [
                (
                    shingles[_min_hash_positions(labelled_hashes, multipliers, size)]
                    * position_weights[:, :size]
                ).sum(axis=1)
                for size in set(sizes)
                if size <= len(shingles)
            ]
            return np.array(signatures_by_size, np.uint64).ravel().view(np.int64)

        def sketch_block(block: pa.Array) -> pa.StructArray:
            words, shingles = self._read(block)
            return to_struct_array(
                digest=pa.array(
                    [
                        hashlib.sha256(word_hashes).digest()[:16]
                        for word_hashes in words
                    ],
                    pa.binary(),
                ),
                length=pa.array(map(len, shingles), pa.int64()),
                signatures=pa.array(
                    map(compute_signatures, shingles), pa.list_(pa.int64())
                ),
            )

        return apply_text_kernel(
            sketch_block, "digest binary, length bigint, signatures array<bigint>", text
        )

    def labelled_shingles(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's shingle hashes, with a distinct hash for each occurrence of a repeated shingle."""
        texts = texts.combine_chunks()
        shingles_per_text = (
            shingles
            for block in iter_blocks(texts)
            for shingles in self._read(texts[block])[1]
        )
        return [
            _label_occurrences(shingles).view(np.int64)
            for shingles in shingles_per_text
        ]

    def are_similar(self, left_text: Column | str, right_text: Column | str) -> Column:
        """Check whether two full texts meet the similarity threshold, using banded alignment."""

        def align_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            is_similar = []
            for block in iter_blocks(left_texts):
                for left, right in zip(
                    self._read(left_texts[block])[1], self._read(right_texts[block])[1]
                ):
                    min_matches = math.ceil(
                        (len(left) + len(right)) * self.threshold / (1 + self.threshold)
                        - _ROUNDING_TOLERANCE
                    )
                    is_similar.append(
                        align_within_band(left, right, max(min_matches, 1))
                    )
            return pa.array(is_similar, pa.bool_())

        return F.arrow_udf(align_pairs, "boolean").asNondeterministic()(
            sanitise_text(left_text), sanitise_text(right_text)
        )

    def longest_partner(self, length: Column, max_matches: Column) -> Column:
        """Return a near duplicate's maximum shingle count, if at most `max_matches` of `length` shingles align."""
        return (
            F.floor(max_matches * (1 + 1 / self.threshold) * (1 + _ROUNDING_TOLERANCE))
            - length
        )

    def _read(self, block: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the word hashes and shingle hashes of each text."""
        texts = TextBlock(pc.utf8_lower(block))
        words = texts.split_unspaced(texts.words())
        word_hashes = words.hashes()
        shingles = ngram_hashes(word_hashes, self.shingle_words)
        word_ranges = list(pairwise(words.bounds.tolist()))
        return (
            [word_hashes[start:end] for start, end in word_ranges],
            [
                shingles[start : max(start, end - self.shingle_words + 1)]
                for start, end in word_ranges
            ],
        )


def _label_occurrences(shingles: np.ndarray) -> np.ndarray:
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_indices = count_occurrences(shingles)[0].view(np.uint64)
    return np.where(
        occurrence_indices == 0, shingles, mix64(shingles + occurrence_indices)
    )


def _min_hash_positions(
    labelled_hashes: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """For each odd multiplier, return the sorted positions of the `count` shingles with the smallest products."""
    batch_size = max((1 << 20) // len(labelled_hashes), 1)
    position_batches = (
        np.sort(
            np.argpartition(
                labelled_hashes * multipliers[start : start + batch_size], count - 1
            )[:, :count]
        )
        for start in range(0, len(multipliers), batch_size)
    )
    return np.concatenate(list(position_batches))
