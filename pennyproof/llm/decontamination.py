"""Detect benchmark contamination in documents, allowing for substituted, deleted and inserted words.

Item-sized windows of every document are hashed with repeated CGK walks. A window and an item that share a hash key
form a candidate pair, which is verified by exact word-level edit distance. Documents are never shuffled.

Words are lower-cased runs of letters and digits, so spacing, case and ASCII punctuation are ignored. In scripts
without spaces, such as Chinese, Japanese and Thai, each character counts as a word.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof.llm.alignment import find_closest_passage
from pennyproof.llm.cgk import LEAD_IN, PADDING, WalkHash
from pennyproof.llm.texts import (
    DIGITS,
    LETTERS,
    Spans,
    TextBlock,
    concat_ranges,
    ngram_hashes,
    apply_text_kernel,
    sanitise_text,
)
from pennyproof.operators.execution import materialize_as_parquet

log = logging.getLogger(__name__)

# Walks over longer windows diverge too much when all edits shift in one direction. Longer items are split into equal
# chunks, at least one of which stays within the edit ratio. Each length uses one of the n-gram filter's 64 bits.
MAX_WINDOW_WORDS = 24
_MATCH_FIELDS = ("item_id", "edits", "item_words", "start_byte", "end_byte")


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and search settings for contamination detection.

    A passage matches an item if it differs by at most `edit_share` edits per word of the item. Matches at that
    threshold are found with probability `recall`, whether the edits are scattered or adjacent, mixed or of one type.
    Closer matches have higher recall, and exact matches are always found. Items of fewer than `min_words` words
    would cause false positives, so they are skipped and their count is logged. At most `block_chars` characters of
    the benchmark, plus one item, are indexed and sent to the executors at a time; each extra block costs one more
    pass over the documents.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    block_chars: int = 4 << 20
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.edit_share < 0.5 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "edit_share must be below 0.5, recall between 0 and 1, and min_words positive."
            )

    def edits(self, word_count: int) -> int:
        """Return the maximum number of edits allowed in `word_count` words."""
        return int(self.edit_share * word_count + 1e-9)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each matching pair of a `docs` row and a `benchmark` item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, `edits`, `item_words`, and the closest passage's `start_byte` and
    `end_byte` in the lower-cased text; ties go to the earliest passage. Null and empty texts on either side
    never match. Ids may be null. Duplicate documents are reported once per row, items are deduplicated, and
    other columns are ignored. If either table is empty, so is the result.
    """
    block_results = (
        docs.select("doc_id", matches.alias("leaks"))
        for matches in _iter_block_matches(benchmark, config)
    )
    # Materializing each block's matches releases its index, so no query plan holds the whole benchmark.
    return reduce(
        DataFrame.union,
        (
            materialize_as_parquet(df.select("doc_id", F.inline("leaks")))
            for df in block_results
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would report, preserving all columns."""
    for block_index, matches in enumerate(_iter_block_matches(benchmark, config)):
        # Materialize between passes so that a task holds only one block's index at a time.
        docs = (materialize_as_parquet(docs) if block_index else docs).filter(
            F.size(matches) == 0
        )
    return docs


def _iter_block_matches(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield a column listing each text's matches for every benchmark block. Always yields at least one."""
    return_type = (
        f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitise_text("text").alias("text")
    ).distinct()
    ids, texts, char_count = [], [], 0
    for item_id, text in items.toLocalIterator():
        if char_count >= config.block_chars:
            yield apply_text_kernel(ItemIndex(ids, texts, config).search, return_type)
            ids, texts, char_count = [], [], 0
        ids.append(item_id)
        texts.append(text)
        char_count += len(text) + 1
    yield apply_text_kernel(ItemIndex(ids, texts, config).search, return_type)


def _tokenise_block(block: pa.Array) -> tuple[TextBlock, Spans, np.ndarray]:
    texts = TextBlock(pc.utf8_lower(block))
    words = texts.split_unspaced(texts.runs(texts.among(LETTERS + DIGITS)))
    return texts, words, words.hashes() | np.uint64(1)


class WindowTable:
    """An LSH table of all items, or item chunks, with the same word count."""

    def __init__(self, chunks: np.ndarray, items: np.ndarray, config: MatchConfig):
        self.length = chunks.shape[1]
        self.edits = config.edits(self.length)
        self.walks = WalkHash.calibrated(
            self.length, self.edits, config.recall, config.seed
        )
        keys = self.walks.keys(chunks.astype(np.uint32))
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.items = items[order // keys.shape[1]]
        self.gram_width = (
            3 if self._intact_grams(3) >= 3 else 2 if self._intact_grams(2) >= 1 else 1
        )

    def _intact_grams(self, width: int) -> int:
        """Return the minimum number of n-grams a match shares with a chunk; each edit changes at most `width`."""
        return self.length - width + 1 - width * self.edits

    def possible_starts(
        self, ngram_positions: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Return the word positions where a match can start, given the positions of n-grams shared with any chunk."""
        min_ngrams = self._intact_grams(self.gram_width)
        max_span = self.length + self.edits - self.gram_width
        last = ngram_positions[min_ngrams - 1 :]
        first = ngram_positions[: len(last)]
        fits_window = (last - first <= max_span) & (
            doc_indices[first] == doc_indices[last]
        )
        first = first[fits_window]
        last = last[fits_window]
        if not len(first):
            return first
        # Each run of n-grams gives a range of starts, clipped so it overlaps neither the previous range nor another document.
        earliest = np.maximum.reduce(
            [
                last - max_span,
                np.searchsorted(doc_indices, doc_indices[first]),
                np.r_[0, first + 1][:-1],
            ]
        )
        return np.repeat(earliest, first - earliest + 1) + concat_ranges(
            first - earliest + 1
        )

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (start position, item index) for each window that shares a hash key with an item.

        A document may begin with an item missing its first words, so windows also start up to `edits` words before it.
        """
        repeats = 1 + self.edits * (
            starts == np.searchsorted(doc_indices, doc_indices[starts])
        )
        starts = np.repeat(starts, repeats)
        left_padding = concat_ranges(repeats)
        for offset in range(0, len(starts), self.walks.windows_at_once):
            batch = starts[offset : offset + self.walks.windows_at_once]
            positions = (batch - left_padding[offset : offset + len(batch)])[
                :, None
            ] + np.arange(self.length)
            in_bounds = (
                positions
                < np.searchsorted(doc_indices, doc_indices[batch], "right")[:, None]
            )
            padded = np.where(
                in_bounds,
                symbols.take(positions, mode="clip").astype(np.uint32),
                PADDING,
            )
            keys = self.walks.keys(
                np.where(positions < batch[:, None], LEAD_IN, padded)
            )
            bucket_starts = np.searchsorted(self.keys, keys)
            windows, repetitions = np.nonzero(
                self.keys.take(bucket_starts, mode="clip") == keys
            )
            bucket_starts = bucket_starts[windows, repetitions]
            bucket_sizes = (
                np.searchsorted(self.keys, keys[windows, repetitions], "right")
                - bucket_starts
            )
            items = self.items[
                np.repeat(bucket_starts, bucket_sizes) + concat_ranges(bucket_sizes)
            ]
            yield from set(
                zip(np.repeat(batch[windows], bucket_sizes).tolist(), items.tolist())
            )


class ItemIndex:
    """A search index over one block of benchmark items.

    A prefilter maps each n-gram hash to a bitmask of the window lengths that contain it. It skips hashing only for
    windows that share too few n-grams with any item of their length, so it introduces no false negatives.
    """

    def __init__(self, ids: list[int | None], texts: list[str], config: MatchConfig):
        _, words, self.symbols = _tokenise_block(pa.array(texts, pa.string()))
        self.ids = ids
        self.bounds = words.bounds
        self.matching = config
        if skipped_count := np.count_nonzero(np.diff(words.bounds) < config.min_words):
            log.warning(
                "Leaving out %d of %d benchmark items: under %d words.",
                skipped_count,
                len(ids),
                config.min_words,
            )
        chunks_by_length = defaultdict(list)
        for item_index, (start, end) in enumerate(pairwise(words.bounds)):
            if end - start >= config.min_words:
                for chunk in np.array_split(
                    self.symbols[start:end], -(-(end - start) // MAX_WINDOW_WORDS)
                ):
                    chunks_by_length[len(chunk)].append((item_index, chunk))

        self.tables = defaultdict(list)
        self.lengths_of_gram = np.zeros(
            1 << min((16 * len(self.symbols)).bit_length(), 22), np.uint64
        )
        for length, entries in chunks_by_length.items():
            items, chunks = zip(*entries)
            table = WindowTable(np.array(chunks), np.array(items, np.int32), config)
            self.tables[table.gram_width].append(table)
            for chunk in chunks:
                self.lengths_of_gram[self._slots(chunk, table.gram_width)] |= np.uint64(
                    1 << (length - 1)
                )

    def _slots(self, symbols: np.ndarray, width: int) -> np.ndarray:
        return ngram_hashes(symbols, width).view(np.int64) & (
            len(self.lengths_of_gram) - 1
        )

    def candidates(
        self, symbols: np.ndarray, doc_indices: np.ndarray
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each candidate (document, item) pair to the first and last start position of its colliding windows."""
        start_ranges = {}
        for width, tables in self.tables.items():
            length_masks = self.lengths_of_gram[self._slots(symbols, width)]
            ngram_positions = np.flatnonzero(
                (length_masks != 0)
                & (doc_indices[: len(length_masks)] == doc_indices[width - 1 :])
            )
            length_masks = length_masks[ngram_positions]
            for table in tables:
                starts = table.possible_starts(
                    ngram_positions[
                        length_masks & np.uint64(1 << (table.length - 1)) != 0
                    ],
                    doc_indices,
                )
                for start, item_index in table.collisions(symbols, starts, doc_indices):
                    first, last = start_ranges.get(
                        pair := (int(doc_indices[start]), item_index), (start, start)
                    )
                    start_ranges[pair] = min(first, start), max(last, start)
        return start_ranges

    def search(self, block: pa.Array) -> pa.Array:
        """Return each document's matches, verified by exact edit distance."""
        texts, words, symbols = _tokenise_block(block)
        matches = [[] for _ in range(len(block))]
        for (doc_index, item_index), (first, last) in sorted(
            self.candidates(symbols, words.owners()).items()
        ):
            pattern = self.symbols[
                self.bounds[item_index] : self.bounds[item_index + 1]
            ]
            first = max(first - 2 * len(pattern), words.bounds[doc_index])
            last = min(last + 3 * len(pattern), words.bounds[doc_index + 1])
            edits, start, end = find_closest_passage(pattern, symbols[first:last])
            if edits <= self.matching.edits(len(pattern)):
                span = (
                    np.array([words.starts[first + start], words.ends[first + end - 1]])
                    - texts.bounds[doc_index]
                )
                matches[doc_index].append(
                    (self.ids[item_index], edits, len(pattern), *span.tolist())
                )
        return pa.array(
            matches, pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        )
