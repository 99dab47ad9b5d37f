"""Vectorised NumPy operations on text bytes, processed in blocks of bounded size."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limits memory use: intermediate arrays are tens of times larger than the input text.
BLOCK_BYTES = 1 << 19

WHITESPACE = b" \t\n\v\f\r"
# All bytes of non-ASCII characters are treated as letter bytes.
LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
DIGITS = string.digits.encode()
# UTF-8 continuation bytes.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Sorted code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1AB0),  # Tai scripts, Buginese
    (0x1B00, 0x1B80),  # Balinese
    (0x2E80, 0x3130),  # Han radicals and punctuation, kana, Bopomofo
    (0x3190, 0xA4D0),  # Han, Yi
    (0xA980, 0xAA00),  # Javanese, Myanmar
    (0xAA60, 0xAAE0),  # Myanmar, Tai Viet
    (0xF900, 0xFB00),  # Han variants
    (0xFF00, 0xFFA0),  # Full-width forms, half-width kana
    (0x1B000, 0x1B180),  # Rare kana
    (0x20000, 0x40000),  # Rare Han
)
# UTF-8 preserves code point order, and the first three bytes are enough to distinguish these ranges.
_UNSPACED_SCRIPT_BOUNDS = np.array(
    [
        int.from_bytes(chr(bound).encode()[:3])
        for bounds in _UNSPACED_SCRIPT_RANGES
        for bound in bounds
    ]
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sanitise_text(text: Column | str) -> Column:
    """Prepare text for kernels: convert null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply `kernel` as an Arrow UDF. The kernel maps a block of whole texts to one value per text.

    The UDF is marked nondeterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[block]) for block in iter_blocks(texts)])

    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitise_text(text)
    )


def iter_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most `BLOCK_BYTES` each, excluding the slice's last text."""
    sizes = pc.binary_length(texts).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `width` symbols."""
    count = max(len(symbols) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + symbols[offset : offset + count]
    return mix64(hashes)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each `n` in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def count_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of prior occurrences and total occurrences for each element of `keys`."""
    order = np.argsort(keys, kind="stable")
    counts = np.unique(keys, return_counts=True)[1]
    prior_counts, total_counts = np.empty((2, len(keys)), np.int64)
    prior_counts[order], total_counts[order] = concat_ranges(counts), np.repeat(
        counts, counts
    )
    return prior_counts, total_counts


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class TextBlock:
    """A block of texts concatenated into one UTF-8 buffer, each followed by a line feed.

    Text `i` and its line feed are `data[bounds[i]:bounds[i + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        self.raw = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts).to_numpy() + 1)]
        )

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_set`."""
        lookup = np.zeros(256, bool)
        lookup[list(byte_set)] = True
        return np.frombuffer(self.raw.translate(lookup.tobytes()), bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text, including its trailing line feed, that are in `byte_set`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.among(byte_set)), self.bounds)
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Spans":
        """Build `Spans` from ascending, non-empty byte ranges."""
        return Spans(self.raw, starts, ends, np.searchsorted(starts, self.bounds))

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes selected by `mask`, which must be false for every line feed."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def words(self) -> "Spans":
        """Return word spans, delimited by ASCII whitespace."""
        return self.runs(~self.among(WHITESPACE))

    def split_unspaced(self, words: "Spans") -> "Spans":
        """Split each character of an unspaced script into its own word. `words` must cover all non-ASCII bytes."""
        lead_offsets = np.flatnonzero(self.data >= 0xE0)
        prefixes = self.data[lead_offsets[:, None] + np.arange(3)] @ np.array(
            [1 << 16, 1 << 8, 1]
        )
        starts = lead_offsets[
            np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, prefixes, "right") % 2 == 1
        ]
        if not len(starts):
            return words
        is_boundary = np.zeros(len(self.data), bool)
        is_boundary[starts] = is_boundary[starts + 3 + (self.data[starts] >= 0xF0)] = (
            True
        )
        is_boundary[words.starts] = is_boundary[words.ends] = False
        boundaries = np.flatnonzero(is_boundary)
        return self.spans(
            np.sort(np.r_[words.starts, boundaries]),
            np.sort(np.r_[words.ends, boundaries]),
        )


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a block of texts. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span `values` for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each span. The mask must be false outside the spans."""
        return np.bincount(
            np.searchsorted(self.ends, np.flatnonzero(mask), "right"),
            minlength=len(self.ends),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(7), strides=(1,)
        )
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        offsets = concat_ranges(chunk_counts) << 3
        remaining = np.repeat(lengths, chunk_counts) - offsets
        values = uint64_view[np.repeat(self.starts, chunk_counts) + offsets] << (
            np.maximum(8 - remaining, 0) << 3
        ).view(np.uint64)
        prefix_sums = np.cumsum(
            mix64(values + remaining.view(np.uint64) * GOLDEN_RATIO_64)
        )[np.cumsum(chunk_counts) - 1]
        return np.diff(prefix_sums, prepend=np.uint64(0))
