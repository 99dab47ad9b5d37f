"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk outputs the symbol at its pointer, then advances or stays according to a random bit
derived from the step and the symbol. Two walks misaligned by an edit tend to resynchronise, so a small edit distance
gives embeddings with a small Hamming distance. Sampling a few positions of the embedding therefore gives a hash on
which similar sequences often collide.
"""

from dataclasses import dataclass

import numpy as np

# Right padding for windows that extend past the text. No word has this symbol, and a walk never advances past it.
PADDING = np.uint32(0)
# Left padding for windows that start before the text. Word symbols are odd, so none equals it, but walks advance
# past it as they would past a word.
LEAD_IN = np.uint32(2)
SAMPLES = 4
MAX_REPETITIONS = 4096
_TRIALS, _REPETITIONS_AT_ONCE = 1000, 16
_WALK_BATCH_SIZE = 1 << 15
# The edit types in a calibration trial, and whether the edits are adjacent. Shifts from mixed edits mostly cancel
# out. Shifts from a single edit type accumulate and need more repetitions.
_EDIT_TYPES = ("substitute", "delete", "insert")
_EDIT_PATTERNS = [
    (edit_types, adjacent)
    for edit_types in (_EDIT_TYPES, *zip(_EDIT_TYPES))
    for adjacent in (False, True)
]


@dataclass(frozen=True)
class WalkHash:
    """CGK hash functions, one repetition per row: a multiplier for each step's random bit, and the sampled steps."""

    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, length: int, repetitions: int
    ) -> "WalkHash":
        """Generate random hash functions for a window length, each sampling one step per segment of an average walk."""
        steps = 2 * length
        sampled = (
            (np.arange(SAMPLES) + rng.random((repetitions, SAMPLES))) * steps / SAMPLES
        )
        return cls(
            _random_odd_symbols(rng, repetitions, steps), sampled.astype(np.intp)
        )

    @classmethod
    def calibrated(
        cls, length: int, edits: int, recall: float, seed: int
    ) -> "WalkHash":
        """Add repetitions until trial windows with `edits` edits reach the target `recall` for every edit pattern."""
        rng = np.random.default_rng([seed, length])
        pattern_ids = np.repeat(np.arange(len(_EDIT_PATTERNS)), _TRIALS)
        originals = _random_odd_symbols(rng, len(pattern_ids), length)
        trials = zip(np.split(originals, len(_EDIT_PATTERNS)), _EDIT_PATTERNS)
        edited = np.concatenate(
            [
                _apply_random_edits(rng, windows, edits, *pattern)
                for windows, pattern in trials
            ]
        )
        hashers = []
        while np.bincount(pattern_ids).max(initial=0) > (1 - recall) * _TRIALS:
            if len(hashers) * _REPETITIONS_AT_ONCE >= MAX_REPETITIONS:
                raise ValueError(
                    f"Recall {recall} is out of reach for {edits} edits in {length} words."
                )
            hashers.append(new_hasher := cls.draw(rng, length, _REPETITIONS_AT_ONCE))
            missed = (new_hasher.keys(originals) != new_hasher.keys(edited)).all(axis=1)
            originals = originals[missed]
            edited = edited[missed]
            pattern_ids = pattern_ids[missed]
        return cls(
            np.concatenate([hasher.coins for hasher in hashers]),
            np.concatenate([hasher.sampled for hasher in hashers]),
        )

    @property
    def windows_at_once(self) -> int:
        """The number of windows per batch, chosen to keep their embeddings within 16 MB."""
        return _WALK_BATCH_SIZE // len(self.coins)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of rows of 32-bit symbols, indexed by step, repetition and row."""
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING)
        pointers = np.tile(
            np.arange(0, padded.size, padded.shape[1]), (len(self.coins), 1)
        )
        embeddings = np.empty((self.coins.shape[1], *pointers.shape), np.uint32)
        for step_output, multipliers in zip(embeddings, self.coins.T):
            padded.take(pointers, out=step_output, mode="clip")
            pointers += (step_output * multipliers[:, None]) >> np.uint32(31)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash key for each window (row) and repetition (column)."""
        repetitions = np.arange(len(self.coins))[:, None]
        weights = self.coins[repetitions, self.sampled].astype(np.uint64) ** 2
        batches = np.split(
            windows, range(self.windows_at_once, len(windows), self.windows_at_once)
        )
        samples = (self.embed(batch)[self.sampled, repetitions] for batch in batches)
        return np.concatenate(
            [(sample * weights[:, :, None]).sum(axis=1).T for sample in samples]
        )


def _random_odd_symbols(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(1 << 32, size=shape, dtype=np.uint32) | np.uint32(1)


def _apply_random_edits(
    rng: np.random.Generator,
    originals: np.ndarray,
    edits: int,
    edit_types: tuple[str, ...],
    adjacent: bool,
) -> np.ndarray:
    """Apply random edits of the given types to each row, truncating or padding with random symbols to keep its length."""
    trials, length = originals.shape
    # Each symbol's slot is followed by slots for possible insertions. The last few slots hold trailing text.
    stride = 1 + edits
    slots = _random_odd_symbols(rng, trials, stride * length + edits)
    slots[:, : stride * length : stride] = originals
    present = np.zeros(slots.shape, bool)
    present[:, ::stride] = present[:, stride * length :] = True
    rows = np.arange(trials)[:, None]
    operations = rng.choice(edit_types, (trials, edits))
    removes_symbol = operations != "insert"
    if adjacent:
        positions = (
            rng.integers(length - edits + 1, size=(trials, 1))
            + np.cumsum(removes_symbol, axis=1)
            - removes_symbol
        )
    else:
        positions = rng.random((trials, length)).argsort(axis=1)[:, :edits]
    present[np.nonzero(removes_symbol)[0], stride * positions[removes_symbol]] = False
    present[rows, stride * positions + 1 + np.arange(edits)] = operations != "delete"
    return slots[rows, np.argsort(~present, axis=1, kind="stable")[:, :length]]
