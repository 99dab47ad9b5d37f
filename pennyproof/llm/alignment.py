"""Exact sequence alignment, used to verify candidate matches found by hashing."""

import numpy as np

_STRIPE_ROWS = 1024


def align_within_band(left: np.ndarray, right: np.ndarray, min_matches: int) -> bool:
    """Return whether the two sequences have a common subsequence of at least `min_matches` symbols.

    Such an alignment skips few symbols on either side, so it stays in a band around the diagonal. Only that band
    is computed, using a bit-parallel algorithm that stores each row in one integer (Hyyrö, 2004).
    """
    rows = left[np.isin(left, right)].tolist()
    columns = right[np.isin(right, left)].tolist()
    lower_bandwidth = len(rows) - min_matches
    upper_bandwidth = len(columns) - min_matches
    if min(lower_bandwidth, upper_bandwidth) < 0:
        return False
    # Each set bit in `delta_bits` marks a band column where the best alignment grows by one match.
    prefix_matches = delta_bits = band_start = 0
    for stripe_start in range(0, len(rows), _STRIPE_ROWS):
        stripe = rows[stripe_start : stripe_start + _STRIPE_ROWS]
        shift = max(stripe_start - lower_bandwidth, 0) - band_start
        prefix_matches += (delta_bits & ((1 << shift) - 1)).bit_count()
        band_start += shift
        band = columns[band_start : stripe_start + len(stripe) + upper_bandwidth]
        symbol_masks = dict.fromkeys(stripe, 0)
        for position, symbol in enumerate(band):
            if symbol in symbol_masks:
                symbol_masks[symbol] |= 1 << position
        band_mask = (1 << len(band)) - 1
        row_bits = band_mask ^ (delta_bits >> shift)
        for symbol in stripe:
            matches = row_bits & symbol_masks[symbol]
            row_bits = ((row_bits + matches) | (row_bits - matches)) & band_mask
        delta_bits = band_mask ^ row_bits
    return prefix_matches + delta_bits.bit_count() >= min_matches


def find_closest_passage(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Find the passage `text[start:end]` with the smallest Levenshtein distance to `pattern`.

    Returns the distance, `start` and `end`. Ties are broken by earliest start, then earliest end.
    """
    # Each cell encodes edits * `edit_cost` + start, so a single minimum compares by distance, then start.
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    skip_costs = row * edit_cost
    for symbol in pattern:
        next_row = row + edit_cost
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + (text != symbol) * edit_cost)
        row = np.minimum.accumulate(next_row - skip_costs) + skip_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end
