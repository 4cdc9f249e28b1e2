"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

Sequence `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values, including the first."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(positions * run_start_mask(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every complete n-gram, by repeated doubling."""
    hashes, width = symbols.astype(np.uint64), 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        combined = hashes[:-step] * np.uint64(_ODD_MULTIPLIER + 2 * width)
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def sliding_window_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of every complete sliding window."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
