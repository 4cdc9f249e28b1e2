"""Suffix array and permuted longest-common-prefix (PLCP) array construction for one shard, run inside a task.

Induced sorting (SA-IS) follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009); the PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009). The scans are vectorised over chunks of the array.
"""

import numpy as np

from tallylake.llm.arrays import lengths_to_offsets, expand_ranges, ranks_in_runs, sums

_PENDING = -1  # marks a slot that the current scan has not filled yet


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(np.append(text.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a sequence that ends in a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    substring_order = _induced_sort(
        symbols, is_s_type, lms_positions[np.argsort(symbols[lms_positions])]
    )
    sorted_lms = substring_order[is_lms[substring_order]]
    ranks = _rank_lms_substrings(
        symbols, lms_positions, np.cumsum(is_lms, dtype=np.int32)[sorted_lms] - 1
    )
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next). A run of equal symbols takes its last one's type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the leftmost S-type (LMS) substrings, given their sort order. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    current = expand_ranges(starts[same_length], lengths[same_length])
    previous = current + np.repeat(
        starts[same_length - 1] - starts[same_length], lengths[same_length]
    )
    is_new = np.ones(len(order), bool)
    is_new[same_length] = (
        sums(
            symbols[current] != symbols[previous],
            lengths_to_offsets(lengths[same_length]),
        )
        > 0
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from the sorted LMS suffixes, then of S-type suffixes from those."""
    size = len(symbols)
    bucket_sizes = np.bincount(symbols)
    bucket_heads = lengths_to_offsets(bucket_sizes)[:-1]
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, bucket_sizes - l_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Unused slots hold suffix 0, which has no predecessor and so induces nothing.
    order = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    lms_symbols = symbols[sorted_lms]
    order[(bucket_heads + l_type_counts)[lms_symbols] + ranks_in_runs(lms_symbols)] = (
        sorted_lms
    )
    _scan(order, bucket_heads.copy(), symbols, ~is_s_type)

    np.putmask(order[1:], is_s_slot[1:], _PENDING)
    _scan(order[::-1], size - bucket_heads - bucket_sizes, symbols, is_s_type)
    return order


def _scan(
    order: np.ndarray,
    next_free: np.ndarray,
    symbols: np.ndarray,
    is_target_type: np.ndarray,
) -> None:
    """Scan `order`, writing each suffix's predecessor to its bucket's next free slot if it has the target type.

    All entries before the first pending slot are final, so they can be processed as one chunk.
    """
    predecessor_buckets = np.append(np.int32(-1), np.where(is_target_type, symbols, -1))
    position, chunk_size = 0, 64
    while position < len(order):
        chunk = order[position : position + chunk_size]
        min_idx = chunk.argmin()
        if chunk[min_idx] == _PENDING:
            chunk = chunk[:min_idx]
        position = position + len(chunk)
        chunk_size = 2 * len(chunk) + 256

        buckets = predecessor_buckets[chunk]
        inducing = np.flatnonzero(buckets >= 0)
        packed = buckets[inducing].astype(np.int64) << 32 | inducing
        packed.sort()
        buckets = packed >> 32
        slots = next_free[buckets] + ranks_in_runs(buckets)
        order[slots] = chunk[packed & 0xFFFFFFFF] - 1
        next_free[buckets] = slots + 1


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length with its predecessor in the suffix array.

    Most values are the previous value minus 1. Only the rest (the irreducible values) are computed
    directly, comparing eight bytes at a time.
    """
    size = len(text)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    padded = np.append(text, np.zeros(8, np.uint8))
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (np.diff(predecessors) != 1) | (
        text[:-1] != padded[predecessors[:-1]]
    )

    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    match_ends = np.zeros(size, np.int32)
    starts = np.flatnonzero(is_irreducible)
    suffix_pos = starts
    predecessor_pos = predecessors[starts]
    while len(starts):
        diff_bits = uint64_view[suffix_pos] ^ uint64_view[predecessor_pos]
        n_matched = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        n_matched = np.minimum(
            n_matched, size - np.maximum(suffix_pos, predecessor_pos)
        )
        match_ends[starts] = suffix_pos + n_matched
        active = np.flatnonzero(n_matched == 8)
        starts = starts[active]
        suffix_pos = suffix_pos[active] + 8
        predecessor_pos = predecessor_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
