"""Executor-side computation of shingle sets and their SuperMinHash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm import arrays
from tallylake.llm.words import split_words

_FRACTION_BITS = 48
_UNSET = np.iinfo(np.uint64).max


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, and the per-text offsets.

    Texts are ASCII-lowercased. A text with fewer than `shingle_size` words has one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Pad the end of every text so that a short one produces exactly one shingle.
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    shingles = arrays.ngram_hashes(padded, shingle_size)[
        arrays.expand_ranges(starts, counts)
    ]

    offsets = arrays.lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = arrays.run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], arrays.lengths_to_offsets(arrays.sums(is_first, offsets))


def super_minhash(
    elements: np.ndarray, offsets: np.ndarray, signature_size: int
) -> np.ndarray:
    """Compute a signature of `signature_size` values for each set (Ertl, "SuperMinHash", 2017).

    Each element generates its own permutation of the slots and gives the slot at rank j a candidate value
    of j plus a random fraction. Each slot keeps its minimum. Two signatures match in a slot with probability
    equal to their Jaccard similarity, and because an element's ranks are all distinct, the fraction of matching
    slots has lower variance than with independent hashes. A set terminates early, at the first rank that
    leaves none of its slots empty, since later candidates are all greater.
    """
    signatures = np.full((len(offsets) - 1, signature_size), _UNSET)
    set_ids = arrays.offsets_to_sequence_ids(offsets)
    rng_states = elements
    permutations = np.tile(
        np.arange(signature_size, dtype=np.min_scalar_type(signature_size - 1)),
        len(elements),
    )
    permutation_offsets = np.arange(len(elements)) * signature_size
    for rank in range(signature_size):
        rng_states = arrays.splitmix64(rng_states + 1)
        # One step of each element's Fisher-Yates shuffle.
        swap_indices = (
            permutation_offsets
            + rank
            + ((rng_states >> 32) * np.uint64(signature_size - rank) >> 32).astype(
                np.int64
            )
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[permutation_offsets + rank]
        candidates = arrays.splitmix64(~rng_states) >> (
            64 - _FRACTION_BITS
        ) | np.uint64(rank << _FRACTION_BITS)
        np.minimum.at(signatures.ravel(), set_ids * signature_size + slots, candidates)

        is_set_start = arrays.run_start_mask(set_ids)
        is_active = (signatures[set_ids[is_set_start]].max(axis=1) == _UNSET)[
            np.cumsum(is_set_start) - 1
        ]
        set_ids = set_ids[is_active]
        rng_states = rng_states[is_active]
        permutation_offsets = permutation_offsets[is_active]
        if not len(set_ids):
            break
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Different bands share a key only through a hash collision."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = arrays.splitmix64(arrays.splitmix64(keys) + values)
    return keys
