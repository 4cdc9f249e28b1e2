"""Word-level substring deduplication using seed-and-extend matching."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallylake.llm import arrays
from tallylake.llm.anchors import (
    MAX_SEGMENTS_PER_ANCHOR,
    SPANS_TYPE,
    RepeatSearch,
    Shard,
    mark_repeats,
    remove_repeats,
)
from tallylake.llm.batches import Batches, split_batches_by_bytes, to_list_array
from tallylake.llm.words import flatten_words, split_words

_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, kept string"
)
_UNMATCHED = -1


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every passage of at least `min_words` words that occurs more than once in the corpus.

    Documents are joined on their winnowed anchors (see `anchors`). Each anchor is the seed of a match
    that is extended to the left and right, and matches that reach `min_words` are merged into maximal
    repeats. Words are compared by 64-bit hash, without normalisation. Occurrences may be in the same
    document and may overlap, and all are removed. `max_segments_per_anchor` has no effect on the result.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` (word
    offsets, end exclusive) and, as `kept`, the remaining words joined by single spaces.

    A null or blank text has no words, and long texts are not truncated. Duplicate rows match each
    other, so their words are removed. Null and duplicate ids are passed through, other columns are
    ignored, and empty input gives an empty result.
    """
    search = RepeatSearch(
        min_words, np.uint64, _hash_words, extend_seeds, max_segments_per_anchor
    )
    return mark_repeats(docs, search).mapInArrow(_remove_repeat_spans, _RESULT_SCHEMA)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes(), words.offsets


def extend_seeds(shard: Shard, length: int) -> np.ndarray:
    """Return the positions in a shard whose next `length` words occur more than once in the corpus.

    All occurrences of a seed are extended together and split into groups where their words differ, so
    the cost is linear in the number of occurrences, with no pairwise comparisons. Two occurrences share
    a window if the seed and their common left and right extensions together span `length` words.
    """
    hashes = arrays.ngram_hashes(shard.symbols, shard.gram)
    segments = arrays.offsets_to_sequence_ids(shard.offsets)[: len(hashes)]
    seeds = np.flatnonzero(hashes == shard.anchors[segments])
    seeds = seeds[seeds + shard.gram <= shard.offsets[segments[seeds] + 1]]
    segments = segments[seeds]
    copy_counts = shard.copies[segments]
    word_ids = pd.factorize(shard.symbols)[0]

    def extend(
        match_groups: np.ndarray, starts: np.ndarray, direction: int, steps: int
    ) -> list[np.ndarray]:
        """Return the match groups after extending by 0, 1, ..., `steps` words from `starts`."""
        groups_by_step = [match_groups]
        for step in range(steps):
            positions = starts + direction * step
            in_bounds = (positions >= shard.offsets[segments]) & (
                positions < shard.offsets[segments + 1]
            )
            next_words = np.where(
                in_bounds, word_ids.take(positions, mode="clip"), _UNMATCHED
            )
            groups_by_step.append(
                _assign_match_groups(groups_by_step[-1], next_words, copy_counts)
            )
        return groups_by_step

    max_extension = length - shard.gram
    seed_groups = extend(np.zeros(len(seeds), np.int64), seeds, 1, shard.gram)[-1]
    left = extend(seed_groups, seeds - 1, -1, max_extension)
    right = extend(seed_groups, seeds + shard.gram, 1, max_extension)
    is_repeated = np.zeros(len(word_ids), bool)
    for n_left in range(max_extension + 1):
        is_full_match = (
            _assign_match_groups(
                left[n_left], right[max_extension - n_left], copy_counts
            )
            != _UNMATCHED
        )
        is_repeated[seeds[is_full_match] - n_left] = True
    return np.flatnonzero(is_repeated)


def _assign_match_groups(
    first: np.ndarray, second: np.ndarray, copy_counts: np.ndarray
) -> np.ndarray:
    """Assign a group id to each distinct pair of values. Pairs that occur only once become and stay unmatched."""
    active = np.flatnonzero((first != _UNMATCHED) & (second != _UNMATCHED))
    group_ids = pd.factorize(first[active] << 32 | second[active])[0]
    match_groups = np.full(len(first), _UNMATCHED)
    match_groups[active] = np.where(
        np.bincount(group_ids, copy_counts[active])[group_ids] > 1,
        group_ids,
        _UNMATCHED,
    )
    return match_groups


def _remove_repeat_spans(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text"):
        words, offsets = flatten_words(batch["text"])
        removal = remove_repeats(batch["repeats"], offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": removal.removed,
                "spans": removal.spans,
                "kept": pc.binary_join(
                    to_list_array(words.filter(removal.is_kept), removal.kept_offsets),
                    " ",
                ),
            }
        )
