"""Byte-level substring deduplication using suffix arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.llm.anchors import (
    MAX_SEGMENTS_PER_ANCHOR,
    SPANS_TYPE,
    RepeatSearch,
    Shard,
    mark_repeats,
    remove_repeats,
)
from tallylake.llm.batches import (
    Batches,
    to_binary_array,
    flat_bytes,
    split_batches_by_bytes,
)
from tallylake.llm.suffix_array import build_plcp_array, build_suffix_array

_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, and all
    are removed. Matches never cross document boundaries. The corpus is sharded so that equal substrings
    are co-located (see `anchors`), and a suffix array is built for each shard by induced sorting.
    `max_segments_per_anchor` only affects sharding and has no effect on the result.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (byte
    offsets, end exclusive) and the remaining bytes as `kept`. A span can split a multi-byte character.

    A null text is treated as empty, and long texts are not truncated. Duplicate rows match each other,
    so their bytes are removed. Null and duplicate ids are passed through, other columns are ignored,
    and empty input gives an empty result.
    """
    search = RepeatSearch(
        min_bytes, np.uint8, flat_bytes, repeated_suffixes, max_segments_per_anchor
    )
    return mark_repeats(docs, search).mapInArrow(_remove_repeat_spans, _RESULT_SCHEMA)


def repeated_suffixes(shard: Shard, length: int) -> np.ndarray:
    """Return the positions in a shard whose next `length` bytes occur more than once in the corpus.

    Suffixes with a common prefix of `length` bytes are adjacent in the suffix array. Each is weighted by
    its segment's copy count, or by zero if its window would cross into the next segment.
    """
    suffix_array = build_suffix_array(shard.symbols)
    group_ids = np.empty(len(suffix_array), np.int32)
    group_ids[suffix_array] = np.cumsum(
        (build_plcp_array(shard.symbols, suffix_array) < length)[suffix_array]
    )

    window_counts = np.diff(shard.offsets) - length + 1
    weights = np.repeat(
        np.column_stack([shard.copies, np.zeros_like(window_counts)]).ravel(),
        np.column_stack(
            [window_counts, np.full_like(window_counts, length - 1)]
        ).ravel(),
    )
    starts = np.flatnonzero(weights)
    return starts[
        np.bincount(group_ids[starts], weights[starts])[group_ids[starts]] > 1
    ]


def _remove_repeat_spans(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text"):
        data, offsets = flat_bytes(batch["text"])
        removal = remove_repeats(batch["repeats"], offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": removal.removed,
                "spans": removal.spans,
                "kept": to_binary_array(data[removal.is_kept], removal.kept_offsets),
            }
        )
