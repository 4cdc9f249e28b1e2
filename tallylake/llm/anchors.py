"""Co-locate duplicate substrings of a corpus in small shards, using anchors selected by winnowing.

A window is `length` consecutive symbols of one document, and its anchor is the minimum hash of the
shorter n-grams in it (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal anchors,
so searching within shards finds every repeat. Consecutive windows with the same anchor form a segment.

1. Shuffle only the anchors and digests of the segments, and drop anchors that occur once.
2. Deduplicate identical segments. If every segment of an anchor has a duplicate, no search is needed.
3. Fetch and shard the distinct segments of all other anchors, and search them with the caller's method.
4. Re-anchor the segments of a skewed anchor, such as one inside a common footer, with longer n-grams.
   At the last level the n-gram is the whole window, so an anchor has one distinct segment. This bounds shard size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm import arrays
from tallylake.llm.batches import (
    Batches,
    to_binary_array,
    flat_bytes,
    flatten_lists,
    split_batches_by_bytes,
    to_list_array,
    rebatch_by_key,
)
from tallylake.llm.steps import CheckpointStore, select_id_and_text, checkpoint_result
from tallylake.operators.frames import union_by_name
from tallylake.operators.joins import join_aggregated

# An anchor with more distinct segments than this is treated as skewed and split further.
MAX_SEGMENTS_PER_ANCHOR = 100
SEGMENTS_PER_SHARD = 4_000
# Small enough for the hash arrays to fit in the CPU cache.
_MAX_BATCH_BYTES = 2**16

SPANS_TYPE = "array<struct<start: long, end: long>>"

_OWNER_KEY = ["owner", "variant"]
_SEGMENT_KEY = ["anchor", "digest"]

SymbolReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class Shard(NamedTuple):
    """Concatenated distinct segments. All segments with the same anchor are in the same shard."""

    symbols: np.ndarray
    offsets: np.ndarray
    anchors: np.ndarray
    copies: np.ndarray  # occurrence count of each segment in the corpus
    gram: int


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for finding all windows of `length` symbols that occur more than once."""

    length: int
    symbol_type: type
    read_symbols: SymbolReader  # converts texts to symbols and offsets
    find_repeats: Callable[
        [Shard, int], np.ndarray
    ]  # returns the sorted start positions of a shard's repeated windows
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a repeat must be at least one symbol long")

    def read_segments(self, bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode serialized segments into symbols and offsets."""
        data, offsets = flat_bytes(bodies)
        return (
            data.view(self.symbol_type),
            offsets // np.dtype(self.symbol_type).itemsize,
        )


def mark_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return `doc_id`, `text` and `repeats`: the maximal spans covered by repeated windows, or null if none."""
    # `variant` distinguishes documents with duplicate or null ids.
    keyed_docs = select_id_and_text(docs).selectExpr(
        "coalesce(doc_id, xxhash64(text)) AS owner",
        "bigint(hash(doc_id, text)) AS variant",
        "*",
    )
    bodies = keyed_docs.selectExpr(*_OWNER_KEY, "1L AS copies", "text AS body")
    ngram_sizes = sorted({max(1, search.length * fifths // 5) for fifths in (1, 4, 5)})
    with CheckpointStore(docs.sparkSession) as checkpoints:
        repeats = checkpoint_result(
            _find_repeat_spans(
                search, checkpoints, bodies, search.read_symbols, ngram_sizes
            )
        )
    return keyed_docs.join(repeats, _OWNER_KEY, "left").select(
        "doc_id", "text", "repeats"
    )


def _find_repeat_spans(
    search: RepeatSearch,
    checkpoints: CheckpointStore,
    bodies: DataFrame,
    read_symbols: SymbolReader,
    ngram_sizes: Sequence[int],
) -> DataFrame:
    """Return the `repeats` of each body that has any. Bodies are texts, or segments of skewed anchors when recursing."""
    ngram_size, *larger_ngram_sizes = ngram_sizes
    occurrences = _cut(search, bodies, read_symbols, ngram_size)
    repeated_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    occurrences = checkpoints.save(
        join_aggregated(
            occurrences, repeated_anchors.select("anchor"), "anchor", "left_semi"
        )
    ).rows

    is_skewed = F.lit(bool(larger_ngram_sizes)) & (
        F.col("rivals") > search.max_segments_per_anchor
    )
    deduplicated = checkpoints.save(
        _deduplicate_segments(occurrences), crowded=F.count_if(is_skewed)
    )
    segments = checkpoints.save(
        _fetch_segment_symbols(
            bodies, read_symbols, deduplicated.rows.filter("rivals > 0")
        )
    ).rows
    span_dfs = [
        deduplicated.rows.filter("rivals = 0").selectExpr(
            *_SEGMENT_KEY, "array(struct(0L AS start, size AS end)) AS repeats"
        ),
        checkpoints.save(
            _search_segments(search, segments.filter(~is_skewed), ngram_size)
        ).rows,
    ]
    if deduplicated.measures["crowded"]:
        skewed_bodies = segments.filter(is_skewed).drop("rivals").toDF(*bodies.columns)
        skewed_spans = _find_repeat_spans(
            search, checkpoints, skewed_bodies, search.read_segments, larger_ngram_sizes
        )
        span_dfs.append(
            checkpoints.save(skewed_spans).rows.toDF(*_SEGMENT_KEY, "repeats")
        )

    spans_by_body = (
        occurrences.join(union_by_name(span_dfs), _SEGMENT_KEY)
        .groupBy(_OWNER_KEY)
        .agg(F.expr("collect_set((at, repeats)) AS parts"))
    )
    return spans_by_body.mapInArrow(
        _merge_segment_spans, f"owner long, variant long, repeats {SPANS_TYPE}"
    )


def _cut(
    search: RepeatSearch, bodies: DataFrame, read_symbols: SymbolReader, ngram_size: int
) -> DataFrame:
    """Split bodies into segments and return each segment's key and location, without its symbols."""

    def split_into_segments(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "body", _MAX_BATCH_BYTES):
            symbols, offsets = read_symbols(batch["body"])
            anchors, row_indices, starts, ends = winnow(
                symbols, offsets, search.length, ngram_size
            )
            view, hash_fn = memoryview(symbols), xxhash.xxh3_64_intdigest
            digests = [
                hash_fn(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            segment_columns = {
                "anchor": anchors.view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "at": starts - offsets[row_indices],
                "size": ends - starts,
            }
            yield pa.record_batch(
                {
                    name: batch[name].take(row_indices)
                    for name in [*_OWNER_KEY, "copies"]
                }
                | segment_columns
            )

    column_names = [*_OWNER_KEY, "copies", *_SEGMENT_KEY, "at", "size"]
    return bodies.mapInArrow(
        split_into_segments, ", ".join(f"{name} long" for name in column_names)
    )


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    """Keep one occurrence per segment, with its total `copies` and its anchor's count of segments to search (`rivals`)."""
    deduplicated = (
        occurrences.groupBy(_SEGMENT_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*_OWNER_KEY, "at", "size")).alias("first"),
        )
        .select(*_SEGMENT_KEY, "copies", "first.*")
    )
    candidate_counts = deduplicated.groupBy("anchor").agg(
        F.expr("IF(min(copies) > 1, 0, count(*)) AS rivals")
    )
    return join_aggregated(deduplicated, candidate_counts, "anchor", "inner")


def _fetch_segment_symbols(
    bodies: DataFrame, read_symbols: SymbolReader, segments: DataFrame
) -> DataFrame:
    """Fetch each segment's symbols, returning one row per segment even if its source row is duplicated."""
    passthrough_columns = [*_SEGMENT_KEY, "copies", "rivals"]

    def extract_symbols(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "body"):
            symbols, offsets = read_symbols(batch["body"])
            requested, request_offsets = flatten_lists(batch["wanted"])
            starts = (
                offsets[arrays.offsets_to_sequence_ids(request_offsets)]
                + requested.field("at").to_numpy()
            )
            sizes = requested.field("size").to_numpy()
            body = to_binary_array(
                symbols[arrays.expand_ranges(starts, sizes)],
                arrays.lengths_to_offsets(sizes),
            )
            yield pa.record_batch(
                {name: requested.field(name) for name in passthrough_columns}
                | {"body": body}
            )

    requests = segments.groupBy(_OWNER_KEY).agg(
        F.collect_list(F.struct(*passthrough_columns, "at", "size")).alias("wanted")
    )
    bodies_with_requests = bodies.join(requests, _OWNER_KEY).select("body", "wanted")
    return bodies_with_requests.mapInArrow(
        extract_symbols,
        "anchor long, digest long, copies long, rivals long, body binary",
    ).distinct()


def _search_segments(
    search: RepeatSearch, segments: DataFrame, ngram_size: int
) -> DataFrame:
    """Shard segments by anchor and return the `repeats` of each segment that has any."""

    def search_shards(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "anchor", SEGMENTS_PER_SHARD):
            symbols, offsets = search.read_segments(batch["body"])
            anchors = batch["anchor"].to_numpy().view(np.uint64)
            copies = batch["copies"].to_numpy()
            window_starts = search.find_repeats(
                Shard(symbols, offsets, anchors, copies, ngram_size), search.length
            )
            row_indices = np.repeat(
                np.arange(len(batch)), np.diff(np.searchsorted(window_starts, offsets))
            )
            starts = window_starts - offsets[row_indices]
            yield _build_merged_spans_batch(
                batch.select(_SEGMENT_KEY), row_indices, starts, starts + search.length
            )

    shards = segments.repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(
        search_shards, f"anchor long, digest long, repeats {SPANS_TYPE}"
    )


def _merge_segment_spans(batches: Batches) -> Batches:
    for batch in batches:
        segments, segment_offsets = flatten_lists(batch["parts"])
        spans, span_offsets = flatten_lists(segments.field("repeats"))
        segment_starts = np.repeat(
            segments.field("at").to_numpy(), np.diff(span_offsets)
        )
        starts = segment_starts + spans.field("start").to_numpy()
        ends = segment_starts + spans.field("end").to_numpy()
        yield _build_merged_spans_batch(
            batch.select(_OWNER_KEY),
            arrays.offsets_to_sequence_ids(span_offsets[segment_offsets]),
            starts,
            ends,
        )


def _build_merged_spans_batch(
    keys: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge each row's overlapping or adjacent spans and list them in ascending order. Rows without spans are dropped."""
    row_prefix = row_indices.astype(np.int64) << 32
    order = np.argsort(row_prefix + starts, kind="stable")
    starts, ends = arrays.merge_spans(
        (row_prefix + starts)[order], (row_prefix + ends)[order]
    )
    row_indices, counts = np.unique(starts >> 32, return_counts=True)
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return keys.take(row_indices).append_column(
        "repeats", to_list_array(spans, arrays.lengths_to_offsets(counts))
    )


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, sequence index, start and end of each segment. Every window is in exactly one segment."""
    hashes = arrays.ngram_hashes(symbols, ngram_size)
    min_hashes = arrays.sliding_window_min(hashes, window_size - ngram_size + 1)
    is_run_start = arrays.run_start_mask(min_hashes)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    # When an anchor moves to another occurrence of its n-gram, windows may repeat within a single run.
    # Splitting the run once at that point is enough for the anchor to be counted twice.
    anchor_shifts = (
        np.flatnonzero(
            (hashes[: len(min_hashes)][:-1] == min_hashes[1:]) & ~is_run_start[1:]
        )
        + 1
    )
    is_run_start[
        anchor_shifts[
            arrays.run_start_mask(
                np.searchsorted(np.flatnonzero(is_run_start), anchor_shifts)
            )
        ]
    ] = True
    run_starts = np.flatnonzero(is_run_start)
    sequence_ids = np.searchsorted(offsets, run_starts, side="right") - 1
    run_ends = np.minimum(
        np.append(run_starts, len(min_hashes))[1:],
        offsets[sequence_ids + 1] - window_size + 1,
    )

    # Periodic text keeps the same anchor indefinitely, so split long runs of windows into several segments.
    segments_per_run = np.maximum(-((run_starts - run_ends) // window_size), 0)
    run_ids = np.repeat(np.arange(len(run_starts)), segments_per_run)
    starts = run_starts[run_ids] + arrays.ranks_in_runs(run_ids) * window_size
    return (
        min_hashes[starts],
        sequence_ids[run_ids],
        starts,
        np.minimum(starts + window_size, run_ends[run_ids]) + window_size - 1,
    )


class RemovalResult(NamedTuple):
    """The result of removing repeated spans from a batch of sequences."""

    spans: pa.Array  # maximal removed spans per sequence
    removed: np.ndarray  # number of removed symbols per sequence
    is_kept: np.ndarray  # boolean mask over the symbols
    kept_offsets: np.ndarray


def remove_repeats(repeats: pa.Array, offsets: np.ndarray) -> RemovalResult:
    """Apply the `repeats` column from `mark_repeats` to the sequences with the given offsets."""
    spans, span_offsets = flatten_lists(repeats)
    row_indices = arrays.offsets_to_sequence_ids(span_offsets)
    starts = spans.field("start").to_numpy()
    ends = spans.field("end").to_numpy()
    removed_counts = arrays.sums(ends - starts, span_offsets)
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[arrays.expand_ranges(offsets[row_indices] + starts, ends - starts)] = (
        False
    )
    return RemovalResult(
        to_list_array(spans, span_offsets),
        removed_counts,
        keep_mask,
        arrays.lengths_to_offsets(np.diff(offsets) - removed_counts),
    )
