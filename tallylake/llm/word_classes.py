"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model.

Each word is removed from its class and reassigned to the one with the highest likelihood gain (Martin,
Liermann and Ney, 1998). Blocks of words are processed in parallel, each with its own copy of the class
counts, which are recomputed after every pass (Uszkoreit and Brants, 2008).

Words are sharded round-robin, and the bigram counts for each pair of shards are packed into one row (a
tile). Each pass joins the tiles to the class assignments of the neighbour shard. Bigrams and assignments
stay distributed; only the class transition counts are collected to the driver.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import run_start_mask
from tallylake.llm.batches import (
    MEGABYTE,
    Batches,
    flat_bytes,
    split_batches_by_bytes,
    to_list_array,
)
from tallylake.llm.steps import CheckpointStore, group_round_robin

# Word id 0 marks the boundary between texts, and class 0 is reserved for it.
BOUNDARY_ID = 0
WORDS_PER_BLOCK = 32
WORDS_PER_SHARD = 8_192
WORD_ID_DTYPE = np.dtype("<u4")

# A neighbour follows a word, precedes it, or is the same word (a self-loop).
_AFTER, _BEFORE, _ITSELF, _SIDES = range(4)
_MAX_BATCH_BYTES = 8 * MEGABYTE
_SPARSE_COUNTS_SCHEMA = "keys binary, n binary"
# Sized so that the class counts of the blocks processed together fit in the CPU cache.
_BLOCKS_AT_ONCE = 32

# Counts of the classes that follow and precede each word, with shape (n_words, 2, n_classes).
Contexts = np.ndarray


class Clustering(NamedTuple):
    """The `class` assigned to each `word`, and the matrix of class transition counts."""

    classes: DataFrame
    transitions: np.ndarray

    def fit(self) -> float:
        """Return the corpus log-likelihood, up to a constant independent of the class assignments."""
        return float(
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )


def count_bigrams(texts_df: DataFrame, n_words: int) -> DataFrame:
    """Aggregate bigram counts into tiles. `words` must hold `WORD_ID_DTYPE` ids in the range [1, `n_words`).

    Bigrams are bucketed (the `lot` column) by the sum of their two shard ids, modulo the shard count. This
    keeps each tile in one bucket and avoids skew by spreading a frequent word's bigrams across all buckets.
    """
    n_shards, shard_size = _get_shard_layout(n_words)

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "words", _MAX_BATCH_BYTES):
            data, offsets = flat_bytes(batch["words"])
            words = np.insert(
                data.view(WORD_ID_DTYPE).astype(np.int64),
                offsets // WORD_ID_DTYPE.itemsize,
                BOUNDARY_ID,
            )
            left, right = words[:-1], words[1:]
            keys = (
                _fast_divmod(left + right, n_shards)[1] * n_words + left
            ) * shard_size + right // n_shards
            bucket_ids, packed = _Tally(*np.unique(keys, return_counts=True)).split(
                n_words * shard_size
            )
            yield pa.record_batch({"lot": bucket_ids, **packed})

    def build_tiles(bucket: pa.Table) -> pa.Table:
        keys, counts = _Tally.total(bucket)
        left, right_offset = _fast_divmod(keys, shard_size)
        right = (
            right_offset * n_shards
            + _fast_divmod(bucket["lot"][0].as_py() - left, n_shards)[1]
        )
        words_differ = left != right

        def encode_keys(
            word: np.ndarray, side: np.ndarray | int, neighbour: np.ndarray
        ) -> np.ndarray:
            (word_offset, shard), (neighbour_offset, neighbour_shard) = _fast_divmod(
                word, n_shards
            ), _fast_divmod(neighbour, n_shards)
            return (
                ((shard * n_shards + neighbour_shard) * shard_size + word_offset)
                * _SIDES
                + side
            ) * shard_size + neighbour_offset

        keys = np.append(
            encode_keys(left, np.where(words_differ, _AFTER, _ITSELF), right),
            encode_keys(right, _BEFORE, left)[words_differ],
        )
        tile_ids, packed = _Tally.of(
            keys, np.append(counts, counts[words_differ])
        ).split(shard_size * _SIDES * shard_size)
        return pa.table(
            {"shard": tile_ids // n_shards, "neighbours": tile_ids % n_shards, **packed}
        )

    buckets = group_round_robin(
        texts_df.mapInArrow(
            compute_partial_counts, f"lot long, {_SPARSE_COUNTS_SCHEMA}"
        ),
        "lot",
    )
    return buckets.applyInArrow(
        build_tiles, f"shard long, neighbours long, {_SPARSE_COUNTS_SCHEMA}"
    )


def cluster_words(
    checkpoints: CheckpointStore,
    tiles_df: DataFrame,
    n_words: int,
    seed_words: list[int],
    n_classes: int,
    max_passes: int,
) -> Clustering:
    """Cluster words from `count_bigrams` until the likelihood stops improving. Saves classes in `checkpoints`.

    Initially, each of the `seed_words` has its own class and all other words share the last class.
    """
    n_shards, shard_size = _get_shard_layout(n_words)

    def init_classes(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            classes = np.full(shard_size, n_classes - 1, np.int32)
            for class_id, word in enumerate(
                [BOUNDARY_ID, *seed_words][: n_classes - 1]
            ):
                if word % n_shards == shard:
                    classes[word // n_shards] = class_id
            yield pa.record_batch(
                {"shard": [shard], "classes": _to_single_row_list(classes)}
            )

    shards_df = checkpoints.spark.range(n_shards).mapInArrow(
        init_classes, "shard long, classes array<int>"
    )
    best = None
    for pass_index in range(max_passes + 1):
        classes_df = shards_df.selectExpr(
            "shard", "posexplode(classes) AS (place, class)"
        )
        classes_df = classes_df.selectExpr(
            f"bigint(place) * {n_shards} + shard AS word", "class"
        )
        with CheckpointStore(checkpoints.spark) as pass_checkpoints:
            contexts_df = pass_checkpoints.save(
                _count_contexts(tiles_df, shards_df, shard_size, n_classes)
            ).rows
            candidate = Clustering(classes_df, _sum_transitions(contexts_df, n_classes))
            if best and candidate.fit() <= best.fit():
                break
            best = candidate
            if pass_index < max_passes:
                shards_df = checkpoints.save(
                    _exchange_in_shards(contexts_df, best.transitions)
                ).rows
    return best


def exchange_word_classes(
    contexts: Contexts,
    self_loops: np.ndarray,
    classes: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return each word's best class, given earlier reassignments in its block. Ties go to the lowest class id.

    Words are assigned to blocks round-robin, and several blocks are processed together. `self_loops` counts how
    often each word follows itself, which `contexts` excludes. `transitions` holds the class transition counts.
    """
    n_blocks = max(1, -(-len(classes) // WORDS_PER_BLOCK))
    new_classes = classes.copy()
    for first_block in range(0, n_blocks, _BLOCKS_AT_ONCE):
        block_transitions = np.tile(
            transitions.astype(float),
            (min(_BLOCKS_AT_ONCE, n_blocks - first_block), 1, 1),
        )
        class_totals = block_transitions.sum(axis=2)
        for start in range(first_block, len(classes), n_blocks):
            words = slice(start, start + len(block_transitions))
            new_classes[words] = _reassign_words(
                contexts[words],
                self_loops[words],
                classes[words],
                block_transitions,
                class_totals,
            )
    return new_classes


def _reassign_words(
    contexts: Contexts,
    self_loops: np.ndarray,
    classes: np.ndarray,
    transitions: np.ndarray,
    class_totals: np.ndarray,
) -> np.ndarray:
    """Reassign one word per block, updating that block's `transitions` and `class_totals` in place."""
    blocks = np.arange(len(classes))
    after = contexts[:, 0]
    before = contexts[:, 1]
    transitions, class_totals, word_counts = (
        transitions[: len(blocks)],
        class_totals[: len(blocks)],
        after.sum(axis=1) + self_loops,
    )

    def update_counts(class_ids: np.ndarray, sign: int) -> None:
        transitions[blocks, class_ids, :] += sign * after
        transitions[blocks, :, class_ids] += sign * before
        transitions[blocks, class_ids, class_ids] += sign * self_loops
        class_totals[blocks, class_ids] += sign * word_counts

    update_counts(classes, -1)
    # Correct for the diagonal: self-transitions receive both the row and the column update.
    diagonal = transitions.diagonal(axis1=1, axis2=2).copy()
    gains = _x_log_x(diagonal + after + before + self_loops[:, None]) + _x_log_x(
        diagonal
    )
    gains -= _x_log_x(diagonal + after) + _x_log_x(diagonal + before)
    gains -= 2 * (
        _x_log_x(class_totals + word_counts[:, None]) - _x_log_x(class_totals)
    )
    # Context counts are sparse for most words, and only nonzero entries contribute to the gains.
    for context_counts, side_transitions in (
        (after, transitions.transpose(0, 2, 1)),
        (before, transitions),
    ):
        words, neighbour_classes = np.nonzero(context_counts)
        current_counts = side_transitions[words, neighbour_classes]
        starts = np.flatnonzero(run_start_mask(words))
        deltas = _x_log_x(
            current_counts + context_counts[words, neighbour_classes, None]
        )
        deltas -= _x_log_x(current_counts)
        gains[words[starts]] += np.add.reduceat(deltas, starts)
    gains[:, BOUNDARY_ID] = -np.inf
    new_classes = gains.argmax(axis=1)
    update_counts(new_classes, 1)
    return new_classes


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    logs = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(logs, out=logs), out=logs)


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.divmod` several times faster by using floor division, the only part NumPy vectorises."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _get_shard_layout(n_words: int) -> tuple[int, int]:
    """Return the number of shards and the shard size in words."""
    n_shards = -(-n_words // WORDS_PER_SHARD)
    return n_shards, -(-n_words // n_shards)


class _Tally(NamedTuple):
    """Sparse counts over distinct, ascending integer keys, serialised as two binary columns."""

    keys: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "_Tally":
        count_bits = int(counts.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + count_bits < 64:
            # `sort` is much faster than `argsort`, so pack each count into the low bits of its key.
            packed = np.sort(keys << count_bits | counts)
            keys = packed >> count_bits
            counts = packed & (2**count_bits - 1)
        else:
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
        run_ends = np.flatnonzero(run_start_mask(keys[::-1])[::-1])
        totals = counts.cumsum()[run_ends]
        totals[1:] -= totals[:-1].copy()
        return cls(keys[run_ends], totals)

    @classmethod
    def read(
        cls, key_deltas: pa.BinaryScalar, packed_counts: pa.BinaryScalar
    ) -> "_Tally":
        return cls(_unpack(key_deltas).cumsum(), _unpack(packed_counts))

    @classmethod
    def total(cls, table: pa.Table) -> "_Tally":
        return cls.of(
            *map(np.concatenate, zip(*map(cls.read, table["keys"], table["n"])))
        )

    def split(self, range_size: int) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Group by `key // range_size`. Return the group ids and one row per group, keyed by the remainders."""
        groups, keys = _fast_divmod(self.keys, range_size)
        starts = np.flatnonzero(run_start_mask(groups))
        parts = [
            _Tally(keys[start:end], self.n[start:end])
            for start, end in pairwise([*starts, len(keys)])
        ]
        return groups[starts], _columns(parts)

    def contexts(self, n_words: int, n_classes: int) -> tuple[Contexts, np.ndarray]:
        """Return a shard's context and self-loop counts. Keys must encode (word, side, class)."""
        dense = np.bincount(self.keys, self.n, n_words * _SIDES * n_classes).reshape(
            n_words, _SIDES, n_classes
        )
        return dense[:, :_ITSELF], dense[:, _ITSELF].sum(axis=1)

    def transitions(self, classes: np.ndarray, n_classes: int) -> np.ndarray:
        """Return a shard's flattened class transition counts. Keys must encode (word, side, class)."""
        word_side_keys, neighbour_classes = _fast_divmod(self.keys, n_classes)
        words, side = _fast_divmod(word_side_keys, _SIDES)
        return np.bincount(
            classes[words] * n_classes + neighbour_classes,
            self.n * (side != _BEFORE),
            n_classes**2,
        ).astype(np.int64)


def _columns(sparse_counts: list[_Tally]) -> dict[str, pa.Array]:
    key_deltas = [
        _pack(np.append(keys[:1], keys[1:] - keys[:-1])) for keys, _ in sparse_counts
    ]
    return {
        "keys": pa.array(key_deltas, pa.binary()),
        "n": pa.array([_pack(counts) for _, counts in sparse_counts], pa.binary()),
    }


def _pack(values: np.ndarray) -> bytes:
    """Serialise values using the narrowest unsigned dtype that fits, followed by one byte for its width."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{width}").tobytes() + bytes([width])


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Deserialise the output of `_pack`. Null decodes to an empty array."""
    data = packed.as_py() or bytes([1])
    return np.frombuffer(data[:-1], f"<u{data[-1]}").astype(np.int64)


def _to_single_row_list(values: np.ndarray) -> pa.Array:
    return to_list_array(values.ravel(), np.array([0, values.size]))


def _count_contexts(
    tiles_df: DataFrame, shards_df: DataFrame, shard_size: int, n_classes: int
) -> DataFrame:
    """Return one row per shard with its `classes`, sparse context counts and partial `transitions` counts."""

    def aggregate_by_class(batches: Batches) -> Batches:
        for batch in batches:
            sparse_counts = []
            for key_deltas, packed_counts, classes in zip(
                batch["keys"], batch["n"], batch["classes"]
            ):
                keys, counts = _Tally.read(key_deltas, packed_counts)
                word_side_keys, neighbours = _fast_divmod(keys, shard_size)
                sparse_counts.append(
                    _Tally.of(
                        word_side_keys * n_classes + _unpack(classes)[neighbours],
                        counts,
                    )
                )
            yield pa.record_batch({"shard": batch["shard"], **_columns(sparse_counts)})

    def pack_classes(batches: Batches) -> Batches:
        for batch in batches:
            packed = [_pack(classes.values.to_numpy()) for classes in batch["classes"]]
            yield pa.record_batch(
                {"neighbours": batch["shard"], "classes": pa.array(packed, pa.binary())}
            )

    def merge_partial_counts(table: pa.Table) -> pa.Table:
        classes = table["classes"].drop_null()[0].values.to_numpy()
        totals = _Tally.total(table)
        list_columns = {
            "classes": _to_single_row_list(classes),
            "transitions": _to_single_row_list(totals.transitions(classes, n_classes)),
        }
        return pa.table(
            {"shard": [table["shard"][0].as_py()], **list_columns, **_columns([totals])}
        )

    joined_df = tiles_df.join(
        shards_df.mapInArrow(pack_classes, "neighbours long, classes binary").hint(
            "shuffle_hash"
        ),
        "neighbours",
    )
    partials_df = joined_df.mapInArrow(
        aggregate_by_class, f"shard long, {_SPARSE_COUNTS_SCHEMA}"
    ).unionByName(shards_df, allowMissingColumns=True)
    return group_round_robin(partials_df, "shard").applyInArrow(
        merge_partial_counts,
        f"shard long, classes array<int>, transitions array<long>, {_SPARSE_COUNTS_SCHEMA}",
    )


def _sum_transitions(contexts_df: DataFrame, n_classes: int) -> np.ndarray:
    totals = (
        contexts_df.selectExpr("posexplode(transitions) AS (cell, n)")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return totals.sort_by("cell")[1].to_numpy().reshape(n_classes, n_classes)


def _exchange_in_shards(contexts_df: DataFrame, transitions: np.ndarray) -> DataFrame:
    def reassign_classes(batches: Batches) -> Batches:
        for shard, classes, key_deltas, packed_counts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            classes = classes.values.to_numpy()
            contexts, self_loops = _Tally.read(key_deltas, packed_counts).contexts(
                len(classes), len(transitions)
            )
            contexts[classes == BOUNDARY_ID] = self_loops[classes == BOUNDARY_ID] = 0
            new_classes = np.where(
                contexts.any(axis=(1, 2)),
                exchange_word_classes(contexts, self_loops, classes, transitions),
                classes,
            )
            yield pa.record_batch(
                {"shard": [shard.as_py()], "classes": _to_single_row_list(new_classes)}
            )

    return contexts_df.select("shard", "classes", "keys", "n").mapInArrow(
        reassign_classes, "shard long, classes array<int>"
    )
