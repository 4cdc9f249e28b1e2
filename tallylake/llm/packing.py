"""Pack tokenized documents into training sequences of multiple context lengths."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallylake.llm import arrays
from tallylake.llm.batches import (
    MEGABYTE,
    Batches,
    to_binary_array,
    flat_bytes,
    split_batches_by_bytes,
)
from tallylake.llm.encoding import Encoder
from tallylake.llm.steps import group_round_robin, select_id_and_utf8_text
from tallylake.llm.tiers import balance_steps, pack_tiers
from tallylake.llm.tokenizer_files import broadcast_tokenizer

# Per-row overhead added to the text size, so that pools stay bounded even when texts are empty.
_ROW_BYTES = 64

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier long, step_id long, rank long, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing and the shape of the training batches."""

    tiers: Sequence[int] = (128, 512, 2048)  # context lengths, in ascending order
    max_gap: int = (
        8  # padding tolerated in a longest-tier sequence to avoid another split
    )
    ranks: int = 8  # data-parallel workers per training step
    pool_bytes: int = (
        4 * MEGABYTE
    )  # approximate bytes of text packed together in one pool

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or self.max_gap < 0
        ):
            raise ValueError("tiers must be ascending, and max_gap not negative")
        if min(self.tiers[0], self.ranks, self.pool_bytes) < 1:
            raise ValueError("tiers, ranks and pool_bytes must be at least 1")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and assign every token to exactly one sequence.

    Documents are chunked at multiples of the longest tier and hash-partitioned into pools of bounded size.
    Each pool is packed with `tiers.pack_tiers`, and its sequences are grouped into balanced training steps.

    Returns one row per piece: `doc_id`, its `start` in the document, its `length`, `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, the sequence's `tier`, `step_id` and `rank`, and the token
    `ids` as little-endian 32-bit integers. Sequence and step ids are unique but not consecutive. The result
    is independent of input order and partitioning; ties are broken by document id.

    Null or empty text yields only the EOS token, and long text spans multiple pools. Duplicate rows are each
    packed once. Null ids are preserved, other columns are ignored, and empty input yields an empty result.
    """
    texts = select_id_and_utf8_text(docs)
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    # Salt the hash with the occurrence number so that duplicate rows are also spread across pools.
    pool_id = F.pmod(
        F.xxhash64("identity", "repeat", "start"),
        F.lit(ceil(total_bytes / config.pool_bytes)),
    )
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    # Use the narrowest dtype that fits the token ids to reduce shuffle size.
    token_dtype = np.min_scalar_type(
        max(eos_id, *Tokenizer.from_str(tokenizer_bc.value).get_vocab().values())
    )
    chunks = _tokenize(
        texts, tokenizer_bc, eos_id, token_dtype, config.tiers[-1]
    ).withColumn("pool", pool_id)

    def pack_group(pool_chunks: pa.Table) -> pa.Table:
        return _pack_pool(pool_chunks, token_dtype, config)

    return group_round_robin(chunks.drop("repeat"), "pool").applyInArrow(
        pack_group, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the `offsets` of its attention boundaries."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    keys = ["sequence_id", "tier", "step_id", "rank"]
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        pieces.groupBy(keys)
        .agg(sorted_pieces)
        .select(*keys, F.col("pieces.offset").alias("offsets"), ids.alias("ids"))
    )


def _tokenize(
    texts: DataFrame,
    tokenizer_bc: Broadcast,
    eos_id: int,
    token_dtype: np.dtype,
    max_length: int,
) -> DataFrame:
    """Tokenize each document and split it into chunks of at most `max_length` tokens."""

    def tokenize_batches(batches: Batches) -> Batches:
        encoder, occurrences = None, Counter()

        def count_occurrence(row_hash: int) -> int:
            occurrences[row_hash] += 1
            return occurrences[row_hash]

        for batch in split_batches_by_bytes(batches, "text", 2 * MEGABYTE):
            encoder = encoder or Encoder(tokenizer_bc.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(token_dtype), offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            row_indices = np.repeat(
                np.arange(len(batch)), -(-doc_lengths // max_length)
            )
            starts = arrays.ranks_in_runs(row_indices) * max_length
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "identity": batch["identity"].take(row_indices),
                    "repeat": np.array(
                        [*map(count_occurrence, batch["identity"].to_pylist())]
                    )[row_indices],
                    "start": starts,
                    "doc_tokens": doc_lengths[row_indices],
                    "ids": to_binary_array(
                        ids,
                        arrays.lengths_to_offsets(
                            np.minimum(doc_lengths[row_indices] - starts, max_length)
                        ),
                    ),
                }
            )

    return texts.withColumn("identity", F.xxhash64("doc_id", "text")).mapInArrow(
        tokenize_batches,
        "doc_id long, identity long, repeat long, start long, doc_tokens long, ids binary",
    )


def _pack_pool(
    chunks: pa.Table, token_dtype: np.dtype, config: PackingConfig
) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "identity", "start")]
    )
    data, byte_offsets = flat_bytes(chunks["ids"].combine_chunks())
    ids = data.view(token_dtype).astype("<u4")
    offsets = byte_offsets // token_dtype.itemsize
    sequences = pack_tiers(np.diff(offsets).tolist(), config.tiers, config.max_gap)

    placements = []
    for sequence_index, (sequence, step, rank) in enumerate(
        balance_steps(sequences, config.tiers[-1], config.ranks)
    ):
        offset = 0
        for piece in sequence.pieces:
            placements.append(
                (*piece, sequence_index, offset, sequence.tier, step, rank)
            )
            offset += piece.length
    (
        lengths,
        row_indices,
        starts,
        sequence_indices,
        sequence_offsets,
        tiers,
        steps,
        ranks,
    ) = np.array(placements).T
    base_id = chunks["pool"][0].as_py() << 32
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(row_indices),
            "start": chunks["start"].to_numpy()[row_indices] + starts,
            "length": lengths,
            "doc_tokens": chunks["doc_tokens"].take(row_indices),
            "sequence_id": base_id + sequence_indices,
            "offset": sequence_offsets,
            "tier": tiers,
            "step_id": base_id + steps,
            "rank": ranks,
            "ids": to_binary_array(
                ids[arrays.expand_ranges(offsets[row_indices] + starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            ),
        }
    )
