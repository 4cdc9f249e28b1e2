import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm.encoding import Encoder
from tallylake.llm.packing import PackingConfig, assemble_sequences, pack_documents
from tallylake.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from tallylake.llm.tiers import pack_tiers
from tallylake.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
)


def encode_documents(rows, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == lengths[piece.sequence_id]
            < piece.offset + piece.length
            <= piece.tier
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


@given(st.lists(st.integers(1, 64)), st.integers(0, 3))
def test_packs_each_token_once_with_at_most_one_underfilled_window(lengths, max_gap):
    windows = pack_tiers(lengths, (4, 16, 64), max_gap)
    packed_positions = [
        (row, start + i)
        for window in windows
        for length, row, start in window.pieces
        for i in range(length)
    ]
    assert sorted(packed_positions) == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]
    assert all(
        window.tier - sum(piece.length for piece in window.pieces) == window.gap >= 0
        for window in windows
    )
    assert [
        window.tier for window in windows if window.gap > max_gap * (window.tier == 64)
    ] in ([], [4])


def test_short_rows_fill_long_windows_before_falling_back_to_own_tier():
    windows = pack_tiers([50, 14, 9, 7], (16, 64), max_gap=0)
    assert [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ] == [
        (64, [50, 14]),
        (16, [9, 7]),
    ]


def test_query_covers_each_document_with_under_one_percent_padding(spark, medium_dir):
    token_ids_by_doc = dict(encode_documents(read_sample_rows(medium_dir)))
    pieces = packed_pieces(spark, medium_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    padded_total = sum(
        length if length.bit_count() == 1 else 2048
        for length in get_sequence_lengths(pieces).values()
    )
    assert padded_total < 1.01 * packed_counts.total()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_edge_case_rows_round_trip_through_sequences(spark, name):
    rows = make_edge_case_rows() + [
        (20, "A<|endoftext|>b <|ENDOFTEXT|> ΟΔΟΣ e\u0301 \u0301 it's")
    ]
    pieces = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        1,
        PackingConfig(pool_bytes=50_000),
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces).collect()
    }
    pieces = pieces.collect()
    assert get_sequence_lengths(pieces) == {
        sequence_id: len(token_ids) for sequence_id, token_ids in sequences.items()
    }
    unpacked = Counter(
        (piece.doc_id, piece.start + i, sequences[piece.sequence_id][piece.offset + i])
        for piece in pieces
        for i in range(piece.length)
    )
    assert unpacked == Counter(
        (doc_id, *token)
        for doc_id, token_ids in encode_documents(rows, name)
        for token in enumerate(token_ids)
    )


def test_steps_are_balanced_across_ranks_and_independent_of_partitioning(spark):
    rows = [(i, generate_text(i, 2 + i % 7 + 30 * (i % 5 == 0))) for i in range(1_500)]
    config = PackingConfig(tiers=(64, 256), max_gap=0, ranks=4)
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = pack_documents(documents(spark, rows), tokenizer_path, 1, config)
    repacked_df = pack_documents(
        documents(spark, rows[::-1], partitions=2), tokenizer_path, 1, config
    )
    assert collect_sorted_rows(pieces_df, *pieces_df.columns) == collect_sorted_rows(
        repacked_df, *pieces_df.columns
    )

    token_counts = defaultdict(Counter)
    costs = defaultdict(Counter)
    tiers_by_step = defaultdict(set)
    for piece in pieces_df.collect():
        token_counts[piece.step_id][piece.rank] += piece.length
        costs[piece.step_id][piece.rank] += piece.length**2
        tiers_by_step[piece.step_id].add(piece.tier)
    full_steps = [
        step for step in token_counts if list(token_counts[step].values()) == [256] * 4
    ]
    assert {frozenset(tiers) for tiers in tiers_by_step.values()} == {
        frozenset([64]),
        frozenset([256]),
    }
    assert len(full_steps) >= len(token_counts) - 3
    assert (
        np.median(
            [
                max(costs[step].values()) / min(costs[step].values())
                for step in full_steps
            ]
        )
        < 1.1
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    docs_df = documents(spark, [(1, generate_text(1, 100))] * 300)
    pieces_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        1,
        PackingConfig(pool_bytes=30_000),
    )
    assert pieces_df.selectExpr("shiftright(sequence_id, 32)").distinct().count() >= 5


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
        ).count()
        == 0
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.text("aBsÉßÿ.,'7 \n", max_size=20) | st.text(max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ] == expected
