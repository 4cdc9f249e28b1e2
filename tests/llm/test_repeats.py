import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm.anchors import RepeatSearch, mark_repeats, winnow
from tallylake.llm.arrays import lengths_to_offsets
from tallylake.llm.batches import flat_bytes
from tallylake.llm.substring_dedup import remove_repeated_passages
from tallylake.llm.suffix_array import build_plcp_array, build_suffix_array
from tallylake.llm.suffix_dedup import remove_repeated_bytes, repeated_suffixes
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    split_words,
)


def brute_force_repeats(rows, split, join, length):
    """Count all sliding windows and yield (doc_id, size, removed count, removed spans, remaining text) per row."""
    sequences = [split(text) for _, text in rows]
    counts = Counter(
        seq[pos : pos + length]
        for seq in sequences
        for pos in range(len(seq) - length + 1)
    )
    for (doc_id, _), seq in zip(rows, sequences):
        removed_mask = np.zeros(len(seq), bool)
        for pos in range(len(seq) - length + 1):
            if counts[seq[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        boundaries = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        yield doc_id, len(seq), int(removed_mask.sum()), spans, join(
            seq[pos] for pos in np.flatnonzero(~removed_mask)
        )


def check_bytes(spark, rows, length, **options):
    result = remove_repeated_bytes(documents(spark, rows), length, **options)
    expected = brute_force_repeats(
        rows, lambda text: (text or "").encode(), bytes, length
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_bytes", "n_removed", "spans", "kept"
    ) == sort_rows(expected)


def check_words(spark, rows, length, **options):
    result = remove_repeated_passages(documents(spark, rows), length, **options)
    expected = brute_force_repeats(
        rows, lambda text: tuple(split_words(text)), " ".join, length
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_removed", "spans", "kept"
    ) == sort_rows(expected)


BYTE_AND_WORD_CASES = pytest.mark.parametrize(
    "check, length", [(check_bytes, 200), (check_words, 35)]
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 97, 255]), max_size=80).map(bytes))
def test_suffix_and_plcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[pos:] for pos in suffix_array]
    assert suffixes == sorted(text[pos:] for pos in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion():
    previous, text = b"b", b"a"
    while len(text) < 2_000:
        previous, text = text, text + previous
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=5), st.integers(1, 6))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, ngram_size
):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchors, _, starts, ends = winnow(
        np.frombuffer(data, np.uint8), offsets, 6, ngram_size
    )
    windows = [
        (pos, anchor)
        for anchor, start, end in zip(anchors, starts, ends)
        for pos in range(start, end - 5)
    ]
    assert [pos for pos, _ in windows] == [
        pos for start, end in zip(offsets, offsets[1:]) for pos in range(start, end - 5)
    ]
    assert len({(data[pos : pos + 6], anchor) for pos, anchor in windows}) == len(
        {data[pos : pos + 6] for pos, _ in windows}
    )


@BYTE_AND_WORD_CASES
def test_sample_and_edge_case_documents_match_brute_force(
    spark, small_dir, check, length
):
    check(spark, read_sample_rows(small_dir) + make_edge_case_rows(), length)


@BYTE_AND_WORD_CASES
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_input_shorter_than_window_is_unchanged(spark, check, length, rows):
    check(spark, rows, length)


@BYTE_AND_WORD_CASES
def test_splitting_skewed_anchors_preserves_result(spark, check, length):
    passage = generate_text("shared", 90)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {replace_random_words(passage, doc_id, doc_id % 3)} {doc_id}",
        )
        for doc_id in range(60)
    ]
    check(spark, rows + rows[:5], length, max_segments_per_anchor=2)


@pytest.mark.parametrize("check, separator", [(check_bytes, ""), (check_words, " ")])
def test_random_repeats_in_binary_alphabet_match_brute_force(spark, check, separator):
    rng = random.Random(1)
    check(
        spark,
        [
            (doc_id, separator.join(rng.choices("ab", k=doc_id)))
            for doc_id in range(120)
        ],
        15,
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    rows = [
        (1, "<abcdefghij>"),
        (2, "(abcdefghij)"),
        (3, "[klmnopqrs]"),
        (4, "{klmnopqrs}"),
        (5, "abcde"),
    ]
    result = remove_repeated_bytes(
        documents(spark, [*rows, (6, "fghij")], partitions=1), min_bytes=10
    )
    assert collect_sorted_rows(result.filter("n_removed > 0"), "doc_id", "kept") == [
        (1, b"<>"),
        (2, b"()"),
    ]


def test_anchor_group_size_is_bounded_with_common_footer_and_duplicate_rows(spark):
    def check_and_search_shard(shard, length):
        assert np.unique(shard.anchors, return_counts=True)[1].max() <= 10
        return repeated_suffixes(shard, length)

    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {generate_text('footer', 50)} {generate_text(-doc_id, 40)}",
        )
        for doc_id in range(200)
    ]
    rows += [(-1, generate_text("repeated", 200))] * 100 + [
        (-2, replace_random_words(generate_text("repeated", 200), 1, 2))
    ]
    marked_df = mark_repeats(
        documents(spark, rows),
        RepeatSearch(200, np.uint8, flat_bytes, check_and_search_shard, 10),
    )
    assert marked_df.filter("repeats IS NOT NULL").count() == len(rows)
