from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallylake.llm import prefix_counts
from tallylake.llm.prefix_counts import PrefixCounter
from tallylake.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from tallylake.llm.token_counts import count_tokens, fitting_chars, truncate_to_budget
from tallylake.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
)

FRAGMENTS = [
    *" \n\t'lrvesa0.-=é😀\u00a0\u0085\x1c\u0558",
    "  ",
    "'ll",
    " the",
    "ation",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokens_in():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(
        Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )


@settings(deadline=None, max_examples=1_500)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
    | st.text(max_size=20)
)
def test_prefix_counts_match_tokenizing_each_prefix(counter, tokens_in, text):
    assert counter.counts(text).tolist() == [
        tokens_in(text[:end]) for end in range(len(text) + 1)
    ]


@pytest.mark.parametrize("unit", ["a", "-", "=", ".", "0", " ", "\n", "ab", "ÃÂ", "語"])
def test_prefix_counts_match_tokenizer_for_repeated_patterns(counter, tokens_in, unit):
    text = unit * 140
    assert counter.counts(text).tolist() == [
        tokens_in(text[:end]) for end in range(len(text) + 1)
    ]


def test_document_token_counts_match_tokenizer(spark, medium_dir, tokens_in):
    counts = [
        (doc_id, len(text.encode()), tokens_in(text))
        for doc_id, text in read_sample_rows(medium_dir)
    ]
    result = collect_sorted_rows(
        document_token_counts(spark, medium_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert result == sort_rows((*row, row[-1] > 512) for row in counts)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_edge_case_token_counts_match_tokenizer(spark, tokens_in, rows):
    result = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert collect_sorted_rows(result, "doc_id", "n_tokens") == sort_rows(
        (doc_id, tokens_in(text)) for doc_id, text in rows
    )


def test_finds_longest_prefix_within_each_token_budget(spark, tokens_in):
    text = generate_text(12, 40)
    budgets = [0, 1, 17, 60, 10_000]
    docs = documents(spark, [(1, text)])
    [row] = count_tokens(
        docs,
        resolve_tokenizer_path(COUNTING_TOKENIZER),
        budgets,
        keep_prefix_counts=True,
    ).collect()
    counts = [tokens_in(text[:end]) for end in range(len(text) + 1)]
    assert row.prefix_counts == counts
    assert row.fitting_chars == [
        max(end for end, n in enumerate(counts) if n <= budget) for budget in budgets
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows() + [(20, "😀" * 9)], []])
def test_truncation_keeps_longest_prefix_within_budget_and_preserves_schema(
    spark, tokens_in, rows
):
    def brute_force_truncate(text):
        return text and max(
            (text[:end] for end in range(300) if tokens_in(text[:end]) <= 7), key=len
        )

    docs = documents(spark, rows)
    truncated_df = truncate_to_budget(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER), 7
    )
    assert truncated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(truncated_df, "doc_id", "text") == sort_rows(
        (doc_id, brute_force_truncate(text)) for doc_id, text in rows
    )


def test_stored_prefix_counts_support_per_row_budgets(spark):
    docs = documents(
        spark, [(budget, "one two three") for budget in (None, -1, 0, 2, 9)]
    )
    counts_df = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER), keep_prefix_counts=True
    )
    prefix_lengths = collect_sorted_rows(
        counts_df, "doc_id", fitting_chars(F.col("prefix_counts"), F.col("doc_id"))
    )
    assert dict(prefix_lengths) == {None: None, -1: None, 0: 0, 2: 7, 9: 13}


def test_cache_size_stays_bounded_for_long_pieces(monkeypatch, tokens_in):
    monkeypatch.setattr(prefix_counts, "CACHED_PIECES", 100)
    counter = PrefixCounter(
        Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    for length in range(1_000, 1_030):
        assert counter.counts("語" * length)[-1] == tokens_in("語" * length)
        assert sum(map(len, counter._piece_steps)) < 5_000


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER))
