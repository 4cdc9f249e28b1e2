"""Exact document token counts and truncation to token budgets."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.arrays import lengths_to_offsets
from tallylake.llm.batches import (
    Batches,
    byte_lengths,
    split_batches_by_bytes,
    to_list_array,
)
from tallylake.llm.prefix_counts import PrefixCounter, validate_byte_level_tokenizer
from tallylake.llm.steps import select_id_and_utf8_text, use_small_batches
from tallylake.llm.tokenizer_files import broadcast_tokenizer


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    budgets: Sequence[int] = (),
    keep_prefix_counts: bool = False,
) -> DataFrame:
    """Count the tokens in every prefix of each text, and derive truncation points without re-encoding.

    Returns one row per input row with `doc_id`, `n_bytes`, `n_tokens` and `fitting_chars`, which holds the
    length in code points of the longest prefix within each of the `budgets`. A longer prefix can have
    fewer tokens, so this may differ from the end of the last in-budget token of the fully encoded text.
    With `keep_prefix_counts`, the counts are also returned as `prefix_counts`, indexed by prefix length.

    The tokenizer must be a byte-level BPE. No special tokens are added, and one that appears in a text
    counts as a single token. Null text is treated as empty, and long texts are counted in full. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_bc = _validate_and_broadcast_tokenizer(
        docs_df.sparkSession, tokenizer_file, budgets
    )

    def count_batches(batches: Batches) -> Batches:
        counter = None
        for batch in split_batches_by_bytes(batches, "text"):
            counter = counter or PrefixCounter(tokenizer_bc.value)
            prefix_counts = [counter.counts(text) for text in batch["text"].to_pylist()]
            cutoffs = [
                [_longest_prefix_within_budget(counts, budget) for budget in budgets]
                for counts in prefix_counts
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": byte_lengths(batch["text"]),
                "n_tokens": np.array(
                    [counts[-1] for counts in prefix_counts], np.int64
                ),
                "fitting_chars": pa.array(cutoffs, pa.list_(pa.int64())),
            }
            if keep_prefix_counts:
                columns["prefix_counts"] = to_list_array(
                    np.concatenate(prefix_counts),
                    lengths_to_offsets([*map(len, prefix_counts)]),
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, n_bytes long, n_tokens long, fitting_chars array<long>"
    return select_id_and_utf8_text(docs_df).mapInArrow(
        count_batches, schema + ", prefix_counts array<int>" * keep_prefix_counts
    )


def truncate_to_budget(
    docs_df: DataFrame, tokenizer_file: str, budget: int
) -> DataFrame:
    """Truncate each text to its longest prefix of at most `budget` tokens, keeping all rows and columns.

    Unlike decoding the first tokens, this never splits a character, and the result stays within budget
    when re-encoded. Null texts, empty texts and texts already within budget are unchanged.
    """
    tokenizer_bc = _validate_and_broadcast_tokenizer(
        docs_df.sparkSession, tokenizer_file, [budget]
    )
    use_small_batches(docs_df.sparkSession)

    def truncate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(tokenizer_bc.value)
        for texts in batches:
            truncated = [
                text
                and text[: _longest_prefix_within_budget(counter.counts(text), budget)]
                for text in texts.to_pylist()
            ]
            yield pa.array(truncated, pa.string())

    return docs_df.withColumn(
        "text",
        F.arrow_udf(truncate, "string")(
            F.make_valid_utf8(F.col("text").cast("string"))
        ),
    )


def fitting_chars(prefix_counts: Column, budget: Column) -> Column:
    """Compute the longest in-budget prefix length from stored `prefix_counts`, without a Python UDF.

    The budget may vary by row, e.g. the tokens left after a prompt. A null or negative budget returns null.
    """
    return F.array_max(
        F.transform(
            prefix_counts, lambda n_tokens, n_chars: F.when(n_tokens <= budget, n_chars)
        )
    )


def _validate_and_broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str, budgets: Sequence[int]
) -> Broadcast:
    if min(budgets, default=0) < 0:
        raise ValueError("a budget cannot be negative")
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)
    validate_byte_level_tokenizer(json.loads(tokenizer_bc.value))
    return tokenizer_bc


def _longest_prefix_within_budget(prefix_counts: np.ndarray, budget: int) -> int:
    return np.flatnonzero(prefix_counts <= budget)[-1]
