"""Whitespace tokenization. A word is a maximal run of characters other than space and ASCII 9 to 13."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.llm.arrays import lengths_to_offsets, sums
from tallylake.llm.batches import byte_lengths, flatten_lists

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so expensive operations run once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word occurrence
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and each text's offset into it. Null texts have no words."""
    parts, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = byte_lengths(parts) > 0
    return parts.filter(is_word), lengths_to_offsets(sums(is_word, offsets))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words and dictionary-encode them."""
    words, offsets = flatten_words(texts)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
