"""Count-based text quality signals for any language that separates words with spaces."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.llm.arrays import offsets_to_sequence_ids, sums
from tallylake.llm.batches import MEGABYTE, byte_lengths, flatten_lists, slice_by_bytes
from tallylake.llm.words import Words, split_words

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that belong to markup rather than prose",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that occurs more than once",
    "n_lines": "lines with a word",
    "n_finished_lines": "lines that end like a sentence",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words of letters alone, but for ordinary punctuation",
    "n_short_words": "plain words of up to three letters, which are mostly function words",
    "n_capital_words": "words with several capitals and no small letter",
    "n_sentence_ends": "words that end a sentence",
    "n_top_word": "occurrences of the most frequent word",
}

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…。]["'”’»)]*\s*$"""
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_plain_words": r"""^["'“‘«(¿¡]?\pL[\pL\pM'’-]*["'”’»)]?[.,;:!?]?["”»)]?$""",
    "n_short_words": r"^\pL{1,3}[.,;:!?]?$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_sentence_ends": _SENTENCE_END_PATTERN,
}


def compute_text_signals(text: Column) -> Column:
    """Return a struct of all `SIGNALS`, computed over the full text. All are 0 for a null or blank text."""

    def compute_signals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_signals(texts[rows])
                for rows in slice_by_bytes(texts, 2 * MEGABYTE)
            ]
        )

    return F.arrow_udf(compute_signals, ", ".join(f"{name} long" for name in SIGNALS))(
        text
    )


def _compute_batch_signals(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )

    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        **_count_lines(texts),
        **_count_repetitions(words),
    }
    for name, pattern in _WORD_PATTERNS.items():
        counts[name] = sum_per_text(pc.match_substring_regex(words.vocabulary, pattern))
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], list(SIGNALS))


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    is_duplicate = pd.Index(
        offsets_to_sequence_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    ends_sentence = pc.match_substring_regex(lines, _SENTENCE_END_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return {
        "n_lines": sums(has_word, offsets),
        "n_dup_lines": sums(has_word & is_duplicate, offsets),
        "n_finished_lines": sums(ends_sentence, offsets),
    }


def _count_repetitions(words: Words) -> dict[str, np.ndarray]:
    text_ids = offsets_to_sequence_ids(words.offsets)
    unigram_ids = _dictionary_encode_pairs(text_ids, words.codes)
    top_word_counts = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(top_word_counts, text_ids, np.bincount(unigram_ids)[unigram_ids])

    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = unigram_ids[starts]
    for offset in (1, 2):
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = _dictionary_encode_pairs(
            ngram_ids[is_repeated], words.codes[starts + offset]
        )
    in_repeated_trigram = np.zeros(len(text_ids), bool)
    in_repeated_trigram[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)
    ] = True
    return {
        "n_top_word": top_word_counts,
        "n_repeat_words": sums(in_repeated_trigram, words.offsets),
    }


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
