"""Executor-side encoding of text batches into token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallylake.llm.arrays import lengths_to_offsets, expand_ranges, sums
from tallylake.llm.words import split_words

MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 512
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+"


class Encoder:
    """A caching encoder that matches the tokenizer with the given JSON definition, without adding special tokens.

    If the tokenizer discards whitespace, a text's encoding is the concatenation of its words' encodings,
    so only uncached words are tokenized. If it is also case-insensitive and splits off punctuation, only
    uncached stems (lowercased words without trailing punctuation) are tokenized.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_white_space = self._ids(" a \t\n\v\f\rb ") == self._ids(
            "a"
        ) + self._ids("b")
        self._takes_stems = self._ids("This, THAT.") == self._ids("this , that .")
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._drops_white_space:
            encoded = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )

        words = split_words(texts)
        parts = pa.concat_arrays(
            self._stems_and_marks(words.vocabulary)
        ).dictionary_encode()
        cache_indices = (
            self._learn(parts.dictionary)[parts.indices.to_numpy()]
            .reshape(2, -1)
            .T.ravel()
        )
        vocab_token_ids = self._word_ids[
            expand_ranges(
                lengths_to_offsets(self._lengths)[cache_indices],
                self._lengths[cache_indices],
            )
        ]
        vocab_offsets = lengths_to_offsets(self._lengths[cache_indices])[::2]

        lengths = np.diff(vocab_offsets)[words.codes]
        return vocab_token_ids[
            expand_ranges(vocab_offsets[words.codes], lengths)
        ], lengths_to_offsets(sums(lengths, words.offsets))

    def _stems_and_marks(self, words: pa.Array) -> list[pa.Array]:
        """Split each word into a stem and trailing punctuation (often empty) that together encode to the same ids."""
        is_splittable = pc.and_(
            pc.match_substring_regex(words, f"{_LATIN_WORD_PATTERN}[.,]?$"),
            self._takes_stems,
        )
        stems = pc.if_else(
            is_splittable, pc.ascii_lower(pc.ascii_rtrim(words, ".,")), words
        )
        has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
        return [
            stems,
            pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), ""),
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        cache_indices = (
            pc.index_in(vocabulary, self._words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_alphabetic = pc.match_substring_regex(
            vocabulary.take(cache_misses), f"{_LATIN_WORD_PATTERN}$"
        ).to_numpy(zero_copy_only=False)

        ids, lengths = [self._word_ids], [self._lengths]
        for word_indices, encode_fn in (
            (cache_misses[is_alphabetic], self._encode_simple),
            (cache_misses[~is_alphabetic], self._encode_any),
        ):
            words = vocabulary.take(word_indices).cast(pa.string())
            cache_indices[word_indices] = len(self._words) + np.arange(len(words))
            self._words = pa.concat_arrays([self._words, words])
            for start in range(0, len(words), _WORDS_PER_CALL):
                chunk_ids, chunk_lengths = encode_fn(
                    words[start : start + _WORDS_PER_CALL]
                )
                ids.append(chunk_ids)
                lengths.append(chunk_lengths)
        self._word_ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        return cache_indices

    def _encode_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count per word."""
        encoded = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32), np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )

    def _encode_simple(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words at half the cost of `_encode_any`; fall back to it unless end-of-word tokens delimit them."""
        text = " ".join(words.to_numpy(zero_copy_only=False))
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.diff(word_ends, prepend=0))
            if len(word_ends) == len(words)
            else self._encode_any(words)
        )
