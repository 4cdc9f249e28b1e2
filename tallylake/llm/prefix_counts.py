"""Count the byte-level BPE tokens in every prefix of a text using dynamic programming.

Removing the last token of an encoding leaves the encoding of the shorter text. So among the tokens that
end at a given position, exactly one is compatible with the last token of the preceding prefix, and

    count[end] = count[end - length of that token] + 1.

Tokens never cross the boundaries of the pieces produced by pre-tokenization, so the result for each
distinct piece is computed once and cached.
"""

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

# The regex that byte-level pre-tokenizers use to split text into pieces.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Prefixes ending mid-contraction or after several spaces are pre-tokenized differently from the full text.
_UNSTABLE_SPLIT_PATTERN = re.compile(r"[\s'](?:(?<=')[rvl]|(?<!')\s(?=[\S\x1c-\x1f]))")
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u0377]")

# A piece's cache weight grows by one per `CHARS_PER_PIECE` characters, so long pieces cannot exhaust memory.
CACHED_PIECES, CHARS_PER_PIECE = 500_000, 32
MAX_CACHED_PAIRS = 500_000


class _BoundedCache(dict):
    """Cache that computes values on a miss and evicts all entries when it reaches capacity."""

    def __init__(
        self, compute: Callable, capacity: int, weigher: Callable = lambda key: 1
    ) -> None:
        self.compute = compute
        self.capacity = capacity
        self.weigh = weigher
        self.weight = 0

    def __missing__(self, key):
        if self.weight >= self.capacity:
            self.clear()
            self.weight = 0
        self.weight += self.weigh(key)
        value = self[key] = self.compute(key)
        return value


def validate_byte_level_tokenizer(config: dict) -> None:
    """Raise ValueError unless the tokenizer is plain byte-level BPE, as counts would otherwise be incorrect."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")


class PrefixCounter:
    """Computes prefix token counts from a tokenizer's JSON definition. Each special token counts as one."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        validate_byte_level_tokenizer(config)
        # Rank tokens in creation order: single bytes first, then merges.
        alphabet = sorted(ByteLevel.alphabet())
        ranks = {symbol: rank for rank, symbol in enumerate(alphabet)}
        self._merged: dict[tuple[int, int], int] = {}
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merged[ranks[left], ranks[right]] = ranks.setdefault(
                left + right, len(ranks)
            )
        self._halves = {token: pair for pair, token in reversed(self._merged.items())}

        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token, (rank, len(token)))
        self._endings.make_automaton()
        # In the vocabulary, printable bytes map to themselves and the rest map to code points above 255.
        remapped_symbols = iter(symbol for symbol in alphabet if ord(symbol) > 255)
        self._letters = [
            chr(byte) if chr(byte) in ranks else next(remapped_symbols)
            for byte in range(256)
        ]

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._piece_steps = _BoundedCache(
            self._solve, CACHED_PIECES, lambda piece: 1 + len(piece) // CHARS_PER_PIECE
        )
        self._can_follow = _BoundedCache(self._stay_apart, MAX_CACHED_PAIRS)

    def counts(self, text: str) -> np.ndarray:
        """Return an array whose entry `i` is the token count of `text[:i]` encoded on its own."""
        counts = np.zeros(len(text) + 1, np.int32)
        offset = 0
        parts = self._special.split(text)
        for plain_text, special_token in zip(parts[::2], [*parts[1::2], ""]):
            # An incomplete special token is encoded as ordinary text.
            segment = plain_text + special_token[:-1]
            counts[offset : offset + len(segment) + 1] = counts[
                offset
            ] + self._plain_counts(segment)
            offset += len(plain_text) + len(special_token)
            counts[offset] = counts[offset - len(special_token)] + bool(special_token)
        return counts

    def _plain_counts(self, text: str) -> np.ndarray:
        pieces = _pretokenize(text)
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(self._steps(pieces), dtype=np.int32, out=counts[1:])
        ends = [match.end() for match in _UNSTABLE_SPLIT_PATTERN.finditer(text)]
        if ends:
            piece_offsets = np.fromiter(
                accumulate(map(len, pieces), initial=0), np.int64
            )
            starts = piece_offsets[
                np.searchsorted(piece_offsets, np.array(ends) - 2, side="right") - 1
            ]
            tail_counts = [
                self._steps(_pretokenize(text[start:end])).sum()
                for start, end in zip(starts, ends)
            ]
            counts[ends] = counts[starts] + tail_counts
        return counts

    def _steps(self, pieces: list[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._piece_steps.__getitem__, pieces)), np.int16
        )

    def _solve(self, piece: str) -> bytes:
        """Return the token count delta for each character of a piece, packed as int16."""
        symbols = piece.encode().decode("latin-1").translate(self._letters)
        last_tokens, counts, can_follow, next_index = [0], [0], self._can_follow, 0
        for end_index, (token, length) in self._endings.iter(symbols):
            if end_index == next_index:
                start = end_index + 1 - length
                if not start or can_follow[last_tokens[start] << 32 | token]:
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
                    next_index += 1
        if len(symbols) > len(piece):
            counts = [
                counts[offset]
                for offset in accumulate(map(len, map(str.encode, piece)), initial=0)
            ]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _stay_apart(self, packed_pair: int) -> bool:
        """Check whether the concatenation of two tokens encodes back to the same two tokens.

        Undoes their merges in reverse rank order. The sub-tokens on either side of the boundary must
        never be able to merge with each other before one of them is consumed by its own merge.
        """
        left, right = divmod(packed_pair, 1 << 32)
        rank_limit = no_merge_rank = float("inf")
        while self._merged.get((left, right), no_merge_rank) >= rank_limit:
            if max(left, right) not in self._halves:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Merges of equal rank apply left to right, so the one across the boundary takes priority.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


def _pretokenize(text: str) -> list[str]:
    # Regex engines disagree on characters newer than their Unicode tables, so fall back to `ByteLevel` for those.
    if text.isascii() or all(
        unicodedata.category(char) != "Cn"
        for char in set(_NON_LATIN_PATTERN.findall(text))
    ):
        return _PRETOKENIZE_PATTERN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]
