"""Task-local bin packing of token segments into sequences of several context lengths (tiers).

Based on Yao et al., "Hierarchical Balance Packing" (2025). Packing depends only on segment lengths.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

_LENGTH = attrgetter("length")
_GAP = attrgetter("gap")


class Piece(NamedTuple):
    """A contiguous segment of tokens from one input row."""

    length: int
    row: int
    start: int = 0

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder."""
        return self._replace(length=length), Piece(
            self.length - length, self.row, self.start + length
        )


@dataclass
class Window:
    """A context window being packed, with capacity for `tier` tokens, of which `gap` are unused."""

    tier: int
    gap: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, segment: Piece) -> None:
        """Append a segment. The caller must ensure that it fits."""
        self.pieces.append(segment)
        self.gap -= segment.length

    def attention_cost(self) -> int:
        """Estimate the self-attention cost as the sum of squared segment lengths."""
        return sum(segment.length**2 for segment in self.pieces)


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int], max_gap: int
) -> list[Window]:
    """Pack rows into windows. `tiers` must be ascending, and no row may be longer than the last tier.

    Each row is assigned to the smallest tier that fits it. Starting with the longest tier, rows are packed
    best-fit, gaps are filled with whole rows from shorter tiers, and any remaining gaps are filled with
    segments split from the tier's emptiest windows. The longest tier may keep gaps of up to `max_gap`. All
    other windows are completely full, except for at most one in the shortest tier.
    """
    pending = sorted(Piece(length, row) for row, length in enumerate(lengths))
    packed = []
    for tier, shorter_tier in reversed(list(zip(tiers, [0, *tiers]))):
        tier_start = bisect_right(pending, shorter_tier, key=_LENGTH)
        windows = _pack_best_fit(pending[tier_start:], tier)
        del pending[tier_start:]
        _fill_gaps(windows, pending)
        closed_windows, leftovers = _consolidate_windows(
            windows, max_gap if tier == tiers[-1] else 0
        )
        packed += closed_windows
        if shorter_tier:
            pending = sorted(
                [
                    *pending,
                    *(
                        part
                        for segment in leftovers
                        for part in _split_piece(segment, shorter_tier)
                    ),
                ]
            )
        else:
            packed += _pack_best_fit(sorted(leftovers), tier)
    return packed


def _pack_best_fit(segments: Sequence[Piece], tier: int) -> list[Window]:
    """Pack segments using best-fit decreasing. The input must be sorted by ascending length."""
    windows: list[Window] = []
    for segment in reversed(segments):
        index = bisect_left(windows, segment.length, key=_GAP)
        window = windows.pop(index) if index < len(windows) else Window(tier, tier)
        window.add(segment)
        insort(windows, window, key=_GAP)
    return windows


def _fill_gaps(windows: Sequence[Window], pending: list[Piece]) -> None:
    """Greedily move the longest segments that fit from the sorted `pending` list into each window."""
    for window in windows:
        while n_candidates := bisect_right(pending, window.gap, key=_LENGTH):
            window.add(pending.pop(n_candidates - 1))


def _consolidate_windows(
    windows: Sequence[Window], max_gap: int
) -> tuple[list[Window], list[Piece]]:
    """Fill gaps with segments from the emptiest windows. The leftover segments total less than one window."""
    closed_windows = [window for window in windows if window.gap <= max_gap]
    open_windows = sorted(
        (window for window in windows if window.gap > max_gap), key=_GAP
    )
    unassigned: list[Piece] = []
    while open_windows:
        window = open_windows.pop(0)
        while window.gap > max_gap:
            if not unassigned and not open_windows:
                return closed_windows, window.pieces
            unassigned = unassigned or open_windows.pop().pieces
            segment = unassigned.pop()
            if segment.length > window.gap:
                segment, remainder = segment.cut(window.gap)
                unassigned.append(remainder)
            window.add(segment)
        closed_windows.append(window)
    return closed_windows, unassigned


def _split_piece(segment: Piece, max_length: int) -> Iterator[Piece]:
    while segment.length > max_length:
        part, segment = segment.cut(max_length)
        yield part
    yield segment


def balance_steps(
    windows: Sequence[Window], tokens_per_rank: int, n_ranks: int
) -> Iterator[tuple[Window, int, int]]:
    """Assign each window to a training step and a data-parallel rank.

    A step contains windows of the same tier and similar attention cost, with `tokens_per_rank` tokens per
    rank. Ranks are assigned in zigzag order to balance the load and avoid stragglers.
    """
    step = -1
    for tier in sorted({window.tier for window in windows}, reverse=True):
        tier_windows = sorted(
            (window for window in windows if window.tier == tier),
            key=Window.attention_cost,
        )
        for index, window in enumerate(reversed(tier_windows)):
            step += index % (n_ranks * (tokens_per_rank // tier)) == 0
            round_index, rank = divmod(index, n_ranks)
            yield window, step, n_ranks - 1 - rank if round_index % 2 else rank
