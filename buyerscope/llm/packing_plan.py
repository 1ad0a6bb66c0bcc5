"""Compute a bin packing plan from the histogram of piece lengths.

The histogram has at most ``capacity`` entries regardless of the number of pieces, and each step
handles all sequences of a pattern at once. The plan is therefore global but small and fast to compute.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_COMPLEMENT_SIZES = (1, 2, 3)


class PackingPattern(NamedTuple):
    """A sequence layout, repeated ``sequences`` times.

    ``pieces`` maps each length to its count per sequence, and ``gap`` is the unused capacity.
    """

    pieces: Counter[int]
    sequences: int
    gap: int


class Slot(NamedTuple):
    """The placement of the pieces of one length with ranks in ``[first_rank, end_rank)``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class SumIndex:
    """An index of the available piece lengths and the sums reachable with up to three of them.

    ``_ways[n][total]`` counts the ordered choices of ``n`` available lengths that sum to ``total``.
    The arrays are indexed by sum, so checking whether a gap can be filled takes a single lookup.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.stock = np.zeros(capacity + 1, np.int64)
        self.stock[list(histogram)] = list(histogram.values())
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in _COMPLEMENT_SIZES:
            self._ways.append(
                np.convolve(self._ways[-1], self.stock > 0)[: capacity + 1]
            )

    def exact_fill(self, first_length: int, capacity: int) -> Counter[int] | None:
        """Find available pieces that fill a sequence exactly, starting with one of ``first_length``.

        Greedily adds the longest piece that fits until up to three pieces can fill the remaining gap.
        """
        available = self.stock.copy()
        pieces = Counter()
        gap = capacity
        length = first_length
        while length:
            available[length] -= 1
            pieces[length] += 1
            gap -= length
            for size in (0, *_COMPLEMENT_SIZES):
                if (complement := self._complement(gap, size, available)) is not None:
                    return pieces + Counter(complement)
            length = int(np.flatnonzero(available[:gap]).max(initial=0))
        return None

    def consume(self, pieces: Counter[int]) -> int:
        """Subtract ``pieces`` from ``stock`` as many times as possible and return that count."""
        repeats = min(
            int(self.stock[length]) // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            self.stock[length] -= repeats * count
            if not self.stock[length]:
                self._forget(length)
        return repeats

    def _complement(
        self, gap: int, size: int, available: np.ndarray
    ) -> list[int] | None:
        """Return ``size`` available lengths that sum to ``gap`` and are as balanced as possible.

        Balanced lengths reserve the shortest pieces for small gaps that nothing else can fill.
        """
        if not self._ways[size][gap]:
            return None
        if not size:
            return []
        candidates = np.arange(-(-gap // size), gap + 1)
        for length in candidates[
            (available[candidates] > 0) & (self._ways[size - 1][gap - candidates] > 0)
        ]:
            available[length] -= 1
            complement = self._complement(gap - length, size - 1, available)
            available[length] += 1
            if complement is not None:
                return [int(length), *complement]
        return None

    def _forget(self, length: int) -> None:
        """Remove the choices containing ``length``, using inclusion-exclusion over its positions."""
        for size in reversed(_COMPLEMENT_SIZES):
            for uses in range(1, size + 1):
                totals = self._ways[size][uses * length :]
                totals += (
                    (-1) ** uses
                    * comb(size, uses)
                    * self._ways[size - uses][: len(totals)]
                )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fill sequences exactly where possible, longest pieces first, then pack the rest by best fit."""
    index = SumIndex(histogram, capacity)
    patterns = []
    for length in sorted(histogram, reverse=True):
        while index.stock[length] and (pieces := index.exact_fill(length, capacity)):
            patterns.append(PackingPattern(pieces, index.consume(pieces), gap=0))
    return patterns + best_fit(
        {length: int(index.stock[length]) for length in histogram}, capacity
    )


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack by best-fit decreasing: use the smallest gap that fits, or else start a new sequence."""
    by_gap = attrgetter("gap")
    patterns = [PackingPattern(Counter(), sum(histogram.values()), capacity)]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_pattern = patterns.pop(bisect_left(patterns, length, key=by_gap))
            per_sequence = min(best_pattern.gap // length, count)
            num_filled = min(best_pattern.sequences, count // per_sequence)
            count -= per_sequence * num_filled
            pieces = best_pattern.pieces + Counter({length: per_sequence})
            insort(
                patterns,
                PackingPattern(
                    pieces, num_filled, best_pattern.gap - per_sequence * length
                ),
                key=by_gap,
            )
            if num_remaining := best_pattern.sequences - num_filled:
                insort(
                    patterns, best_pattern._replace(sequences=num_remaining), key=by_gap
                )
    return [pattern for pattern in patterns if pattern.pieces]


def assign_slots(patterns: list[PackingPattern]) -> Iterator[Slot]:
    """Yield slots, assigning sequence ids and per-length piece ranks from 0 in pattern order."""
    ranks, sequence_id = Counter(), 0
    for pieces, num_sequences, _ in patterns:
        offset = 0
        for length, per_sequence in sorted(pieces.items(), reverse=True):
            first_rank = ranks[length]
            ranks[length] += per_sequence * num_sequences
            yield Slot(
                length, first_rank, ranks[length], sequence_id, per_sequence, offset
            )
            offset += per_sequence * length
        sequence_id += num_sequences
