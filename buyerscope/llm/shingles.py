"""Word shingling, Jaccard similarity and MinHash signatures."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

Count = TypeVar("Count", int, np.ndarray, Column)

VALUE_BYTES = 2

# Odd golden-ratio multipliers that propagate a change in any bit to the high bits.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased.
    A shorter text forms a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def shingles(self, text: bytes | None) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a UTF-8 text."""
        words = _split_words(text)
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def links(self, text: bytes | None, other_text: bytes | None) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""
        shingles = self.shingles(text)
        other_shingles = self.shingles(other_text)
        n_shared = len(shingles & other_shingles)
        return n_shared > 0 and self.is_reached(
            n_shared, len(shingles) + len(other_shingles)
        )

    def hashes(self, text: bytes | None) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles, in ascending order."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, _split_words(text)), np.uint64)
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for start in range(width):
            hashes = (hashes ^ hashes >> 32) * _MIX_64 + word_hashes[
                start : start + len(hashes)
            ]
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def is_reached(self, n_shared: Count, size_sum: Count) -> Count:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * n_shared >= self.percent * (size_sum - n_shared)

    def slack(self, size: Count, n_unshared: Count) -> Count:
        """Return a set's threshold margin when the other set lacks ``n_unshared`` of its shingles.

        Two sets meet the threshold if and only if the sum of their slacks is non-negative.
        """
        return (100 - self.percent) * size - (100 + self.percent) * n_unshared


def minhash_signature(hashes: np.ndarray, length: int) -> bytes:
    """Return the MinHash signature of a non-empty set: 16 bits for each of ``length`` permutations.

    Two signatures agree at each position with probability equal to the sets' Jaccard similarity.
    """
    high_bits = (hashes >> 32).astype(np.uint32)
    multipliers = _multipliers(length)
    batch_minima = [
        (multipliers * high_bits[start : start + _SHINGLES_PER_STEP]).min(axis=1)
        for start in range(0, len(high_bits), _SHINGLES_PER_STEP)
    ]
    return (np.minimum.reduce(batch_minima) * _MIX_32 >> 16).astype(">u2").tobytes()


def _split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


@cache
def _multipliers(length: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers; each permutes the 32-bit integers."""
    return (
        np.frombuffer(hashlib.shake_128(b"minhash").digest(4 * length), "<u4")[:, None]
        | 1
    )
