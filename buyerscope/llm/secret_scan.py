"""Secret detection and redaction using known patterns, plus entropy for unknown formats."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from buyerscope.llm.workers import map_values

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Fixed-point scale for sums of logarithms, so rounding error does not accumulate along a string.
_ENTROPY_SCALE = 1 << 32


class Span(NamedTuple):
    """The location of a secret as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A known secret format. The matched ``group`` must have at least ``min_length`` characters."""

    kind: str
    regex: re.Pattern
    min_length: int
    group: int = 0


class CharacterClass(NamedTuple):
    """A key alphabet with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

PATTERNS = (
    SecretPattern(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 6, group=2
    ),
    SecretPattern("access", re.compile("AKIA[A-Z0-9]+"), 20),
    SecretPattern("hex", re.compile("[0-9a-f]{24,}"), 24),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_alnum", "0-9A-Za-z", 20, 3.75),
    CharacterClass("entropy_base64", r"0-9A-Za-z+/_\-", 32, 4.3),
)

# High-entropy false positives. Each regex is applied to a candidate with re.search.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[+/_-][0-9]*+)++[0-9]*$",  # words, names and paths
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # Subresource Integrity hashes
    r"(?i:abcdefgh|01234567|example|placeholder)",  # alphabets and documentation placeholders
)


@dataclass(frozen=True)
class SecretScanner:
    """Configurable secret detector. The allow-list applies to entropy findings, not to patterns."""

    patterns: tuple[SecretPattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: str | None) -> list[Span]:
        """Return all findings sorted by start, then by the order of ``patterns`` and ``classes``."""
        findings = [*self._by_pattern(text), *self._by_entropy(text)] if text else []
        return sorted(findings, key=lambda span: span.start)

    def redact(self, text: str | None, mask: str) -> str | None:
        """Replace each finding with ``mask``, merging overlapping spans."""
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], mask]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:] if parts else text

    def _by_pattern(self, text: str) -> Iterator[Span]:
        for kind, regex, min_length, group in self.patterns:
            for match in regex.finditer(text):
                if len(match[group]) >= min_length:
                    yield Span(kind, *match.span())

    def _by_entropy(self, text: str) -> Iterator[Span]:
        for candidate in self._candidates(text):
            seen = set()
            for kind, alphabet, window, min_entropy in self.classes:
                for run in _compile_run_pattern(alphabet, window).finditer(
                    text, *candidate.span()
                ):
                    for start, end in find_high_entropy_spans(
                        run[0], window, min_entropy
                    ):
                        offsets = (run.start() + start, run.start() + end)
                        if offsets not in seen:
                            seen.add(offsets)
                            yield Span(kind, *offsets)

    def _candidates(self, text: str) -> Iterator[re.Match]:
        """Yield runs of key characters that are at least one window long and not allow-listed."""
        if self.classes:
            alphabet = "".join(char_class.alphabet for char_class in self.classes)
            for run in _compile_run_pattern(
                alphabet, min(char_class.window for char_class in self.classes)
            ).finditer(text):
                if not any(re.search(pattern, run[0]) for pattern in self.allow_list):
                    yield run


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the spans that ``scanner`` detects in each row's full text.

    Spans of the same kind never overlap; spans of different kinds may. Null or empty text has no
    spans. Runs in time linear in the text length, without a shuffle. Duplicate rows are preserved,
    and empty input returns no rows. An existing ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets", map_values(text_column, scanner.spans, SPANS_TYPE)
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    text_column: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Mask the spans ``find_secrets`` detects. Keeps all rows; clean or null text is unchanged."""
    masked = map_values(text_column, lambda text: scanner.redact(text, mask), "string")
    return docs.withColumn(text_column, masked)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each full sliding window in order.

    Entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``. Sliding
    the window changes only two counts, so the sum is updated in constant time.
    """
    increments = _entropy_increments(window)
    counts = defaultdict(int)
    total = 0
    for position, incoming_char in enumerate(text):
        if position >= window:
            outgoing_char = text[position - window]
            counts[outgoing_char] -= 1
            total -= increments[counts[outgoing_char]]
        total += increments[counts[incoming_char]]
        counts[incoming_char] += 1
        if position >= window - 1:
            yield math.log2(window) - total / (window * _ENTROPY_SCALE)


def find_high_entropy_spans(
    text: str, window: int, min_entropy: float
) -> list[list[int]]:
    """Merge windows with at least ``min_entropy`` into ``[start, end]`` spans.

    Gaps and margins shorter than one window cannot be scored separately, so they are included.
    """
    spans: list[list[int]] = []
    for start, entropy in enumerate(window_entropies(text, window)):
        if entropy < min_entropy:
            continue
        if spans and start - spans[-1][1] < window:
            spans[-1][1] = start + window
        else:
            spans.append([start if start >= window else 0, start + window])
    if spans and len(text) - spans[-1][1] < window:
        spans[-1][1] = len(text)
    return spans


@cache
def _entropy_increments(window: int) -> list[int]:
    """Precompute the fixed-point increase in ``c * log2(c)`` from each count to the next."""
    terms = [
        round(count * math.log2(count or 1) * _ENTROPY_SCALE)
        for count in range(window + 1)
    ]
    return [next_term - term for term, next_term in zip(terms, terms[1:])]


@cache
def _compile_run_pattern(alphabet: str, min_length: int) -> re.Pattern:
    return re.compile(f"[{alphabet}]{{{min_length},}}")
