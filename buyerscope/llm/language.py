"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector *binds* its letter vectors
by rotating each by its position and multiplying them. A profile *bundles* n-gram vectors by summing
them. Unrelated n-grams are nearly orthogonal, so the cosine similarity of two profiles approximates
that of their n-gram statistics, while a profile has a small fixed size for any script and any text.

Each n-gram is weighted by the rounded square root of its count, so that frequent words and repeated
phrases do not dominate. Vectors are stored as packed bits, so multiplication is XOR.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.workers import bounded_slices, map_partitions, map_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_LETTER_BITS = 21
_GRAM_LETTERS = 3
_SPACE = ord(" ")
_SUMS_PER_BYTE = 255
_GRAMS_PER_STEP = 1 << 15
_PREDICTION_SCHEMA = "lang string, score double"


@dataclass(frozen=True)
class Hyperspace:
    """A space of random letter vectors. Cosine noise is about ``1 / sqrt(dimensions)``."""

    dimensions: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")

    def profile(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum the vectors of distinct n-grams, each weighted by the square root of its count."""
        weights = np.rint(np.sqrt(counts)).astype(np.int64)
        bit_sums = np.zeros(self.dimensions, np.int64)
        for start in range(0, len(ngrams), _GRAMS_PER_STEP):
            chunk = slice(start, start + _GRAMS_PER_STEP)
            bit_sums += _weighted_bit_sums(self.bind(ngrams[chunk]), weights[chunk])
        return weights.sum() - 2 * bit_sums

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one row of packed bits per n-gram; a set bit represents -1."""
        shifts = _LETTER_BITS * np.arange(_GRAM_LETTERS)[:, None]
        letters, letter_indices = np.unique(
            (ngrams >> shifts) % (1 << _LETTER_BITS), return_inverse=True
        )
        packed = b"".join(
            map(partial(_letter_bits, self.seed, self.dimensions), letters.tolist())
        )
        letter_vectors = np.frombuffer(packed, np.uint8).reshape(
            len(letters), self.dimensions // 8
        )
        ngram_vectors = letter_vectors[letter_indices[0]]
        for position in range(1, _GRAM_LETTERS):
            ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[
                letter_indices[position]
            ]
        return ngram_vectors


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A classifier with one unit-length prototype vector per language, sorted by language name."""

    space: Hyperspace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the nearest language and its cosine similarity in [0, 1], breaking ties by name."""
        profile = self.space.profile(*count_trigrams(text or "")).astype(float)
        if not self.languages or not profile.any():
            return UNDETERMINED, 0.0
        scores = np.einsum("ld,d->l", self.prototypes, profile) / np.sqrt(
            np.square(profile).sum()
        )
        return self.languages[scores.argmax()], min(max(float(scores.max()), 0.0), 1.0)


def fit_languages(
    docs: DataFrame,
    space: Hyperspace = Hyperspace(),
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit one prototype per label from all labelled rows whose text contains a letter.

    Duplicate rows each count. N-grams are counted per task, summed by Spark and bundled on the
    executors, so only the prototypes are collected. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` labels. Returns a model with no languages if there are no usable rows.
    """
    labelled = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    ).filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = (
        map_partitions(
            labelled, _count_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    build_profiles = partial(_build_language_profiles, space)
    rows = (
        map_partitions(
            counts, build_profiles, "lang string, dimension long, value long"
        )
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "profile"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} holds more than {MAX_LANGUAGES} different labels"
        )
    profiles = np.array([row.profile for row in rows], float).reshape(
        -1, space.dimensions
    )
    prototypes = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    return LanguageModel(space, tuple(row.lang for row in rows), prototypes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``language`` struct column of ``lang`` and ``score``, predicted from the full text.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. No shuffle is needed. Duplicate rows are preserved, and empty input returns no
    rows. An existing ``language`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = zip(*map(broadcast_model.value.predict, texts.to_pylist()))
        return pa.StructArray.from_arrays(
            [pa.array(languages), pa.array(scores)], ["lang", "score"]
        )

    return docs.withColumn(
        "language", map_slices(text_column, predict, _PREDICTION_SCHEMA)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    wanted: tuple[str, ...] | None = None,
    min_score: float = 0.05,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in a ``wanted`` language, unchanged. Defaults to all of the model's languages.

    Texts with no letters or a score below ``min_score`` are dropped. The default threshold is three
    times the noise level, which rejects text in an unknown script but accepts a few known words.
    If the model has no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    wrapped_docs = docs.select(
        F.struct("*").alias("doc"), F.col(text_column).alias("text")
    )
    allowed_langs = [lang for lang in wanted or model.languages if lang != UNDETERMINED]
    return (
        identify_languages(wrapped_docs, model)
        .filter(
            F.col("language.lang").isin(allowed_langs)
            & (F.col("language.score") >= min_score)
        )
        .select("doc.*")
    )


def count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the character trigrams of lower-cased words, each padded with a space at both ends.

    A word is a run of letters. Each trigram is encoded as three code points packed into one integer.
    """
    codepoints = _case_folding_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    ngrams = (
        codepoints[:-2]
        | codepoints[1:-1] << _LETTER_BITS
        | codepoints[2:] << 2 * _LETTER_BITS
    )
    return np.unique(ngrams[codepoints[1:-1] != _SPACE], return_counts=True)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _split_by_language(batches):
        ngrams, counts = count_trigrams(" ".join(rows["text"].to_pylist()))
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
        )


def _build_language_profiles(
    space: Hyperspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dimensions = np.arange(space.dimensions)
    for lang, rows in _split_by_language(batches):
        profile = space.profile(rows["gram"].to_numpy(), rows["count"].to_numpy())
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(profile)),
                "dimension": dimensions,
                "value": profile,
            }
        )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for rows in bounded_slices(batch):
            for lang in rows["lang"].unique():
                yield lang, rows.filter(pc.equal(rows["lang"], lang))


def _weighted_bit_sums(packed: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of packed bit rows in uint8 arithmetic, one weight bit at a time."""
    sums = np.zeros(packed.shape[1] * 8, np.int64)
    for bit_index in reversed(range(int(weights.max()).bit_length())):
        sums *= 2
        rows = packed[(weights >> bit_index) % 2 == 1]
        for start in range(0, len(rows), _SUMS_PER_BYTE):
            bits = np.unpackbits(rows[start : start + _SUMS_PER_BYTE], axis=1)
            sums += bits.sum(axis=0, dtype=np.uint8)
    return sums


@cache
def _letter_bits(seed: int, dimensions: int, letter: int) -> bytes:
    return hashlib.shake_128(f"{seed} {letter}".encode()).digest(dimensions // 8)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and all else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else _SPACE for c in characters], np.uint32
    )
