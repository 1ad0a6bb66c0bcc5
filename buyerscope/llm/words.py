"""Vectorized pre-tokenization of texts into words, and a cache of token ids per distinct word."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from buyerscope.llm.workers import lengths_to_offsets

ID_BYTES = 4
ID_TYPE = "<u4"

# English contraction suffixes that byte-level tokenizers keep attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
# One sample per character class: whitespace, letter, digit and other.
_CHAR_CLASS_SAMPLES = "\ta1!"
_BLANK, _UNKNOWN = 0, -1

_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_CACHE_CHUNKS = 1024


class WordCache:
    """Cache of token ids by word, limited to about ``max_bytes``. Each call scans the full cache."""

    def __init__(self, max_bytes: int = 48 << 20) -> None:
        self._max_bytes = max_bytes
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(
        self, texts: pa.ListArray, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return packed token ids per word list; ``encode_fn`` gets only distinct cache misses."""
        words = texts.values.dictionary_encode()
        ids = self._look_up(words.dictionary, encode_fn).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(texts.offsets, ids), b"")

    def _look_up(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        indices = pc.index_in(self._known["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_words = words.filter(is_miss)
        new_ids = encode_fn(new_words)
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(indices.is_valid()).chunks, new_ids]
        )

        chunks = self._known.to_batches()
        if self._known.nbytes > self._max_bytes or len(chunks) > _CACHE_CHUNKS:
            # Evict the newer half, since frequent words tend to be cached first.
            chunks = chunks[: len(chunks) // 2]
        self._known = pa.Table.from_batches(
            [*chunks, pa.record_batch([new_words, new_ids], _CACHE_SCHEMA)]
        )
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )


def pack_ids_by_word(ids: np.ndarray, word_ends: np.ndarray) -> pa.Array:
    """Pack a flat array of 32-bit ids into one byte string per word, given the end offsets."""
    offsets = (np.insert(word_ends, 0, 0) * ID_BYTES).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(word_ends), [None, *map(pa.py_buffer, (offsets, ids))]
    )


def split_byte_level_words(texts: Sequence[str]) -> pa.ListArray:
    """Split each text into words as a byte-level pre-tokenizer does; no token spans two words.

    A word is a contraction suffix, or a run of one character class with an optional leading space.
    A whitespace run excludes its last character when more text follows.
    """
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_start = _word_starts(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
    )
    data = f"{joined} ".encode()
    is_start_byte = np.zeros(len(data), bool)
    is_start_byte[np.frombuffer(data, np.uint8) >> 6 != 0b10] = is_start
    offsets = np.flatnonzero(is_start_byte).astype(np.int32)
    buffers = [None, *map(pa.py_buffer, (offsets, data))]
    words = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(np.flatnonzero(is_start), text_offsets), words
    )


def _word_starts(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of word starts and the end position, for texts joined at ``text_offsets``."""
    char_classes = _classify_code_points(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    is_start = is_boundary.copy()
    class_changes = char_classes[1:] != char_classes[:-1]
    is_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_start[:-2] |= class_changes & (char_classes[:-1] == _BLANK) & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the tokenizer's regex, as engines differ on newer characters."""
    table = _char_class_table()
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[table[code_points] == _UNKNOWN]).tolist():
        table[code_point] = [
            len(pre_tokenize(sample + chr(code_point)))
            for sample in _CHAR_CLASS_SAMPLES
        ].index(1)
    return table[code_points]


@cache
def _char_class_table() -> np.ndarray:
    return np.full(sys.maxunicode + 1, _UNKNOWN, np.int8)
