"""Text tokenization with the ``tokenizers`` library, and chunking of the resulting token ids."""

from __future__ import annotations

import re
import string
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buyerscope.llm.words import ID_BYTES, ID_TYPE, WordCache, pack_ids_by_word
from buyerscope.llm.workers import map_slices

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_WORDS_PER_CALL = 256
# Each slice requires a scan of the word cache, so use larger slices than the default.
_SLICE_BYTES = 8 << 20


class TextEncoder:
    """Encodes text using a tokenizer file, without truncation, padding or added special tokens.

    ``by_word`` encodes each distinct word once and caches the result, producing the same ids
    several times faster. It requires a tokenizer that lowercases, discards whitespace, splits
    letters from punctuation and uses an end-of-word suffix.
    """

    def __init__(self, path: str | Path, *, end_id: int, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._by_word = by_word
        self._memo = WordCache()
        if by_word:
            if not (
                suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None)
            ):
                raise ValueError(f"{path} does not mark the ends of words")
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._ends_word = np.array([token.endswith(suffix) for token in tokens])
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            token_patterns = (
                re.escape(token.content.lower()) for token in added_tokens
            )
            self._delicate = "|".join([r"\pM", *token_patterns])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by ``end_id``, as little-endian 32-bit integers."""
        texts = texts.fill_null("").cast(pa.string())
        ids = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(self._simplified(texts))
        return self._memo.encode(words, self._encode_new)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        word_array = words.to_numpy(False)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(False)
        alpha_indices = np.flatnonzero(is_alpha)
        non_alpha_indices = np.flatnonzero(~is_alpha)
        encoded_batches = [
            *map(
                self._encode_plain_words,
                batched(word_array[alpha_indices], _WORDS_PER_CALL),
            ),
            *map(
                self._encode_words,
                batched(word_array[non_alpha_indices], _WORDS_PER_CALL),
            ),
        ]
        ids = pa.chunked_array(encoded_batches, pa.binary()).combine_chunks()
        return ids.take(np.argsort(np.concatenate([alpha_indices, non_alpha_indices])))

    def _encode_plain_words(self, words: tuple[str, ...]) -> pa.Array:
        """Encode alphabetic words as one string, then split the ids after end-of-word tokens."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            pack_ids_by_word(ids, ends)
            if len(ends) == len(words)
            else self._encode_words(words)
        )

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), side="right")
        return pack_ids_by_word(np.array(encoding.ids, ID_TYPE), ends)

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Lowercase A-Z and split off punctuation to improve cache hits without changing ids."""
        # The tokenizer matches added tokens and composes accents before lowercasing, so leave
        # texts containing added tokens or combining marks unchanged.
        lowercased = pc.ascii_lower(texts)
        skip_normalization = pc.match_substring_regex(lowercased, self._delicate)
        return pc.if_else(skip_normalization, texts, _separate_punctuation(lowercased))


def tokenize_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    max_length: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text and split it into pieces of ``max_length`` ids; the last may be shorter.

    Returns the document id, zero-based ``piece`` index, ``start`` offset within the document,
    ``length`` and binary ``ids``. Null or empty text produces one piece containing only the end id.
    All rows are encoded, including duplicates and rows with a null id. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    # The broadcast size depends only on the vocabulary. Workers reuse the encoder, and therefore
    # its word cache, across tasks.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    all_ids = map_slices(
        text_column,
        lambda texts: broadcast_encoder.value.encode(texts),
        "binary",
        _SLICE_BYTES,
    )
    piece_bytes = max_length * ID_BYTES
    pieces = F.transform(
        F.sequence(F.lit(1), F.octet_length("all_ids"), F.lit(piece_bytes)),
        lambda first_byte: F.substring("all_ids", first_byte, piece_bytes),
    )
    return (
        docs.select(id_column, all_ids.alias("all_ids"))
        .select(id_column, F.posexplode_outer(pieces).alias("piece", "ids"))
        .select(
            id_column,
            "piece",
            (F.col("piece").cast("long") * max_length).alias("start"),
            F.expr(f"octet_length(ids) div {ID_BYTES}").alias("length"),
            "ids",
        )
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each punctuation mark that directly follows a letter a-z."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[: offsets[-1]]
    punct_indices = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    insert_indices = punct_indices[
        (data[punct_indices - 1] >= ord("a")) & (data[punct_indices - 1] <= ord("z"))
    ]
    new_offsets = offsets + np.searchsorted(insert_indices, offsets).astype(np.int32)
    buffers = map(
        pa.py_buffer, (new_offsets, np.insert(data, insert_indices, ord(" ")))
    )
    return pa.Array.from_buffers(pa.string(), len(texts), [None, *buffers])
