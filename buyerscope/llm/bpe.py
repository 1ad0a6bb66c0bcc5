"""Backtracking byte-level BPE, equivalent to standard BPE without applying merges one by one.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's bytes in isolation yields the same two tokens. The encoder therefore takes the
longest match at each position and falls back to shorter ones while the pair is incompatible.
Dead-end positions are never revisited, so runtime is linear even for a million-byte word.
Each distinct word is encoded once and cached.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from buyerscope.llm.words import (
    ID_TYPE,
    WordCache,
    split_byte_level_words,
    pack_ids_by_word,
)
from buyerscope.llm.workers import (
    bounded_slices,
    unpack_token_ids,
    map_slices,
    lengths_to_offsets,
)

# This byte never occurs in UTF-8, so it can delimit words that are encoded in one batch.
_SEPARATOR = 0xFF
_NO_TOKEN = -1
_MAX_PAIRS = 400_000
_RUN_BYTES = 1 << 17
# Each slice requires a scan of the word cache, so slices are larger here than elsewhere.
_SLICE_BYTES = 8 << 20


class BytePairCodec:
    """Byte-level BPE encoder and decoder, loaded from a ``tokenizers`` JSON file.

    Tokens are represented internally by *rank*: the byte value, or 256 plus the token's merge index.
    The file's truncation and padding settings are ignored, and no special tokens are added.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        alphabet = _build_byte_alphabet()
        token_to_rank = {char: rank for rank, char in enumerate(alphabet)}
        self._tokens = [chr(byte) for byte in range(256)]
        self._halves = [(_NO_TOKEN, _NO_TOKEN)] * 256
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left + right in token_to_rank
                or left not in token_to_rank
                or right not in token_to_rank
            ):
                raise ValueError(
                    "every merge must make a new token out of two earlier ones"
                )
            token_to_rank[left + right] = len(self._tokens)
            self._halves.append((token_to_rank[left], token_to_rank[right]))
            self._tokens.append(
                self._tokens[token_to_rank[left]] + self._tokens[token_to_rank[right]]
            )
        self._merges = {
            pair: rank
            for rank, pair in enumerate(self._halves)
            if rank >= 256 and chr(_SEPARATOR) not in self._tokens[rank]
        }
        self._ids = np.array(
            [config["model"]["vocab"][token] for token in token_to_rank], ID_TYPE
        )
        self._memo = WordCache()
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Nulls yield empty lists; special tokens map to their ids."""
        split_texts = [
            self._added_splitter.split(text or "") for text in texts.to_pylist()
        ]
        words = split_byte_level_words(
            [part for parts in split_texts for part in parts[::2]]
        )
        encoded = iter(self._memo.encode(words, self._encode_words).to_pylist())
        for parts in split_texts:
            parts[::2] = [next(encoded) for _ in parts[::2]]
            parts[1::2] = [
                struct.pack("<i", self._added[token]) for token in parts[1::2]
            ]
        return unpack_token_ids([b"".join(parts) for parts in split_texts])

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD.

        Null and unknown ids are skipped, and a null list decodes to an empty string.
        """
        data, offsets = self._offset_table
        unknown_id = len(offsets) - 2
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        vocab = pa.Array.from_buffers(
            pa.large_binary(),
            unknown_id + 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        _, token_offsets, token_bytes = vocab.take(ids).buffers()
        sequence_offsets = lengths_to_offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        bounds = np.frombuffer(token_offsets, np.int64)[sequence_offsets].tolist()
        texts = [
            str(token_bytes[start:end], "utf-8", "replace")
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning both the token ids and the decoded text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = map(
            self._encode_run, bounded_slices(words.cast(pa.binary()), _RUN_BYTES)
        )
        return pa.chunked_array(list(chunks), pa.binary()).combine_chunks()

    def _encode_run(self, words: pa.Array) -> pa.Array:
        data = bytes([_SEPARATOR]).join([*words.to_numpy(False), b""])
        ranks = np.array(self._backtrack(self._longest_tokens(data)))
        word_ends = np.flatnonzero(ranks == _SEPARATOR) - np.arange(len(words))
        return pack_ids_by_word(self._ids[ranks[ranks != _SEPARATOR]], word_ends)

    def _longest_tokens(self, data: bytes) -> list[int]:
        """Return the longest token starting at each byte, followed by a ``_NO_TOKEN`` sentinel."""
        # A match's end in the reversed input is its start in the original. Among matches with the
        # same end position, the automaton reports the longest first.
        matches = chain.from_iterable(
            self._automaton.iter(data[::-1].decode("latin-1"))
        )
        ends, ranks = np.fromiter(matches, np.int32).reshape(-1, 2).T
        return [*ranks[np.diff(ends, prepend=-1) > 0][::-1].tolist(), _NO_TOKEN]

    def _backtrack(self, longest_matches: list[int]) -> list[int]:
        """Find the unique token sequence in which all adjacent pairs are compatible."""
        lengths = self._lengths
        prefix_ranks = self._shorter
        compatible = self._compatible
        stack = [_SEPARATOR]
        dead_ends = bytearray(len(longest_matches))
        vocab_size = len(lengths)
        pos = 0
        end = len(longest_matches) - 1
        token = longest_matches[0]
        while pos < end:
            if token == _NO_TOKEN:
                dead_ends[pos] = True
                pos -= lengths[stack[-1]]
                token = prefix_ranks[stack.pop()]
                continue
            next_pos = pos + lengths[token]
            if dead_ends[next_pos] or not compatible[stack[-1] * vocab_size + token]:
                token = prefix_ranks[token]
            else:
                stack.append(token)
                pos, token = next_pos, longest_matches[next_pos]
        return stack[1:]

    def _stay_apart(self, pair: tuple[int, int], until: float = math.inf) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes the merges along the boundary in reverse order, checking at each step whether the
        adjacent subtokens would have been merged earlier.
        """
        left, right = pair
        while self._merges.get((left, right), math.inf) >= until:
            if max(left, right) < 256:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                # When occurrences of the same merge overlap, the leftmost takes precedence.
                until, right = right + 1, self._halves[right][0]
        return False

    @cached_property
    def _lengths(self) -> list[int]:
        return [len(token) for token in self._tokens]

    @cached_property
    def _compatible(self) -> _PairCache:
        """Pair compatibility cache, populated lazily because there are billions of pairs."""
        return _PairCache(self._stay_apart, len(self._tokens))

    @cached_property
    def _reachable(self) -> dict[str, int]:
        """Mapping of token bytes to rank, excluding tokens always preempted by an earlier merge."""
        ranks = set(range(256))
        for pair, rank in self._merges.items():
            if ranks.issuperset(pair) and self._stay_apart(pair, until=rank):
                ranks.add(rank)
        return {self._tokens[rank]: rank for rank in ranks}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self._reachable.items():
            automaton.add_word(token[::-1], rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> list[int]:
        """For each token, the rank of its longest proper prefix that is a reachable token."""
        reachable = self._reachable

        def find_longest_prefix(token: str) -> int:
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            return next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _NO_TOKEN,
            )

        return [find_longest_prefix(token) for token in self._tokens]

    @cached_property
    def _added_splitter(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _offset_table(self) -> tuple[bytes, np.ndarray]:
        """Concatenated token bytes and offsets by id, plus a final empty entry for unknown ids."""
        id_to_bytes = dict(
            zip(self._ids.tolist(), (token.encode("latin-1") for token in self._tokens))
        )
        id_to_bytes |= {id_: token.encode() for token, id_ in self._added.items()}
        token_bytes = [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        return b"".join(token_bytes), lengths_to_offsets(
            [len(token) for token in token_bytes]
        )


def encode_texts(
    df: DataFrame, codec: BytePairCodec, *, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each row's full text.

    Null or empty text yields an empty array. There is no shuffle: duplicate rows are preserved and
    empty input gives empty output. As in ``decode_ids`` and ``round_trip``, an existing column with
    the output name is overwritten.
    """
    ids = _apply_codec(df, codec, BytePairCodec.encode, text_column, "array<int>")
    return df.withColumn("ids", ids)


def decode_ids(
    df: DataFrame, codec: BytePairCodec, *, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ids; see ``BytePairCodec.decode``."""
    decoded = _apply_codec(df, codec, BytePairCodec.decode, ids_column, "string")
    return df.withColumn("decoded", decoded)


def round_trip(
    df: DataFrame, codec: BytePairCodec, *, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding a ``tokens`` struct with ``ids`` and ``decoded``."""
    return_type = "ids array<int>, decoded string"
    tokens = _apply_codec(df, codec, BytePairCodec.round_trip, text_column, return_type)
    return df.withColumn("tokens", tokens)


def _apply_codec(
    df: DataFrame, codec: BytePairCodec, method: Callable, column: str, return_type: str
) -> Column:
    # The broadcast is vocabulary-sized. Workers reuse the codec and its caches across tasks.
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    return map_slices(
        column,
        lambda values: method(broadcast_codec.value, values),
        return_type,
        _SLICE_BYTES,
    )


class _PairCache(dict):
    """Cache of rank-pair compatibility, keyed by ``left * count + right`` and cleared when full."""

    def __init__(
        self, predicate: Callable[[tuple[int, int]], bool], count: int
    ) -> None:
        self._judge, self._count = predicate, count

    def __missing__(self, key: int) -> bool:
        if len(self) >= _MAX_PAIRS:
            self.clear()
        return self.setdefault(key, self._judge(divmod(key, self._count)))


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table: visible bytes map to Latin-1, the rest to U+0100 onwards."""
    extra_code_points = iter(range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else chr(next(extra_code_points))
        for char in chars
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
