"""Tests for tokenization, chunking and sequence packing."""

import math
import zlib
from collections import Counter, defaultdict
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buyerscope.frames import create_local_df
from buyerscope.llm import queries
from buyerscope.llm.packing import pack_pieces
from buyerscope.llm.packing_plan import best_fit, plan_packing
from buyerscope.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_texts,
    with_colliding_columns,
)
from tests.support import assert_same_rows

TOKENIZER_FILE = "word_bpe_49k.json"
HISTOGRAMS = st.dictionaries(st.integers(1, 60), st.integers(1, 9), max_size=25)


def count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


def assert_gapless(rows, capacity):
    """Assert that sequences are contiguous and within capacity, and return their count."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values(), default=0) <= capacity and sorted(lengths) == [
        *range(len(lengths))
    ]
    return len(lengths)


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_uses_every_piece_once(histogram):
    used = Counter()
    for pieces, num_sequences, gap in plan_packing(histogram, 60):
        assert num_sequences > 0 and 0 <= gap == 60 - sum(pieces.elements())
        used.update({length: count * num_sequences for length, count in pieces.items()})
    assert used == histogram


@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    gaps = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        gaps += [60] * all(gap < length for gap in gaps)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    planned = [
        pattern.gap
        for pattern in best_fit(histogram, 60)
        for _ in range(pattern.sequences)
    ]
    assert sorted(planned) == sorted(gaps)


def test_single_pair_and_triple_complements_beat_best_fit():
    count = 10**12
    histogram = {
        70: count,
        30: count,
        51: count,
        26: count,
        23: count,
        43: count,
        19: 3 * count,
    }
    patterns = plan_packing(histogram, 100)
    assert [sorted(pattern.pieces.elements()) for pattern in patterns] == [
        [30, 70],
        [23, 26, 51],
        [19, 19, 19, 43],
    ]
    assert (
        count_sequences(patterns)
        == 3 * count
        < count_sequences(best_fit(histogram, 100))
    )


def test_complement_requires_enough_available_pieces():
    assert [pattern.gap for pattern in plan_packing({60: 1, 20: 1}, 100)] == [20]


@pytest.fixture(scope="module")
def encoders():
    path = queries.resolve_tokenizer_path(TOKENIZER_FILE)
    return [TextEncoder(path, end_id=1, by_word=by_word) for by_word in (True, False)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text(" \n'sStTΣé<|>=1.,İ") | st.text("jJ<=. \u030c\u0338"))
)
def test_encoding_by_word_matches_full_text_encoding(encoders, texts):
    by_word, by_text = (
        encoder.encode(pa.array([*texts, *EDGE_CASE_TEXTS])) for encoder in encoders
    )
    assert by_word == by_text


def test_encoding_by_word_matches_for_letters_accents_and_punctuation(encoders):
    letters = [chr(cp) for cp in range(0xD800) if chr(cp).isalpha()]
    accented = [
        f"{base}{chr(mark)}." for base in ascii_letters for mark in range(0x300, 0x370)
    ]
    suffixed = [
        f"It{first}{second}S" for first in punctuation for second in ("", *punctuation)
    ]
    for texts in (letters, accented, suffixed):
        by_word, by_text = (encoder.encode(pa.array(texts)) for encoder in encoders)
        assert by_word == by_text


def test_query_matches_reference_tokenizer_and_packs_near_optimally(spark, any_corpus):
    tokenizer = Tokenizer.from_file(str(queries.resolve_tokenizer_path(TOKENIZER_FILE)))
    expected = []
    for doc_id, text in read_texts(any_corpus).items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    actual = queries.packed_pieces(spark, any_corpus).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert (
        assert_gapless(actual, 4096)
        <= math.ceil(sum(row.length for row in actual) / 4096) + 1
    )


def test_packs_pieces_with_tied_lengths_and_duplicate_or_null_ids(
    spark, many_partitions
):
    rows = [(n % 500 or None, 0, 3 if n % 3 else 4) for n in range(1500)]
    pieces_df = with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, piece int, length long")
    )
    actual = pack_pieces(pieces_df, 10).collect()
    assert len(actual) == 1500 and assert_gapless(actual, 10) == 500


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = make_documents_df(
        spark, [(1, random_text(1, 3000)), (2, "twice"), (2, "twice"), (None, None)]
    )
    placements_df = queries.place_documents(docs)
    sequences = {
        row.sequence_id: row
        for row in queries.fill_sequences(placements_df, docs).collect()
    }
    for piece in placements_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.documents[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert (
            zlib.crc32(sequence.ids[4 * piece.offset :][: 4 * piece.length])
            == piece.ids_crc32
        )
