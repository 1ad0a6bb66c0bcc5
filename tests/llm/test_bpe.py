"""Tests for the backtracking BPE encoder and its decoder against the tokenizers library."""

import json
import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buyerscope.llm import queries
from buyerscope.llm.bpe import BytePairCodec, decode_ids, encode_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_texts
from tests.support import assert_same_rows

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(queries.resolve_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(queries.resolve_tokenizer_path(TOKENIZER_FILE)))


def assert_same_encoding(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=400)
@given(st.text() | st.text(" \n'aes=-.0é"))
def test_encodes_arbitrary_text(codec, library, text):
    assert_same_encoding(codec, library, [text])


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(["<|endoftext|>", " ", "\n", "'", "ll", "é"])))
)
def test_encodes_special_tokens_anywhere_in_batch(codec, library, fragment_lists):
    assert_same_encoding(
        codec, library, ["".join(fragments) for fragments in fragment_lists]
    )


def test_encodes_unicode_adjacent_to_letters_and_digits(codec, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000, 7)]
    texts = [f"{chr(cp)}'s a{chr(cp)}1 {chr(cp)}" for cp in code_points]
    assert_same_encoding(codec, library, texts)


def test_encodes_concatenated_tokens_and_very_long_words(codec, library):
    rng = random.Random(0)
    tokens = [library.decode([id_]).strip() for id_ in range(50_000)]
    concatenated = ["".join(rng.choices(tokens, k=4)) for _ in range(20_000)]
    long_words = ["a" * 200_001, "=" * 30_000, "".join(rng.choices("ehnrt", k=100_000))]
    assert_same_encoding(codec, library, concatenated + long_words)


def test_never_emits_token_made_unreachable_by_earlier_merge(tmp_path):
    config = json.loads(queries.resolve_tokenizer_path(TOKENIZER_FILE).read_text())
    merges = [
        ["a", "b"],
        ["b", "c"],
        ["a", "bc"],
        ["a", "a"],
        ["a", "aa"],
        ["aa", "ab"],
    ]
    # The encoder's internal word separator byte must not merge with adjacent words.
    merges += [["c", "ÿ"], ["ÿ", "b"]]
    vocabulary = {
        token: id_ for token, id_ in config["model"]["vocab"].items() if id_ < 256
    }
    vocabulary |= {"".join(merge): 300 - rank for rank, merge in enumerate(merges)}
    config["model"] |= {"vocab": vocabulary, "merges": merges}
    path = tmp_path / "small.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    words = ["".join(letters) for letters in product("abc", repeat=7)]
    assert_same_encoding(BytePairCodec(path), Tokenizer.from_file(str(path)), words)


@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec, library, ids):
    decoded = codec.decode(pa.array([ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(queries.resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_preserves_all_rows(spark, codec):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    actual = decode_ids(
        encode_texts(make_documents_df(spark, rows), codec), codec
    ).collect()
    assert [row.decoded for row in actual] == [text or "" for _, text in rows]


def test_query_digests_match_reference_tokenizer(spark, any_corpus, library):
    expected = []
    for doc_id, text in read_texts(any_corpus).items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    assert_same_rows(queries.token_round_trip(spark, any_corpus).collect(), expected)
