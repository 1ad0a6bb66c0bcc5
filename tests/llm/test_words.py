"""Tests for pre-tokenization against the tokenizers library, and for the word token ID cache."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from buyerscope.llm.words import WordCache, split_byte_level_words


@settings(deadline=None, max_examples=600)
@given(
    st.lists(st.text() | st.text(" \n\xa0'srelvS.7é") | st.text("' lre", max_size=4))
)
def test_batch_split_matches_per_text_pre_tokenization(texts):
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    expected = [[text[start:end] for _, (start, end) in split(text)] for text in texts]
    assert split_byte_level_words(texts).to_pylist() == expected


def collect_encoded_words(cache, batches):
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return words.cast(pa.binary())

    for texts in batches:
        encoded = cache.encode(pa.array(texts, pa.list_(pa.string())), encode_words)
        assert encoded.to_pylist() == ["".join(words).encode() for words in texts]
    return cache_misses


def test_cache_encodes_each_word_once():
    batches = [[["a", "bb", "a"], []], [], [["c", "bb"], ["a", "c"]]]
    assert collect_encoded_words(WordCache(), batches) == ["a", "bb", "c"]


def test_full_cache_evicts_words_without_changing_ids():
    batches = [
        [[f"w{n}" for n in range(start, start + 30)]] for start in range(0, 200, 10)
    ] * 2
    cache_misses = collect_encoded_words(WordCache(max_bytes=600), batches)
    assert len(cache_misses) > len(set(cache_misses))
