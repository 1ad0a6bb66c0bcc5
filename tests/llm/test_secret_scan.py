"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import math
import random
import string
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerscope.llm import queries
from buyerscope.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    save_tables,
    read_texts,
)

ACCESS_KEY = "AKIA" + "Q" * 16
HEX_SECRET = "9f3c07be51d2a864c1e09b7d"
UNLABELLED_SECRET = "q8Zr2LwX0vNc5TgH7yKb3PdM"


@given(st.text("abcd", max_size=60), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(text, window):
    counts = [
        Counter(text[start : start + window]) for start in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in c.values()) for c in counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 My_Api_Key\" : 'abcdef'", [("assign", 5, 23)]),
        ("passwd=abcde token\t=abcdef ſecret=abcdef toKen=abcdef", []),
        ("secret:token:abcdef", []),
        (f"{ACCESS_KEY} {ACCESS_KEY[:-1]}", [("access", 0, 20)]),
        (f"{'ab' * 12} {'a' * 23}", [("hex", 0, 24)]),
        (
            f"token={HEX_SECRET}",
            [("assign", 0, 30), ("hex", 6, 30), ("entropy_hex", 6, 30)],
        ),
        (f"see {HEX_SECRET.upper()}.", [("entropy_hex", 4, 28)]),
        (f"see {UNLABELLED_SECRET}.", [("entropy_alnum", 4, 28)]),
    ],
)
def test_scanner_returns_expected_spans(text, expected):
    assert SecretScanner().spans(text) == expected


@pytest.mark.parametrize(
    "harmless",
    [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/how-vexingly-quick-daft-zebras-jump-2024",
        "9081726354192837465501928374"[:23],
        string.ascii_letters + string.digits,
        f"sha256-{UNLABELLED_SECRET}",
        f"{UNLABELLED_SECRET}EXAMPLE",
    ],
)
def test_allow_list_suppresses_high_entropy_false_positives(harmless):
    assert SecretScanner(allow_list=()).spans(harmless) and not SecretScanner().spans(
        harmless
    )


def test_detects_random_keys_in_full_and_inside_long_strings():
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    assert (
        sum(SecretScanner().redact(f"a {key} b", "*") == "a * b" for key in keys) >= 490
    )
    [(_, start, end), *_] = SecretScanner().spans(
        f"{'z' * 100_000}{UNLABELLED_SECRET}{'z' * 100_000}"
    )
    assert 99_980 < start <= 100_000 and 100_024 <= end < 100_044


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    clean = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(0, 50_000)]
    docs = make_documents_df(
        spark,
        [(None, text) for text in [f"é token={HEX_SECRET} and {ACCESS_KEY}!", *clean]],
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        "é [REDACTED] and [REDACTED]!",
        *clean,
    ]
    assert not any(row.secrets for row in find_secrets(redacted_df).collect())


def test_query_digest_covers_only_pattern_findings(spark, tmp_path):
    input_dir = save_tables(
        tmp_path, documents=[(1, f"{ACCESS_KEY} token={HEX_SECRET}"), (2, None)]
    )
    pattern_spans = "access:0:20,assign:21:51,hex:27:51"
    assert queries.secret_findings(spark, input_dir).collect() == [
        (
            1,
            1,
            1,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy_hex:27:51",
        ),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_entropy_detection_does_not_flag_plain_prose(spark, any_corpus):
    findings = queries.secret_findings(spark, any_corpus).collect()
    assert sorted(row.doc_id for row in findings) == sorted(read_texts(any_corpus))
    assert all(row.n_assign + row.n_access + row.n_hex for row in findings if row.spans)
