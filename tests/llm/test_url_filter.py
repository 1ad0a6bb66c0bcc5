"""Tests for URL filtering by rules and vocabulary, using fictitious URLs."""

import pytest

from buyerscope.frames import create_local_df
from buyerscope.llm.url_filter import Vocabulary, classify_urls
from tests.llm.corpora import with_colliding_columns

RULES = {"org/safe": "allow", "b.org/": "block", "a.b.org/": "allow", "org/x/": "allow"}
VERDICT_CASES = [
    ("http://casino24.test/", None, "block"),
    ("http://occasinos.test/", None, "allow"),
    ("http://adult.test/adult/adult", None, "allow"),
    ("http://free.test/bonus", None, "allow"),
    ("http://cheap.test/?q=%50ills", None, "block"),
    ("http://c.org/safe/casino", "org/safe", "allow"),
    ("http://WWW.B.org/", "b.org/", "block"),
    ("http://b.org/x/", "b.org/", "block"),
    ("http://a.b.org/casino", "a.b.org/", "allow"),
    ("http://ab.org/", None, "allow"),
    ("http://b.org", None, "allow"),
    ("b.org/casino", None, "block"),
    (f"http://long.test/{'a/' * 200_000}casino", None, "block"),
    (None, None, "allow"),
    (None, None, "allow"),
]


def test_rules_override_vocabulary_and_terms_require_boundaries(spark):
    pages_df = with_colliding_columns(
        create_local_df(spark, [row[:1] for row in VERDICT_CASES], "url string")
    )
    assert (
        classify_urls(pages_df, RULES).select("url", "rule", "verdict").collect()
        == VERDICT_CASES
    )


def test_overlapping_terms_and_phrases_are_all_counted():
    vocabulary = Vocabulary(strict=("b",), soft={"a-b": 1.5, "b-c": 2, "c": 1})
    assert vocabulary.hits("A-b-cd/b-c") == (["b"], ["a-b", "b-c", "c"], 4.5)
    assert Vocabulary(strict=(), soft={}).hits("a") == ([], [], 0)


@pytest.mark.parametrize(
    "rules", [{"org": "allow"}, {"/x": "block"}, {"org/": "maybe"}]
)
def test_rejects_malformed_rules(spark, rules):
    with pytest.raises(ValueError, match="HOST/PATH"):
        classify_urls(create_local_df(spark, [], "url string"), rules)
