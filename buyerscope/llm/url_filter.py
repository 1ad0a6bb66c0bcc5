"""URL classification using allow and block rules, with weighted term matching as a fallback."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.text import ascii_lower
from buyerscope.llm.workers import map_values

ALLOW, BLOCK = "allow", "block"

# Terms that are sufficient on their own to flag an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are harmless alone, weighted by how strongly they indicate such a site or spam.
SOFT_TERMS = {
    "ads": 2,
    "adult": 3,
    "bet": 2,
    "bets": 3,
    "betting": 3,
    "bonus": 1,
    "cheap": 1,
    "crack": 2,
    "dating": 2,
    "escort": 3,
    "farm": 1,
    "free": 1,
    "jackpot": 3,
    "loans": 2,
    "nude": 3,
    "payday": 2,
    "pills": 3,
    "poker": 3,
    "sex": 3,
    "slots": 2,
    "spam": 3,
    "torrent": 2,
    "track": 2,
    "webcam": 1,
    "win": 1,
    "x": 1,
}

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase terms and thresholds used to block URLs.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft
    terms with a total weight of at least ``min_soft_weight``.
    """

    strict: tuple[str, ...] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 4

    def hits(self, url: str | None) -> tuple[list[str], list[str], float]:
        """Return the URL's distinct strict terms, distinct soft terms and total soft term weight.

        The URL is percent-decoded and lowercased. A term matches only if it has no adjacent letter,
        so ``essex`` does not match ``sex`` but ``casino24`` matches ``casino``.
        """
        padded = f" {unquote(url or '').lower()} "
        matches = self._automaton.iter(padded) if self.strict or self.soft else ()
        matched_terms = {
            term
            for end, term in matches
            if not padded[end - len(term)].isalpha() and not padded[end + 1].isalpha()
        }
        soft_terms = sorted(matched_terms - self._strict)
        return (
            sorted(matched_terms & self._strict),
            soft_terms,
            float(sum(self.soft[term] for term in soft_terms)),
        )

    @cached_property
    def _strict(self) -> frozenset[str]:
        return frozenset(self.strict)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: Vocabulary = Vocabulary(),
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and vocabulary ``hits`` columns.

    ``rules`` maps a lowercase host and path prefix, such as ``example.com/en/``, to ``allow``
    or ``block``. Rules also match subdomains. The longest matching rule takes precedence, with ties
    broken by the longer host. If none matches, ``rule`` is null and the vocabulary is used instead.

    A URL that is null or lacks ``://`` has an empty host and path, so it matches no rule. Rows are
    classified independently, regardless of length and without a shuffle. Duplicate rows are
    preserved, and empty input returns no rows. Existing columns with these names are overwritten.
    """
    url = F.coalesce(url_column, F.lit(""))
    parsed = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            "hits": map_values(url, vocabulary.hits, _HITS_SCHEMA),
        }
    )
    meets_soft_thresholds = (F.size("hits.soft_terms") >= vocabulary.min_soft_terms) & (
        F.col("hits.soft_weight") >= vocabulary.min_soft_weight
    )
    term_verdict = F.when(
        (F.size("hits.strict_terms") > 0) | meets_soft_thresholds, BLOCK
    ).otherwise(ALLOW)
    matched_rule = _best_rule(rules or {}, F.col("host"), F.col("path"))
    return parsed.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], term_verdict),
        }
    )


def _best_rule(rules: Mapping[str, str], host: Column, path: Column) -> Column:
    """Return the longest matching rule and its verdict as a struct, or null if none matches."""
    dotted_host = F.concat(F.lit("."), host)
    cases = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.find("/"))):
        rule_host, slash, rule_path = rule.partition("/")
        if not rule_host or not slash or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"{rule!r} must read HOST/PATH and map to {ALLOW!r} or {BLOCK!r}"
            )
        is_match = dotted_host.endswith(f".{rule_host}") & path.startswith(
            slash + rule_path
        )
        outcome = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        cases.append(F.when(is_match, outcome))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))
