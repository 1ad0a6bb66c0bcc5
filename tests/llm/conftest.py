"""Shared fixtures for corpus datasets."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from buyerscope.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    save_tables,
)
from tests.support import sample_folder

# Synthetic URLs.
URLS = (
    None,
    "",
    "example.com/en/no-scheme",
    "http://example.com",
    "HTTP://WWW.Example.COM/en/x",
    "http://shop.example.com/en/",
    "http://shop.example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com?q=/en/",
    "http://a.net/es/#x/y",
    "http://net/fr/",
    "http://internet/fr/",
    "http://É.example.org:80/a\nb?next=http://example.com/en/",
    "http://casino24.example.org/",
    "http://casino.example.com/de/",
    "http://essex.example.org/free/bonus",
    "http://example.org/cheap%20Pills",
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    rng = random.Random(0)
    base_text = random_text(0, 80)
    shared_line = "A Line That Many Documents Share"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(replace_random_words(base_text, seed, seed % 4) for seed in range(24)),
        *(
            f"{pad}{shared_line}{pad}\n{random_text(-ord(pad), 9)}\n{shared_line.upper()}"
            for pad in " \t\r\xa0"
        ),
        random_text(9, 60_000),
    ]
    vectors = [
        [rng.choice((-0.5, -0.001, 0, 0.3, 1)) for _ in range(3)] for _ in range(600)
    ]
    vectors[50], vectors[100], vectors[7] = None, [1, None, 1], [math.nan, 9, 9]
    vectors[150], vectors[9] = [0, 0, 0], [math.inf, 9, 9]
    payloads = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        random_text(3, 40_000),
    ]
    return save_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (n - 3, text, "en" if n % 3 else None) for n, text in enumerate(texts)
        ],
        embeddings=enumerate(vectors, -50),
        pages=[(n, url, payloads[n % len(payloads)]) for n, url in enumerate(URLS)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return save_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and auto-broadcast so small tables shuffle like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, overrides):
        yield
