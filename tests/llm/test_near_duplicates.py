"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from buyerscope.frames import create_local_df
from buyerscope.llm import crowds, joins, near_duplicates
from buyerscope.llm.components import connected_components
from buyerscope.llm.lsh_forest import LSHForest
from buyerscope.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from buyerscope.llm.shingles import JaccardSimilarity, minhash_signature
from tests.llm.corpora import make_documents_df, replace_random_words, random_text


def brute_force_similar_pairs(texts, size=5, threshold_percent=80):
    words = [text.split() for text in texts]
    shingles = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))}
        for w in words
    ]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_variants(count, include_original):
    base = random_text(0, 150)
    return [base] * include_original + [
        replace_random_words(base, n, 1 + n % 6) for n in range(count)
    ]


def make_sliding_window_texts(count):
    words = random_text(1, 100 + 7 * count).split()
    return [" ".join(words[7 * n : 7 * n + 100]) for n in range(count)]


def make_texts_with_shared_passage(count):
    return [
        f"{random_text(2, 60)} {random_text(100 + n, 4 + n % 20)}" for n in range(count)
    ]


def make_texts_from_shuffled_parts(count):
    """Build texts from a small shared pool of passages so that none has unique shingles."""
    rng = random.Random(3)
    passages = [random_text(50 + n, 14) for n in range(14)]
    return [" ".join(sorted(rng.sample(passages, 10))) for _ in range(count)]


@pytest.mark.parametrize(
    "texts",
    [
        make_variants(500, True) + make_texts_with_shared_passage(300),
        make_variants(500, False) + make_sliding_window_texts(150),
        make_texts_from_shuffled_parts(250),
    ],
    ids=["hubs", "no hub and a chain", "no private shingles"],
)
def test_groups_match_brute_force_for_oversized_buckets(spark, texts):
    texts = random.Random(0).sample(texts, len(texts))
    actual = find_near_duplicates(make_documents_df(spark, enumerate(texts))).collect()
    expected = find_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts)
    )
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert 1 < len(set(expected.values())) < len(texts)


def test_tiling_matches_brute_force_without_neighbours_or_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_FIRST_TRIES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)
    texts = make_variants(400, False)
    actual = find_near_duplicates(make_documents_df(spark, enumerate(texts))).collect()
    expected = find_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts)
    )
    assert {row.doc_id: row.component_id for row in actual} == expected


def test_applies_exact_threshold_and_handles_edge_case_rows(spark):
    words = random_text(4, 104).split()
    original = " ".join(words)
    at_threshold = " ".join(words[:84])
    too_short = " ".join(words[21:])
    rows = [
        (1, original),
        (2, at_threshold),
        (2, at_threshold),
        (3, too_short),
        (None, original),
    ]
    rows += [
        (4, None),
        (5, " "),
        (6, "Two WORDS"),
        (7, "two\twords"),
        (8, "É"),
        (9, "é"),
    ]
    docs = make_documents_df(spark, rows)
    assert sorted(map(tuple, find_near_duplicates(docs).collect()), key=str) == [
        *[(1, 100, 1, True), (2, 80, 1, False), (2, 80, 1, False), (3, 79, 3, True)],
        *[(4, 0, 4, True), (5, 0, 5, True), (6, 1, 6, True), (7, 1, 6, False)],
        *[(8, 1, 8, True), (9, 1, 9, True), (None, 100, None, True)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        None,
        1,
        3,
        4,
        5,
        6,
        8,
        9,
    }


def test_lsh_forest_splits_oversized_buckets_and_limits_candidate_pairs(spark):
    forest = LSHForest.for_threshold(80)
    pair = [random_text(7, 200), replace_random_words(random_text(7, 200), 0, 3)]
    hashes = (
        JaccardSimilarity().hashes(text.encode())
        for text in pair + make_variants(400, True)
    )
    rows = enumerate(minhash_signature(h, forest.signature_length) for h in hashes)
    neighbours_df, oversized_df = forest.search(
        create_local_df(spark, rows, "id long, signature binary")
    )
    candidate_pairs = neighbours_df.collect()
    assert {0, 1} in [{row.id, row.other} for row in candidate_pairs]
    assert len(candidate_pairs) < 403 * forest.trees * forest.leaf_size / 2
    assert max(row.depth for row in candidate_pairs if row.crowded) == forest.max_depth
    assert oversized_df.select("id").distinct().count() > 390


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
def test_lsh_forest_bounds_false_negative_rate_at_threshold(percent):
    forest = LSHForest.for_threshold(percent)
    assert (1 - (percent / 100) ** forest.root_depth) ** forest.trees <= 1e-5


def test_small_tiles_find_bridges_between_all_linked_components(spark):
    texts = make_variants(60, False)
    members_df = create_local_df(
        spark,
        [({"id": 0}, n, 146) for n in range(60)],
        "hub struct<id: long>, id long, size long",
    )
    known_edges = [(n, n % 3) for n in range(3, 30)]
    components_df = create_local_df(spark, known_edges, "id long, component long")
    texts_df = create_local_df(
        spark, enumerate(map(str.encode, texts)), "id long, text binary"
    )
    result_df = crowds.find_bridges(
        members_df, components_df, texts_df, JaccardSimilarity(), max_tile_rows=8
    )
    bridges = [tuple(sorted(row[:2])) for row in result_df.collect()]
    edges = brute_force_similar_pairs(texts)
    assert set(bridges) < set(edges)
    ids = range(len(texts))
    assert find_connected_components(
        ids, known_edges + bridges
    ) == find_connected_components(ids, known_edges + edges)


@pytest.mark.parametrize(
    "texts",
    [make_variants(90, True), make_texts_with_shared_passage(90)],
    ids=["edit", "add"],
)
def test_unique_shingle_filter_prunes_exactly_the_unmatched_members(spark, texts):
    oversized_df = create_local_df(
        spark, [(0, n) for n in range(len(texts))], "root long, id long"
    )
    texts_df = create_local_df(
        spark, enumerate(map(str.encode, texts)), "id long, text binary"
    )
    candidate_ids = {
        row.id
        for row in crowds.find_candidate_members(
            oversized_df, texts_df, JaccardSimilarity()
        ).collect()
    }
    assert (
        candidate_ids
        == {n for pair in brute_force_similar_pairs(texts) for n in pair}
        != set(range(len(texts)))
    )


def test_connected_components_handles_long_paths_and_stars_across_partitions(
    spark, many_partitions
):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, n) for n in range(1000, 1300)),
        (-5, -5),
        (-2, -1),
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "a long, b long").repartition(8)
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(
        item for item in expected.items() if len({*item}) > 1
    )
