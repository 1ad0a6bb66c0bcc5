"""Near-duplicate detection with MinHash LSH forest candidates verified on full shingle sets.

1. Sketch each text once. Texts with identical shingle sets are represented by their smallest id.
2. Generate a bounded number of candidate pairs per document from long common prefixes in the forest.
3. Verify each pair by exact comparison of its texts, and build connected components from the matches.
4. Where a crowded region still spans components, use ``crowds`` to find pairs that could merge them.

There are no false positives, and a pair is only missed if it shares no root in any tree. At the
threshold itself, the false negative rate is 1 in 100,000 regardless of bucket size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.frames import union_all
from buyerscope.llm import crowds
from buyerscope.llm.components import connected_components, merge_components
from buyerscope.llm.joins import (
    materialize_lookup_table,
    salted_join,
    prefilter_by_keys,
    with_group_aggregates,
)
from buyerscope.llm.lsh_forest import LSHForest
from buyerscope.llm.shingles import JaccardSimilarity, minhash_signature
from buyerscope.llm.workers import map_values
from buyerscope.runtime import materialize_as_parquet

# Number of nearest neighbours to verify per document before searching the rest of a crowded root.
_FIRST_TRIES = 2


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LSHForest | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that row is kept. Texts are
    compared in full, regardless of length. A text that is null or has no words forms its own
    component. Rows with the same id share a component, and each appears in the output. A row with a
    null id matches nothing and is kept with a null component. Other columns are ignored, and empty
    input returns no rows.
    """
    forest = forest or LSHForest.for_threshold(similarity.percent)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("binary").alias("text"),
    )
    sketches = materialize_as_parquet(_compute_sketches(texts, similarity, forest))
    components = _find_components(texts, sketches.dropna(), similarity, forest)
    return (
        sketches.select("id", "size")
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    dedup_results = find_near_duplicates(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    duplicate_ids = materialize_lookup_table(
        dedup_results.filter(~F.col("kept")).select(id_column)
    )
    return docs.join(duplicate_ids, docs[id_column] == duplicate_ids[id_column], "anti")


def _compute_sketches(
    texts: DataFrame, similarity: JaccardSimilarity, forest: LSHForest
) -> DataFrame:
    def compute_sketch(text: bytes | None) -> tuple[int, bytes | None, bytes | None]:
        hashes = similarity.hashes(text)
        if not len(hashes):
            return 0, None, None
        digest = hashlib.blake2b(hashes, digest_size=16).digest()
        return len(hashes), digest, minhash_signature(hashes, forest.signature_length)

    sketch = map_values(
        "text", compute_sketch, "size long, digest binary, signature binary"
    )
    return texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: JaccardSimilarity,
    forest: LSHForest,
) -> DataFrame:
    distinct_sets = sketches.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature")
    )
    neighbours, crowded_roots = forest.search(distinct_sets)
    candidate_ids = (
        neighbours.select(F.explode(F.array("id", "other")).alias("id"), "crowded")
        .union(crowded_roots.select("id", F.lit(True)))
        .groupBy("id")
        .agg(F.some("crowded").alias("crowded"))
    )
    flagged_texts = materialize_as_parquet(
        texts.join(materialize_lookup_table(candidate_ids), "id").distinct()
    )
    candidate_texts = flagged_texts.drop("crowded")
    members = crowds.find_candidate_members(
        crowded_roots, flagged_texts.filter("crowded"), similarity
    )

    edges = _verify_pairs(
        materialize_as_parquet(_select_initial_pairs(neighbours, members)),
        candidate_texts,
        similarity,
    )
    components = connected_components(
        _link_identical_shingle_sets(sketches).union(edges)
    )

    bridges = materialize_as_parquet(
        crowds.find_bridges(members, components, candidate_texts, similarity)
    )
    if bridges.isEmpty():
        return components
    verified_bridges = _verify_pairs(bridges, candidate_texts, similarity)
    return merge_components(
        components, verified_bridges.select("component", "other_component")
    )


def _link_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return edges from each id to the smallest id with the same shingle set."""
    grouped = with_group_aggregates(
        sketches.select("id", "digest"),
        "digest",
        F.min("id").alias("other"),
        F.max("id").alias("last"),
        spread_by="id",
        having=F.col("other") < F.col("last"),
    )
    return materialize_as_parquet(grouped.select("id", "other"))


def _select_initial_pairs(neighbours: DataFrame, members: DataFrame) -> DataFrame:
    """Select all neighbours in sparse roots, and the nearest ones plus the best hub in crowded roots.

    The collected lists are bounded because the forest yields few neighbours per document and tree.
    """
    ordered_pairs = neighbours.withColumns(
        {"id": F.greatest("id", "other"), "other": F.least("id", "other")}
    )
    is_crowded = F.col("crowded")
    hub_id = F.max("hub")["id"]
    by_depth = F.sort_array(
        F.collect_list(F.when(is_crowded, F.struct("depth", "other"))), False
    )
    nearest_ids = F.slice(F.array_distinct(by_depth["other"]), 1, _FIRST_TRIES)
    sparse_ids = F.collect_set(F.when(~is_crowded, F.col("other")))
    combined_ids = F.array_union(sparse_ids, F.array_append(nearest_ids, hub_id))
    return (
        union_all([ordered_pairs, members])
        .groupBy("id")
        .agg(
            F.when(hub_id.isNull(), sparse_ids).otherwise(combined_ids).alias("others")
        )
        .select("id", F.explode("others").alias("other"))
        .filter("id != other")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Filter materialized pairs to those whose full shingle sets meet the similarity threshold.

    The join on ``other`` is salted because a hub document may appear in many pairs.
    """
    left_texts = prefilter_by_keys(texts, pairs.select("id"))
    right_texts = prefilter_by_keys(
        texts.toDF("other", "other_text"), pairs.select("other")
    )
    joined = salted_join(
        pairs.join(left_texts, "id"), right_texts, "other", spread_by="id"
    )
    text_pair = F.array("text", "other_text")
    is_match = map_values(text_pair, lambda pair: similarity.links(*pair), "boolean")
    results = materialize_as_parquet(
        joined.select(*pairs.columns, is_match.alias("linked"))
    )
    return results.filter("linked").drop("linked")
