"""Queries that apply each corpus operator to a full input table with production settings.

Results contain digests instead of texts and token ids, so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.llm import bpe, language, warc
from buyerscope.llm.exact_duplicates import find_exact_duplicates
from buyerscope.llm.near_duplicates import find_near_duplicates
from buyerscope.llm.packing import assemble_sequences, pack_pieces
from buyerscope.llm.repeated_lines import drop_repeated_lines
from buyerscope.llm.secret_scan import PATTERNS, find_secrets
from buyerscope.llm.shingles import JaccardSimilarity
from buyerscope.llm.tokenizing import TextEncoder, tokenize_into_pieces
from buyerscope.llm.top_k import quantize, search_top_k
from buyerscope.llm.url_filter import ALLOW, BLOCK, classify_urls
from buyerscope.runtime import new_scratch_path
from buyerscope.sources.tables import InputError, table_file

SEQUENCE_LENGTH = 4096

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 5 matches by inner product for every 50th embedding, quantized to 1/256."""
    vectors = read_table(spark, input_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return search_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents transitively at 80% Jaccard similarity of their four-word shingles."""
    docs = read_table(spark, input_dir, "documents")
    return find_near_duplicates(docs, JaccardSimilarity(shingle_words=4, percent=80))


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    groups = find_exact_duplicates(
        read_table(spark, input_dir, "documents"), keep="largest"
    )
    return groups.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE; hash the token ids and decoded text."""
    codec = bpe.BytePairCodec(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    ids_csv = F.array_join(F.col("tokens.ids").cast("array<string>"), ",")
    return bpe.round_trip(read_table(spark, input_dir, "documents"), codec).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list the secrets in each document; the digest covers only pattern matches."""
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document, or each piece of a long document, to a training sequence."""
    return place_documents(read_table(spark, input_dir, "documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL, and list the matched blocklist terms."""
    classified = classify_urls(read_table(spark, input_dir, "pages"), URL_RULES)
    return classified.select(
        *("page_id", "host", "path", "rule", "verdict"),
        F.array_join("hits.strict_terms", ",").alias("strict_terms"),
        F.array_join("hits.soft_terms", ",").alias("soft_terms"),
    )


def repeated_line_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, and hash the remaining text.

    Each such line is kept only in the document with the largest id.
    """
    cleaned = drop_repeated_lines(
        read_table(spark, input_dir, "documents"), keep="largest"
    )
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def archive_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage and read back each record's metadata."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, input_dir, "pages"), archive_dir)
    return warc.read_pages(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the language classifier on a 75% training split and predict on all documents."""
    docs = read_table(spark, input_dir, "documents")
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    is_held_out = (checksum % 4).eqNullSafe(2)
    model = language.fit_languages(docs.filter(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def place_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences. Token ids are replaced by a checksum to avoid shuffling them."""
    return pack_pieces(
        _build_training_pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_LENGTH
    )


def fill_sequences(
    placements: DataFrame, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Join the token ids of ``docs`` to ``place_documents`` output; return one row per sequence."""
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("identity")
    token_ids = (
        _build_training_pieces(docs, tokenizer_dir)
        .select(join_key, "ids")
        .dropDuplicates(["identity"])
    )
    return assemble_sequences(
        placements.select("*", join_key).join(token_ids, "identity")
    )


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{table_file(table)}")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a tokenizer's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def _build_training_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, TextEncoder(path, end_id=1, by_word=True), SEQUENCE_LENGTH
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
