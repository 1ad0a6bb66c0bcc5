"""From raw documents to packed training sequences: corpus_pipeline.py INPUT_DIR OUTPUT_DIR.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra columns of any name. Empty input produces
empty output at every stage, and texts are never truncated.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.llm.exact_duplicates import drop_exact_duplicates
from buyerscope.llm.language import fit_languages, filter_by_language
from buyerscope.llm.near_duplicates import drop_near_duplicates
from buyerscope.llm.queries import fill_sequences, place_documents, read_table
from buyerscope.llm.secret_scan import redact_secrets
from buyerscope.llm.shingles import JaccardSimilarity
from buyerscope.session import build_session
from buyerscope.sources.files import get_total_bytes
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.tables import table_file

_JOB = "corpus_pipeline"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled documents and drop texts matching no known language.

    Null texts, empty texts and texts without letters are dropped. Documents with a null label or id
    are classified like any other. If no document is labelled, all texts with letters are kept.
    """
    return filter_by_language(docs, fit_languages(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the smallest id. Null text counts as empty."""
    return drop_exact_duplicates(docs, keep="smallest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents match at an 80% Jaccard similarity threshold over five-word shingles. Texts without
    words and rows with a null id never match and are always kept.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted rows. Other rows are unchanged."""
    redacted_df = redact_secrets(docs.select(F.struct("*").alias("doc"), "text"))
    is_changed = F.col("text") != F.col("doc.text")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("doc.n_chars"))
    updated_doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long one, a position in a training sequence.

    All rows are packed, including duplicates. A null or empty text takes only its end-of-text token.
    """
    return place_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result as the next stage's input.

    Results are written to ``output_dir``, defaulting to a new folder under ``spark.checkpoint.dir``.
    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output = JobOutput(spark, output_dir, _JOB)
    docs = read_table(spark, sf_dir, "documents")
    output.tie_to_input(
        str(get_total_bytes(spark, f"{sf_dir}/{table_file('documents')}"))
    )
    for name, stage in STAGES:
        docs = output.table_once(name, partial(stage, spark, docs, sf_dir))
    return docs


def export_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline, then write each sequence's token ids to the ``sequences`` table."""
    placements_df = run(spark, sf_dir, output_dir)
    output = JobOutput(spark, output_dir, _JOB)
    cleaned_df = spark.read.parquet(output.path("secret_scan"))
    return output.table_once(
        "sequences", lambda: fill_sequences(placements_df, cleaned_df)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help=f"results go to its subfolder {_JOB}")
    arguments = parser.parse_args()
    export_sequences(build_session(_JOB), arguments.input_dir, arguments.output_dir)
