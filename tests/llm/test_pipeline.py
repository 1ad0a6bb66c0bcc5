"""End-to-end tests for the document-to-sequence pipeline. The password used here is fake."""

import pytest

import corpus_pipeline
from buyerscope.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    save_tables,
    read_texts,
    with_colliding_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    original = random_text(0, 300)
    unrelated = random_text(1, 3000)
    texts = [
        original,
        original,
        replace_random_words(original, 0, 2),
        unrelated,
        f"{random_text(2, 50)} password=made-up",
    ]
    texts += ["1 2 3", None, "совсем другой язык"]
    rows = [
        (n, t, "en" if n < 4 else None, "web", len(t or ""))
        for n, t in enumerate(texts)
    ]
    input_dir = save_tables(tmp_path, documents=rows)
    output_dir = tmp_path / "out"
    placements = corpus_pipeline.run(spark, input_dir, str(output_dir)).collect()

    def read_stage_output(name):
        return sorted(
            spark.read.parquet(str(output_dir / "corpus_pipeline" / name)).collect()
        )

    redacted = f"{random_text(2, 50)} [REDACTED]"
    assert read_stage_output("language_id") == rows[:5]
    assert read_stage_output("exact_dedup") == [rows[0], *rows[2:5]]
    assert read_stage_output("near_dedup") == [rows[0], *rows[3:5]]
    assert read_stage_output("secret_scan") == [
        rows[0],
        rows[3],
        (4, redacted, None, "web", len(redacted)),
    ]
    assert {piece.doc_id for piece in placements} == {0, 3, 4}

    def fail_on_rerun(*_):
        pytest.fail("a finished stage ran again")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(n, fail_on_rerun) for n, _ in corpus_pipeline.STAGES],
    )
    sequences = corpus_pipeline.export_sequences(
        spark, input_dir, str(output_dir)
    ).collect()
    assert sum(len(row.ids) for row in sequences) == 4 * sum(
        piece.length for piece in placements
    )


def test_stages_handle_edge_case_and_duplicate_rows_and_preserve_schema(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 50_000)]
    rows = [
        (n or None, text, "en" if n % 2 else None) for n, text in enumerate(texts, -5)
    ]
    input_dir = save_tables(tmp_path, documents=rows * 2)
    docs = with_colliding_columns(read_table(spark, input_dir, "documents"))
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        cleaned_df = stage(spark, docs, input_dir)
        assert cleaned_df.dtypes == docs.dtypes
        assert {docs.tail(1)[0]} <= set(cleaned_df.collect()) <= set(docs.collect())
    assert (
        packing_stage(spark, docs, input_dir).filter("piece = 0").count()
        == docs.count()
    )


def test_clean_documents_pass_the_language_filter(spark, sample_corpus):
    docs = read_table(spark, sample_corpus, "documents")
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.filter_languages(spark, docs, "").collect()
    }
    assert {
        n for n, text in read_texts(sample_corpus).items() if len(text.split()) > 2
    } <= retained_ids


def test_empty_input_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
