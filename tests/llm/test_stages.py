"""Tests for each pipeline stage in isolation, including rows that upstream stages would drop."""

import pytest

import corpus_pipeline
from buyerscope.frames import create_local_df
from buyerscope.runtime import materialize_as_parquet
from tests.llm.corpora import replace_random_words, random_text
from tests.support import assert_same_rows

TEXT = random_text(0, 200)
# Fake credential for testing.
TEXT_WITH_SECRET = f"{random_text(1, 30)} password=hunter22"
REDACTED_TEXT = f"{random_text(1, 30)} [REDACTED]"
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "`doc.text` string, `a ``quoted`` name` string, DOC string"
)
BLANK = [(1, None), (2, "")]
COPIES = [(3, TEXT), (3, TEXT), (None, TEXT)]
OTHER_DOCS = [(4, replace_random_words(TEXT, 0, 1)), (5, TEXT_WITH_SECRET)]


def make_full_rows(id_text_pairs):
    return [
        (
            doc_id,
            text,
            "en" if doc_id == 3 else None,
            None,
            len(text or ""),
            "x",
            "y",
            "z",
        )
        for doc_id, text in id_text_pairs
    ]


@pytest.fixture
def docs(spark):
    return create_local_df(spark, make_full_rows(BLANK + COPIES + OTHER_DOCS), SCHEMA)


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.filter_languages, COPIES + OTHER_DOCS),
        (corpus_pipeline.remove_copies, [BLANK[0], COPIES[0], *OTHER_DOCS]),
        (corpus_pipeline.remove_near_copies, [*BLANK, *COPIES, OTHER_DOCS[1]]),
        (
            corpus_pipeline.mask_secrets,
            [*BLANK, *COPIES, OTHER_DOCS[0], (5, REDACTED_TEXT)],
        ),
    ],
)
def test_stage_returns_expected_rows_and_preserves_extra_columns(
    spark, docs, stage, expected
):
    result_df = materialize_as_parquet(stage(spark, docs, ""))
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df.collect(), make_full_rows(expected))


def test_packing_keeps_all_rows_and_encodes_blank_text_as_one_token(spark, docs):
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert (
        len({(row.sequence_id, row.offset) for row in pieces})
        == len(pieces)
        == docs.count()
    )
    assert {row.doc_id for row in pieces if row.length == 1} == {1, 2}
