"""Tests for language identification with hyperdimensional profiles."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from buyerscope.frames import create_local_df
from buyerscope.llm import queries
from buyerscope.llm.language import (
    Hyperspace,
    count_trigrams,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    save_tables,
    read_texts,
    with_colliding_columns,
)

LABELLED_TEXTS = [
    (random_text(0, 900, "aeklmn"), "first"),
    (random_text(1, 900, "αβγδεζ"), "second"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "third"), ("1234", "third"), ("xyz xyz", None)]
    train_df = create_local_df(
        spark, LABELLED_TEXTS + invalid_rows, "text string, lang string"
    )
    return fit_languages(with_colliding_columns(train_df))


def test_profile_is_weighted_sum_of_trigram_vectors():
    space = Hyperspace(dimensions=256)
    trigrams, counts = count_trigrams(random_text(0, 3000) + " again" * 700)
    vectors = 1 - 2 * np.unpackbits(space.bind(trigrams), axis=1).astype(int)
    assert np.array_equal(
        space.profile(trigrams, counts), np.rint(np.sqrt(counts)) @ vectors
    )


def test_profile_depends_on_letter_order_but_not_case_or_punctuation():
    base, noisy, reordered = (
        Hyperspace().profile(*count_trigrams(t)) for t in ("abc", "ABC1!", "cba")
    )
    assert np.array_equal(base, noisy)
    assert abs(base @ reordered) / (base @ base) < 0.06


def test_model_is_independent_of_partitioning(spark, model, many_partitions):
    words = [(word, lang) for text, lang in LABELLED_TEXTS for word in text.split()]
    refitted = fit_languages(
        create_local_df(spark, words, "text string, lang string").repartition(5)
    )
    assert refitted.languages == model.languages == ("first", "second")
    assert np.array_equal(refitted.prototypes, model.prototypes)


def test_predicts_from_full_text_and_filters_out_unknown_languages(spark, model):
    mixed_text = f"{random_text(2, 2000, 'aeklmn')} {random_text(3, 60_000, 'αβγδεζ')}"
    texts = [
        "lemna kamel",
        "lemna kamel",
        mixed_text,
        "совсем другой язык",
        "12 !",
        "",
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    predictions = [row.language for row in identify_languages(docs, model).collect()]
    assert [prediction.lang for prediction in predictions[:3]] == [
        "first",
        "first",
        "second",
    ]
    assert (
        predictions[3].lang in model.languages and predictions[4:] == [("und", 0.0)] * 3
    )
    assert filter_by_language(docs, model).collect() == docs.take(3)
    assert filter_by_language(docs, model, wanted=("first",)).collect() == docs.take(2)


def test_model_without_labels_predicts_und_and_keeps_texts_with_letters(spark):
    docs = make_documents_df(spark, [(1, "text"), (2, "42")]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    model = fit_languages(docs)
    assert {row.language for row in identify_languages(docs, model).collect()} == {
        ("und", 0.0)
    }
    assert filter_by_language(docs, model).collect() == docs.take(1)


def test_held_out_accuracy(spark, sample_corpus):
    labels = (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .lang
    )
    predictions = (
        queries.language_predictions(spark, sample_corpus).where("held_out").collect()
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.98


def test_every_document_gets_a_prediction(spark, any_corpus):
    texts = read_texts(any_corpus)
    predictions = queries.language_predictions(spark, any_corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(texts)
    for row in predictions:
        assert (
            row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, texts[row.doc_id] or "")
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(n, *LABELLED_TEXTS[zlib.crc32(b"%d" % n) % 4 == 2]) for n in range(12)]
    actual = queries.language_predictions(
        spark, save_tables(tmp_path, documents=rows)
    ).collect()
    assert {(row.held_out, row.lang_pred) for row in actual} == {
        (False, "first"),
        (True, "first"),
    }
