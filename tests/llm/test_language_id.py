"""Test language identification against brute-force likelihoods and held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tastegrid.llm import queries
from tastegrid.llm.language_id import LanguageIdentifier
from tastegrid.llm.ragged import RaggedArray
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    compute_reference_score,
    enumerate_segmentations,
    make_long_word_texts,
)


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for seed in range(100, 120)
        for lang in ("en", "de")
    ]
    return LanguageIdentifier.fit(
        documents(spark, rows), vocabulary, documents_per_language=10
    )


@pytest.mark.parametrize("text", ["therein", "an übung", "漢"])
def test_likelihood_is_the_sum_over_all_segmentations(model, vocabulary, text):
    path_log_probs = [
        model.log_probabilities[path].sum(axis=0)
        for path in enumerate_segmentations(vocabulary, f" {text}".encode())
    ]
    assert model.log_likelihoods(RaggedArray.of_texts([text.encode()]))[
        0
    ] == pytest.approx(np.logaddexp.reduce(path_log_probs))


def test_long_word_likelihood_includes_all_segmentations(model, vocabulary):
    texts = [text.encode() for text in make_long_word_texts()]
    expected = [
        compute_reference_score(
            vocabulary, b" " + text, model.log_probabilities, np.logaddexp
        )
        for text in texts
    ]
    np.testing.assert_allclose(
        model.log_likelihoods(RaggedArray.of_texts(texts)), expected, rtol=1e-11
    )
    np.testing.assert_allclose(
        model.log_likelihoods(RaggedArray.of_texts(texts[-1:])),
        expected[-1:],
        rtol=1e-11,
    )


def test_training_step_uses_expected_counts_over_all_segmentations(spark, vocabulary):
    identifier = LanguageIdentifier.fit(
        documents(spark, [(1, "There, there!")]), vocabulary, iterations=1
    )
    paths = enumerate_segmentations(vocabulary, b" there")
    counts = np.full(len(vocabulary), 0.01)
    weights = np.array([float(len(vocabulary)) ** -len(path) for path in paths])
    for path, weight in zip(paths, weights / weights.sum()):
        np.add.at(counts, path, 2 * weight)
    np.testing.assert_allclose(
        np.exp(identifier.log_probabilities[:-1, 0]), counts / counts.sum()
    )


def test_prediction_uses_full_text(spark, model):
    docs = documents(
        spark, [(1, f"{generate_text(0, 3000)} {generate_text(0, 9000, 'de')}", "en")]
    )
    assert model.predict(docs).first().lang_pred == "de"


def test_breaks_ties_alphabetically_by_language(spark, vocabulary):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    identifier = LanguageIdentifier.fit(docs, vocabulary)
    assert_same_rows(
        collect_rows(identifier.predict(docs).select("lang_pred", "score")),
        [("a", 0.5)] * 2,
    )
    assert identifier.accepted(docs, min_score=0.6).isEmpty()


def test_accepts_only_requested_languages(spark, model):
    docs = documents(
        spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30, "de")), (3, "123")]
    )
    assert collect_rows(model.accepted(docs, languages=["de"]).select("doc_id")) == [
        (2,)
    ]


def test_handles_edge_case_rows(vocabulary, odd_docs, odd_rows):
    predictions = (
        LanguageIdentifier.fit(odd_docs, vocabulary).predict(odd_docs).collect()
    )
    assert len(predictions) == len(odd_rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predicts_undetermined_without_training_labels(spark, vocabulary):
    docs = documents(spark, [(1, "some words", None)])
    assert collect_rows(
        LanguageIdentifier.fit(docs, vocabulary)
        .predict(docs)
        .select("lang_pred", "score")
    ) == [("und", 0)]


def test_held_out_accuracy(spark, data_dirs):
    predictions_df = queries.predicted_languages(spark, data_dirs["larger"]).where(
        "held_out AND lang_pred != 'und'"
    )
    labeled_df = predictions_df.join(
        queries.read_corpus_table(spark, data_dirs["larger"]), "doc_id"
    )
    assert labeled_df.agg(expr("avg(int(lang = lang_pred))")).first()[0] >= 0.98
