"""Tests for mixed-language identification, using three synthetic languages."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from reeltally.llm.language import (
    identify_languages,
    infer_mixtures,
    filter_by_language_score,
    train_language_model,
)
from reeltally.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    count_rows_by,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import index_by_key, column, make_dataframe, collect_rows

SYLLABLES = {
    "aa": ("ta", "ri", "mon", "sel", "ka"),
    "bb": ("schu", "ög", "zei", "tz", "ung"),
    "cc": ("да", "ни", "ко", "вет", "ры"),
}
LABELLED_DOCUMENTS_DDL = "doc_id bigint, text string, lang string"


def generate_multilingual_text(seed, **word_counts):
    return " ".join(
        generate_text(f"{seed}{lang}", count, SYLLABLES[lang])
        for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_multilingual_text(n, **{lang: 200}), lang)
        for lang in SYLLABLES
        for n in range(10)
    ]
    rows += [(None, None, "aa"), (99, generate_multilingual_text(99, cc=500), None)]
    return train_language_model(make_dataframe(spark, LABELLED_DOCUMENTS_DDL, rows))


def test_identifies_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [{"bb": 100}, {"aa": 70, "cc": 30}, {"aa": 20, "bb": 45, "cc": 35}]
    docs = documents(
        spark,
        [
            (n, generate_multilingual_text("new", **word_counts))
            for n, word_counts in enumerate(mixtures)
        ],
    )
    predictions = index_by_key(identify_languages(docs, model), "doc_id")
    for n, word_counts in enumerate(mixtures):
        proportions = {lang: count / 100 for lang, count in word_counts.items()}
        assert dict(predictions[n]["mixture"]) == pytest.approx(proportions, abs=0.01)
        assert predictions[n]["lang_pred"] == max(proportions, key=proportions.get)
        assert predictions[n]["score"] == pytest.approx(
            max(proportions.values()), abs=0.01
        )
    assert sorted(column(filter_by_language_score(docs, model), "doc_id")) == [0, 1]


def test_penalty_controls_whether_an_outlier_word_adds_a_language():
    log_likelihoods = np.array([[0.0] * 99 + [-9.0], [-9.0] * 99 + [0.0]], np.float32)
    proportions = [
        infer_mixtures(log_likelihoods, np.array([100]), np.zeros(2), penalty)[0]
        for penalty in (2, 0.1)
    ]
    assert proportions[0].ravel().tolist() == [1, 0]
    assert proportions[1].ravel() == pytest.approx([0.99, 0.01], abs=1e-3)


def test_returns_a_prediction_for_every_edge_case_document(spark, model):
    docs = documents(spark, make_edge_case_documents())
    result = identify_languages(docs, model)
    assert count_rows_by(result, "doc_id") == count_rows_by(docs, "doc_id")
    undetermined = count_rows_by(result.filter("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == {(doc_id, 0.0): 1 for doc_id in (1, 2, 3, None, 2**62)}
    filtered = filter_by_language_score(docs, model, min_score=0)
    assert (filtered.columns, filtered.count()) == (docs.columns, docs.count() - 5)


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark, model):
    malformed_docs = spark.sql("SELECT 1 AS doc_id, string(X'FF2074617269FE') AS text")
    assert column(identify_languages(malformed_docs, model), "lang_pred") == ["aa"]


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_docs = make_dataframe(spark, LABELLED_DOCUMENTS_DDL, [])
    empty_model = train_language_model(empty_docs)
    assert collect_rows(identify_languages(empty_docs, empty_model)) == []
    assert column(
        identify_languages(documents(spark, [(1, "ta")]), empty_model), "lang_pred"
    ) == ["und"]


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_dataframe(
                spark, LABELLED_DOCUMENTS_DDL, [(1, "a", lang) for lang in "xyz"]
            ),
            2,
        )


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    held_out = document_languages(spark, sample_dir).filter("held_out")
    with_labels = held_out.join(read_table(spark, sample_dir, "documents"), "doc_id")
    assert with_labels.agg(avg(expr("int(lang_pred = lang)"))).first()[0] > 0.96
