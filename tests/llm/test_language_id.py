import zlib

import numpy as np

from beatmart.llm import queries
from beatmart.llm.language_id import fit_language_identifier
from beatmart.llm.svm import OneVersusOne, fit_svm
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import assert_same_rows


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 3 == 1


def test_predicts_language_of_held_out_documents(setting):
    documents = read_rows(setting[1], "documents")
    actual = queries.document_languages(*setting).collect()
    assert len(actual) == len(documents)
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id)
        for row in actual
    )

    predicted = {row.doc_id: row.lang_pred for row in actual}
    correct = []
    for doc_id, text, lang in (row for row in documents if row[0] is not None):
        assert (predicted[doc_id] == "und") == (not any(map(str.isalpha, text or "")))
        if is_held_out(doc_id) and lang and len(set((text or "").split())) > 20:
            correct.append(predicted[doc_id] == lang)
    assert np.mean(correct) > 0.99


def test_held_out_labels_do_not_affect_predictions(spark, odd_corpus, tmp_path):
    rows = [
        (n, text, "xx" if is_held_out(n) else lang)
        for n, text, lang in make_edge_case_documents()
    ]
    relabelled_dir = write_tables(tmp_path, documents=rows)
    assert_same_rows(
        *(
            queries.document_languages(spark, data_dir)
            for data_dir in (odd_corpus, relabelled_dir)
        )
    )


def test_languages_are_compared_only_within_their_family(spark, odd_corpus):
    documents = queries.read_table(spark, odd_corpus, "documents")
    model = fit_language_identifier(
        documents, {"Western": ("en", "es", "fr")}, max_examples=60
    )
    assert list(model.families.classes) == ["Western", "de"]
    assert [classifier.weights.shape[1] for classifier in model.languages.values()] == [
        3,
        0,
    ]
    languages = ["de", "en", "es", "fr"]
    texts = [generate_text(999, 15, lang).upper().encode() for lang in languages]
    assert list(model.predict(texts)["lang_pred"]) == languages

    untrained_model = fit_language_identifier(documents.where("lang is null"))
    assert list(untrained_model.predict(texts)["lang_pred"]) == ["und"] * 4


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    is_positive = features[:, 0] + rng.normal(size=200) > 0.5
    signed_features = (
        np.column_stack([features, np.ones(200)])
        * np.where(is_positive, 1, -1)[:, None]
    )
    expected = np.zeros(6)
    for _ in range(5000):
        expected -= 1e-3 * (
            expected
            - 2 * np.maximum(1 - signed_features @ expected, 0) @ signed_features
        )
    np.testing.assert_allclose(fit_svm(features, is_positive, 1.0), expected, atol=1e-4)


def test_one_versus_one_tie_predicts_first_class():
    classifier = OneVersusOne.fit(np.ones((2, 3)), np.array(["b", "a"]), 1.0)
    assert [output.item() for output in classifier.predict(np.ones((1, 3)))] == [
        "a",
        0.5,
    ]
