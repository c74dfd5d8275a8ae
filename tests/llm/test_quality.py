import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from beatmart.llm import queries
from beatmart.llm.examples import collect_examples
from beatmart.llm.quality_classifier import (
    fit_quality_classifier,
    score_quality,
    term_weights,
)
from beatmart.llm.quality_rules import apply_quality_rules, fit_log_ratios, ngram_counts
from tests.llm.corpus import (
    junk,
    make_documents_df,
    make_edge_case_labels,
    generate_text,
    read_rows,
    read_texts,
    write_tables,
)
from tests.support import assert_same_rows, sorted_rows


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_and_base_rule_failures_are_rejected(setting):
    verdicts = queries.quality_verdicts(*setting).toArrow()
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in read_texts(setting[1])
    ]
    assert_same_rows(verdicts.drop(["kept", "log_ratio"]), expected)
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.to_pylist())


def test_log_ratio_rejects_junk_that_passes_base_rules(spark, data):
    labels = dict(read_rows(data, "labels"))
    passed = queries.quality_verdicts(spark, data).where("not base_failed").collect()
    keep_rates = {
        q: np.mean([row.kept for row in passed if labels.get(row.doc_id) == q])
        for q in (0, 1)
    }
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.2


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    trusted = make_documents_df(spark, ["a"] * 64)
    raw = make_documents_df(spark, ["a", "b", "c", "d"])
    assert ngram_counts(make_documents_df(spark, ["a b c", None, "a"])).sum() == 6
    verdicts = apply_quality_rules(
        make_documents_df(spark, ["a", "a b", None]), fit_log_ratios(trusted, raw)
    )
    log_ratio_a = np.log((64 + 16) / (16 + 16))
    log_ratio_b = np.log(16 / (16 + 16))
    actual = dict(sorted_rows(verdicts.select("doc_id", "log_ratio")))
    assert actual == pytest.approx(
        {0: log_ratio_a, 1: (log_ratio_a + log_ratio_b) / 3, 2: 0}
    )
    assert not fit_log_ratios(trusted.limit(0), raw).any()


def test_predicts_quality_of_held_out_documents(setting):
    scored = queries.quality_scores(*setting).collect()
    assert len(scored) == len(read_texts(setting[1]))
    for row in scored:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == (
            row.doc_id is not None and zlib.crc32(b"%d" % row.doc_id) % 5 == 0
        )
    labels = dict(row for row in read_rows(setting[1], "labels") if None not in row)
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_held_out_labels_do_not_affect_scores(spark, odd_corpus, tmp_path):
    def flip_if_held_out(doc_id, label):
        return doc_id, 1 - label if zlib.crc32(b"%d" % doc_id) % 5 == 0 else label

    labels = [
        flip_if_held_out(*row) for row in make_edge_case_labels() if None not in row
    ]
    relabelled_dir = write_tables(
        tmp_path, documents=read_rows(odd_corpus, "documents"), labels=labels
    )
    assert_same_rows(
        *(
            queries.quality_scores(spark, data_dir)
            for data_dir in (odd_corpus, relabelled_dir)
        )
    )


def test_scores_match_exact_weighted_knn(spark):
    # Blend prose gradually into junk so that the nearest neighbours disagree.
    texts = [
        f"{generate_text(n, 60 - n)} {' '.join(junk(3 * n).split()[:n])}"
        for n in range(60)
    ]
    documents = make_documents_df(spark, texts)
    labels = documents.select(
        "doc_id", (col("doc_id") % 3 > 0).cast("int").alias("label")
    )
    model = fit_quality_classifier(
        documents, labels, max_examples=40, dimensions=8, neighbours=5
    )
    assert model.vectors.shape == (40, 8)

    expected = {len(texts): model.labels.mean()}
    for doc_id, vector in enumerate(
        term_weights([t.encode() for t in texts]) @ model.projection
    ):
        cosines = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(cosines)[-5:]
        expected[doc_id] = np.average(
            model.labels[nearest], weights=cosines[nearest] ** 8
        )
    scored = score_quality(
        make_documents_df(spark, [*texts, None]).withColumn("score", lit("old")), model
    )
    assert dict(sorted_rows(scored.drop("text"))) == pytest.approx(expected)

    untrained_model = fit_quality_classifier(documents, labels.limit(0))
    assert list(untrained_model.vote([b"any text"])) == [0.5]


def test_balanced_sample_is_bounded_and_includes_minority_class(spark):
    documents = make_documents_df(spark, ["text"] * 2000)
    labels = documents.select("doc_id", (col("doc_id") < 10).cast("int").alias("label"))
    features, sampled_labels = collect_examples(
        documents, labels, term_weights, 50, balanced=True
    )
    assert len(features) == 50 and sampled_labels.sum() == 10
