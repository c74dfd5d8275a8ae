import pytest

import corpus_pipeline
from beatmart.llm.queries import read_table
from beatmart.storage.scratch import materialize_as_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    junk,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def after(spark, odd_corpus) -> dict:
    """Run the pipeline on the edge-case corpus and return each stage's output by name."""
    docs = read_table(spark, odd_corpus, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(stage(spark, docs, odd_corpus))
        results[name] = docs.toArrow()
    return results


def ids(table) -> list:
    return table["doc_id"].to_pylist()


def test_filter_stages_preserve_all_columns(after):
    for table in list(after.values())[:-1]:
        assert table.column_names == ["doc_id", "text", "lang", *CONFLICTING_COLUMNS]
        assert_same_rows(
            table.select(CONFLICTING_COLUMNS), [CONFLICTING_COLUMNS] * table.num_rows
        )


def test_filters_drop_junk_and_non_alphabetic_texts_but_keep_prose(after):
    texts = set(after["language_id"]["text"].to_pylist())
    assert not set(after["quality_classifier"]["text"].to_pylist()) & set(
        map(junk, range(24))
    )
    assert all(any(map(str.isalpha, text or "")) for text in texts)
    assert texts >= {text for _, text, _ in make_edge_case_documents()[:80]} | {
        generate_text(300)
    }


def test_dedup_keeps_one_document_per_duplicate_group(after):
    doc_ids = [row[0] for row in make_edge_case_documents()]
    texts = after["exact_dedup"]["text"].to_pylist()
    assert sorted(texts) == sorted(set(after["language_id"]["text"].to_pylist()))
    assert {doc_ids[0], *doc_ids[119:122]} & set(ids(after["exact_dedup"])) == {
        doc_ids[121]
    }
    dropped_ids = set(ids(after["exact_dedup"])) - set(ids(after["near_dedup"]))
    assert dropped_ids - set(doc_ids[126:]) == set(doc_ids[123:126])


def test_all_remaining_documents_are_packed_with_token_ids(after):
    assert set(ids(after["packing"])) == set(ids(after["near_dedup"]))
    assert all(
        len(row["ids"]) == 4 * row["length"] for row in after["packing"].to_pylist()
    )


def test_end_to_end_run_keeps_high_quality_documents(spark, tiny_data):
    packed_ids = set(ids(corpus_pipeline.run(spark, tiny_data).toArrow()))
    labels = read_rows(tiny_data, "labels")
    keep_flags = {
        quality: [n in packed_ids for n, label in labels if label == quality]
        for quality in (0, 1)
    }
    assert sum(keep_flags[0]) < 0.2 * len(keep_flags[0]) and sum(
        keep_flags[1]
    ) > 0.8 * len(keep_flags[1])


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_classifiers_keep_all_documents_without_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(1, generate_text(1), None), (2, None, None)]
    )
    docs = read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert_same_rows(stage(spark, docs, data_dir), docs)
