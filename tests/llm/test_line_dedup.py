import re

from pyspark.sql.functions import lit

from beatmart.llm import queries
from beatmart.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df
from tests.support import assert_same_rows

NOTICE = "A made-up notice that has 40 characters."


def test_only_bitmap_words_with_dropped_lines_are_stored(spark):
    long_text = "\n".join([NOTICE, *["short"] * 190, NOTICE, "end"])
    documents = make_documents_df(
        spark, [long_text, "other", f"{NOTICE}\n{NOTICE.upper()}"]
    )
    bitmaps = build_keep_bitmaps(documents, min_documents=2)
    assert bitmaps.select("doc_id", "keep").collect() == [(0, {0: ~1, 2: 2**63 - 1})]
    cleaned = apply_keep_bitmaps(documents, bitmaps).where("n_dropped > 0")
    assert_same_rows(cleaned, [(0, "short\n" * 190 + "end", 193, 2)])


def test_counts_distinct_documents_per_key_regardless_of_skew(spark):
    filler_lines = [f"{n} {NOTICE}" for n in range(400)]
    rare = f"rare {NOTICE}"
    frequent = f"frequent {NOTICE}"
    texts = (
        [f"{NOTICE}\n" * 50 + f"{rare}\n{rare}"] * 4
        + [frequent] * 5
        + ["\n".join(filler_lines)]
    )
    documents = make_documents_df(spark, texts)
    cleaned = apply_keep_bitmaps(documents, build_keep_bitmaps(documents)).where(
        "n_dropped > 0"
    )
    assert_same_rows(cleaned.select("doc_id", "text"), [(n, "") for n in range(4, 8)])


def test_preserves_extra_columns_with_conflicting_names(spark, odd_corpus):
    documents = queries.read_table(spark, odd_corpus, "documents").withColumn(
        "n_lines", lit("x")
    )
    cleaned = apply_keep_bitmaps(documents, build_keep_bitmaps(documents)).toArrow()
    assert cleaned.column_names == [*documents.columns, "n_dropped"]
    assert_same_rows(
        cleaned.select(CONFLICTING_COLUMNS), [CONFLICTING_COLUMNS] * documents.count()
    )


def test_plan_range_partitions_only_hashes_and_has_no_python_udfs(spark, capsys):
    build_keep_bitmaps(make_documents_df(spark, [NOTICE])).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning(key_high" in plan
    assert not re.search(
        r"Python|Arrow|Pandas|text#|line#|hashpartitioning\([^)]*salt", plan
    )
