"""Test the queries against their reference SQL and on empty tables."""

from functools import partial

import pytest

from beatmart.llm import queries, statements
from beatmart.session import run_concurrently
from tests.llm.corpus import run_sql
from tests.support import assert_same_rows

EXPECTED_SCHEMAS = {
    queries.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,log_ratio:double",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,"
    "text_sha256:string",
    queries.byte_pair_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,"
    "decoded_sha256:string",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint,"
    "n_template_blocks:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.deduplicated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
}
REFERENCE_SQL = {
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
    queries.exact_duplicates: statements.EXACT_DUPLICATES_SQL,
    queries.deduplicated_lines: statements.DEDUPLICATED_LINES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(setting, query):
    assert_same_rows(query(*setting), run_sql(REFERENCE_SQL[query], setting[1]))


def test_empty_tables_return_empty_results_with_expected_schema(spark, empty_corpus):
    def run_query(query) -> tuple:
        result = query(spark, empty_corpus)
        return result.schema.simpleString(), result.collect()

    actual = run_concurrently(
        spark, *(partial(run_query, query) for query in EXPECTED_SCHEMAS)
    )
    assert list(actual) == [
        (f"struct<{columns}>", []) for columns in EXPECTED_SCHEMAS.values()
    ]
