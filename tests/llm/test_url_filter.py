import pytest
from hypothesis import given
from hypothesis import strategies as st

from beatmart.llm import queries
from beatmart.llm.url_filter import ALLOW, BLOCK, RuleTrie, apply_url_rules
from tests.support import assert_same_rows

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.lists(st.sampled_from(["/", "/x", "/xy"]), max_size=3).map("".join)


@given(st.lists(st.tuples(st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)), HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matches = [
        (len(domain + prefix), verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    rule, verdict = RuleTrie((v, domain + prefix) for v, domain, prefix in rules).match(
        host, path
    )
    assert (rule and len(rule), verdict) == max(matches, default=(None, None))


@pytest.mark.parametrize("rule", [("deny", "com/"), (ALLOW, "/path"), (ALLOW, None)])
def test_rejects_malformed_rule(rule):
    with pytest.raises(ValueError, match="Expected allow or block"):
        RuleTrie([rule])


def test_trie_enforces_max_nodes():
    with pytest.raises(ValueError, match="more than 3 nodes"):
        RuleTrie([(BLOCK, "a.b/c/")], max_nodes=3)


def test_applies_default_verdict_and_preserves_extra_columns(spark, odd_corpus):
    pages = queries.read_table(spark, odd_corpus, "pages").where("page_id in (0, 7)")
    verdicts = apply_url_rules(
        pages, RuleTrie([(ALLOW, "Example.com/e")]), default=BLOCK
    )
    expected = [
        ("", None, BLOCK, "key"),
        ("www.example.com", "Example.com/e", ALLOW, "key"),
    ]
    assert_same_rows(verdicts.select("host", "rule", "verdict", "key"), expected)
