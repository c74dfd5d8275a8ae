"""Test site template removal on the sample pages and on synthetic pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from beatmart.llm import queries
from beatmart.llm.html_blocks import ParsedPage
from beatmart.llm.site_templates import _select_broadcast_hosts, extract_main_text
from beatmart.operators.columns import literal_frame
from tests.llm.corpus import make_edge_case_pages, generate_text, read_rows
from tests.support import assert_same_rows

STORY = "A paragraph that is clearly the longest on its page"


def extract_blocks(markup: str) -> list[str]:
    return [block for block in ParsedPage(markup).blocks if block]


def test_extracts_full_article_from_sample_pages(spark, data):
    def extract_article(markup: str) -> str:
        parts = re.split(
            "<(?:/?p|/?h1|br)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        blocks = (html.unescape(re.sub("<[^>]*>", "", part)).split() for part in parts)
        return "\n".join(" ".join(words) for words in blocks if words)

    texts = [
        (page_id, url, extract_article(markup))
        for page_id, url, markup in read_rows(data, "pages")
    ]
    actual = queries.page_texts(spark, data).drop("n_template_blocks")
    assert_same_rows(actual, [(*page, len(page[2])) for page in texts])


def test_returns_text_for_every_edge_case_page(strained_spark, odd_corpus):
    texts = ["", "", "One & two", "plain", "", "deep"]
    long_text = "\n".join("a" * 20_000)
    expected = [
        (n, long_text if n is None else texts[n % 6])
        for n, *_ in make_edge_case_pages()
    ]
    actual = queries.page_texts(strained_spark, odd_corpus)
    assert_same_rows(actual.select("page_id", "text"), expected)


@pytest.mark.parametrize("max_broadcast", [0, 1000], ids=["joined", "in place"])
def test_removes_subtrees_repeated_within_same_host(either_spark, max_broadcast):
    def make_page(host: str, seed: int, *extra_texts: str) -> tuple:
        body = "".join(
            f"<p>{text}</p>"
            for text in [generate_text(seed, 12), *extra_texts, "Tell a friend"]
        )
        return (
            f"http://{host}/",
            f"<div><p>Welcome</p></div><div>{body}</div><div>Imprint</div>",
        )

    pages = [make_page("big", n, *["A quotation"] * (n < 5)) for n in range(10)]
    pages += [
        make_page("small", 20),
        make_page("small", 21),
        *[make_page("copied", 22)] * 6,
    ]
    rows = [(n, *page) for n, page in enumerate(pages)]
    pages_df = literal_frame(
        either_spark, rows, "page_id long, url string, html string"
    )
    expected = [
        (n, generate_text(n, 12) + "\nA quotation" * (n < 5), 3) for n in range(10)
    ]
    expected += [
        (n, f"Welcome\n{generate_text(seed, 12)}\nTell a friend\nImprint", 0)
        for n, seed in enumerate([20, 21, *[22] * 6], start=10)
    ]
    assert_same_rows(
        extract_main_text(pages_df, max_broadcast=max_broadcast).drop("url"), expected
    )


def test_broadcast_selects_hosts_with_most_pages_per_subtree(spark):
    sites = [(1, 900, 9), (2, 50, 1), (3, 50, 20)]
    rows = [
        (host, num_pages)
        for host, num_pages, num_subtrees in sites
        for _ in range(num_subtrees)
    ]
    templates = literal_frame(spark, rows, "host long, site_pages long")
    for limit, hosts in {8: [], 11: [1], 30: [1, 2]}.items():
        assert_same_rows(
            _select_broadcast_hosts(templates, limit), [(host,) for host in hosts]
        )


def test_broadcast_limit_does_not_affect_results(spark, data):
    pages = queries.read_table(spark, data, "pages")
    expected = extract_main_text(pages).toArrow()
    assert any(expected["n_template_blocks"].to_pylist())
    for limit in (0, 300):
        assert_same_rows(extract_main_text(pages, max_broadcast=limit), expected)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a &lt;b&gt;\n\t&#233;&nbsp;<i>c</i>d<p>e<br>f", ["a <b> é cd", "e", "f"]),
        ('<title>t</title><script>"</p>"</script><!-- c --><style>p{}</style>a', ["a"]),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<p>outside<article><header><h1>h</h1></header>a<footer>f</footer>",
            ["h", "a"],
        ),
        ('<main>a<div id="userComments"><article>c</article></div></main>b', ["a"]),
        (
            '<div class="has-sidebar"><p class="ad-slot">x<p>a <span class="share">s</span>',
            ["a"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td hidden>e</table>",
            list("abcd"),
        ),
        (
            f"<ul><li><a>Home</a></ul><div><p>{STORY}<p><a>source</a></div>",
            [STORY, "source"],
        ),
        (
            '<form><div class="sidebar-layout"><main>a<form>f</form></main>b</div></form>',
            ["a"],
        ),
        (
            '<main class="comments-open">a<p style="display: none">b</main><article>c',
            ["a"],
        ),
        ('<p>a <a href="cut off', ["a"]),
    ],
)
def test_drops_boilerplate_based_on_markup(markup, expected):
    assert extract_blocks(markup) == expected


@given(
    st.lists(
        st.sampled_from('< > </ <! <![ <!-- & &# ; = " a p article nav script'.split())
    )
)
def test_parses_arbitrary_markup(fragments):
    page = ParsedPage("".join(fragments))
    assert all(0 <= start < end <= len(page.blocks) for _, start, end in page.subtrees)
