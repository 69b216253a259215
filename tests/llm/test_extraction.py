import html
import re
from collections import Counter
from functools import cache
from os.path import commonprefix
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from instep.llm import queries
from instep.llm.extraction import extract_main_text, shared_lines
from instep.llm.markup import extract_page_lines
from tests.llm.support import (
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

lines = st.lists(st.integers(0, 4), max_size=25)


def make_non_semantic_page(*blocks: str) -> str:
    """Build an HTML page with no semantic markup to identify its main content."""
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(deadline=None)
@given(lines, lines)
def test_shared_lines_form_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = shared_lines(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    "page, main",
    [
        ("<p>a <b>bo</b>ld\n &amp;&#x20;&lt;i&gt;<br>next", ["a bold & <i>", "next"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c -->d",
            ["d"],
        ),
        ("<P title='a > b'>1 < 2</P><a href=\"x", ["1 < 2"]),
        (
            "<header>h</header><nav>n</nav>body<aside>s</aside><form>f</form><footer>f",
            ["body"],
        ),
        (
            "<p class=ad>buy<p>read<ul><li id='cookie-bar'>ok<li>item</ul>",
            ["read", "item"],
        ),
        (
            "out<article><header><h1>t</h1></header><p>p<div class=comments><p>c",
            ["t", "p"],
        ),
        (
            "<div class='has-sidebar'><p>a <a class=share>link</a><p hidden>x</div>",
            ["a link"],
        ),
        ("<form><div>menu</div><main>text</main></form>", ["text"]),
        (
            "<div><a href=/>Up</a> | <a href=/b>B</a></div><p>see <a href=/c>this</a>",
            ["see this"],
        ),
        ("</div></p>" * 3 + "<div>" * 20_000 + "deep" + "<a b='" * 20_000, ["deep"]),
    ],
    ids="text hidden tags furniture implied-ends article classes wrapped links broken".split(),
)
def test_extracts_candidate_main_lines_from_markup(page, main):
    assert [
        line.text for line in extract_page_lines(page) if line.is_main is not False
    ] == main


ARTICLE_HTML = "<article><h1>t</h1><p>p</p></article>"
ARTICLE_WRAPPERS = {
    "layout class": f"<div class='content-sidebar-wrap'>{ARTICLE_HTML}<div class=sidebar>s</div></div>",
    "furniture class": f"<div class='right-sidebar'>{ARTICLE_HTML}</div><div>small print</div>",
    "page-wide form": f"<form><div>menu</div>{ARTICLE_HTML}</form>",
    "form without article": "<form><h1>t</h1><p>p</p></form><form>search</form>",
    "state class": ARTICLE_HTML.replace(
        "<article>", "<article class='post comments-open'>"
    ),
    "anchors": "<article><h2 id=related-work>t</h2><section id=social-impact><p>p</article>",
    "comment after": f"<main>{ARTICLE_HTML}<article><p>a much longer comment</p></article></main>",
    "comment within": "<article><h1>t</h1><article><p>comment</p></article><p>p</article>",
    "only comments marked": "<main><h1>t</h1><p>p</p><div id=comments><article><p>c</article>",
    "teasers": f"<article><h2><a href=/>next</a></h2><p>teaser</article>{ARTICLE_HTML}<aside>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("case", ARTICLE_WRAPPERS)
def test_extracts_article_regardless_of_surrounding_markup(case):
    page_lines = extract_page_lines(ARTICLE_WRAPPERS[case])
    assert [line.text for line in page_lines if line.is_main is not False] == ["t", "p"]


def test_decodes_numeric_character_references_of_any_length():
    page = f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000}; &#{'0' * 5000}"
    assert extract_page_lines(page)[0].text == "\ufffd A \ufffd \ufffd"


def test_removes_shared_boilerplate_inside_main_element(spark):
    page = "<main><ul><li>Home<li>Sport</ul><p>story {}</p><p>All rights reserved</p></main>"
    rows = [(n, f"http://a.example/{n}", page.format(n)) for n in range(4)]
    actual = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert {row.page_id: row.text for row in actual} == {
        n: f"story {n}" for n in range(4)
    }


def test_non_semantic_pages_match_reference_pairing_and_diff(spark):
    rng, pages = Random(1), {}
    for n in range(80):
        page_key = (rng.choice("aab"), "/".join(rng.choices("xyz", k=4)))
        boilerplate = [f"line {index}" for index in range(12) if rng.random() < 0.6]
        pages[page_key] = [*boilerplate[:3], random_text(n, 9), *boilerplate[3:]]

    def reference_text(host: str, path: str) -> str:
        paths = sorted(page_path for page_host, page_path in pages if page_host == host)
        neighbors = [
            other for other in paths if abs(paths.index(other) - paths.index(path)) == 1
        ]
        nearest = max(neighbors, key=lambda other: len(commonprefix([path, other])))
        return " ".join(
            line for line in pages[host, path] if line not in pages[host, nearest]
        )

    urls = {key: "http://{}.example/{}".format(*key) for key in pages}
    rows = [
        (n, urls[key], make_non_semantic_page(*pages[key]))
        for n, key in enumerate(pages)
    ]
    actual = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert {row.url: row.text for row in actual} == {
        urls[key]: reference_text(*key) for key in pages
    }


def test_detects_boilerplate_from_nearest_page(spark):
    rows, expected = [], {}
    for n in range(60):
        host = ["big", "big", "small"][n % 3]
        section = ["news", "shop"][n % 2]
        boilerplate = [f"{host} home", f"{section} menu", f"{section} small print"]
        page = make_non_semantic_page(
            *boilerplate[:2], random_text(n, 9), random_text(-n - 1, 9), boilerplate[2]
        )
        rows.append((n, f"https://{host}.example/{section}/{n}#top", page))
        expected[n] = f"{random_text(n, 9)} {random_text(-n - 1, 9)}"
    actual = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert {row.page_id: row.text for row in actual} == expected
    parent_urls = {n: url.rpartition("/")[0] for n, url, _ in rows}
    assert all(parent_urls[row.paired_id] == parent_urls[row.page_id] for row in actual)
    assert all(row.shared_lines == [0, 1, 4] for row in actual)


def test_handles_edge_case_pages(spark):
    def make_article_with_quote(body: str) -> str:
        return f"<article><p>quote<p>{body}</p><div>Print this</div></article>"

    long_page_lines = [random_text(n, 3) for n in range(20_000)]
    expected = [
        (1, None, make_non_semantic_page("menu", "no address"), "menu no address"),
        (
            2,
            "not a url",
            make_non_semantic_page("menu", "bad address"),
            "menu bad address",
        ),
        (3, "http://a.example/null", None, ""),
        (4, "http://a.example/empty", "", ""),
        *[(5, "http://b.example/", make_non_semantic_page("menu", "same"), "menu same")]
        * 2,
        (
            6,
            "http://b.example/?again",
            make_non_semantic_page("menu", "same"),
            "menu same",
        ),
        (None, "http://C.example/1", make_article_with_quote("first"), "quote first"),
        (None, "//c.example/2", make_article_with_quote("second"), "quote second"),
        (
            7,
            "http://d.example/1",
            make_non_semantic_page("menu", *long_page_lines),
            " ".join(long_page_lines),
        ),
        (7, "http://d.example/2", make_non_semantic_page("menu", "short"), "short"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in expected], PAGES_SCHEMA)
    )
    rows = collect_and_check_passthrough(extract_main_text(pages_df))
    assert Counter((*row[:3], row.text) for row in rows) == Counter(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_html_column_is_not_shuffled(spark, corpus_dir, capsys):
    queries.page_texts(spark, corpus_dir).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "html#" in columns for columns in exchange_inputs
    )


def test_page_texts_query_extracts_each_article(spark, corpus_dir):
    expected = {}
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    actual = queries.page_texts(spark, corpus_dir).collect()
    assert {row.page_id: row[1:4] for row in actual} == expected
