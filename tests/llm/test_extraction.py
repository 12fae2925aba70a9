"""Tests for main-text extraction from synthetic sites, with and without semantic markup."""

import html
import re

import pyarrow.parquet as pq

from salesmart.llm import queries
from salesmart.llm.extraction.templates import extract_text, learn_templates
from tests.llm.support import prose
from tests.support import assert_same_rows, collect_sorted_rows


def collect_extracted_text(pages_df):
    return collect_sorted_rows(extract_text(pages_df, learn_templates(pages_df)))


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(collect_sorted_rows(queries.main_texts(spark, sample)), expected)


def test_removes_only_blocks_repeated_on_most_pages_of_a_host(pages, as_if_large):
    slogan = "The best site there is"
    shared_line = "A line that some articles have."
    cases = []
    for n in range(10):
        content_blocks = [prose(n, 9), *[shared_line] * (n < 4)]
        body = "".join(f"<p>{block}" for block in content_blocks)
        page = f'<div class="c{n}"><p>{slogan}</p></div><div>{body}</div><div>{slogan}</div>'
        cases.append(
            (f"https://user@PLAIN.example:80/{n}", page, "\n".join(content_blocks))
        )

        content_blocks = [prose(n, 9), *[shared_line] * (n < 8)]
        page = f"<article><p>{'<p>'.join(content_blocks)}<div>{slogan}</div></article>"
        cases.append((f"http://marked.example/{n}", page, "\n".join(content_blocks)))
        duplicate_page = f"<!-- {n} --><p>{prose(max(n, 7), 9)}"
        cases.append(
            (f"http://copies.example/{n}", duplicate_page, prose(max(n, 7), 9))
        )
        cases.append((None, f"<p>{slogan}<p>{n}", f"{slogan}\n{n}"))
    cases.append(("http://other.example/", f"<div>{slogan}</div>", slogan))
    actual = collect_extracted_text(
        pages([(n, url, page) for n, (url, page, _) in enumerate(cases)])
    )
    assert_same_rows(actual, [(n, url, text) for n, (url, _, text) in enumerate(cases)])


def test_handles_edge_case_markup(pages):
    boilerplate = (
        "<header>top</header><nav>menu</nav><aside>side</aside><form><p>sign up</form>"
        '<div class="cookie-notice">yum</div><section id=comments><article>me!</article></section>'
        '<p hidden>unseen</p><p style="display: none">unseen</p><footer>end</footer>'
    )
    cases = {
        None: "",
        "": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        f'<body class="sidebar"><div class="has-sidebar">{boilerplate}<p>kept': "kept",
        f"<p>out<article><header><h1>Title</h1></header>text</article>{boilerplate}": "Title\ntext",
        "<title>a<b</title><SCRIPT>x='</p><p>no'</ScRiPt ><style>p{}</style><!-- <p>no -->y": "y",
        "<p title='a>b'> &lt;i&gt; &amp;amp;\n\t&#233;&nbsp;o<b>k</b> <p> </p>": "<i> &amp; é ok",
        "<ul><li>a<li>b</ul></div>c<br>d<table><tr><td>e<td>f</table>": "a\nb\nc\nd\ne\nf",
        '<p>a <span class="ad">b <span>c</span> d</span> e<p class="ad">f<p>g': "a e\ng",
        '<div><a href="/">Home</a> <a>Shop</a></div><p>see <a>this</a> page': "see this page",
        '<article class="post comments-open">a<article class="comment">b</article></article>': "a",
        "<div><div><h1>Title</h1></div><p>The story</div><div><p>I agree</div>": "Title\nThe story",
        "<div><h1>Title</h1>by me</div><div>The whole story</div>": "Title\nby me\nThe whole story",
        "kept<script>never closed": "kept",
        'kept<a href="cut': "kept",
        "<div>" * 20_000 + "deep": "deep",
        "<p>line" * 50_000: "\n".join(["line"] * 50_000),
        "x" + "<a " * 50_000: "x",
    }
    rows = [(n, f"http://site{n}.example/", page) for n, page in enumerate(cases)]
    rows += [rows[2], (None, "not a url", "")]
    assert_same_rows(
        collect_extracted_text(pages(rows)),
        [(n, url, cases[page]) for n, url, page in rows],
    )


def test_preserves_article_inside_page_level_wrapper(pages):
    article = "<h1>Title</h1><p>The story"
    sidebar = '<div class="sidebar">side</div>'
    cases = {
        f'<div class="content-sidebar-wrap"><main>{article}</main>{sidebar}</div>': "Title\nThe story",
        f'<form>top<div role="main">{article}{sidebar}</div>end</form>': "Title\nThe story",
        f"<form>top<article>{article}</article>{sidebar}<label>Search</form>": "Title\nThe story",
        f"<div hidden><main>old</main></div><main>{article}</main>": "Title\nThe story",
        f"<aside><div role=main>teaser</div></aside><main>{article}</main>": "Title\nThe story",
        f"<div class=comments><form><article>hi</article></form></div>{article}": "Title\nThe story",
    }
    rows = [(n, None, page) for n, page in enumerate(cases)]
    assert_same_rows(
        collect_extracted_text(pages(rows)),
        [(n, url, cases[page]) for n, url, page in rows],
    )


def test_removes_non_article_siblings_of_titled_article_in_main(pages):
    title = "<h1>Title</h1>"
    reader_comment = f"<div><p>{prose('reader', 60)}</div>"
    cases = {
        f"<main><article>{title}<p>The story</article>{reader_comment}</main>": "Title\nThe story",
        f"<main><article>{title}one</article><article>two</article>{reader_comment}": "Title\none\ntwo",
        f"<main>{title}<p>The lead<article>The story</article>": "Title\nThe lead\nThe story",
        f"<main><article>{title}</article><p>The story</main>": "Title\nThe story",
    }
    rows = [(n, None, page) for n, page in enumerate(cases)]
    assert_same_rows(
        collect_extracted_text(pages(rows)),
        [(n, url, cases[page]) for n, url, page in rows],
    )


def test_handles_empty_input(pages):
    assert collect_extracted_text(pages([])) == []
