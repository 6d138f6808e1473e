import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import frame, rows
from tidepeg.llm.inputs import SCHEMAS, read_table
from tidepeg.llm.queries import page_texts
from tidepeg.llm.style_tree import PruningConfig, _SitePage, extract_main_text


def test_removes_template_without_markup_hints(spark):
    def make_article(page_id: int) -> list[str]:
        return [
            f"Title {page_id}",
            generate_text(page_id, 40),
            "A sentence that every article has.",
            generate_text(-page_id, 30),
        ]

    def render_page(page_id: int) -> str:
        body = "".join(f"<p>{block}</p>" for block in make_article(page_id))
        return (
            f"<div>Welcome to our site</div><div><a href=/{page_id}>{generate_text(page_id + 99, 3)}</a></div>"
            f"<div><div>{body}<div>Tell your friends</div></div><div>Offer number {page_id % 3}</div></div>Small print"
        )

    page_rows = [
        (page_id, f"https://Site.example:80/{page_id}", render_page(page_id))
        for page_id in range(1, 31)
    ]
    page_rows.append((31, "https://other.example/", "<div>Welcome to our site</div>"))
    result_df = extract_main_text(
        frame(spark, SCHEMAS["pages"], page_rows).repartition(3),
        PruningConfig(trust_markup=False),
    )
    expected = [
        (page_id, "\n\n".join(make_article(page_id))) for page_id in range(1, 31)
    ]
    assert rows(result_df, "page_id", "text") == [
        *expected,
        (31, "Welcome to our site"),
    ]


def test_removes_rare_templates_without_markup_hints(spark):
    def render_page(page_id: int) -> str:
        article = f"<div>{generate_text(page_id, 60)}</div>"
        if page_id < 30:
            # Optional blocks split this template into six layouts of five pages each.
            return f"<div>Welcome to our site</div>{'<section></section>' * (page_id % 6)}{article}Small print"
        return (
            f"<div><a href=/>Back to the start</a></div>{article}"
            if page_id == 30
            else article
        )

    pages_df = frame(
        spark,
        SCHEMAS["pages"],
        [(i, "http://a.example/", render_page(i)) for i in range(1000)],
    )
    actual = rows(
        extract_main_text(pages_df.repartition(3), PruningConfig(trust_markup=False)),
        "page_id",
        "text",
    )
    assert actual == [(i, generate_text(i, 60)) for i in range(1000)]


def test_keeps_text_of_duplicate_pages_with_unique_layout(spark):
    htmls = [f"<section>{generate_text(0, 60)}</section>"] * 3 + [
        f"<div>{generate_text(i, 60)}</div>" for i in range(1, 500)
    ]
    pages_df = frame(
        spark,
        SCHEMAS["pages"],
        [(i, "http://a.example/", html) for i, html in enumerate(htmls)],
    )
    assert (
        rows(extract_main_text(pages_df).filter("page_id < 3"), "text")
        == [(generate_text(0, 60),)] * 3
    )


@pytest.mark.parametrize("addresses", [1, 3])
def test_removes_rotating_ads_without_markup_hints(spark, addresses):
    htmls = [
        f"<div>Offer {generate_text(i % 20, 6)}</div><div>{generate_text(100 + i, 80)}</div>"
        for i in range(60)
    ]
    page_rows = [
        (i, "http://a.example/", html) for i, html in enumerate(htmls * addresses)
    ]
    result_df = extract_main_text(
        frame(spark, SCHEMAS["pages"], page_rows), PruningConfig(trust_markup=False)
    )
    assert rows(result_df, "page_id", "text") == [
        (i, generate_text(100 + i % 60, 80)) for i, _, _ in page_rows
    ]


def test_heavily_duplicated_article_is_not_treated_as_template(spark):
    duplicated_html = (
        f"<article><h1>Title</h1><section>{generate_text(0, 30)}</section></article>"
    )
    htmls = [duplicated_html] * 10 + [
        f"<article>{generate_text(i, 30)}</article>" for i in range(1, 21)
    ]
    pages_df = frame(
        spark,
        SCHEMAS["pages"],
        [(i, "http://a.example/", html) for i, html in enumerate(htmls)],
    )
    assert (
        rows(extract_main_text(pages_df).filter("page_id < 10"), "text")
        == [(f"Title\n\n{generate_text(0, 30)}",)] * 10
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    def extract_article(html: str | None) -> str:
        inner = "".join(re.findall("<article>(.*)</article>", html or "", re.DOTALL))
        blocks = (
            " ".join(unescape(re.sub("<br?>", " ", block)).split())
            for block in re.split("</?(?:p|h1)>", inner)
        )
        return "\n\n".join(filter(None, blocks))

    page_rows = rows(read_table(spark, sample_tables, "pages"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in page_rows
    ]
    assert rows(page_texts(spark, sample_tables)) == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>a &amp;amp; <B>b</b>c\n&#x41;<br>d<p title='>'>1 < 2",
            "a &amp; bc A d\n\n1 < 2",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b -->c<script>open",
            "ac",
        ),
        (
            "<ul><li>a<li class=ad>x<li>b</ul><table><tr><td>c<td>d</table>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            "<header><h1>Site</h1></header><nav>x</nav><div>a</div><aside>x</aside><footer>x",
            "a",
        ),
        (
            "<div>x</div><article><header><h1>T</h1></header><p>a<form>x</form></article>",
            "T\n\na",
        ),
        (
            "<div>a</div><div id=userComments><article>a much longer comment</article></div>",
            "a",
        ),
        (
            "<body class=has-sidebar><form><div class=with-sidebar><h1>T</h1>a b c</div></form>",
            "T\n\na b c",
        ),
        (
            "<p>a<span class=ad><i>x</i></span><button>x</button> b<p hidden>x<div class='cookie-bar'>x",
            "a b",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(html, text):
    assert _SitePage(html, 0).text(set(), trust_markup=True) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- --> ' = a p div nav li td script / &".split() + [" "]
        )
    ).map("".join)
)
def test_parses_arbitrary_malformed_html(html):
    page = _SitePage(html, 0)
    assert list(page.features()) and all(
        block.text == block.text.strip() != "" for block in page.blocks
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    long_text = generate_text(0, 60_000)
    page_rows = [
        (1, None, None),
        (2, "", ""),
        (None, "junk", "bare text"),
        (4, None, f"<p>{long_text}"),
    ]
    page_rows += [(5, "http://a.example/", "<div>twice</div>")] * 2
    result_df = extract_main_text(
        add_conflicting_columns(frame(spark, SCHEMAS["pages"], page_rows))
    )
    assert rows(result_df, "page_id", "text") == [
        (None, "bare text"),
        (1, ""),
        (2, ""),
        (4, long_text),
        *[(5, "twice")] * 2,
    ]
    assert rows(extract_main_text(frame(spark, SCHEMAS["pages"], []))) == []
