from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.llm.page_outline import UNMATCHED, Outline, Page
from moodline.llm.tables import SCHEMAS
from moodline.llm.wrappers import extract_main_text, induce_wrappers
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.rows import create_df

NOTICE = generate_text(-1, 300, line_words=300)

# HTML templates filled in by `page`. Most have no semantic tags or class names to identify content.
LAYOUTS = {
    "semantic": """<!DOCTYPE html><head><title>{other}</title><script>a="</p>"</script></head>
        <header><h1>Site</h1></header><nav>{links}</nav><div class="ad">{other}</div>
        <main><article><header><h1>{title}</h1><p>By {other}</p></header>{paragraphs}
        <aside>{other}</aside><footer>{other}</footer></article>
        <section id="comments"><article><p>{long_other}</p></article></section></main>
        <form><label>{other}</label></form><footer>{notice}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="topBar">{other}</div>
        <div class="cookie-notice">{notice}</div><div class="post post-{n}">
        <div class="post-header"><h1>{title}</h1>{other}</div><div class="text">{paragraphs}
        <p hidden>{other}</p><span class="sponsored">{other}</span></div></div>
        <ol class="commentList"><li>{other}</ol></div></form>""",
    "obscure": """<div class=q1><div class=q2>{links}</div><div class=q3><p>{notice}</p></div>
        {sometimes}<div class=q4><h1>{title}</h1>{paragraphs}<p>Thanks for reading.</p></div>
        <div class=q5><div class=q6><p>{other}</p></div>
        <div class=q6><p>{other}</p></div></div></div>""",
    "bare": "<div><p>{notice}</p></div><div><h2>{title}</h2>{paragraphs}</div><div>{other}</div>",
    "flat": "<div>Welcome</div><div>{title}</div>{divs}<p>{notice}</p>",
    "table": """<table><tr><td>{links}<td><b>{title}</b><br>{lines}<td>{other}
        <tr><td colspan=3>{notice}</table>""",
    "sections": "<div><h1>{title}</h1>{sections}</div><div>{other}</div>",
    "parts": "<div><h1>{title}</h1>{parts}<div><div><p>{other}</p></div></div></div>",
    "captioned": """<article class="post comments-open"><h2>{title}</h2>{paragraphs}
        <div>Advertisement<p>{other}</div>
        <section><h3>{n} Comments</h3>{other}</section></article>""",
}


def page(layout, n):
    """Return a row for the pages table and its expected main text."""
    title = f"Story {n}"
    blocks = generate_text(n, 60 + 20 * (n % 3)).split("\n")
    html = LAYOUTS[layout].format(
        n=n,
        title=title,
        paragraphs="".join(f"<p>{block}</p>" for block in blocks),
        divs="".join(f"<div>{block}</div>" for block in blocks),
        parts="".join(f"<div><p>{block}</p></div>" for block in blocks),
        sections="".join(f"<section><p>{block}</p></section>" for block in blocks),
        lines="<br>".join(blocks),
        links="".join(
            f"<a href='/{word}'>{word}</a> "
            for word in generate_text(n + 100, 9).split()
        ),
        other=generate_text(n + 200, 6),
        long_other=generate_text(n + 300, 400),
        sometimes="<div class=q0>Sale today</div>" * (n % 2),
        notice=NOTICE,
    )
    return (n, f"https://{layout}.example.org/{n}", html), " ".join([title, *blocks])


def pages(spark, rows):
    return create_df(spark, SCHEMAS["pages"], rows).repartition(3)


def extract_block_texts(html):
    return [block.text for block in Page(html).blocks]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_extracts_only_article_text_from_each_layout(session, request):
    examples = [page(layout, n) for layout in LAYOUTS for n in range(5)]
    extracted_df = extract_main_text(
        pages(request.getfixturevalue(session), [r for r, _ in examples])
    )
    assert_same_rows(extracted_df, [(*row[:2], text) for row, text in examples])


def test_wrapper_is_required_to_exclude_long_boilerplate(spark):
    wrappers = induce_wrappers(pages(spark, [page("bare", n)[0] for n in (0, 1)]))
    (_, url, html), article = page("bare", 2)
    new_pages_df = pages(
        spark, [(1, url.upper(), html), (2, "https://unknown.example.org/", html)]
    )

    extracted_df = extract_main_text(new_pages_df, wrappers)

    assert_same_rows(extracted_df.drop("url"), [(1, article), (2, NOTICE)])


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_induces_wrapper_for_each_host_layout_regardless_of_share(session, request):
    rows, expected = [], []
    for n, class_name in enumerate(
        2 * [a + b for a in "jkqxz" for b in ascii_lowercase]
    ):
        (_, url, html), article = page("bare", n)
        rows.append((n, url, f"<div class={class_name}>{html}</div>"))
        expected.append((n, article))

    extracted_df = extract_main_text(pages(request.getfixturevalue(session), rows))

    assert_same_rows(extracted_df.drop("url"), expected)


def test_keeps_all_non_boilerplate_siblings_of_headline(spark):
    rows, expected = [], []
    for n in range(4):
        lead, quote, body, end = (
            generate_text(100 * k + n, k, line_words=k) for k in (15, 8, 80, 10)
        )
        html = f"""<div><h1>Story {n}</h1><div class=lead><p>{lead}</p></div>
            <div class=q1><a href=/>{generate_text(n, 3)}</a></div><div class=q2><p>Read on.</p></div>
            <div class=q3><div><p>{quote}</p></div></div><div class=body><p>{body}</p></div>
            <div class=q4><p>{end}</p></div></div>"""
        rows.append((n, "http://a.example.org", html))
        expected.append((n, f"Story {n} {lead} {quote} {body} {end}"))

    assert_same_rows(extract_main_text(pages(spark, rows)).drop("url"), expected)


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    body = "".join(f"<p>{line}</p>" for line in generate_text(0, 100).split("\n"))
    duplicates = [
        (n, "http://a.example.org", f"<nav>{n}</nav><article>{body}") for n in range(6)
    ]
    near_duplicates = [
        (n, "http://b.example.org", f"<article>{body}<p>{n}") for n in range(6, 12)
    ]

    extracted_df = extract_main_text(pages(spark, duplicates + near_duplicates))

    text = " ".join(generate_text(0, 100).split())
    assert_same_rows(
        extracted_df.drop("url"), [(n, text + f" {n}" * (n >= 6)) for n in range(12)]
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_text(0, 50_000).split())
    rows = [
        (1, "http://a.example.org", None, ""),
        (2, "http://a.example.org", "", ""),
        (3, None, "just text", "just text"),
        (None, "::not a url", "<div><p>tie</p></div><div><p>TIE</p></div>", "tie"),
        (5, "", "<nav>only a menu</nav>", ""),
        *[(6, "http://a.example.org", "<p>twice", "twice")] * 2,
        (7, "http://a.example.org", "<p>".join(long_text.split()), long_text),
        (8, "http://a.example.org", "<div>" * 5_000 + "deep", "deep"),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(pages(spark, [row[:3] for row in rows]))
    )
    assert_same_rows(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<P>a <b>b</B>c<br>d\n\t e</p>f", ["a bc d e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy 1 < 2",
            ["<p> &amp; é😀 © 1 < 2"],
        ),
        ("<p><b>a<br><p>b</b></i></div><ul><li>c<li>d</ul>", ["a", "b", "c", "d"]),
        (
            "a<!-- <p>no -->b<style>p{}</style><img alt='>' src=\"x>\">c<svg/>d<!-- open",
            ["abcd"],
        ),
        ("<p>see <a href=x>this</a><div style='DISPLAY: none'>no</div>", ["see this"]),
    ],
)
def test_parses_html_like_a_browser(html, blocks):
    assert extract_block_texts(html) == blocks


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#! -;9", *"p div td a nav class script".split()])
    )
)
def test_outline_of_any_string_aligns_with_itself_after_round_trip(fragments):
    outline = Page("".join(fragments)).outline
    assert outline.align(Outline.from_string(str(outline))) == list(
        range(len(outline.labels))
    )


def test_tree_matching_prefers_larger_subtree_and_preserves_order():
    outline = Outline.from_string("0:div 1:h1 1:p 0:ul")
    reference = Outline.from_string("0:ul 0:div 2:p 0:div 4:h1 4:p")
    assert outline.align(reference) == [0, 4, 5, 6, UNMATCHED]
