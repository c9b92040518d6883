"""Test main text extraction against the known article text of synthetic pages."""

import html
import re
import time

import pytest

from lendmart.llm import jobs
from lendmart.llm.html_extraction import Page, extract_main_text
from tests.compare import rows_of
from tests.llm.corpus import (
    generate_text,
    sample_rows,
    write_corpus_table,
    table,
    with_conflicting_columns,
)

LAYOUTS = {
    "semantic": """<header><h1>{site}</h1><nav>{menu}</nav></header><div role="dialog">{notice}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="share">{advert}</div>
        <section id="comments"><article><p>{comment}</p></article></section></article>
        <aside><p>{advert}</p></aside></main><footer>{legal}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="post">
        <h1 class="post-title">{title}</h1><div class="entry-content">{body}
        <div class="x9">{notice}</div></div></div><div class="comment-list"><p>{comment}</p></div>
        <div class="ad-slot">{advert}</div><div class="site-footer">{legal}</div></div></form>""",
    "opaque": """<div class="q1">{menu}</div><div class="q2">{notice}</div><div class="q3">{advert}</div>
        <div class="q4"><h1>{title}</h1>{body}</div><div class="q5"><h3>What readers say</h3>
        <div class="q6"><p>{comment}</p></div></div><div class="q7">{legal}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td colspan=2>{legal}</table>""",
    "flat": """<p>{notice}</p><p>{title}</p>{body}<p>{legal}</p>""",
}


def generate_line(seed, n_words):
    return " ".join(generate_text(seed, n_words).split())


def page(layout, page_id, story=None):
    """Return a row for the pages table and its expected article text."""
    story = (layout, page_id if story is None else story)
    title, *paragraphs = (
        generate_line((story, part), 30 if part else 5)
        for part in range(2 + story[1] % 4)
    )
    body = LAYOUTS[layout].format(
        site=layout,
        menu="".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in generate_line(layout, 6).split()
        ),
        notice=generate_line((layout, "notice"), 45),
        legal=generate_line((layout, "legal"), 20),
        advert=generate_line((layout, page_id, "advert"), 12),
        comment=generate_line((layout, page_id, "comment"), 25),
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
    )
    markup = f"<html><head><title>{title}</title></head><body>{body}</body></html>"
    return (page_id, f"https://{layout}.test/{page_id}", markup), "\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("shard_tokens", [1 << 19, 150])
def test_extracts_articles_from_all_layouts_regardless_of_shard_size(
    harsh, shard_tokens
):
    cases = [page(layout, page_id) for layout in LAYOUTS for page_id in range(12)]
    cases.append(page("opaque", 99, story=3))
    pages = with_conflicting_columns(table(harsh, "pages", [row for row, _ in cases]))
    actual = extract_main_text(pages, shard_tokens=shard_tokens).select("url", "text")
    assert dict(rows_of(actual)) == {row[1]: text for row, text in cases}


def test_removes_duplicate_blocks_only_across_pages_of_same_host(spark, tmp_path):
    shared = generate_line("shared", 20)
    unique = [generate_line(seed, 25) for seed in range(5)]
    rows = [
        (0, "http://a.test/0", f"<p>{unique[0]}<p>{shared}<p>{unique[1]}"),
        (1, "HTTP://A.TEST?1", f"<p>{shared}<p>{unique[2]}"),
        (2, "http://b.test/2", f"<p>{shared}<p>{unique[3]}<p>{shared}"),
        (2, "http://b.test/2", f"<p>{shared}<p>{unique[3]}<p>{shared}"),
        (None, None, unique[4]),
        (4, "no scheme", None),
        (5, "", ""),
    ]
    actual = jobs.page_texts(spark, write_corpus_table(spark, tmp_path, "pages", rows))
    unfiltered_text = f"{shared}\n{unique[3]}\n{shared}"
    texts = [
        f"{unique[0]}\n{unique[1]}",
        unique[2],
        unfiltered_text,
        unfiltered_text,
        unique[4],
        "",
        "",
    ]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert sorted((row[:4] for row in rows_of(actual)), key=str) == sorted(
        expected, key=str
    )


def test_extracts_articles_from_sample_pages(spark, samples):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    actual = jobs.page_texts(spark, str(samples / "sf0.01")).select("page_id", "text")
    rows = sample_rows(samples, "pages", "sf0.01")
    assert dict(rows_of(actual)) == {
        page_id: extract_article(markup) for page_id, _, markup in rows
    }


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a <b>bo</b>ld&nbsp;&amp;\n &#233;&lt;p&gt;</p>", "a bold & é<p>"),
        ("<p>one<br>two<P>three", "one\ntwo\nthree"),
        ('<script>x="</p><p>no"</SCRIPT ><style>p{}</style>yes<!-- <p>no -->', "yes"),
        ('<p title="a>b">1 < 2</p><p hidden>no<p>3</p>', "1 < 2\n3"),
        (
            'a<span style="display: none">no<span>no</span>no</span>b<svg><text>no</text></svg>',
            "ab",
        ),
        (
            "<article><ul><li>a<li>b</ul><form><label>Mail</label></form></article>",
            "a\nb",
        ),
        ("text<!-- never closed", "text"),
        ("text<a href='never closed", "text"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(9),
)
def test_extracted_text_matches_browser_rendering(markup, text):
    assert Page(markup).extract([])[0] == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Site</h1><p>All that is fit to read</p></div><div><a href=/>Home</a></div><div>{}</div>",
        '<div class="post-header"><h1>Title</h1><p>By Ann</p></div><div class="post-body">{}</div>',
        '<div class="entry-date">Monday</div><div class="text">{}</div>',
        "<article>Read next: more</article><div>{}</div>",
        '<article class="has-comments tag-ads"><h2>Title</h2>{}</article>',
    ],
)
def test_extracts_article_from_single_page_with_misleading_markup(layout):
    paragraphs = [generate_line(seed, 40) for seed in range(3)]
    markup = layout.format("".join(f"<p>{paragraph}</p>" for paragraph in paragraphs))
    assert Page(markup).extract([])[0].endswith("\n".join(paragraphs))


@pytest.mark.parametrize(
    "piece", ["<div>x", "<", "<a b='", "</div>", "<article><h1>x", "<script "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    Page(piece * 30_000).extract([])
    assert time.process_time() - start_time < 10
