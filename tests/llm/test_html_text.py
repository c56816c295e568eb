"""Tests for HTML main-text extraction. All pages in this file, including ads and user comments, are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tickerloom.llm import html_text, queries
from tickerloom.llm.html_blocks import parse_page
from tickerloom.llm.html_text import extract_main_text, main_text

PARAGRAPHS = [
    generate_text(seed, n_words) for seed, n_words in enumerate((60, 3, 80, 45))
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(12))
    + "</ul>"
)
NOTE = generate_text(40, 14)
COMMENTS = "".join(
    f"<div class=k7><b>reader{i}</b><p>{generate_text(50 + i, 40)}</p></div>"
    for i in range(15)
)

LAYOUTS = {
    "semantic tags": f"<header>{NOTE}</header><nav>{MENU}</nav><article>@</article><aside>{BODY}</aside><footer>{NOTE}",
    "telling classes": (
        f"<div id=cookie-notice>{NOTE}</div>"
        f"<div class='has-sidebar'><div class=text>@<div class='ad'>{NOTE}</div></div>"
        f"<div class=userComments>{BODY * 3}</div></div><form><p>{NOTE}<input></form>"
    ),
    "meaningless classes": (
        f"<div class=q>{MENU}</div><div class=r>{NOTE}</div>"
        f"<div class=w><div class=s>@</div><div class=t>{COMMENTS}</div>"
        f"<div class=u><h3>More</h3><p>{NOTE}</p>{MENU}</div></div><div class=v><p>{NOTE}</p></div>"
    ),
    "numbered classes": f"<div class=c1><p>{NOTE}</p></div><div class=c2>@</div><div class=c3><p>{NOTE}</p></div>",
    "bare divs": f"<div>{MENU}</div><div>@</div><div><h3>More</h3><p>{NOTE}</p></div><div>{NOTE}</div>",
    "a table": f"<table><tr><td>{MENU}<td>@<td><p>{NOTE}<tr><td>{NOTE}</table>",
    "a page-wide form": f"<form><div>{MENU}</div><div class=x>@</div></form>",
    "teasers": f"<main><article>@</article>{f'<article><h2>Next</h2><p>{NOTE}</article>' * 3}</main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    article = f"<h1>Title</h1>{BODY}<h2>Part two</h2><ul><li>one<li>two</ul><blockquote><p>said</blockquote><p>End."
    page = f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout].replace('@', article)}"
    assert main_text(page).split("\n") == [
        "Title",
        *PARAGRAPHS,
        "Part two",
        "one",
        "two",
        "said",
        "End.",
    ]


@pytest.mark.parametrize(
    "layout",
    [
        f"<form><div>{MENU}</div><div class=x><h2>Title</h2>@</div></form>",
        f"<div>{MENU}</div><div class=has-sidebar><div class=x><h2>Title</h2>@</div><aside>{NOTE}</aside></div>",
        f"<div class='layout sidebar-left'><article><h2>Title</h2>@</article><aside>{NOTE}</aside></div>",
        f"<nav>{MENU}</nav><article class='post tag-social'><h2 id=related-work>Title</h2>@</article>",
        f"<div>{MENU}</div><div><div class=entry-header><h1>Title</h1></div><div class=entry-content>@</div></div>",
        "<main><header><h1>Title</h1></header>@</main>",
    ],
    ids=[
        "form",
        "state class",
        "wrapper",
        "topic class",
        "entry header",
        "header in main",
    ],
)
def test_keeps_article_with_boilerplate_like_attributes_or_wrappers(layout):
    assert main_text(layout.replace("@", BODY)).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=top><h1><a href='/'>Site</a></h1></div><div class=x>@</div>",
        f"<article>@<div class=t><h3>15 Comments</h3>{COMMENTS}</div></article>",
        f"<div class=s>@</div><div class=t>{COMMENTS.replace('div', 'article')}</div>",
        f"<div role=dialog>{BODY}</div><div class=s>@<ol class=commentlist><li>{BODY}</ol></div>",
        f"<div role=article>@</div><div class=u><h1>About us</h1>{BODY}</div>",
    ],
    ids=[
        "logo",
        "comments by heading",
        "comments as articles",
        "dialog",
        "article by role",
    ],
)
def test_drops_boilerplate_that_resembles_article_content(layout):
    assert main_text(layout.replace("@", f"<h1>Title</h1>{BODY}")).split("\n") == [
        "Title",
        *PARAGRAPHS,
    ]


SENTENCES = [
    "Prices rose on Monday, traders said, and kept rising all week.",
    "By Friday, nobody was surprised.",
]


@pytest.mark.parametrize("paragraphs", [PARAGRAPHS, SENTENCES], ids=["long", "short"])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content-sidebar-wrap><article><h2>Title</h2>@</article></div>",
        "<div class='widget Blog'><div class=post><h3>Title</h3>@</div></div>",
        "<article><h1>Title</h1><div class=elementor-widget-container>@</div></article>",
        "<div><h1>Title</h1><div class=elementor-widget-container>@</div></div>",
        "<article><h2>Title</h2><div class='article-body ad-free'>@</div></article>",
        "<article><header><h2>Title</h2>@</header></article>",
    ],
)
def test_high_text_ratios_override_boilerplate_tag_and_class_names(layout, paragraphs):
    article = layout.replace("@", "".join(f"<p>{text}</p>" for text in paragraphs))
    page = f"<nav>{MENU}</nav>{article}<div class='widget Profile'><p>{NOTE}</p></div><footer>{NOTE}</footer>"
    assert main_text(page).split("\n") == ["Title", *paragraphs]


def test_keeps_sections_and_inline_text_with_boilerplate_like_attributes():
    sections = "".join(
        f"<section id={name}><h2>{name}</h2><p>{PARAGRAPHS[3]}</section>"
        for name in ("binary-search", "related-work")
    )
    page = f"<article><h1>Title</h1>{BODY * 5}<p>The <span class=share-price>price of $12</span> fell.{sections}"
    extra_lines = [
        "The price of $12 fell.",
        "binary-search",
        PARAGRAPHS[3],
        "related-work",
        PARAGRAPHS[3],
    ]
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS * 5, *extra_lines]


@pytest.mark.parametrize(
    "box",
    [
        "<div class=werbung>Jetzt kaufen, nur heute!</div>",
        f"<div class=werbung><p>{NOTE}</p></div>",
        f"<div class=kommentare><h3>Kommentare</h3>{COMMENTS}</div>",
        "<section id=discussion><h3>Discussion</h3><p>Great post, thanks!<p>I disagree.</section>",
        f"<div class=ad><p>{PARAGRAPHS[0]}</p></div>",
    ],
    ids=[
        "advert",
        "advert with a paragraph",
        "comments",
        "discussion",
        "named advert that reads well",
    ],
)
def test_drops_containers_inside_article_that_score_below_threshold(box):
    page = f"<article><h1>Title</h1>{BODY}{box}<div class=code><pre>x = 1</pre></div>{BODY}</article>"
    expected = ["Title", *PARAGRAPHS, "x = 1", *PARAGRAPHS]
    assert main_text(page).split("\n") == expected
    assert len(main_text(page, threshold=0).split("\n")) > len(expected)


def test_path_scores_match_reference_implementation():
    rng = random.Random(1)
    divs = [
        (
            rng.choice("abc"),
            [
                (rng.choice(["p", "h2"]), generate_text(n, rng.randint(1, 50)))
                for n in range(rng.randint(1, 4))
            ],
        )
        for _ in range(30)
    ]
    markup = [
        (css_class, "".join(f"<{tag}>{text}</{tag}>" for tag, text in children))
        for css_class, children in divs
    ]
    page = "".join(
        f"<div class={css_class}>{content}</div>" for css_class, content in markup
    )
    expected = {}
    for css_class, tag in {
        (css_class, tag) for css_class, children in divs for tag, _ in children
    }:
        texts_per_div = [
            [text for t, text in children if t == tag]
            for div_class, children in divs
            if div_class == css_class
        ]
        texts = sum(texts_per_div, [])
        n_divs = sum(map(bool, texts_per_div))
        n_chars = len("".join(texts))
        n_punct = "".join(texts).count(".")
        expected[css_class, tag] = (
            n_chars**2
            / n_divs
            / len(texts)
            * (1 + n_punct / n_divs)
            * (1 + n_punct / len(texts))
        ) ** 0.25
    elements, blocks = parse_page(page)
    paths = html_text._score_paths(blocks, html_text._build_element_contexts(elements))
    scores = {
        (*path.place.area.names, path.blocks[0].element.tag): path.fused
        for path in paths
    }
    assert scores == pytest.approx(expected)


def test_decodes_character_references_of_any_length():
    assert (
        main_text(f"<p>&#{'1' * 5_000}; &#{'0' * 5_000}65; &#0; &#x{'f' * 5_000};")
        == "\ufffd A \ufffd \ufffd"
    )


def test_extracts_article_split_across_containers():
    divs = "".join(
        f"<div class=part><p>{text}</p></div>" for text in [*PARAGRAPHS, "End."]
    )
    assert main_text(f"<div>{MENU}</div><div><h1>Title</h1>{divs}</div>").split(
        "\n"
    ) == ["Title", *PARAGRAPHS, "End."]


@pytest.mark.parametrize("between", ["<br>", "</div><div class=b>"])
def test_text_ratios_alone_identify_main_content_in_plain_text_divs(between):
    page = f"<div class=a>{NOTE}</div><div class=b>{between.join(PARAGRAPHS)}</div><div class=c>{NOTE}</div>"
    assert main_text(page).split("\n") == PARAGRAPHS


def test_keeps_table_inside_article():
    page = f"<div>{BODY}<div class=box><table><tr><td>1<td>2</table></div>{BODY}</div><div class=end><p>{NOTE}</div>"
    assert main_text(page).split("\n") == [*PARAGRAPHS, "1", "2", *PARAGRAPHS]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;amp; &#x1F600;&lt;p&gt; </p>",
            "a b &amp; \U0001f600<p>",
        ),
        (
            "<P>un<B>broken</b> <a href=x>link</a> text, too<BR>next",
            "unbroken link text, too\nnext",
        ),
        (
            "<p>a<script>x='</p>'</script>b<!-- <p>no --><span hidden>no</span><button>no</button>c",
            "abc",
        ),
        ("<p title='a>b'>1 < 2</p></div></p><p>cut <a hr", "1 < 2\ncut"),
        ("<p style='overflow: hidden'>shown<p style='display:none'>hidden", "shown"),
        ("<article><header><h1>Title</h1></header><p>Text.</article>", "Title\nText."),
        (
            f"<nav>{MENU}</nav><div class=ad>{NOTE}</div><article></article><footer>{NOTE}</footer>",
            "",
        ),
        (
            f"<nav>{MENU}</nav><article class=has-comments><h1>Title</h1><h2 class=sub-header>Part</h2>",
            "Title\nPart",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "<p title='see class=ad'>An <abbr title='a hidden Markov model'>HMM</abbr> fits.",
            "An HMM fits.",
        ),
        ("<p>a<span class=ad><span>no</span>no</span>b<video src=x>no</video>c", "abc"),
        (
            "<article><h1>Title</h1><section><h2>Comments</h2><p>Use #.</section>",
            "Title\nComments\nUse #.",
        ),
        (f"<div class=ad><p>{NOTE}</p></div>", ""),
        (f"<div class=ad>{PARAGRAPHS[0]}</div><article><h1></h1></article>", ""),
        ("plain text", "plain text"),
    ],
)
def test_handles_markup_edge_cases(source, text):
    assert main_text(source) == text


@given(
    st.lists(
        st.sampled_from(
            [" ", *"< > <p </ <div> </div> <li> <!-- =' & x <script>".split()]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extract_main_text_handles_edge_case_pages(spark):
    cases = [(None, ""), ("", ""), ("<div>" * 20_000 + "deep", "deep")]
    cases.append(("<p>Many." * 30_000, "\n".join(["Many."] * 30_000)))
    rows = [
        *((None, source, "old") for source, _ in cases),
        *[(1, "<p>twice", None)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id BIGINT, html STRING, text STRING", rows)
    ).coalesce(2)
    expected = [
        *((None, *CONFLICTING_COLUMNS, text) for _, text in cases),
        *[(1, *CONFLICTING_COLUMNS, "twice")] * 2,
    ]
    assert_rows_equal(extract_main_text(pages_df), expected)
    assert_rows_equal(extract_main_text(pages_df.limit(0)), [])
    # The second byte is invalid UTF-8 on purpose.
    assert_rows_equal(
        extract_main_text(spark.sql("SELECT string(X'61FF62') AS html")),
        [("a\ufffdb",)],
    )


def test_page_texts_query_returns_article_element_text(spark, small_market):
    expected = []
    for page_id, url, source in read_table_rows(
        small_market, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|b|br|h1)>",
            source.partition("<article>")[2].partition("</article>")[0],
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, small_market), expected)
