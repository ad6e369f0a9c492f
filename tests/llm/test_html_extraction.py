"""Tests for DOM block parsing, Viterbi decoding and main-text extraction from unseen layouts."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import pytest

from tests.rows import row_multiset, create_df
from vaultloom.llm import crf, html_extraction
from vaultloom.llm.dom_blocks import parse_leaf_blocks
from vaultloom.llm.page_labels import label_by_markup

PAGES_SCHEMA = "page_id bigint, url string, html string"

# The article and reader comment are synthetic test data.
LEAD_PARAGRAPH = "The river rose through the night, and by morning the lower fields lay under deep water."
CLOSING_PARAGRAPH = "Farmers said that the harvest was safe, as most of it had been brought in the week before."
COMMENT_TEXT = "I have lived here for forty years and never seen the like, and nobody will pay for it."
HEADLINE_HTML = "<h1>Flood &amp; field</h1>"
STORY_HTML = f"<p>{LEAD_PARAGRAPH}<h2>Later</h2><ul><li>Rain<li>Wind</ul><p>{CLOSING_PARAGRAPH}</p>"
BODY_HTML = HEADLINE_HTML + STORY_HTML
MAIN_TEXT = f"Flood & field\n{LEAD_PARAGRAPH}\nLater\nRain\nWind\n{CLOSING_PARAGRAPH}"
NAV_LINKS_HTML = (
    '<ul><li><a href="/">Home</a></li><li><a href="/news">All news</a></li></ul>'
)
AD_HTML = '<div class="ad-slot">Buy two pumps today and get the third one free.</div>'

LAYOUTS = [
    f"<header><h1>Daily</h1>{NAV_LINKS_HTML}</header><main><article>{BODY_HTML}</article><aside><p>{COMMENT_TEXT}"
    f"</aside></main><footer>&copy; Daily</footer>",
    f'<div id="cookieNotice">We use cookies to improve this site.<button>OK</button></div><article>'
    f'{BODY_HTML.replace("<h2>", AD_HTML + "<h2>")}<section class="comments"><h3>2 comments</h3><article>'
    f"<p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</article></section></article><form><label>Your mail</label></form>",
    f'<div class="top-menu">{NAV_LINKS_HTML}</div><div class="post-body">{BODY_HTML}</div><div id="sidebar">'
    f'<p>{COMMENT_TEXT}</div><div class="comment-list"><p>{COMMENT_TEXT}</div>'
    '<div class="footer">Imprint</div>',
    f"<div>{NAV_LINKS_HTML}</div><div>{BODY_HTML}</div><div>{NAV_LINKS_HTML}</div><div>&copy; 2020 Daily</div>",
    f'<form><div class="has-sidebar"><article>{BODY_HTML}</article><aside>{COMMENT_TEXT}</aside></div>',
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}</table>",
    f"<html><head><title>Flood</title></head><body>{BODY_HTML}",
    f'<article class="post category-social tag-legal">{BODY_HTML}</article>'
    f'<div id="comments">{f"<p>{COMMENT_TEXT}" * 8}</div>',
    f'<div class="layout-with-sidebar"><article>{BODY_HTML.replace("h1", "h2")}</article>'
    f"<aside>{COMMENT_TEXT}</aside></div>",
    f'<form class="sidebar-left"><main>{BODY_HTML.replace("h1", "h2")}</main><nav>{NAV_LINKS_HTML}</nav></form>',
    f'<article class="hasComments">{BODY_HTML}<div class="comments"><p>{COMMENT_TEXT}</div></article>',
    f'<article>{BODY_HTML.replace("<h2>", AD_HTML.replace("div", "span") + "<h2>")}</article>',
    f"<article>{BODY_HTML}<button>Load more</button></article>",
    f"<main><article>{BODY_HTML}</article><section><h3>Comments</h3><p>{COMMENT_TEXT}</section></main>",
    f'<div class="entry">{BODY_HTML}</div><div class="comments"><article><p>{COMMENT_TEXT}</article></div>',
    f"<article>{BODY_HTML}</article><div>{f'<article><h3>Also</h3><p>{COMMENT_TEXT}</article>' * 2}</div>",
    f'<div id="mainnav">{NAV_LINKS_HTML}</div><div>{BODY_HTML}</div><ol class="commentlist"><li>{COMMENT_TEXT}</ol>',
    f"<nav>{NAV_LINKS_HTML}</nav>{HEADLINE_HTML}<article>{STORY_HTML}</article><footer>Imprint</footer>",
    f'<div class="hero">{HEADLINE_HTML}</div><div class="share">{NAV_LINKS_HTML}</div><main>{STORY_HTML}</main>',
    f'<header class="entry-header">{HEADLINE_HTML}</header><article>{STORY_HTML}</article>',
    f"<header><h1>Daily</h1></header><article>{BODY_HTML.replace('h1', 'h2')}</article>",
    f"<div><h1>Daily</h1></div><article>{BODY_HTML.replace('h1', 'h2')}</article>",
    f'<div role="banner">Daily</div><div role="main">{BODY_HTML}</div><div>{f"<p>{COMMENT_TEXT}" * 3}</div>',
    f'<div itemprop="articleBody">{BODY_HTML}</div><div itemprop="comment">{f"<p>{COMMENT_TEXT}" * 3}</div>',
    f'<article role="main">{HEADLINE_HTML}<div itemprop="articleBody">{STORY_HTML}</div></article>',
    f'<article>{BODY_HTML}<div id="disqus_thread"><p>{COMMENT_TEXT}</div></article>',
    f"<article>{BODY_HTML.replace('<h2>', '<h2 id=related-work>')}</article>",
    f"<article>{BODY_HTML}<menu><li>Print this page</menu><noframes>No frames.</noframes></article>",
    f"<article>{BODY_HTML}<section><h3>3 Comments</h3><p>{COMMENT_TEXT}</section></article>",
]


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c<p> d\n\te&nbsp;&lt;&#x41;<br>f", ["a bc", "d e <A f"]),
        (
            '<script>x = "</p>"</script><style>p {}</style><!-- <p>no --><title>t</title>a',
            ["a"],
        ),
        (
            "<div>a<div>b</div>c</div><p hidden>d<p style='display: none'>e<p>f",
            list("abcf"),
        ),
        (
            "<p><b>bold<br><p>next</b></i></p></p>1 < 2 & 3",
            ["bold", "next", "1 < 2 & 3"],
        ),
        ("<![odd]>a<svg><g>drawn</g></svg>b", ["ab"]),
        ("<div>" * 3000 + "deep", ["deep"]),
        (" <p> </p>", []),
        (f"&#{'9' * 5000};<select><option>choice</select>", ["\ufffd"]),
    ],
    ids=range(8),
)
def test_parses_html_into_visible_text_blocks(html, texts):
    assert [block.text for block in parse_leaf_blocks(html)] == texts


@pytest.mark.parametrize(
    "html, comments",
    [
        (
            "<p>a<div><h3>Comments (2)</h3><p>b<div><h4>Replies</h4></div><p>c</div><p>d",
            4,
        ),
        ("<div><p>a<h2>Comments</h2><p>They begin with a hash sign.</div>", 0),
        ("<p>a<div><h2>Comments on the flood</h2><p>b</div>", 0),
        ("<p>a<div><h1>Comments</h1><p>b</div>", 0),
    ],
    ids=["thread", "chapter", "longer heading", "headline"],
)
def test_only_leading_comment_heading_marks_comment_section(html, comments):
    assert (
        sum("name:comments" in block.context for block in parse_leaf_blocks(html))
        == comments
    )


@pytest.mark.parametrize("length", range(7))
def test_viterbi_finds_highest_scoring_label_sequence(length):
    rng = Random(length)
    for _ in range(30):
        transitions = [[rng.gauss(), rng.gauss()] for _ in range(2)]
        model = crf.ChainCrf({name: rng.gauss() for name in "abcdef"}, transitions)
        sequence = [rng.sample("abcdef", 2) for _ in range(length)]
        scores = {
            labels: sum(
                model.weights[f]
                for features, label in zip(sequence, labels)
                if label
                for f in features
            )
            + sum(transitions[a][b] for a, b in pairwise(labels))
            for labels in product([False, True], repeat=length)
        }
        assert scores[tuple(model.decode(sequence))] == pytest.approx(
            max(scores.values())
        )


def test_crf_learns_label_transitions():
    content, boilerplate = (
        [[first_feature], ["any"], ["any"]] for first_feature in ("title", "menu")
    )
    model = crf.fit([(content, [True] * 3), (boilerplate, [False] * 3)] * 10)
    assert (model.decode(content), model.decode(boilerplate)) == (
        [True] * 3,
        [False] * 3,
    )


def test_model_trained_on_one_site_generalizes_to_unseen_layouts(spark, sample_dir):
    sample_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    model = html_extraction.train(label_by_markup(sample_df))
    expected = dict.fromkeys(LAYOUTS, MAIN_TEXT) | {
        None: "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        LEAD_PARAGRAPH: LEAD_PARAGRAPH,
    }
    expected[f"<article>{f'<p>{LEAD_PARAGRAPH}' * 5000}"] = "\n".join(
        [LEAD_PARAGRAPH] * 5000
    )
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, None, html) for page_id, html in enumerate(expected)],
    )
    actual = row_multiset(html_extraction.extract(pages_df, model), "page_id", "text")
    assert dict(list(actual)) == dict(enumerate(expected.values()))


def test_model_learns_custom_main_text_from_manual_labels(spark):
    page = f'<article><p>{LEAD_PARAGRAPH}</article><div class="comments"><p>{COMMENT_TEXT}</div>'
    model = html_extraction.train(
        create_df(spark, "html string, main_text string", [(page, COMMENT_TEXT)])
    )
    unseen_df = create_df(
        spark, PAGES_SCHEMA, [(1, "u", page.replace(COMMENT_TEXT, CLOSING_PARAGRAPH))]
    )
    assert row_multiset(html_extraction.extract(unseen_df, model), "text") == {
        CLOSING_PARAGRAPH: 1
    }
