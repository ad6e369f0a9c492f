"""Generate labelled training pages from an unannotated corpus.

The `<article>` and `<main>` landmarks provide weak labels, but a model trained only on those pages
would learn nothing except that markup. The text of each sampled page is therefore also rendered in
synthetic layouts, with and without semantic tags and class names, where the labels are known by
construction.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from html import escape
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from vaultloom.llm.batches import flat_map
from vaultloom.llm.dom_blocks import (
    BOILERPLATE,
    in_furniture,
    flag_landmark_blocks,
    parse_leaf_blocks,
)
from vaultloom.operators.keys import prepare_lookup

SAMPLE_PAGES = 200
NUM_LAYOUTS = 600
MAX_PAGE_BYTES = 128 << 10

# Common CSS class names for main content.
CONTENT_CLASS_NAMES = "article body content entry main post story text"


def label_by_markup(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, num_layouts: int = NUM_LAYOUTS
) -> DataFrame:
    """Build labelled pages (`html`, `main_text`) from at most `sample_pages` rows of `pages`.

    The result holds the sampled pages that have landmarks, plus about `num_layouts` synthetic ones.
    """
    ids = (
        pages.select("page_id")
        .dropna()
        .orderBy(xxhash64("page_id"))
        .limit(sample_pages)
    )
    sampled_ids = prepare_lookup(ids.distinct())
    layouts_per_page = num_layouts // max(sampled_ids.count(), 1)
    sample = pages.join(sampled_ids, "page_id", "left_semi").select("page_id", "html")

    def generate_examples(page_id: object, html: str) -> Iterator[tuple[str, str]]:
        blocks = [block for block in parse_leaf_blocks(html) if not in_furniture(block)]
        landmark_texts = [
            block.text for block in compress(blocks, flag_landmark_blocks(blocks))
        ]
        if landmark_texts:
            yield html, "\n".join(landmark_texts)
        paragraphs = landmark_texts or [block.text for block in blocks]
        for index in range(layouts_per_page if paragraphs else 0):
            yield _SyntheticLayout(
                paragraphs, random.Random(f"{page_id}/{index}")
            ).page()

    small_pages = sample.where(octet_length("html") <= MAX_PAGE_BYTES)
    return flat_map(small_pages, generate_examples, "html string, main_text string")


class _SyntheticLayout:
    """A random page built from sampled paragraphs, whose words also fill its boilerplate."""

    def __init__(self, paragraphs: Sequence[str], rng: random.Random) -> None:
        self.chance = rng
        self.paragraphs = rng.choices(paragraphs, k=rng.randint(1, 10))
        self.words = " ".join(self.paragraphs).split()
        self.style = rng.choice(["tags", "tags", "names", "names", "bare"])
        self.main: list[str] = []

    def page(self) -> tuple[str, str]:
        """Return the page's HTML and its main text."""
        main_column = self._article() + self._some("sharing", "comments", "sidebar")
        if self.chance.random() < 0.5:
            main_column = self._element("main", CONTENT_CLASS_NAMES, main_column)
        # When the article has a semantic tag, boilerplate is distinguishable even without a name.
        unnamed_prob = 0.4 if self.style == "tags" else 0.0
        above = self._some(
            "notice", "header", "menu", "advert", "sidebar", unnamed=unnamed_prob
        )
        below = self._some(
            "comments", "advert", "form", "footer", "notice", unnamed=unnamed_prob
        )
        body = above + main_column + below
        if self.chance.random() < 0.3:
            body = self._element("div", "page wrapper container site", body)
        return f"<html><body>{body}</body></html>", "\n".join(self.main)

    def _article(self) -> str:
        parts = [
            self._kept(
                self.chance.choice(["h1", "h1", "h1", "h2"]), self._phrase(2, 10)
            )
        ]
        if self.chance.random() < 0.2:
            parts = [self._element("header", "header title", parts[0])]
        detach_title = parts[0].startswith("<h1>") and self.chance.random() < 0.15
        detached_title = parts.pop() if detach_title else ""
        default_tag = self.chance.choice(["p", "p", "p", "div"])
        for paragraph in self.paragraphs:
            tag = self.chance.choice([default_tag] * 8 + ["blockquote", "pre"])
            parts.append(self._kept(tag, paragraph))
            draw = self.chance.random()
            if draw < 0.12:
                parts.append(
                    self._kept(self.chance.choice(["h2", "h3"]), self._phrase(1, 7))
                )
            elif draw < 0.24:
                outer, inner = self.chance.choice(
                    [("ul", "li"), ("ol", "li"), ("table", "td")]
                )
                items = "".join(
                    self._kept(inner, self._phrase(1, 12)) for _ in range(3)
                )
                items = f"<tr>{items}</tr>" if inner == "td" else items
                parts.append(f"<{outer}>{items}</{outer}>")
            elif draw < 0.28:
                parts[-1] = f"<section>{parts[-1]}</section>"
            elif draw < 0.5 and self.style != "bare":
                kind = self.chance.choice(sorted(BOILERPLATE.keys() - {"header"}))
                parts.append(self._furniture(kind))
        if self.style != "bare" and self.chance.random() < 0.2:
            parts = [f"<div>{part}</div>" for part in parts]
        return detached_title + self._element(
            "article", CONTENT_CLASS_NAMES, "".join(parts)
        )

    def _kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        words = escape(text).split()
        if len(words) > 3 and self.chance.random() < 0.3:
            inline_tag = self.chance.choice(["a", "a", "b", "em", "span"])
            words[1] = f"<{inline_tag}>{words[1]}</{inline_tag}>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _some(self, *kinds: str, unnamed: float = 0.0) -> str:
        selected = (kind for kind in kinds if self.chance.random() < 0.45)
        return "".join(
            self._furniture(kind, self.chance.random() >= unnamed) for kind in selected
        )

    def _furniture(self, kind: str, named: bool = True) -> str:
        def render_line(tags: str, min_words: int, max_words: int) -> str:
            tag = self.chance.choice(tags.split())
            return f"<{tag}>{escape(self._phrase(min_words, max_words))}</{tag}>"

        item_range = range(self.chance.randint(1, 4))
        links = f"<ul>{''.join(f'<li>{render_line('a', 1, 6)}</li>' for _ in item_range)}</ul>"
        heading = self.chance.choice(["", render_line("h2 h3 h4", 1, 4)])
        if kind in ("menu", "sharing"):
            inner = self.chance.choice(
                [links, " | ".join(render_line("a", 1, 2) for _ in item_range)]
            )
        elif kind == "header":
            inner = render_line("h1 div a", 1, 4) + self.chance.choice(
                ["", links, render_line("p", 3, 12)]
            )
        elif kind == "sidebar":
            inner = heading + self.chance.choice(
                [links, links, render_line("p", 8, 80)]
            )
        elif kind == "comments":
            posts = (
                render_line("b span div h4", 1, 3) + render_line("p p div", 4, 90)
                for _ in item_range
            )
            tag = self.chance.choice(
                ["div", "li", "article" if self.style == "tags" else "div"]
            )
            inner = heading + "".join(f"<{tag}>{post}</{tag}>" for post in posts)
        elif kind == "form":
            inner = (
                heading
                + render_line("p label", 2, 20)
                + "<input>"
                + render_line("button", 1, 2)
            )
        elif kind == "footer":
            inner = self.chance.choice(["", links, "&copy; "]) + render_line(
                "p span", 3, 30
            )
        else:
            inner = render_line("p span a", 3, 40) + self.chance.choice(
                ["", render_line("button", 1, 2)]
            )
        return (
            self._element(*BOILERPLATE[kind], inner) if named else f"<div>{inner}</div>"
        )

    def _element(self, semantic_tag: str, class_names: str, inner: str) -> str:
        tag = self.chance.choice(["div", "div", "div", "section"])
        class_name = self.chance.choice(class_names.split())
        if self.style == "tags" and (
            semantic_tag == "article" or self.chance.random() < 0.6
        ):
            tag = semantic_tag
            class_name = self.chance.choice([class_name, "", ""])
        elif self.style == "bare":
            class_name = ""
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _phrase(self, min_words: int, max_words: int) -> str:
        words = self.chance.choices(
            self.words, k=self.chance.randint(min_words, max_words)
        )
        return " ".join(words) + (
            "." if len(words) > 7 and self.chance.random() < 0.8 else ""
        )
