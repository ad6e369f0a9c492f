"""Parse an HTML page into leaf text blocks and extract classifier features for each block."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt"
    " ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg template"
    " textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes. Any block element also closes a `p`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Boilerplate categories, each with its HTML element and conventional class names.
BOILERPLATE = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar topbar",
    ),
    "header": ("header", "masthead banner logo brand"),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget related popular recommended",
    ),
    "sharing": ("aside", "share sharing social tags"),
    "advert": ("aside", "ad ads advert adverts advertisement sponsor sponsored promo"),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal disclaimer",
    ),
    "form": ("form", "newsletter subscribe signup login search"),
    "comments": ("aside", "comment comments reply replies responses discussion disqus"),
    "footer": ("footer", "footer foot contentinfo copyright legal"),
}

# `<header>` is excluded because an article can have its own header.
_BOILERPLATE_MARKERS = frozenset(
    {f"in:{tag}" for tag, _ in BOILERPLATE.values() if tag != "header"}
    | {f"name:{name}" for _, names in BOILERPLATE.values() for name in names.split()}
    | {"in:button", "in:menu", "in:search"}
)
_HEADER_MARKERS = frozenset({"in:header", "name:header"})
_ARTICLE_MARKERS = frozenset(
    f"name:{name}" for name in "article entry headline post story".split()
)
_AD_MARKERS = frozenset(f"name:{name}" for name in BOILERPLATE["advert"][1].split())

# As in browsers, elements nested beyond this depth become siblings. Their text is still extracted.
MAX_DEPTH = 256

# Modifier classes such as "has-sidebar" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no|category|tag)(?=[A-Z_-])\S*"
)

# Matches a boilerplate name with an optional common prefix or suffix: "mainnav", "commentlist".
_QUALIFIED_NAME_PATTERN = re.compile(
    "(?:main|site|page|sub|top|bottom|left|right|user|reader)?"
    f"({'|'.join(name for _, names in BOILERPLATE.values() for name in names.split())})"
    "(?:area|bar|block|box|list|section|slot|wrap|wrapper)?"
)

_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(comments?|replies)( \(\d+\))?:?", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Block(NamedTuple):
    """Text between two block boundaries.

    `context` holds an `in:<tag>` marker for each element enclosing all of the text, and a
    `name:<word>` marker for each word in their classes, ids, roles and microdata properties. `path`
    holds the sequence numbers of the enclosing block elements, outermost first. `article` is the
    sequence number of the innermost enclosing article, or 0 if there is none.
    """

    text: str
    tag: str
    context: frozenset[str]
    path: tuple[int, ...]
    article: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    block_tag: str
    context: frozenset[str]
    path: tuple[int, ...]
    article: int
    unseen: bool


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser can fail on "<![" and on overlong character references. Browsers treat these as
    # a comment and a replacement character respectively.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    wrapper_markers = _find_wrapper_markers(parser.blocks, parser.around_main)
    blocks = (
        block._replace(context=block.context - wrapper_markers)
        for block in parser.blocks
    )
    return list(_mark_comment_sections(blocks))


def extract_block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return each block's features: ancestor markers, text statistics and position in the page."""
    non_link_chars: Counter[tuple[int, ...]] = Counter()
    for block in blocks:
        non_link_chars[block.path[:-1]] += len(block.text) * (1 - block.link_share)
    densest_path = max(non_link_chars, key=non_link_chars.get, default=())
    h1_indices = [index for index, block in enumerate(blocks) if block.tag == "h1"]
    title_index = max(
        h1_indices,
        key=lambda index: non_link_chars[blocks[index].path[:-1]],
        default=None,
    )
    boilerplate_flags = list(map(in_furniture, blocks))
    landmark_flags = [
        in_landmark and not is_boilerplate
        for in_landmark, is_boilerplate in zip(
            flag_landmark_blocks(blocks), boilerplate_flags
        )
    ]
    has_landmark = any(landmark_flags)

    def build_features(index: int, block: Block) -> list[str]:
        features = [
            "bias",
            *sorted(block.context),
            f"furniture:{boilerplate_flags[index]}",
            f"tag:{block.tag}",
            f"words:{min((block.text.count(' ') + 1).bit_length(), 7)}",
            f"links:{round(3 * block.link_share)}",
            f"sentence:{block.text[-1] in '.!?。'}",
            f"copyright:{'©' in block.text}",
            f"densest:{block.path[: len(densest_path)] == densest_path}",
        ]
        if has_landmark:
            features.append(f"landmark:{landmark_flags[index]}")
        if title_index is not None:
            title_parent = blocks[title_index].path[:-1]
            features.append(
                f"title:{index >= title_index},{block.path[: len(title_parent)] == title_parent}"
            )
        return features

    return [build_features(index, block) for index, block in enumerate(blocks)]


def flag_landmark_blocks(blocks: Sequence[Block]) -> list[bool]:
    """Flag the blocks that the page's semantic markup identifies as article or main content.

    An `<article>` containing the headline is the most precise signal, since comments and teasers may
    appear next to it in `<main>` or in their own articles. A headline may also precede the landmark.
    """
    if headline_articles := {
        block.article for block in blocks if block.tag == "h1" and block.article
    }:
        return [block.article in headline_articles for block in blocks]
    landmark_flags = [
        bool(block.article) or "in:main" in block.context for block in blocks
    ]
    headline = _find_preceding_headline(blocks, landmark_flags)
    return [
        in_landmark or block is headline
        for block, in_landmark in zip(blocks, landmark_flags)
    ]


def in_furniture(block: Block) -> bool:
    """Return whether any ancestor has a tag or name that conventionally indicates boilerplate."""
    return not block.context.isdisjoint(_BOILERPLATE_MARKERS)


def _find_preceding_headline(
    blocks: Sequence[Block], landmark_flags: Sequence[bool]
) -> Block | None:
    """Return the last `<h1>` before a landmark that has none, unless it looks like the site name."""
    content = [
        (block, in_landmark)
        for block, in_landmark in zip(blocks, landmark_flags)
        if not in_furniture(block)
    ]
    body = [block for block, in_landmark in content if in_landmark]
    if not body or any(block.tag == "h1" for block in body):
        return None
    preceding = takewhile(
        lambda block: block is not body[0], (block for block, _ in content)
    )
    titles = [
        block
        for block in preceding
        if block.tag == "h1" and "name:site" not in block.context
    ]
    if not titles:
        return None
    title = titles[-1]
    is_plain_heading = (
        title.context.isdisjoint(_HEADER_MARKERS) and not title.link_share
    )
    has_article_marker = not title.context.isdisjoint(_ARTICLE_MARKERS)
    return (
        title
        if has_article_marker or (is_plain_heading and body[0].tag not in HEADING_TAGS)
        else None
    )


def _mark_comment_sections(blocks: Iterable[Block]) -> Iterator[Block]:
    """Add `name:comments` to blocks in an element that starts with a subheading like "3 comments"."""
    section_path = previous_path = ()
    for block in blocks:
        parent_path = block.path[:-1]
        starts_section = (
            block.tag in HEADING_TAGS - {"h1"}
            and previous_path
            and previous_path[: len(parent_path)] != parent_path
        )
        if block.path[: len(section_path)] != section_path:
            section_path = ()
        if (
            starts_section
            and not section_path
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            section_path = parent_path
        previous_path = block.path
        yield (
            block._replace(context=block.context | {"name:comments"})
            if section_path
            else block
        )


def _find_wrapper_markers(
    blocks: Sequence[Block], main_context: frozenset[str]
) -> set[str]:
    """Return boilerplate markers that enclose most of the text and a headline or `<main>` element.

    These come from layout wrappers such as `class="sidebar-left"` and do not indicate boilerplate.
    """
    half_length = sum(len(block.text) for block in blocks) / 2
    headlines = (block for block in blocks if block.tag == "h1")
    markers = (
        main_context.union(*(block.context for block in headlines))
        & _BOILERPLATE_MARKERS
    )
    text_lengths = {
        m: sum(len(block.text) for block in blocks if m in block.context)
        for m in markers
    }
    return {marker for marker, length in text_lengths.items() if length > half_length}


def _resolve_semantic_tag(tag: str, attributes: Mapping[str, str | None]) -> str:
    """Return the landmark tag implied by an ARIA role or microdata property, defaulting to `tag`."""
    if attributes.get("role") in ("article", "main") and tag != "article":
        return attributes["role"]
    return (
        "main"
        if attributes.get("itemprop") == "articleBody" and tag != "article"
        else tag
    )


def _extract_name_markers(tag: str, attributes: Mapping[str, str | None]) -> list[str]:
    """Return `name:<word>` markers, skipping heading ids, which are slugs of the heading text."""
    name_attributes = (
        "class",
        "role",
        "itemprop",
        *(() if tag in HEADING_TAGS else ("id",)),
    )
    names = " ".join(filter(None, map(attributes.get, name_attributes)))
    words = map(
        str.lower, _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    )
    return [
        f"name:{match[1] if (match := _QUALIFIED_NAME_PATTERN.fullmatch(word)) else word}"
        for word in words
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.open = [_Element("", "body", frozenset(), (), 0, False)]
        self.pieces: list[tuple[str, _Element]] = []
        self.around_main: frozenset[str] = frozenset()
        self.count = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        attributes = dict(attrs)
        name_markers = _extract_name_markers(tag, attributes)
        semantic_tag = _resolve_semantic_tag(tag, attributes)
        # Treat inline ads as blocks, since they are not part of the surrounding sentence.
        is_block = tag not in HIDDEN_TAGS and (
            tag not in INLINE_TAGS or not _AD_MARKERS.isdisjoint(name_markers)
        )
        if is_block:
            if tag not in INLINE_TAGS:
                self._end_implied(tag)
            if not self.open[-1].unseen:
                self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        del self.open[MAX_DEPTH:]
        parent = self.open[-1]
        is_hidden = "hidden" in attributes or bool(
            _DISPLAY_NONE_PATTERN.search(attributes.get("style") or "")
        )
        self.count += 1
        self.open.append(
            _Element(
                tag,
                tag if is_block else parent.block_tag,
                parent.context.union([f"in:{semantic_tag}"], name_markers),
                (*parent.path, self.count) if is_block else parent.path,
                self.count if semantic_tag == "article" else parent.article,
                parent.unseen or is_hidden or tag in HIDDEN_TAGS,
            )
        )
        if semantic_tag == "main":
            self.around_main = self.open[-1].context

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            element = self.open[depth]
            if element.tag == tag:
                if tag == element.block_tag and not element.unseen:
                    self.end_block()
                del self.open[depth:]
                return
            if tag in INLINE_TAGS and element.tag not in INLINE_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.pieces.append((data, self.open[-1]))

    def end_block(self) -> None:
        """Flush the buffered text into a new block, discarding it if blank."""
        if not self.pieces:
            return
        fragments, self.pieces = self.pieces, []
        non_blank = [
            (length, element)
            for data, element in fragments
            if (length := len(data.strip()))
        ]
        if non_blank:
            text = " ".join("".join(data for data, _ in fragments).split())
            context = frozenset.intersection(
                *(element.context for _, element in non_blank)
            )
            link_chars = sum(
                length for length, element in non_blank if "in:a" in element.context
            )
            link_density = link_chars / sum(length for length, _ in non_blank)
            first = non_blank[0][1]
            block = Block(
                text, first.block_tag, context, first.path, first.article, link_density
            )
            self.blocks.append(block)

    def _end_implied(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            open_tag = self.open[depth].tag
            if open_tag == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                del self.open[depth:]
            elif open_tag not in INLINE_TAGS:
                return
