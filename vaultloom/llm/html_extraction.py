"""Main-text extraction with a conditional random field (CRF) over the leaf blocks of each page.

Block features come from the text and from ancestor tags and names. The CRF also learns that
adjacent blocks tend to share a label, so a short line inside an article is kept while a long
comment after it is dropped. Parsing and decoding run map-side, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from vaultloom.llm import crf
from vaultloom.llm.batches import map_text, flat_map
from vaultloom.llm.dom_blocks import extract_block_features, parse_leaf_blocks

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_BLOCKS = 400


def train(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> crf.ChainCrf:
    """Fit a CRF on at most `max_pages` rows of `labelled_pages` (`html`, `main_text`).

    `main_text` has one line per block. Pages with a null value or more than `MAX_TRAINING_BLOCKS`
    blocks are skipped. A model trained on no pages keeps every visible block.
    """
    examples = flat_map(
        labelled_pages.select("html", "main_text").dropna(),
        _build_training_example,
        "features array<string>, labels array<boolean>",
    )
    sample = examples.orderBy(xxhash64("features", "labels")).take(max_pages)
    return crf.fit(
        [([block.split() for block in row.features], row.labels) for row in sample]
    )


def extract(pages: DataFrame, model: crf.ChainCrf) -> DataFrame:
    """Return `page_id`, `url` and main `text` for each row of `pages` (`page_id`, `url`, `html`).

    The text has one line per block, in page order, and is empty if the HTML is null or has no main
    text. Rows are processed independently, so duplicates and null ids or URLs pass through.
    """

    def extract_main_text(html: bytes) -> str:
        blocks = parse_leaf_blocks(html.decode(errors="replace"))
        content_blocks = compress(blocks, model.decode(extract_block_features(blocks)))
        return "\n".join(block.text for block in content_blocks)

    return pages.select(
        "page_id", "url", map_text(extract_main_text, "string", "html").alias("text")
    )


def _build_training_example(
    html: str, main_text: str
) -> Iterator[tuple[list[str], list[bool]]]:
    """Yield a page's block features and labels by aligning its blocks with `main_text` lines.

    Sequence alignment distinguishes a line in the article from identical text in an advert.
    """
    blocks = parse_leaf_blocks(html)
    if not 0 < len(blocks) <= MAX_TRAINING_BLOCKS:
        return
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    alignment = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    )
    labels = [False] * len(blocks)
    for start, _, size in alignment.get_matching_blocks():
        labels[start : start + size] = [True] * size
    yield [" ".join(features) for features in extract_block_features(blocks)], labels
