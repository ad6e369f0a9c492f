"""Fixtures for edge-case and empty corpora, and a Spark session with small Arrow batches."""

from __future__ import annotations

import pytest

from tests.llm.texts import generate_text, write_corpus
from tests.sessions import create_low_limit_session


def build_edge_case_rows() -> dict[str, list[tuple]]:
    """Build rows with nulls, blanks, duplicates and very long values. The credential is fake."""
    shared_text = generate_text("shared", 70)
    question = generate_text("question", 14)
    texts = [
        None,
        "",
        " \t\n",
        "12 34",
        "solo",
        "x" * 300_000,
        generate_text("long", 30_000),
        shared_text,
    ]
    texts += [
        shared_text,
        shared_text.replace(" ", "\v "),
        f"{generate_text(1, 5)} {shared_text}\u00a0ü 🚀",
        "漢字 Ünï",
    ]
    texts += [
        f"{question.upper()}!",
        'token = "0f9e8d7c6b5a49382716f0e1d2c3b4a5"',
        "\x00 nul",
    ]
    texts += [generate_text(seed, 60) for seed in range(20)]
    article = f"<article><h1>Title</h1><p>{shared_text}</article><footer>Bye</footer>"
    pages = [
        None,
        "",
        "plain",
        "<p",
        "<![if x]><b>a",
        "<div>" * 5000 + "deep",
        article,
        article,
    ]
    urls = [
        None,
        "",
        "no scheme",
        "http://",
        "HTTP://A.Example.COM/en/1",
        "x://h:1/9" + "9" * 30,
    ]
    return {
        "documents": [
            (i - 3, text, [None, "aa", "bb"][i % 3], [None, "", "web"][i % 4 % 3])
            for i, text in enumerate(texts)
        ],
        "labels": [
            (n, [None, 0, 1][n % 3], [0, 0, 1, None][n % 4]) for n in range(-3, 40)
        ],
        "benchmark": [
            (1, question),
            (10, question),
            (2, "Solo?"),
            (3, None),
            (4, "..."),
        ],
        "pages": [
            (page_id, urls[page_id % len(urls)], html)
            for page_id, html in enumerate(pages)
        ],
    }


@pytest.fixture(scope="session")
def corpora(tmp_path_factory, sample_dir) -> dict[str, str]:
    """Map corpus names to paths. `unkeyed` has each `awkward` row twice, plus a null-ID copy."""
    edge_case_tables = build_edge_case_rows()
    unkeyed_tables = {
        name: [*rows, *rows, *((None, *row[1:]) for row in rows)]
        for name, rows in edge_case_tables.items()
    }
    tables_by_corpus = {
        "awkward": edge_case_tables,
        "unkeyed": unkeyed_tables,
        "empty": {},
    }
    corpus_dirs = {
        name: write_corpus(tmp_path_factory.mktemp(name), tables_by_corpus[name])
        for name in tables_by_corpus
    }
    return corpus_dirs | {"sample": sample_dir}


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with broadcast joins disabled, where small inputs span many Arrow batches."""
    session = create_low_limit_session(spark)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session
