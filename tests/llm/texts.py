"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.rows import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "score size count spans kind host epoch label quality fingerprint start _place".split()

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words of one to three syllables, deterministic for a given seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows]
    ).repartition(3)


def write_corpus(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(schema, tables.get(name, []))
        for column in sorted(set(CONFLICTING_COLUMNS) - set(table.column_names)):
            table = table.append_column(column, table.column(0).cast("string"))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
