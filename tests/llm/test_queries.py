"""Tests for the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_tables_equal, run_duckdb_query
from vaultloom.llm import queries

PER_PAGE_QUERIES = [queries.main_texts, queries.url_verdicts]
SQL_BY_QUERY = {
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}
EDGE_CASE_CORPORA = ["awkward", "unkeyed", "empty"]


@pytest.fixture(scope="module")
def results(request, spark, corpora):
    """Yield a future per selected (query, corpus) pair. The jobs are small, so run concurrently."""
    selected_cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["corpus"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )

    def run_query(query, corpus):
        return query(spark.newSession(), corpora[corpus]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("corpus", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, corpora, query, corpus):
    expected = run_duckdb_query(corpora[corpus], SQL_BY_QUERY[query])
    assert_tables_equal(results[query, corpus].result(), expected)


@pytest.mark.parametrize("corpus", EDGE_CASE_CORPORA)
@pytest.mark.parametrize("query", [corpus_pipeline.run])
def test_pipeline_preserves_input_columns_except_epoch(results, corpora, query, corpus):
    input_table = pq.read_table(f"{corpora[corpus]}/documents.parquet").drop_columns(
        "epoch"
    )
    output_table = results[query, corpus].result()
    assert output_table.column_names == [*input_table.column_names, "epoch"]
    assert (output_table.num_rows > 0) == (input_table.num_rows > 0)
    input_rows = input_table.to_pylist()
    assert all(
        row in input_rows for row in output_table.drop_columns("epoch").to_pylist()
    )


@pytest.mark.parametrize("query", [queries.source_mix, queries.url_verdicts])
def test_query_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)
