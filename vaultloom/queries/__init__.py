"""Predefined queries that run the jobs and reports, given a SparkSession and an input directory.

A query that writes tables does so in a new directory under `spark.checkpoint.dir` and returns the
data it reads back from them. Where the result of `some_query` can be expressed in SQL, the
`SOME_QUERY_SQL` constant next to it holds a DuckDB reference query, independent of the Spark code.
"""
