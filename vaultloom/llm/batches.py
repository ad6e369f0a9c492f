"""Helpers for processing text in Python using size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vaultloom.session import configure_session

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, and limit the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    return configure_session(spark)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty.

    On bytes, Python's `split` and `lower` only handle ASCII whitespace and the letters A to Z.
    """
    return coalesce(text, lit("")).cast("binary")


def map_text(
    func: Callable[[bytes], object], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to the UTF-8 bytes of `text`, producing a column of `return_type`.

    Only the text is sent to Python, and the result does not need to be joined back to its row.
    """
    return map_text_with_factory(lambda: func, return_type, text)


def map_text_with_factory(
    func_factory: Callable[[], Callable[[bytes], object]],
    return_type: str,
    text: Column | str,
) -> Column:
    """Like `map_text`, but create the function once per task, for when it cannot be pickled."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(value.as_py()) for value in texts], arrow_type)

    return arrow_udf(apply, spark_type)(to_utf8_bytes(text))


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and flatten the results into a DataFrame of `schema`."""
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = [
                result for row in iter_batch_rows([batch]) for result in func(*row)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return df.mapInArrow(apply, spark_type)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def iter_slices_by_bytes(
    texts: pa.Array, chunk_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split `texts` into slices of whole texts that start in the same `chunk_bytes` byte range."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(lengths) - lengths) // chunk_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset in its group, given contiguous group sizes."""
    group_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_indices,
        np.arange(len(group_indices))
        - (np.cumsum(group_sizes) - group_sizes)[group_indices],
    )
