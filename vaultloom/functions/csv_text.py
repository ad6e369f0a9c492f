"""Column expressions for minimally quoted CSV records (RFC 4180).

Spark's CSV writer replaces line feeds inside a field with the record separator, so records whose
text must be preserved exactly are serialized here and written as plain text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

RECORD_SEPARATOR = "\r\n"

# CSV reader options required to round-trip every field unchanged.
READ_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "lineSep": RECORD_SEPARATOR,
    "mode": "FAILFAST",
}

_NEEDS_QUOTES_PATTERN = r'[,"\r\n]'
# Possessive quantifiers prevent backtracking on long fields.
_RECORD_PATTERN = r'((?:[^"\r]++|"[^"]*+")*+)\r\n'


def csv_field(field: StructField) -> Column:
    """Serialize a field: empty for null, `True` or `False` for booleans, quoted only if needed."""
    value = col(field.name)
    if isinstance(field.dataType, BooleanType):
        text = when(value, "True").when(~value, "False")
    elif isinstance(field.dataType, NumericType):
        text = value.cast("string")
    else:
        unquoted, quote = value.cast("string"), lit('"')
        quoted = concat(quote, replace(unquoted, quote, lit('""')), quote)
        text = when(unquoted.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(unquoted)
    return coalesce(text, lit(""))


def csv_record(schema: StructType) -> Column:
    """Serialize the columns of `schema` as a CSV record, without the record separator."""
    return concat_ws(",", *map(csv_field, schema))


def split_records(text: Column) -> Column:
    """Split the contents of a CSV file into an array of raw records."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)
