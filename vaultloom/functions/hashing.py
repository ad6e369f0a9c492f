"""Business key and hash key expressions for the vault. Arguments are column names."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, unhex

from vaultloom.functions.names import quoted

# The delimiter and null placeholder used in the hash input. They are not escaped inside values,
# and changing either would change every stored key.
DELIMITER = "||"
NULL_PLACEHOLDER = "^^"


def _normalize_sql(
    column: str, is_numeric: bool = False, default_sql: str = "NULL"
) -> str:
    string_sql = f"string({quoted(column)})"
    if is_numeric:
        return f"coalesce({string_sql}, {default_sql})"
    return f"if(trim({string_sql}) != '', upper(trim({string_sql})), {default_sql})"


def _key_text_sql(columns: Sequence[str], numbers: Collection[str]) -> str:
    if not columns:
        raise ValueError("a key needs at least one column")
    if len(columns) == 1:
        return _normalize_sql(columns[0], columns[0] in numbers)
    parts = (
        _normalize_sql(column, column in numbers, f"'{NULL_PLACEHOLDER}'")
        for column in columns
    )
    all_null_key = DELIMITER.join([NULL_PLACEHOLDER] * len(columns))
    return f"nullif(concat_ws('{DELIMITER}', {', '.join(parts)}), '{all_null_key}')"


def business_key(column: str) -> Column:
    """Cast a source value to a string without normalizing it."""
    return expr(f"string({quoted(column)})")


def normalize(column: str) -> Column:
    """Cast a value to a trimmed, upper-case string, or null if it is blank."""
    return expr(_normalize_sql(column))


def is_missing_key_value(column: str, numbers: Collection[str] = ()) -> Column:
    """Check whether a value is null, blank or the placeholder, as every part of a null key is."""
    column_sql = quoted(column)
    if column in numbers:
        return expr(f"{column_sql} IS NULL")
    return expr(
        f"{column_sql} IS NULL OR trim(string({column_sql})) IN ('', '{NULL_PLACEHOLDER}')"
    )


def concat_key_columns(*columns: str, numbers: Collection[str] = ()) -> Column:
    """Build the normalized string that `hash_key` hashes, or null if all values are missing."""
    return expr(_key_text_sql(columns, numbers))


def hash_key_text(column: str) -> Column:
    """Hash a column that holds the output of `concat_key_columns`."""
    return expr(f"md5({quoted(column)})")


def packed(hashes: Column | str) -> Column:
    """Convert a 32-digit hex hash to 16 bytes, an equivalent join key at half the shuffle size."""
    return unhex(hashes)


def hash_key(*columns: str, numbers: Collection[str] = ()) -> Column:
    """Compute a hub key, link key or hashdiff as the hex MD5 of the values in the given order.

    Listing exact numeric columns in `numbers` is only an optimization: it skips trimming and
    upper-casing them.
    """
    return expr(f"md5({_key_text_sql(columns, numbers)})")
