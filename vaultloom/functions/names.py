"""Quoting and escaping of Spark SQL identifiers and string literals."""


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
