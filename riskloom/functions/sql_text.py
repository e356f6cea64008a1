"""Escaping for SQL identifiers and literals.

Expressions that repeat for every column of a table are built as SQL strings, so the JVM parses each
in one call and a fitted transformation can be saved as a plain ``SQLTransformer``.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: float | str | bool | None) -> str:
    """Format a lossless SQL literal: numbers as doubles, non-alphanumeric strings as hex."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        return (
            f"'{value}'"
            if value.isalnum()
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    return f"({float(value)!r}D)"
