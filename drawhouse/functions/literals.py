"""Helpers for rendering Python values and small collections as Spark SQL."""

from collections.abc import Iterable, Mapping
from datetime import date

Value = str | bool | int | float | date | None


def literal(value: Value) -> str:
    """Render a value as a SQL literal. Floats become full-precision doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def literal_list(values: Iterable[Value]) -> str:
    """Render comma-separated literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def alias_expressions(columns: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of column names to expressions."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    pairs = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in fields.items()
    )
    return f"named_struct({pairs})"
