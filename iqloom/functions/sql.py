"""Helpers for rendering Python values as SQL expressions."""

import re
from collections.abc import Mapping

from pyspark.sql import Column

ColumnLike = Column | str


def literal(value: str | int | float | list | tuple | None) -> str:
    """Render a value as a SQL literal of the same type, preserving float precision."""
    if isinstance(value, str):
        # Also escape braces to prevent Spark's `${name}` variable substitution.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, list | tuple):
        return f"array({', '.join(map(literal, value))})"
    return "NULL" if value is None else str(value)


def build_case_sql(value: str, mapping: Mapping) -> str:
    """Build a CASE expression that looks up `value` in `mapping` and evaluates to null if no key matches."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {cases} END" if mapping else "NULL"
