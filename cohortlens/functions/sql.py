"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def named(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword."""
    return [
        F.expr(f"{expr} AS {quote_identifier(name)}")
        for name, expr in expressions.items()
    ]


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render a Python value as a SQL literal. Floats stay exact doubles rather than becoming decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape $ because Spark substitutes ${...} with config or environment values even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    """Build a struct with one field per keyword."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {expr}" for name, expr in fields.items())
        + ")"
    )


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an IN predicate that tests ``value`` against the literals in ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def case(value: str, results: Mapping[str | int, str]) -> str:
    """Build a CASE expression that looks up ``value`` in ``results``; null if no key matches."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {expr}" for key, expr in results.items()
    )
    return f"CASE {value} {branches} END"


def time_bucket(timestamp: str, hours: int) -> str:
    """Return the index of a timestamp's ``hours``-long bucket since the epoch, regardless of session time zone."""
    micros = f"unix_micros({timestamp})"
    bucket_micros = hours * MICROS_PER_HOUR
    return f"(({micros} - pmod({micros}, {bucket_micros})) DIV {bucket_micros})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of session time zone."""
    return f"date_from_unix_date(int({time_bucket(timestamp, 24)}))"
