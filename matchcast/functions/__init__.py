"""Column expressions that use only built-in Spark functions, so they run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword: ``named_exprs(games="count(*)")``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def double(value: float) -> str:
    """Format a value as an exact SQL double literal. Spark SQL would parse a plain ``0.5`` as a decimal."""
    return f"({float(value)!r}D)"


def doubles(values: Iterable[float]) -> str:
    """Build a SQL expression for an array of doubles without losing precision. ``values`` must not be empty.

    Spark constant-folds a single string much faster than it parses and resolves one literal per value.
    """
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS array<double>)"
