"""Column expressions shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is stored as double with cents; sums run in decimal so every engine and
# every partitioning adds up to the same total, and come back as double.
MONEY_SUM_TYPE = "decimal(38,6)"


def money_sum(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_SUM_TYPE)).cast("double")


def as_date(value: str | dt.date | Column | None) -> Column:
    """A date column from a literal date, ISO text or column; ``None`` is today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)))


def as_col(value: float | int | str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def one_decimal_text(x: Column) -> Column:
    """A number as text with exactly one decimal and no grouping (``3.0``, ``-2.0``)."""
    return F.format_string("%.1f", x + F.lit(0.0))


def half_even(x: Column, places: int) -> Column:
    """Round half to even at ``places``, treating binary near-ties as ties.

    A double such as 62.575 is stored as 62.57499999...; it is first rounded
    to 9 places so the decimal value the inputs describe is what gets rounded.
    """
    return F.bround(F.round(x, 9), places)


def half_even_sql(x: str, places: int) -> str:
    """SQL text of :func:`half_even` for an expression given as SQL text."""
    return f"bround(round({x}, 9), {places})"
