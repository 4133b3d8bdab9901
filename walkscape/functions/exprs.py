"""Column expressions shared by the operators.

All of them stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_number(c: str | Column) -> Column:
    """Read a value as double with NaN turned into NULL (missing)."""
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x), x)


def zero_filled(c: str | Column) -> Column:
    """Read as double; null or NaN becomes 0, other values unchanged."""
    return F.coalesce(as_number(c), F.lit(0.0))


def has_access(c: str | Column) -> Column:
    """True when a service count (null or NaN read as 0) is above 0."""
    return zero_filled(c) > 0


def present(c: str | Column) -> Column:
    """True when a value is neither null nor NaN."""
    return as_number(c).isNotNull()


def integer_text(c: str | Column) -> Column:
    """Integer text of a label ('1' for 1 or 1.0); null stays null."""
    x = col_of(c)
    return F.when(x.isNotNull(), x.cast("double").cast("long").cast("string"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is null or 0."""
    return F.try_divide(num, den)


def pct(num: Column, den: Column) -> Column:
    """100 · num / den; null unless den > 0."""
    return F.when(den > 0, F.lit(100.0) * num / den)
