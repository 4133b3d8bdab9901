"""Fragments for the reference SQL (DuckDB dialect) kept beside the operators.

The SQL texts state what a query returns in plain set-based terms and are run
by the tests with DuckDB against the same Parquet tables.
"""

from __future__ import annotations


def num(c: str) -> str:
    """A value as double with NaN read as NULL."""
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


def zero(c: str) -> str:
    """A value as double with NULL or NaN read as 0."""
    return f"coalesce({num(c)}, 0.0)"


def weighted_sum(terms: list[tuple[float, str]]) -> str:
    """0.0 + w1*t1 + w2*t2 + ... in the order given (matches the Spark expression order)."""
    return "(" + " + ".join(["0.0"] + [f"{w!r} * {t}" for w, t in terms]) + ")"
