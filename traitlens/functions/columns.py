"""Small column helpers shared by the feature operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null (never NaN, never an error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def share_or_zero(part: Column, other: Column) -> Column:
    """``part / (part + other)``, 0 when both are 0."""
    return F.coalesce(safe_ratio(part, part + other), F.lit(0.0))


def double_literal(x: float) -> str:
    """A Spark SQL DOUBLE literal that round-trips ``x`` exactly."""
    if x != x:
        return "CAST('NaN' AS DOUBLE)"
    if x in (float("inf"), float("-inf")):
        return f"CAST('{'-' if x < 0 else ''}Infinity' AS DOUBLE)"
    return f"{float(x)!r}D"


def linear_sql(intercept: float, coefficients: dict[str, float]) -> str:
    """SQL text of ``intercept + sum(coefficient * column)`` with exact double literals."""
    terms = [double_literal(intercept)]
    terms += [f"{double_literal(b)} * `{c}`" for c, b in coefficients.items()]
    return " + ".join(terms)
