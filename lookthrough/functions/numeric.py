"""Rounding and NULL-safe ratios for money amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_away(col: str | Column, scale: int, precision: int = 18) -> Column:
    """Round half away from zero (10.50 -> 11, -10.50 -> -11) to a decimal."""
    return F.round(_c(col), scale).cast(f"decimal({precision},{scale})")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    d = _c(den)
    return F.when(d != 0, _c(num).cast("double") / d.cast("double"))


def scaled_ratio(value: str | Column, num: str | Column, den: str | Column) -> Column:
    """value * num / den as a double, multiplying first; NULL when den is 0 or NULL."""
    d = _c(den)
    return F.when(d != 0, _c(value).cast("double") * _c(num).cast("double") / d.cast("double"))
