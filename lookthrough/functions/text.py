"""Cleaning of free-text attributes delivered by administrators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings mapped to the standard country name.
COUNTRY_ALIASES = {"USA": "United States"}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def standardize_country(col: str | Column, ignore_case: bool) -> Column:
    """Trim spaces, then map known aliases; other spellings stay as trimmed.

    Fund extracts match aliases ignoring case; company extracts match exactly.
    """
    trimmed = F.trim(_c(col))
    probe = F.upper(trimmed) if ignore_case else trimmed
    out = trimmed
    for alias, name in COUNTRY_ALIASES.items():
        out = F.when(probe == F.lit(alias.upper() if ignore_case else alias), F.lit(name)).otherwise(out)
    return out


def null_placeholders(col: str | Column, placeholders: Iterable[str]) -> Column:
    """Trim spaces and turn placeholder values (e.g. ``N/A``) into NULL."""
    trimmed = F.trim(_c(col))
    return F.when(~trimmed.isin(list(placeholders)), trimmed)
