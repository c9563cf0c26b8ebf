"""Deterministic hash keys for dimension and fact rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a NULL part, so that (NULL, 'a') and ('', 'a') hash apart.
NULL_MARKER = "\\N"
SEPARATOR = "|"


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 of the parts' text forms joined by ``|``, NULL parts marked.

    The key depends only on the values, so facts can compute the key of a
    dimension row themselves instead of joining to look it up.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_MARKER))
        for c in cols
    ]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
