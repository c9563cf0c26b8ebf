"""Restatement handling: pick or flag the current version of each key.

Administrators correct a transaction by sending it again with a higher
``transaction_index``.  The current version of a key is the row with the
highest index (NULL lowest); ties go to the later ``extracted_at``, then the
greater ``source_file``, then the greater ``line_no``.

Copies of a replayed line tie in full and change nothing.

Both operators are aggregations rather than ranking windows: each task first
reduces its rows to one per key, so a key holding a large share of all rows
is never sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIEBREAK = ("extracted_at", "source_file", "line_no")


def version_order(version: str = "transaction_index", tiebreak: Sequence[str] = TIEBREAK) -> Column:
    """A struct that sorts versions: NULL index lowest, then the tie-breakers."""
    return F.struct(
        F.col(version).isNotNull().alias("has_version"),
        F.col(version).alias("version"),
        *[F.col(c).alias(f"tb_{i}") for i, c in enumerate(tiebreak)],
    )


def current_versions(
    df: DataFrame,
    keys: Sequence[str],
    version: str = "transaction_index",
    tiebreak: Sequence[str] = TIEBREAK,
) -> DataFrame:
    """One row per key (NULLs grouping together): its current version, columns unchanged.

    The rows that are compared hold each column once: keys beside them, and
    what orders the versions in front of the rest.
    """
    ordering = [version, *tiebreak]
    rest = [c for c in df.columns if c not in keys and c not in ordering]
    packed = F.struct(version_order(version, tiebreak).alias("o"), F.struct(*[F.col(c) for c in rest]).alias("r")) if rest else F.struct(version_order(version, tiebreak).alias("o"))
    places = {version: "_best.o.version"} | {c: f"_best.o.tb_{i}" for i, c in enumerate(tiebreak)} | {c: f"_best.r.`{c}`" for c in rest} | {k: f"`{k}`" for k in keys}
    return df.groupBy(*keys).agg(F.max(packed).alias("_best")).select(*[F.col(places[c]).alias(c) for c in df.columns])


def flag_current_version(
    df: DataFrame,
    keys: Sequence[str],
    flag: str = "is_latest_restatement",
    version: str = "transaction_index",
    tiebreak: Sequence[str] = TIEBREAK,
) -> DataFrame:
    """Keep every row and add a boolean that is true for each key's current version.

    Only keys with several rows are looked up; a row alone with its key is current.
    """
    order = version_order(version, tiebreak)
    renamed = [f"_k{i}" for i in range(len(keys))]
    best = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(F.max(order).alias("_best"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    cond = [df[k].eqNullSafe(best[r]) for k, r in zip(keys, renamed)]
    joined = df.join(best, cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(order == F.col("_best"), F.lit(True)).alias(flag))
