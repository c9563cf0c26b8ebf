"""Aligning two results on a key and judging their difference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def align_full_outer(left: DataFrame, right: DataFrame, keys: Sequence[str], left_tag: str = "_l", right_tag: str = "_r") -> DataFrame:
    """Full outer equi-join; every non-key column is suffixed with its side's tag.

    Presence markers ``<tag>_present`` tell a missing row from a NULL value.
    """
    def tag(df: DataFrame, t: str) -> DataFrame:
        return df.select(
            *[F.col(k).alias(f"{k}{t}") for k in keys],
            *[F.col(c).alias(f"{c}{t}") for c in df.columns if c not in keys],
            F.lit(True).alias(f"{t}_present"),
        )

    lt, rt = tag(left, left_tag), tag(right, right_tag)
    cond = [lt[f"{k}{left_tag}"] == rt[f"{k}{right_tag}"] for k in keys]
    return lt.join(rt, cond, "full_outer")


def classify_difference(
    left_present: Column,
    right_present: Column,
    left: Column,
    right: Column,
    tolerance: float,
    labels: tuple[str, str, str, str],
) -> Column:
    """Label a pair: (left only, right only, agrees within tolerance, differs).

    A matched pair with a NULL value on either side differs.
    """
    left_only, right_only, agrees, differs = labels
    return (
        F.when(right_present.isNull(), F.lit(left_only))
        .when(left_present.isNull(), F.lit(right_only))
        .when(F.abs(right - left) <= F.lit(tolerance), F.lit(agrees))
        .otherwise(F.lit(differs))
    )
