"""Per-fund time-series operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def roll_forward(
    daily: DataFrame,
    partition: Sequence[str],
    date: str,
    valuation: str,
    cashflow: str,
) -> DataFrame:
    """Roll a valuation forward through the cashflows that follow it.

    ``daily`` has one row per partition key and date, with the valuation of
    that day (NULL if none) and the day's net cashflow.  A non-NULL valuation
    (zero included) opens a period; each row gets the period's opening date
    and value and the sum of the period's cashflows up to and including the
    row's date, the opening day's own flows included.  Rows before the first
    valuation are dropped.

    All columns come from one running window, so the plan has a single sort
    per partition key; with one row per date, a partition holds at most one
    row per calendar day.
    """
    w = Window.partitionBy(*partition).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.col(valuation).isNotNull()
    running = F.sum(cashflow).over(w)
    return (
        daily.withColumn("_running", running)
        .withColumn("_base", F.when(opened, F.col("_running") - F.col(cashflow)))
        .withColumn("valuation_date", F.last(F.when(opened, F.col(date)), ignorenulls=True).over(w))
        .withColumn("valuation_amount", F.last(F.col(valuation), ignorenulls=True).over(w))
        .withColumn("_anchor_base", F.last(F.col("_base"), ignorenulls=True).over(w))
        .where(F.col("valuation_date").isNotNull())
        .withColumn("cashflows_since_valuation", F.col("_running") - F.col("_anchor_base"))
        .drop("_running", "_base", "_anchor_base")
    )


def cumulative_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_date: str,
    event_date: str,
    amount: str,
    out: str,
) -> DataFrame:
    """For each probe row, the sum of event amounts of its key dated on or before it.

    Equivalent to a left join on ``keys`` with ``event_date <= probe_date``
    followed by a sum (0 when nothing matches, NULL amounts as 0), but
    expressed as a union and one running window with a RANGE frame, so its
    cost is linear instead of quadratic per key.  Events with a NULL date
    never match and are dropped first.  ``probes`` should hold distinct
    (keys, probe_date) rows; join the result back to the detail rows.
    """
    ev = events.where(F.col(event_date).isNotNull()).select(
        *keys,
        F.col(event_date).alias("_d"),
        F.coalesce(F.col(amount), F.lit(0)).alias("_amt"),
        F.lit(False).alias("_probe"),
    )
    pr = probes.select(*keys, F.col(probe_date).alias("_d"), F.lit(None).cast(ev.schema["_amt"].dataType).alias("_amt"), F.lit(True).alias("_probe"))
    w = Window.partitionBy(*keys).orderBy("_d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ev.unionByName(pr).withColumn(out, F.coalesce(F.sum("_amt").over(w), F.lit(0)))
    return summed.where("_probe").select(*keys, F.col("_d").alias(probe_date), F.col(out).cast(ev.schema["_amt"].dataType).alias(out))
