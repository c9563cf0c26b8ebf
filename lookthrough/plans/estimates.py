"""Figures that no administrator reported: NAV of silent quarters, and cashflows still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.functions import quarter_end
from lookthrough.plans.performance import or_zero

AS_OF = dt.date(2026, 9, 30)
# Earlier dates are typing errors (see the date range checks).
FIRST_DATE = dt.date(1990, 1, 1)


def quarter_number(date: str | Column) -> Column:
    """Calendar quarters counted from year 0."""
    return (F.year(date) * 4 + F.quarter(date) - 1).cast("int")


def end_of_quarter(number: Column) -> Column:
    """Last day of a quarter given by its number."""
    return F.last_day(F.make_date(F.floor(number / 4).cast("int"), F.pmod(number, F.lit(4)) * 3 + 3, F.lit(1)))


def estimated_nav(nav: DataFrame, quarterly_cashflows: DataFrame, as_of: dt.date = AS_OF, reach: int = 4) -> DataFrame:
    """NAV of each fund on every quarter end, estimated where the fund reported none.

    An estimate moves the previous quarter's NAV by the growth of the funds
    that reported both quarter ends, then adds the fund's own cashflows.  It
    fills the gaps between two reports and up to ``reach`` quarters after the
    last, but never goes beyond ``as_of``.

    Each report starts a group with the silent quarters that follow it, so a
    group holds at most one row per quarter, and a fund's gaps are filled
    independently of one another.
    """
    on_the_day = (F.col("valuation_date") == F.col("report_date")) & (F.col("report_date") == quarter_end("report_date"))
    reports = nav.where(on_the_day & (F.col("report_date") <= F.lit(as_of))).select("fund_name", quarter_number("report_date").alias("quarter"), F.col("nav").cast("double").alias("nav"))
    flows = quarterly_cashflows.select("fund_name", quarter_number("quarter_end_date").alias("quarter"), F.col("net_cashflow").cast("double").alias("flow"))

    in_order = Window.partitionBy("fund_name").orderBy("quarter")
    last = F.least(F.col("quarter") + reach, quarter_number(F.lit(as_of)))
    spans = reports.select("*", F.coalesce(F.lead("quarter").over(in_order) - 1, last).alias("until"))
    quarters = spans.select("fund_name", F.col("quarter").alias("reported"), "nav", F.explode(F.sequence("quarter", "until")).alias("quarter"))
    rows = quarters.join(flows, ["fund_name", "quarter"], "left").withColumn("flow", F.coalesce("flow", F.lit(0.0)))

    # Funds that reported this quarter end and the one before.
    before = F.when(F.lag("quarter").over(in_order) == F.col("quarter") - 1, F.lag("nav").over(in_order))
    pairs = reports.withColumn("before", before).where("before is not null").join(flows, ["fund_name", "quarter"], "left")
    moved, base = F.sum(F.col("nav") - F.coalesce("flow", F.lit(0.0))), F.sum("before")
    growth = pairs.groupBy("quarter").agg(F.when(base != 0, moved / base).alias("growth"))

    step = F.struct("quarter", F.coalesce("growth", F.lit(1.0)).alias("growth"), "flow")
    groups = rows.join(growth, "quarter", "left").groupBy("fund_name", "reported", "nav").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    silent = F.slice("steps", 2, F.size("steps"))
    carry = lambda navs, s: F.concat(navs, F.array(F.element_at(navs, -1) * s["growth"] + s["flow"]))
    filled = groups.select("fund_name", "reported", F.posexplode(F.aggregate(silent, F.array("nav"), carry)).alias("since", "nav"))
    return filled.select(
        "fund_name",
        end_of_quarter(F.col("reported") + F.col("since")).alias("report_date"),
        "nav",
        (F.col("since") > 0).alias("is_estimated"),
        F.col("since").alias("quarters_since_report"),
    )


def cashflow_forecast(current_fund_txns: DataFrame, as_of: dt.date = AS_OF, horizon: int = 4) -> DataFrame:
    """Calls and distributions to expect from each fund in the quarters after ``as_of``.

    A fund is expected to call and pay, per unit of commitment, what funds did
    on average in the same quarter of their life.  It never calls more than
    its commitment has left.  The rates hold one row per age in quarters, which
    the calendar bounds, so they are broadcast.
    """
    known = current_fund_txns.where(
        F.col("transaction_type").isin("Commitment", "Call", "Distribution") & F.col("fund_name").isNotNull() & F.col("transaction_date").between(F.lit(FIRST_DATE), F.lit(as_of))
    )
    total = lambda kind: or_zero(F.sum(F.when(F.col("transaction_type") == kind, F.col("transaction_amount"))))
    quarterly = known.groupBy("fund_name", quarter_number("transaction_date").alias("quarter")).agg(
        total("Commitment").alias("committed"), total("Call").alias("calls"), total("Distribution").alias("distributions")
    )
    life = Window.partitionBy("fund_name")
    aged = quarterly.select("*", (F.col("quarter") - F.min("quarter").over(life)).alias("age"), F.sum("committed").over(life).alias("commitment")).where("commitment > 0")
    funds = aged.groupBy("fund_name", "commitment").agg((quarter_number(F.lit(as_of)) - F.min("quarter")).alias("age"), F.sum("calls").alias("called"))

    reached = funds.groupBy("age").agg(F.sum("commitment").alias("commitment")).select("commitment", F.explode(F.sequence(F.lit(0), "age")).alias("age"))
    flows = aged.groupBy("age").agg(F.sum("calls").alias("calls"), F.sum("distributions").alias("distributions"))
    rate = lambda column: (F.coalesce(column, F.lit(0)).cast("double") / F.col("commitment").cast("double")).alias(column)
    rates = reached.groupBy("age").agg(F.sum("commitment").alias("commitment")).join(flows, "age", "left").select("age", rate("calls"), rate("distributions"))

    ahead = funds.select("fund_name", F.col("commitment").cast("double").alias("commitment"), (F.col("commitment") - F.col("called")).cast("double").alias("uncalled"), "age", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    expected = ahead.withColumn("age", F.col("age") + F.col("ahead")).join(F.broadcast(rates), "age", "left")
    calls = F.greatest(F.col("commitment") * F.col("calls"), F.lit(0.0))
    earlier = Window.partitionBy("fund_name").orderBy("ahead").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.col("uncalled") - F.coalesce(F.sum("wanted").over(earlier), F.lit(0.0)), F.lit(0.0))
    return expected.withColumn("wanted", F.when(F.col("calls").isNotNull(), calls)).select(
        "fund_name",
        end_of_quarter(quarter_number(F.lit(as_of)) + F.col("ahead")).alias("quarter_end_date"),
        F.when(F.col("wanted").isNotNull(), F.least("wanted", left)).alias("expected_calls"),
        (F.col("commitment") * F.col("distributions")).alias("expected_distributions"),
    )
