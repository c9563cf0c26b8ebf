"""How funds perform: multiples, rates of return, NAV movements and peer groups."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.functions import quarter_end, safe_ratio
from lookthrough.functions.returns import internal_rate_of_return
from lookthrough.plans.nav import CASHFLOW_TYPES


def or_zero(amount: str | Column) -> Column:
    """An amount with NULL as 0."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(28,2)")


def daily_flows(current_fund_txns: DataFrame) -> DataFrame:
    """Calls and distributions per fund and day, NULL amounts as 0."""
    flows = current_fund_txns.where(F.col("transaction_type").isin(*CASHFLOW_TYPES) & F.col("fund_name").isNotNull() & F.col("transaction_date").isNotNull())
    total = lambda kind: or_zero(F.sum(F.when(F.col("transaction_type") == kind, F.col("transaction_amount"))))
    return flows.groupBy("fund_name", F.col("transaction_date").alias("report_date")).agg(total("Call").alias("called"), total("Distribution").alias("paid_out"))


def fund_performance(nav: DataFrame, current_fund_txns: DataFrame) -> DataFrame:
    """Capital paid in, distributions and NAV to date with their multiples, one row per fund NAV row.

    Flows before the fund's first valuation count too.  NAV and flows meet in
    one row per fund and day before the running sums, so a fund's window holds
    at most one row per calendar day.
    """
    days = nav.select("fund_name", "report_date", "nav").join(daily_flows(current_fund_txns), ["fund_name", "report_date"], "full")
    so_far = Window.partitionBy("fund_name").orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = lambda column: or_zero(F.sum(column).over(so_far))
    summed = days.withColumn("paid_in", to_date("called")).withColumn("distributed", (-to_date("paid_out")).cast("decimal(28,2)"))
    return summed.where(F.col("nav").isNotNull()).select(
        "fund_name",
        "report_date",
        "paid_in",
        "distributed",
        "nav",
        safe_ratio("distributed", "paid_in").alias("dpi"),
        safe_ratio("nav", "paid_in").alias("rvpi"),
        safe_ratio(F.col("distributed") + F.col("nav"), "paid_in").alias("tvpi"),
    )


def fund_irr(nav: DataFrame, current_fund_txns: DataFrame) -> DataFrame:
    """Internal rate of return since inception at each quarter end with a NAV.

    The investor's flows are calls (out) and distributions (in) to date, and
    the NAV as if it were paid out that day.  A fund is one group: it holds at
    most one row per calendar day.
    """
    flows = daily_flows(current_fund_txns).select("fund_name", "report_date", (-F.col("called") - F.col("paid_out")).alias("flow"))
    days = nav.select("fund_name", "report_date", "nav").join(flows, ["fund_name", "report_date"], "full")
    cents = lambda column: (or_zero(column) * 100).cast("long")
    is_asked = F.col("nav").isNotNull() & (F.col("report_date") == quarter_end("report_date"))
    rows = days.select("fund_name", F.unix_date("report_date").alias("day"), cents("flow").alias("flow"), cents("nav").alias("nav"), is_asked.alias("is_asked"))

    def rates(fund: pd.DataFrame) -> pd.DataFrame:
        fund = fund.sort_values("day", ignore_index=True)
        day, flow = fund["day"].to_numpy(), fund["flow"].to_numpy()
        found = []
        for i in fund.index[fund["is_asked"]]:
            own = flow[: i + 1].copy()
            own[i] += fund["nav"][i]
            found.append((fund["fund_name"][i], int(day[i]), internal_rate_of_return(day[: i + 1], own)))
        return pd.DataFrame(found, columns=["fund_name", "day", "irr"]).astype({"irr": "Float64"})

    solved = rows.groupBy("fund_name").applyInPandas(rates, "fund_name string, day int, irr double")
    return solved.select("fund_name", F.date_from_unix_date("day").alias("report_date"), "irr")


def nav_bridge(nav: DataFrame, quarterly_cashflows: DataFrame) -> DataFrame:
    """What moved each fund's NAV from one quarter to the next: calls, distributions and change in value.

    A quarter closes with the fund's last NAV in it and opens with the last
    close before it, even if quarters without a NAV lie between.
    """
    keys = ["fund_name", "quarter_end_date"]
    closes = nav.groupBy("fund_name", quarter_end("report_date").alias("quarter_end_date")).agg(F.max_by("nav", "report_date").alias("closing_nav"))
    rows = closes.join(quarterly_cashflows.select(*keys, "calls", "distributions"), keys, "left")
    flow = lambda column: or_zero(column).alias(column)
    opened = rows.select(*keys, F.lag("closing_nav").over(Window.partitionBy("fund_name").orderBy("quarter_end_date")).alias("opening_nav"), flow("calls"), flow("distributions"), "closing_nav")
    change = F.col("closing_nav") - F.col("opening_nav") - F.col("calls") - F.col("distributions")
    return opened.select(*keys, "opening_nav", "calls", "distributions", change.cast("decimal(28,2)").alias("value_change"), "closing_nav")


def vintage_performance(performance: DataFrame, current_fund_txns: DataFrame, fund_history: DataFrame) -> DataFrame:
    """Pooled and median multiples of the funds of one vintage year and current strategy.

    A fund's vintage is the year of its first commitment, and it counts once,
    with its latest performance.
    """
    committed = current_fund_txns.where((F.col("transaction_type") == "Commitment") & F.col("fund_name").isNotNull())
    vintages = committed.groupBy("fund_name").agg(F.year(F.min("transaction_date")).alias("vintage_year")).where(F.col("vintage_year").isNotNull())
    latest = performance.groupBy("fund_name").agg(F.max_by(F.struct("paid_in", "distributed", "nav", "tvpi"), "report_date").alias("own")).select("fund_name", "own.*")
    strategies = fund_history.where("is_current").select("fund_name", "fund_strategy")
    total = lambda column: F.sum(column).cast("decimal(38,2)").alias(column)
    grouped = latest.join(vintages, "fund_name").join(strategies, "fund_name", "left").groupBy("vintage_year", "fund_strategy")
    sums = grouped.agg(F.count(F.lit(1)).alias("fund_count"), total("paid_in"), total("distributed"), total("nav"), F.median("tvpi").alias("median_tvpi"))
    pooled = safe_ratio(F.col("distributed") + F.col("nav"), "paid_in").alias("pooled_tvpi")
    return sums.select("vintage_year", "fund_strategy", "fund_count", "paid_in", "distributed", "nav", pooled, "median_tvpi")
