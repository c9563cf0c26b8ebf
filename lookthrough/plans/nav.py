"""Fund NAV and the two look-through methods.

* Fund NAV: the latest valuation plus the calls and distributions since it.
* Method 1 (by commitment): each company valuation times the investor's
  commitments to date over the fund size.
* Method 2 (implied): fund NAV allocated to the companies valued that day in
  proportion to their gross values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions import date_key, safe_ratio, scaled_ratio, surrogate_key
from lookthrough.operators import roll_forward

NAV_TYPES = ("Valuation", "Call", "Distribution")
CASHFLOW_TYPES = ("Call", "Distribution")


def fund_nav(current_txns: DataFrame) -> DataFrame:
    """Investor NAV per fund on every date with a valuation or cashflow.

    ``current_txns`` holds current-version fund transactions (staged columns
    or flagged fact rows already filtered to the current version).  Each
    fund's history is first reduced to one row per day, so the per-fund
    window sees at most one row per calendar day however many lines arrive.
    """
    usable = current_txns.where(
        F.col("transaction_type").isin(*NAV_TYPES) & F.col("fund_name").isNotNull() & F.col("transaction_date").isNotNull()
    )
    is_flow = F.col("transaction_type").isin(*CASHFLOW_TYPES)
    daily = usable.groupBy("fund_name", "transaction_date").agg(
        F.max(F.when(F.col("transaction_type") == "Valuation", F.col("transaction_amount"))).alias("valuation"),
        F.coalesce(F.sum(F.when(is_flow, F.coalesce(F.col("transaction_amount"), F.lit(0)))), F.lit(0)).alias("cashflow"),
    )
    rolled = roll_forward(daily, ["fund_name"], "transaction_date", "valuation", "cashflow")
    return rolled.select(
        surrogate_key("fund_name", "transaction_date").alias("fund_nav_key"),
        surrogate_key("fund_name").alias("fund_key"),
        "fund_name",
        date_key("transaction_date").alias("report_date_key"),
        F.col("transaction_date").alias("report_date"),
        "valuation_date",
        F.col("valuation_amount").cast("decimal(18,2)").alias("valuation_amount"),
        F.col("cashflows_since_valuation").cast("decimal(18,2)").alias("cashflows_since_valuation"),
        (F.col("valuation_amount") + F.col("cashflows_since_valuation")).cast("decimal(18,2)").alias("nav"),
    )


def fund_nav_from_fact(fund_txns: DataFrame) -> DataFrame:
    """Fund NAV from the transaction fact (current versions only)."""
    return fund_nav(fund_txns.where("is_latest_restatement"))


def commitment_schedule(current_fund_txns: DataFrame) -> DataFrame:
    """Per fund, its current commitments as an array of (date, amount).

    One row per fund; the array holds at most one entry per calendar day of
    the fund's life (the key is fund, type and date), so it stays small
    however many company rows read it.
    """
    commitments = current_fund_txns.where(
        (F.col("transaction_type") == "Commitment") & F.col("fund_name").isNotNull() & F.col("transaction_date").isNotNull()
    )
    entry = F.struct(F.col("transaction_date").alias("d"), F.coalesce("transaction_amount", F.lit(0)).alias("amount"))
    return commitments.groupBy("fund_name").agg(F.collect_list(entry).alias("commitments"))


def commitments_to_date(schedule_col: str, date_col: str):
    """Sum of the schedule's amounts dated on or before the row's date; 0 if none."""
    zero = F.lit(0).cast("decimal(38,2)")
    dated = F.filter(F.col(schedule_col), lambda c: c["d"] <= F.col(date_col))
    total = F.aggregate(dated, zero, lambda acc, c: (acc + c["amount"]).cast("decimal(38,2)"))
    return F.coalesce(total, zero)


def company_nav_by_commitment(
    current_vals: DataFrame,
    current_fund_txns: DataFrame,
    funds: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Method 1 look-through.

    ``current_vals`` are current company valuations (see
    ``facts.current_valuations``), ``current_fund_txns`` current fund
    transactions and ``funds`` the fund dimension.  Commitments count when
    dated on or before the valuation; with none the row keeps ownership and
    NAV 0 and is flagged.  The fund join is inner, so unknown funds drop out
    and a fund with conflicting attribute rows yields one copy per row.

    Commitments to date and the fund size are worked out once per fund and
    valuation date and joined on both, so that a fund with a large share of
    the company rows is spread over its dates.
    """
    keys = ["fund_name", "transaction_date"]
    sized = funds.select("fund_name", "fund_size")
    dates = current_vals.select(*keys).distinct()
    dated = dates.join(commitment_schedule(current_fund_txns), "fund_name", "left").join(sized, "fund_name")
    held = dated.select(*keys, "fund_size", commitments_to_date("commitments", "transaction_date").alias("_cum"))
    rows = current_vals.join(held, keys)
    cum = F.col("_cum")
    return rows.select(
        surrogate_key("fund_name", "company_id", "transaction_date").alias("company_nav_key"),
        surrogate_key("fund_name").alias("fund_key"),
        surrogate_key("company_id").alias("company_key"),
        "fund_name",
        "company_id",
        "company_name",
        date_key("transaction_date").alias("report_date_key"),
        F.col("transaction_date").alias("report_date"),
        "fund_size",
        cum.cast("decimal(18,2)").alias("cumulative_commitment_amount"),
        safe_ratio(cum, "fund_size").alias("ownership_pct"),
        F.col("transaction_amount").alias("company_valuation"),
        scaled_ratio("transaction_amount", cum, "fund_size").alias("company_nav"),
        (cum == 0).alias("is_pre_commitment_valuation"),
        *extra_columns,
    )


def company_nav_implied(current_vals: DataFrame, nav: DataFrame) -> DataFrame:
    """Method 2 look-through.

    Each current valuation whose fund and date exactly match a fund NAV row
    gets ``nav * value / total``, the total being all current valuations of
    that fund and date (Other Assets included).  Per fund and date the
    allocations add up to the fund NAV.  Totals are a partial aggregate per
    fund-date joined back on (fund, date) rather than a window: one fund may
    hold a large share of all rows, and a join partition of a hot fund-date
    can be split by adaptive execution where a window partition cannot.
    """
    keys = ["fund_name", "transaction_date"]
    navs = nav.select("fund_name", F.col("report_date").alias("transaction_date"), F.col("nav").alias("fund_nav"))
    totals = current_vals.groupBy(*keys).agg(F.sum("transaction_amount").alias("total_company_valuation")).join(navs, keys)
    rows = current_vals.join(totals, keys)
    total = F.col("total_company_valuation")
    return rows.select(
        surrogate_key("fund_name", "company_id", "transaction_date").alias("company_nav_key"),
        surrogate_key("fund_name").alias("fund_key"),
        surrogate_key("company_id").alias("company_key"),
        "fund_name",
        "company_id",
        "company_name",
        date_key("transaction_date").alias("report_date_key"),
        F.col("transaction_date").alias("report_date"),
        "fund_nav",
        total.cast("decimal(18,0)").alias("total_company_valuation"),
        safe_ratio("fund_nav", total).alias("ownership_pct"),
        F.col("transaction_amount").alias("company_valuation"),
        scaled_ratio("transaction_amount", "fund_nav", total).alias("company_nav"),
    )
