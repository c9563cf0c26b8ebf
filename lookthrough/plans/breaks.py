"""Why look-through totals and reported fund NAV disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.functions import safe_ratio
from lookthrough.operators import cumulative_as_of
from lookthrough.plans.ownership import commitments, current_sizes
from lookthrough.plans.performance import daily_flows

KEYS = ["fund_name", "report_date"]


def missed_valuations(current_vals: DataFrame) -> DataFrame:
    """Per fund and valuation date, the value of companies left out on that date alone.

    Such a company is valued on the fund's dates before and after, and counts
    with the earlier value.  Dates are numbered per fund, so a company's next
    valuation tells whether it skipped exactly one.
    """
    dates = current_vals.select("fund_name", F.col("transaction_date").alias("report_date")).distinct()
    by_fund = Window.partitionBy("fund_name").orderBy("report_date")
    numbered = dates.select(*KEYS, F.row_number().over(by_fund).alias("n"), F.lead("report_date").over(by_fund).alias("next_date"))
    held = current_vals.select("fund_name", "company_id", F.col("transaction_date").alias("report_date"), "transaction_amount").join(numbered, KEYS)
    following = F.lead("n").over(Window.partitionBy("fund_name", "company_id").orderBy("n"))
    skipped = held.withColumn("following", following).where(F.col("following") == F.col("n") + 2)
    return skipped.groupBy("fund_name", F.col("next_date").alias("report_date")).agg(F.sum("transaction_amount").alias("missed"))


def break_causes(
    reconciliation: DataFrame,
    nav: DataFrame,
    current_vals: DataFrame,
    fund_txns: DataFrame,
    current_fund_txns: DataFrame,
    fund_history: DataFrame,
    ownership_then: DataFrame,
) -> DataFrame:
    """The known cause that explains each break best, and what it leaves unexplained.

    Every cause is tried by working out the residual anew as if it were put
    right:

    * repeated_attributes: the fund dimension's conflicting rows count once;
    * fund_size: ownership by the fund size known at the time;
    * same_day_cashflow: NAV before the cashflows of its own day;
    * restated_valuation: NAV from an earlier version of the day's valuation;
    * missing_company: companies left out on that date alone are added.

    No cause is named where none brings the residual closer to zero.  All
    inputs are reduced to one row per fund and date before they meet.

    ``fund_txns`` is the transaction fact with all versions, ``ownership_then``
    the table of ``ownership.historic_ownership``.
    """
    breaks = reconciliation.where("status = 'breaks'").select(*KEYS, F.round("residual", 2).alias("residual"))
    gross = current_vals.groupBy("fund_name", F.col("transaction_date").alias("report_date")).agg(F.sum("transaction_amount").alias("gross"))
    committed = cumulative_as_of(breaks, commitments(current_fund_txns), ["fund_name"], "report_date", "transaction_date", "transaction_amount", "committed")
    flows = daily_flows(current_fund_txns).select(*KEYS, (F.col("called") + F.col("paid_out")).alias("flow"))
    rows = (
        breaks.join(nav.select(*KEYS, "nav", "valuation_amount"), KEYS)
        .join(gross, KEYS)
        .join(committed, KEYS)
        .join(current_sizes(fund_history), "fund_name", "left")
        .join(ownership_then.select(*KEYS, "ownership_then"), KEYS, "left")
        .join(flows, KEYS, "left")
        .join(missed_valuations(current_vals), KEYS, "left")
        .withColumn("owned", safe_ratio("committed", "fund_size"))
    )

    def remaining(gross: Column, owned: Column, nav: Column) -> Column:
        return F.round(gross.cast("double") * owned - nav.cast("double"), 2)

    gross_, owned, nav_ = F.col("gross"), F.col("owned"), F.col("nav")
    superseded = fund_txns.where("not is_latest_restatement and transaction_type = 'Valuation' and transaction_amount is not null")
    superseded = superseded.select("fund_name", F.col("transaction_date").alias("report_date"), F.col("transaction_amount").alias("replaced")).distinct()
    restated = remaining(gross_, owned, nav_ - F.col("valuation_amount") + F.col("replaced"))
    closest = rows.join(superseded, KEYS).groupBy(*KEYS).agg(F.min_by(restated, F.struct(F.abs(restated), restated)).alias("restated"))

    causes = {
        "repeated_attributes": remaining(gross_, owned, nav_),
        "fund_size": remaining(gross_, F.col("ownership_then"), nav_),
        "same_day_cashflow": remaining(gross_, owned, nav_ - F.col("flow")),
        "restated_valuation": F.col("restated"),
        "missing_company": remaining(gross_ + F.col("missed"), owned, nav_),
    }
    tried = F.array(*[F.struct(F.abs(left).alias("size"), F.lit(i).alias("order"), F.lit(name).alias("cause"), left.alias("left")) for i, (name, left) in enumerate(causes.items())])
    best = F.array_min(F.filter(tried, lambda c: c["size"] < F.abs("residual")))
    return rows.join(closest, KEYS, "left").withColumn("best", best).select(*KEYS, "residual", F.col("best.cause").alias("likely_cause"), F.col("best.left").alias("remaining_residual"))
