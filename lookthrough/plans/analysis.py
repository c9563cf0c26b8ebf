"""Reports on top of the NAV models: method comparison, reconciliation,
exposures, cashflows and data-gap findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.functions import safe_ratio
from lookthrough.functions.dates import one_year_earlier, quarter_end, quarter_start
from lookthrough.operators import align_full_outer, classify_difference
from lookthrough.sources.landing import LINE_KEY, loaded_lines

NAV_KEY = ["fund_name", "company_id", "report_date"]
# Balancing line of each fund's portfolio.
OTHER_ASSETS_ID = 1
# Verdict labels of the method comparison, in test order.
VERDICTS = ("method 1 only - no fund NAV on this date", "method 2 only", "agrees", "differs")
DEFAULT_TOLERANCE = 0.005
# Money amounts summed exactly: 38 digits, six of them after the point.
EXACT_AMOUNT = "decimal(38,6)"


def method_comparison(method_1: DataFrame, method_2: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Both look-through methods side by side per fund, company and date.

    Presence is judged by key: a row missing on one side is labelled by the
    side it is in.  Exceptions sort first (unmatched rows, then rows whose
    NAVs differ), then the rest; within each group by fund, date and company.
    """
    cols = ["company_name", "company_valuation", "ownership_pct", "company_nav"]
    aligned = align_full_outer(method_1.select(*NAV_KEY, *cols), method_2.select(*NAV_KEY, *cols), NAV_KEY)
    m1, m2 = F.col("company_nav_l"), F.col("company_nav_r")
    verdict = classify_difference(F.col("_l_present"), F.col("_r_present"), m1, m2, tolerance, VERDICTS)
    group = (
        F.when(F.col("_l_present").isNull() | F.col("_r_present").isNull(), 0)
        .when(m1.isNotNull() & m2.isNotNull() & (F.abs(m2 - m1) > F.lit(tolerance)), 1)
        .otherwise(2)
    )
    out = aligned.select(
        F.coalesce("fund_name_l", "fund_name_r").alias("fund_name"),
        F.coalesce("company_name_l", "company_name_r").alias("company_name"),
        F.coalesce("report_date_l", "report_date_r").alias("report_date"),
        F.coalesce("company_valuation_l", "company_valuation_r").alias("company_valuation"),
        F.round(F.col("ownership_pct_l") * 100, 4).alias("method_1_ownership_pct"),
        F.round(F.col("ownership_pct_r") * 100, 4).alias("method_2_ownership_pct"),
        m1.alias("method_1_nav"),
        m2.alias("method_2_nav"),
        F.round(m2 - m1, 2).alias("difference"),
        verdict.alias("comparison"),
        group.alias("_group"),
    )
    return out.orderBy(
        "_group", F.asc_nulls_last("fund_name"), F.asc_nulls_last("report_date"), F.asc_nulls_last("company_name")
    ).drop("_group")


def comparison_summary(comparison: DataFrame, method_1: DataFrame, method_2: DataFrame) -> DataFrame:
    """Rows and distinct fund-dates per verdict, and per method."""
    def counts(df: DataFrame, label) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("fund_name", "report_date").alias("fund_dates"),
        ).select(F.lit(label).alias("label"), "rows", "fund_dates")

    verdicts = comparison.groupBy(F.col("comparison").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fund_name", "report_date").alias("fund_dates"),
    )
    return verdicts.unionByName(counts(method_1, "method_1")).unionByName(counts(method_2, "method_2"))


def reconcile_nav(method_1: DataFrame, nav: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Method 1 totals per fund and date against the reported fund NAV.

    residual = look-through total - fund NAV, so a shortfall is negative.
    Allocations are summed as decimals at six places, so the total and the
    verdict do not depend on the order in which rows meet in the shuffle.
    """
    totals = method_1.groupBy("fund_name", "report_date").agg(
        F.sum(F.col("company_nav").cast(EXACT_AMOUNT)).alias("total")
    )
    navs = nav.select("fund_name", "report_date", F.col("nav").alias("fund_nav"))
    joined = totals.join(navs, ["fund_name", "report_date"], "left")
    residual = F.col("total") - F.col("fund_nav")
    status = (
        F.when(F.col("fund_nav").isNull(), "no_fund_nav")
        .when(F.col("total").isNull(), "unknown")
        .when(F.abs(residual) <= F.lit(tolerance), "ties")
        .otherwise("breaks")
    )
    return joined.select(
        "fund_name",
        "report_date",
        F.col("total").cast("double").alias("company_nav_total"),
        "fund_nav",
        residual.cast("double").alias("residual"),
        status.alias("status"),
    )


def residual_trend(reconciliation: DataFrame) -> DataFrame:
    """Per fund, each residual next to the previous one; widening breaks flagged."""
    w = Window.partitionBy("fund_name").orderBy("report_date")
    rows = reconciliation.where(F.col("residual").isNotNull()).select("fund_name", "report_date", "residual")
    prev = rows.withColumn("previous_report_date", F.lag("report_date").over(w)).withColumn(
        "previous_residual", F.lag("residual").over(w)
    )
    return prev.select(
        "fund_name",
        "report_date",
        "residual",
        "previous_report_date",
        "previous_residual",
        (F.col("residual") - F.col("previous_residual")).alias("change"),
        F.when(F.col("previous_report_date").isNotNull(), F.abs("residual") > F.abs("previous_residual")).alias(
            "is_widening"
        ),
    )


def quarter_end_nav(nav: DataFrame, dates: DataFrame) -> DataFrame:
    """NAV summed over the funds that report on each quarter end.

    The calendar side is filtered to quarter ends first: at most four rows a
    year, a size bounded by the calendar's span, so it is broadcast.
    """
    quarter_ends = dates.where("is_quarter_end").select(F.col("calendar_date").alias("report_date"))
    joined = nav.join(F.broadcast(quarter_ends), "report_date")
    return joined.groupBy("report_date").agg(
        F.sum("nav").cast("decimal(38,2)").alias("total_nav"), F.count(F.lit(1)).alias("fund_count")
    )


def company_exposure(method_1: DataFrame, include_plug: bool = True) -> DataFrame:
    """Look-through exposure per company and date, summed across funds after
    each fund's scaling (gross values of different funds are never added)."""
    rows = method_1 if include_plug else method_1.where(F.col("company_id") != OTHER_ASSETS_ID)
    return rows.groupBy("company_id", "report_date").agg(
        F.sum("company_nav").alias("exposure"), F.count_distinct("fund_name").alias("fund_count")
    )


def attribute_exposure(method_1_detail: DataFrame, attributes: list[str]) -> DataFrame:
    """Look-through exposure per date and company attribute values."""
    return method_1_detail.groupBy("report_date", *attributes).agg(
        F.sum("company_nav").alias("exposure"), F.count_distinct("company_id").alias("company_count")
    )


def top_exposures(exposure: DataFrame, k: int = 10) -> DataFrame:
    """The k largest company exposures per date (ties to the smaller id).

    Filtering on the rank lets Spark cut each date to k rows per partition
    before the shuffle.
    """
    if k < 1:
        raise ValueError("k must be positive")
    w = Window.partitionBy("report_date").orderBy(F.desc("exposure"), F.asc("company_id"))
    ranked = exposure.where(F.col("exposure").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("report_date", F.col("rank").cast("int"), "company_id", "exposure")


def quarterly_cashflows(current_fund_txns: DataFrame) -> DataFrame:
    """Calls, distributions and net cashflow per fund and calendar quarter."""
    flows = current_fund_txns.where(
        F.col("fund_name").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("transaction_type").isin("Call", "Distribution")
    )
    amount = F.col("transaction_amount")
    sums = flows.groupBy("fund_name", quarter_end("transaction_date").alias("quarter_end_date")).agg(
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "Call", amount)), F.lit(0)).cast("decimal(28,2)").alias("calls"),
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "Distribution", amount)), F.lit(0))
        .cast("decimal(28,2)")
        .alias("distributions"),
    )
    return sums.withColumn("net_cashflow", (F.col("calls") + F.col("distributions")).cast("decimal(28,2)"))


def other_assets_share(current_vals: DataFrame) -> DataFrame:
    """Share of each fund-date's reported portfolio held in the balancing line."""
    value = F.col("transaction_amount")
    sums = current_vals.groupBy("fund_name", F.col("transaction_date").alias("report_date")).agg(
        F.sum(value).cast("decimal(28,0)").alias("total_company_valuation"),
        F.coalesce(F.sum(F.when(F.col("company_id") == OTHER_ASSETS_ID, value)), F.lit(0))
        .cast("decimal(28,0)")
        .alias("other_assets_valuation"),
    )
    return sums.withColumn("other_assets_share", safe_ratio("other_assets_valuation", "total_company_valuation"))


def first_commitment_dates(current_fund_txns: DataFrame) -> DataFrame:
    return (
        current_fund_txns.where((F.col("transaction_type") == "Commitment") & F.col("fund_name").isNotNull())
        .groupBy("fund_name")
        .agg(F.min("transaction_date").alias("first_commitment_date"))
    )


def pre_commitment_rows(method_1: DataFrame, current_fund_txns: DataFrame) -> DataFrame:
    """Valuations dated before any commitment: kept at zero NAV, listed for review."""
    flagged = method_1.where("is_pre_commitment_valuation").select(
        "fund_name", "company_id", "report_date", "company_valuation"
    ).distinct()
    joined = flagged.join(first_commitment_dates(current_fund_txns), "fund_name", "left")
    return joined.select(
        "fund_name",
        "company_id",
        "report_date",
        "company_valuation",
        "first_commitment_date",
        F.datediff("first_commitment_date", "report_date").alias("days_before_commitment"),
    )


def shifted_year_suspects(nav: DataFrame, current_vals: DataFrame, all_vals: DataFrame) -> DataFrame:
    """Fund valuation dates with no company valuations while the fund has
    company rows exactly one year earlier: a likely mistyped year.

    Replayed copies in ``all_vals`` count once.
    """
    valued = current_vals.select("fund_name", F.col("transaction_date").alias("report_date")).distinct()
    suspects = (
        nav.where(F.col("valuation_date") == F.col("report_date"))
        .select("fund_name", "report_date")
        .join(valued, ["fund_name", "report_date"], "left_anti")
        .withColumn("earlier_date", one_year_earlier("report_date"))
    )
    lines = loaded_lines(all_vals.select(*LINE_KEY, "fund_name", "transaction_date", "company_id", "transaction_index"), ["fund_name", "transaction_date"])
    per_version = lines.groupBy(
        "fund_name", F.col("transaction_date").alias("earlier_date"), "company_id", "transaction_index"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_company = per_version.groupBy("fund_name", "earlier_date", "company_id").agg(
        F.sum("n").alias("n"), F.max("n").alias("most")
    )
    per_date = per_company.groupBy("fund_name", "earlier_date").agg(
        F.sum("n").cast("long").alias("earlier_rows"),
        F.count(F.when(F.col("most") > 1, True)).alias("earlier_ties"),
    )
    return suspects.join(per_date, ["fund_name", "earlier_date"]).select(
        "fund_name", "report_date", "earlier_date", "earlier_rows", "earlier_ties"
    )


def holding_periods(current_vals: DataFrame) -> DataFrame:
    """First and last valuation, quarters valued and latest value per fund and company."""
    return current_vals.groupBy("fund_name", "company_id").agg(
        F.min("transaction_date").alias("first_valuation_date"),
        F.max("transaction_date").alias("last_valuation_date"),
        F.count_distinct("transaction_date").alias("valuations"),
        F.max_by("transaction_amount", "transaction_date").alias("latest_value"),
    )


def missing_quarter_valuations(current_fund_txns: DataFrame) -> DataFrame:
    """Quarter ends strictly inside a fund's valuation span with no valuation.

    Candidate quarter ends come from a per-fund sequence (bounded by the
    span, at most four a year); the last valuation before each gap comes
    from one running window over valuations and gaps together.
    """
    vals = current_fund_txns.where(
        (F.col("transaction_type") == "Valuation")
        & F.col("fund_name").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("transaction_amount").isNotNull()
    ).select("fund_name", F.col("transaction_date").alias("d"))
    bounds = vals.groupBy("fund_name").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    candidates = (
        bounds.select(
            "fund_name",
            "lo",
            "hi",
            F.explode(F.sequence(quarter_start("lo"), quarter_start("hi"), F.expr("INTERVAL 3 MONTHS"))).alias("qs"),
        )
        .select("fund_name", "lo", "hi", quarter_end("qs").alias("d"))
        .where((F.col("d") > F.col("lo")) & (F.col("d") < F.col("hi")))
        .select("fund_name", "d")
    )
    gaps = candidates.join(vals, ["fund_name", "d"], "left_anti")
    events = vals.distinct().select("fund_name", "d", F.col("d").alias("valuation_date"), F.lit(False).alias("gap"))
    probes = gaps.select("fund_name", "d", F.lit(None).cast("date").alias("valuation_date"), F.lit(True).alias("gap"))
    w = Window.partitionBy("fund_name").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = events.unionByName(probes).withColumn("last_valuation_before", F.max("valuation_date").over(w))
    return both.where("gap").select("fund_name", F.col("d").alias("quarter_end_date"), "last_valuation_before")


def commitment_drawdown(current_fund_txns: DataFrame) -> DataFrame:
    """Commitments and calls to date per fund, on every date with either.

    Current versions only; NULL amounts count as 0.  unfunded_commitment is
    what the investor may still be called for; drawdown_pct is calls over
    commitments to date (NULL while nothing is committed).  One running
    window per fund over at most one row per day.
    """
    flows = current_fund_txns.where(
        F.col("fund_name").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("transaction_type").isin("Commitment", "Call")
    )
    amount = F.coalesce(F.col("transaction_amount"), F.lit(0))
    daily = flows.groupBy("fund_name", F.col("transaction_date").alias("report_date")).agg(
        F.sum(F.when(F.col("transaction_type") == "Commitment", amount).otherwise(0)).alias("committed"),
        F.sum(F.when(F.col("transaction_type") == "Call", amount).otherwise(0)).alias("called"),
    )
    w = Window.partitionBy("fund_name").orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        "fund_name",
        "report_date",
        F.sum("committed").over(w).cast("decimal(28,2)").alias("commitments_to_date"),
        F.sum("called").over(w).cast("decimal(28,2)").alias("calls_to_date"),
    )
    return running.select(
        "fund_name",
        "report_date",
        "commitments_to_date",
        "calls_to_date",
        (F.col("commitments_to_date") - F.col("calls_to_date")).cast("decimal(28,2)").alias("unfunded_commitment"),
        safe_ratio("calls_to_date", "commitments_to_date").alias("drawdown_pct"),
    )


def strategy_nav(nav: DataFrame, fund_history: DataFrame) -> DataFrame:
    """Fund NAV summed per current fund strategy on each quarter end.

    The strategy is the one in each fund's current attribute version (one
    row per fund), so a fund that changed strategy counts once, under the
    latest.  Only funds reporting on the quarter end itself count.
    """
    current = fund_history.where("is_current").select("fund_name", "fund_strategy")
    at_quarter_end = nav.where(F.col("report_date") == quarter_end("report_date"))
    return (
        at_quarter_end.join(current, "fund_name", "left")
        .groupBy("report_date", "fund_strategy")
        .agg(F.sum("nav").cast("decimal(38,2)").alias("total_nav"), F.count(F.lit(1)).alias("fund_count"))
    )


def unfunded_commitment_by_strategy(current_fund_txns: DataFrame, nav: DataFrame, fund_history: DataFrame) -> DataFrame:
    """What investors may still be called for, per current fund strategy on each quarter end with any NAV.

    A fund called beyond its commitments owes nothing and lowers no other
    fund's claim.  Each fund contributes its changes per quarter, so no row
    is made for a fund's quiet quarters; a strategy's running totals then hold
    until its next change.  The last join meets on a range, between tables of
    one row per quarter and one per strategy and quarter.
    """
    flows = current_fund_txns.where(
        F.col("fund_name").isNotNull() & F.col("transaction_date").isNotNull() & F.col("transaction_type").isin("Commitment", "Call")
    )
    amount = F.coalesce(F.col("transaction_amount"), F.lit(0)).cast("decimal(28,2)")
    of_type = lambda kind: F.sum(F.when(F.col("transaction_type") == kind, amount).otherwise(0)).cast("decimal(28,2)")
    quarterly = flows.groupBy("fund_name", quarter_end("transaction_date").alias("since")).agg(of_type("Commitment").alias("committed"), of_type("Call").alias("called"))
    by_fund = Window.partitionBy("fund_name").orderBy("since")
    left = F.greatest(F.sum(F.col("committed") - F.col("called")).over(by_fund), F.lit(0))
    changes = quarterly.withColumn("unfunded", left).select(
        "fund_name", "since", "committed", "called",
        (F.col("unfunded") - F.lag("unfunded", 1).over(by_fund)).alias("change"), "unfunded", (F.row_number().over(by_fund) == 1).alias("is_first"),
    )
    strategies = fund_history.where("is_current").select("fund_name", "fund_strategy")
    totals = changes.join(strategies, "fund_name", "left").groupBy("fund_strategy", "since").agg(
        F.sum("committed").alias("committed"), F.sum("called").alias("called"),
        F.sum(F.coalesce("change", "unfunded")).alias("unfunded"), F.count_if("is_first").alias("funds"),
    )
    by_strategy = Window.partitionBy("fund_strategy").orderBy("since")
    running = lambda name: F.sum(name).over(by_strategy)
    held = totals.select(
        "fund_strategy", "since", F.lead("since").over(by_strategy).alias("until"),
        running("committed").cast("decimal(38,2)").alias("commitment_amount"), running("called").cast("decimal(38,2)").alias("called_amount"),
        running("unfunded").cast("decimal(38,2)").alias("unfunded_commitment"), running("funds").alias("fund_count"),
    )
    dates = nav.where(F.col("report_date") == quarter_end("report_date")).select("report_date").distinct()
    on = (F.col("report_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("report_date") < F.col("until")))
    return dates.join(held, on).select("report_date", "fund_strategy", "commitment_amount", "called_amount", "unfunded_commitment", "fund_count")
