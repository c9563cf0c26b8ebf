"""Companies behind the funds: what changed, where funds disagree, and what is owned now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.functions import quarter_end
from lookthrough.plans.analysis import OTHER_ASSETS_ID


def company_nav_changes(implied: DataFrame) -> DataFrame:
    """How each company moved a fund's NAV between two valuation dates, in the investor's share.

    Every holding counts for its own date and, as the earlier figure, for the
    fund's next one; both meet in one aggregate, which also finds companies
    that are on one of the dates only.  Holdings are dealt out by fund and
    company before they are doubled for that.
    """
    in_order = Window.partitionBy("fund_name").orderBy("report_date")
    dates = implied.select("fund_name", "report_date").distinct()
    dates = dates.select("*", F.lag("report_date").over(in_order).alias("before"), F.lead("report_date").over(in_order).alias("after"))
    use = lambda at, previous, is_now: F.struct(F.col(at).alias("at"), F.col(previous).alias("previous"), F.lit(is_now).alias("is_now"))
    used = implied.select("fund_name", "company_id", "report_date", "company_nav").join(dates, ["fund_name", "report_date"])
    used = used.repartition("fund_name", "company_id").select("fund_name", "company_id", "company_nav", F.explode(F.array(use("report_date", "before", True), use("after", "report_date", False))).alias("use"))
    used = used.where(F.col("use.at").isNotNull() & F.col("use.previous").isNotNull())

    def figure(now: bool, name: str):
        own = F.col("use.is_now") == now
        return F.max(own).alias(f"has_{name}"), F.max(F.when(own, F.col("company_nav"))).alias(name)

    keys = ["fund_name", "company_id", F.col("use.at").alias("report_date"), F.col("use.previous").alias("previous_report_date")]
    both = used.groupBy(*keys).agg(*figure(False, "previous"), *figure(True, "now"))
    value = lambda name: F.when(F.col(f"has_{name}"), F.col(name)).otherwise(F.lit(0.0))
    status = F.when(~F.col("has_previous"), "new").when(~F.col("has_now"), "exited").otherwise("held")
    return both.select(
        "fund_name",
        "company_id",
        "report_date",
        "previous_report_date",
        value("previous").alias("previous_company_nav"),
        value("now").alias("company_nav"),
        F.round(value("now") - value("previous"), 2).alias("change"),
        status.alias("status"),
    )


def mark_divergence(current_vals: DataFrame) -> DataFrame:
    """Companies whose value grew differently in the books of several funds over the same quarter.

    A holding's amount counts for its own quarter end and, as the earlier one,
    for the next, so growth needs no join.
    """
    held = current_vals.where((F.col("company_id") != OTHER_ASSETS_ID) & F.col("transaction_amount").isNotNull() & (F.col("transaction_date") == quarter_end("transaction_date")))
    following = quarter_end(F.date_add("transaction_date", 1))
    use = lambda at, is_now: F.struct(at.alias("at"), F.lit(is_now).alias("is_now"))
    used = held.select("fund_name", "company_id", F.col("transaction_amount").alias("amount"), F.explode(F.array(use(F.col("transaction_date"), True), use(following, False))).alias("use"))
    amount = lambda now: F.max(F.when(F.col("use.is_now") == now, F.col("amount")).cast("double"))
    pairs = used.groupBy("fund_name", "company_id", F.col("use.at").alias("report_date")).agg(amount(True).alias("now"), amount(False).alias("earlier"))
    grown = pairs.where("now is not null and earlier != 0").withColumn("growth", F.col("now") / F.col("earlier") - 1)
    low, high = F.col("lowest_growth"), F.col("highest_growth")
    spread = grown.groupBy("company_id", "report_date").agg(F.count(F.lit(1)).alias("fund_count"), F.min("growth").alias("lowest_growth"), F.max("growth").alias("highest_growth"))
    return spread.where("fund_count > 1").select("*", (high - low).alias("spread"), ((low < 0) & (high > 0)).alias("is_opposite"))


def fund_overlap(implied: DataFrame) -> DataFrame:
    """How far the portfolios of two funds coincide on a date.

    ``overlap`` adds up, over the companies both hold, the smaller of their
    weights in the two funds.  The holders of one company on one date, at most
    one entry per fund, are listed once and paired from that list.
    """
    weight = F.coalesce(F.when(F.col("total_company_valuation") != 0, F.col("company_valuation").cast("double") / F.col("total_company_valuation").cast("double")), F.lit(0.0))
    holder = F.struct("fund_name", weight.alias("weight"), F.col("company_nav").alias("nav"))
    held = implied.where(F.col("company_id") != OTHER_ASSETS_ID).groupBy("report_date", "company_id").agg(F.array_sort(F.collect_list(holder)).alias("holders"))
    ones = held.where(F.size("holders") > 1).select("report_date", "holders", F.posexplode("holders").alias("at", "one"))
    pairs = ones.select("report_date", "one", F.explode(F.slice("holders", F.col("at") + 2, F.size("holders"))).alias("other"))
    nav = F.coalesce(F.col("one.nav") + F.col("other.nav"), F.col("one.nav"), F.col("other.nav"))
    return pairs.groupBy("report_date", F.col("one.fund_name").alias("fund_name"), F.col("other.fund_name").alias("other_fund_name")).agg(
        F.count(F.lit(1)).alias("common_companies"),
        F.sum(F.least("one.weight", "other.weight")).alias("overlap"),
        F.sum(nav).alias("common_nav"),
    )


def current_portfolio(implied: DataFrame, company_history: DataFrame, fund_history: DataFrame) -> DataFrame:
    """Each fund's companies at its latest valuation date, with their present attributes.

    A fund that stopped reporting stays in with its old date.
    """
    latest = implied.groupBy("fund_name").agg(F.max("report_date").alias("report_date"))
    companies = company_history.where("is_current").select("company_id", "company_name", "sector", "country", "region")
    funds = fund_history.where("is_current").select("fund_name", "fund_strategy")
    rows = implied.select("fund_name", "company_id", "report_date", "company_nav").join(latest, ["fund_name", "report_date"])
    return rows.join(companies, "company_id", "left").join(funds, "fund_name", "left").select("fund_name", "fund_strategy", "company_id", "company_name", "sector", "country", "region", "report_date", "company_nav")


def with_portfolio_share(portfolio: DataFrame) -> DataFrame:
    """Adds each holding's share of the whole portfolio; NULL where the holding or the whole has no value."""
    total = portfolio.agg(F.sum(F.col("company_nav").cast("decimal(38,6)")).cast("double")).first()[0]
    return portfolio.withColumn("portfolio_share", F.col("company_nav") / F.lit(total) if total else F.lit(None).cast("double"))
