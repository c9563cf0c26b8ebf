"""Presentation reports computed straight from loaded lines.

They skip staging: no cleaning and no rounding of company amounts, so the
implied look-through is allocated on the delivered cents.  Columns carry
display names and rows come sorted for reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions import safe_ratio, scaled_ratio
from lookthrough.operators import current_versions
from lookthrough.plans.facts import COMPANY_TXN_KEY, FUND_TXN_KEY
from lookthrough.plans.nav import fund_nav

FUND_REPORT_COLUMNS = {"fund_name": "Fund Name", "report_date": "Date", "nav": "NAV"}
IMPLIED_REPORT_COLUMNS = {
    "fund_name": "Fund Name",
    "company_name": "Company Name",
    "report_date": "Date",
    "fund_nav": "Fund NAV",
    "total": "Sum Company Valuations",
    "ownership": "Ownership",
    "value": "Company Valuation",
    "company_nav": "Company NAV",
}


def conform(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Select and rename columns to their display names, in the given order."""
    return df.select(*[F.col(c).alias(n) for c, n in names.items()])


def sorted_by(*columns: str) -> list:
    """Ascending sort keys with NULLs last."""
    return [F.asc_nulls_last(c) for c in columns]


def _current(lines: DataFrame, keys, columns) -> DataFrame:
    return current_versions(lines.select(*dict.fromkeys([*keys, "transaction_index", "extracted_at", "source_file", "line_no", *columns])), keys)


def fund_nav_report(fund_lines: DataFrame) -> DataFrame:
    """Fund NAV per fund and date from loaded fund lines, sorted by fund and date."""
    nav = fund_nav(_current(fund_lines, FUND_TXN_KEY, ["transaction_amount"]))
    return conform(nav, FUND_REPORT_COLUMNS).orderBy(*sorted_by("Fund Name", "Date"))


def implied_nav_report(fund_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Method 2 look-through from loaded lines at delivered precision, sorted
    by fund, date and company."""
    nav = fund_nav(_current(fund_lines, FUND_TXN_KEY, ["transaction_amount"]))
    usable = company_lines.where(
        (F.col("transaction_type") == "Valuation")
        & F.col("fund_name").isNotNull()
        & F.col("company_id").isNotNull()
        & F.col("transaction_date").isNotNull()
    )
    # Dealt out by what the totals below are grouped and joined on.
    usable = usable.repartition("fund_name", "transaction_date")
    vals = _current(usable, COMPANY_TXN_KEY, ["company_name", "transaction_amount"])
    navs = nav.select("fund_name", F.col("report_date").alias("transaction_date"), F.col("nav").alias("fund_nav"))
    keys = ["fund_name", "transaction_date"]
    totals = vals.groupBy(*keys).agg(F.sum("transaction_amount").alias("total")).join(navs, keys)
    rows = vals.join(totals, keys)
    out = rows.select(
        "fund_name",
        "company_name",
        F.col("transaction_date").alias("report_date"),
        "fund_nav",
        "total",
        safe_ratio("fund_nav", "total").alias("ownership"),
        F.col("transaction_amount").alias("value"),
        scaled_ratio("transaction_amount", "fund_nav", "total").alias("company_nav"),
    )
    return conform(out, IMPLIED_REPORT_COLUMNS).orderBy(*sorted_by("Fund Name", "Date", "Company Name"))
