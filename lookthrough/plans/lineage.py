"""Tracing reported figures to the delivered lines behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.plans.nav import NAV_TYPES


def nav_lineage(nav: DataFrame, fund_txns: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every fund NAV with the extract lines it is made of and their files' checksums.

    A NAV consists of its valuation and the cashflows from that day to the
    report date.  NAV has a row on each line's own date, which tells the
    valuation that the line follows; lines and NAVs then meet on fund and
    valuation date.  Per fund and date the amounts add up to the NAV.
    """
    lines = fund_txns.where(F.col("is_latest_restatement") & F.col("transaction_type").isin(*NAV_TYPES) & F.col("transaction_amount").isNotNull())
    lines = lines.select("fund_name", "source_file", "line_no", "transaction_type", "transaction_index", "transaction_date", "transaction_amount")
    dated = nav.select("fund_name", "report_date", "valuation_date")
    placed = lines.join(dated.withColumnRenamed("report_date", "transaction_date"), ["fund_name", "transaction_date"])
    used = dated.join(placed, ["fund_name", "valuation_date"]).where(F.col("transaction_date") <= F.col("report_date"))
    checksums = manifest.groupBy("source_file").agg(F.max("sha256").alias("sha256"))
    return used.join(checksums, "source_file", "left").select(
        "fund_name", "report_date", "source_file", "line_no", "transaction_type", "transaction_index", "transaction_date", "transaction_amount", "sha256"
    )
