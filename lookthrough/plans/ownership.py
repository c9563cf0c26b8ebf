"""What share of each fund the investor owns or owned, and what is still to be called."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions import safe_ratio
from lookthrough.operators import cumulative_as_of


def commitments(current_fund_txns: DataFrame) -> DataFrame:
    return current_fund_txns.where((F.col("transaction_type") == "Commitment") & F.col("fund_name").isNotNull())


def current_sizes(fund_history: DataFrame, name: str = "fund_size") -> DataFrame:
    """Fund size in each fund's current attributes."""
    return fund_history.where("is_current").select("fund_name", F.col("fund_size").alias(name))


def historic_ownership(stg_funds: DataFrame, current_fund_txns: DataFrame, fund_history: DataFrame) -> DataFrame:
    """Ownership at each valuation date by the fund size first reported for it, beside the figure by today's size."""
    valued = stg_funds.where((F.col("transaction_type") == "Valuation") & F.col("fund_name").isNotNull() & F.col("transaction_date").isNotNull())
    received = F.struct("extracted_at", "source_file", "line_no")
    first = valued.groupBy("fund_name", F.col("transaction_date").alias("report_date")).agg(F.min_by("fund_size", received).alias("fund_size_then"))
    total = "cumulative_commitment_amount"
    owned = cumulative_as_of(first.select("fund_name", "report_date"), commitments(current_fund_txns), ["fund_name"], "report_date", "transaction_date", "transaction_amount", total)
    rows = first.join(owned, ["fund_name", "report_date"]).join(current_sizes(fund_history, "latest_fund_size"), "fund_name", "left")
    return rows.select(
        "fund_name",
        "report_date",
        F.col(total).cast("decimal(28,2)").alias(total),
        "fund_size_then",
        "latest_fund_size",
        safe_ratio(total, "fund_size_then").alias("ownership_then"),
        safe_ratio(total, "latest_fund_size").alias("ownership_latest"),
    )


def fund_ownership(stg_funds: DataFrame, current_fund_txns: DataFrame, fund_history: DataFrame, fund_dimension: DataFrame) -> DataFrame:
    """Present ownership from current commitments alone, and how much superseded ones add in the fund dimension.

    A fund has one row, however many attribute variants the dimension holds.
    """
    names = stg_funds.where(F.col("fund_name").isNotNull()).select("fund_name").distinct()
    committed = commitments(current_fund_txns).groupBy("fund_name").agg(F.sum("transaction_amount").cast("decimal(28,2)").alias("commitment_amount"))
    counted = fund_dimension.groupBy("fund_name").agg(F.max("commitment_amount").alias("all_versions"))
    rows = names.join(committed, "fund_name", "left").join(current_sizes(fund_history), "fund_name", "left").join(counted, "fund_name", "left")
    superseded = (F.col("all_versions") - F.col("commitment_amount")).cast("decimal(28,2)")
    return rows.select("fund_name", "fund_size", "commitment_amount", safe_ratio("commitment_amount", "fund_size").alias("ownership_pct"), superseded.alias("superseded_amount"))
