"""Transaction and valuation facts, and their current-state views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions import surrogate_key
from lookthrough.operators import current_versions, flag_current_version, split_measures
from lookthrough.operators.versions import TIEBREAK

FUND_TXN_KEY = ["fund_name", "transaction_type", "transaction_date"]
COMPANY_TXN_KEY = ["fund_name", "company_id", "transaction_type", "transaction_date"]

# Fund transaction types and the measure each one fills.
FUND_MEASURES = {
    "Commitment": "commitment_amount",
    "Call": "call_amount",
    "Distribution": "distribution_amount",
    "Valuation": "reported_nav",
}
FUND_TYPES = tuple(FUND_MEASURES)
# Columns the NAV and look-through models read from current rows.
FUND_NAV_INPUT = ("transaction_amount",)
VALUATION_INPUT = ("company_name", "transaction_amount")
VALUATION_DETAIL = ("sector", "country", "region")
COMPANY_TYPES = ("Valuation",)


def fund_transactions(stg_funds: DataFrame) -> DataFrame:
    """Every staged fund line, the current version of each key flagged,
    the amount split into commitment, call, distribution and NAV measures."""
    return flag_current_version(stg_funds, FUND_TXN_KEY).select(*fund_transaction_columns())


def fund_transaction_columns() -> list:
    """Columns of the fund transaction fact, from staged lines with their current version flagged."""
    return [
        "source_file",
        "line_no",
        surrogate_key("fund_name", "transaction_type", "transaction_date", "transaction_index").alias("fund_transaction_key"),
        surrogate_key("fund_name").alias("fund_key"),
        "fund_name",
        "transaction_date_key",
        "transaction_date",
        "transaction_type",
        "transaction_index",
        "is_latest_restatement",
        "transaction_amount",
        *split_measures("transaction_type", "transaction_amount", FUND_MEASURES),
    ]


def company_valuations(stg_companies: DataFrame) -> DataFrame:
    """Every staged company line with the current version of each
    (fund, company, type, date) flagged; gross values at 100% of the fund."""
    flagged = flag_current_version(stg_companies, COMPANY_TXN_KEY)
    return flagged.select(
        "source_file",
        "line_no",
        surrogate_key("fund_name", "company_id", "transaction_type", "transaction_date", "transaction_index").alias(
            "company_transaction_key"
        ),
        surrogate_key("fund_name").alias("fund_key"),
        surrogate_key("company_id").alias("company_key"),
        "fund_name",
        "company_id",
        "company_name",
        "transaction_date_key",
        "transaction_date",
        "transaction_type",
        "transaction_index",
        "is_latest_restatement",
        F.col("transaction_amount").alias("gross_holding_value"),
        F.when(F.col("transaction_type") == "Valuation", F.col("transaction_amount")).alias("reported_value"),
    )


def _pruned(stg: DataFrame, keys: list[str], columns) -> DataFrame:
    """Keep only the key, the ordering columns and the requested columns, so
    the packed current-version rows (and their shuffle) carry nothing else."""
    if columns is None:
        return stg
    wanted = list(dict.fromkeys(keys + ["transaction_index", *TIEBREAK, *columns]))
    return stg.select(*wanted)


def current_fund_transactions(stg_funds: DataFrame, columns=None) -> DataFrame:
    """The winning restatement of each (fund, type, date); staged columns
    unchanged (or only ``columns`` besides the key and ordering)."""
    return current_versions(_pruned(stg_funds, FUND_TXN_KEY, columns), FUND_TXN_KEY)


def current_company_valuations(stg_companies: DataFrame) -> DataFrame:
    """The winning restatement of each (fund, company, type, date); staged columns unchanged."""
    return current_versions(stg_companies, COMPANY_TXN_KEY)


def current_valuations(stg_companies: DataFrame, columns=None) -> DataFrame:
    """Current company valuations that the look-through methods use:
    type exactly ``Valuation`` with fund, company and date known.

    The filter is on key columns, so it commutes with picking the current
    version and runs first, next to the scan.

    Rows are dealt out by fund and date before versions are compared.  Totals
    per fund and date, and what is joined on both, then need no further
    shuffle, and no task compares more than its share of the rows.
    """
    usable = stg_companies.where(
        (F.col("transaction_type") == "Valuation")
        & F.col("fund_name").isNotNull()
        & F.col("company_id").isNotNull()
        & F.col("transaction_date").isNotNull()
    )
    return current_versions(_pruned(usable, COMPANY_TXN_KEY, columns).repartition("fund_name", "transaction_date"), COMPANY_TXN_KEY)
