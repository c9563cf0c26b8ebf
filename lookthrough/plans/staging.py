"""Staging: type, clean and standardise the loaded extracts.

One staged row per loaded line; nothing is dropped or added, and the
lineage columns ride along so every later row can be traced to its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions import date_key, null_placeholders, round_half_away, standardize_country

FUND_PLACEHOLDERS: tuple[str, ...] = ()
# Values company extracts use for "unknown"; staged as NULL.
COMPANY_PLACEHOLDERS = ("N/A", "")
COMPANY_SECTOR_PLACEHOLDERS = ("N/A",)


def stage_funds(raw: DataFrame) -> DataFrame:
    """Fund lines with staged types.

    ``fund_size`` is rounded half away from zero to whole units, the date
    gets an integer key, ``sector`` becomes ``fund_strategy``, country is
    trimmed and ``USA`` in any case becomes ``United States``; region is
    trimmed.  Names and types are kept as delivered.
    """
    return raw.select(
        "source_file",
        "line_no",
        "extracted_at",
        "fund_name",
        round_half_away("fund_size", 0).alias("fund_size"),
        "transaction_type",
        "transaction_index",
        "transaction_date",
        date_key("transaction_date").alias("transaction_date_key"),
        "transaction_amount",
        F.col("sector").alias("fund_strategy"),
        standardize_country("country", ignore_case=True).alias("country"),
        F.trim("region").alias("region"),
    )


def stage_companies(raw: DataFrame) -> DataFrame:
    """Company lines with staged types.

    Gross values are rounded half away from zero to whole units.  Sector,
    country and region are trimmed; ``N/A`` becomes NULL (an empty sector
    stays empty, an empty country or region becomes NULL) and exactly
    ``USA`` becomes ``United States``.
    """
    country = standardize_country("country", ignore_case=False)
    return raw.select(
        "source_file",
        "line_no",
        "extracted_at",
        "fund_name",
        "company_id",
        "company_name",
        "transaction_type",
        "transaction_index",
        "transaction_date",
        date_key("transaction_date").alias("transaction_date_key"),
        round_half_away("transaction_amount", 0).alias("transaction_amount"),
        null_placeholders("sector", COMPANY_SECTOR_PLACEHOLDERS).alias("sector"),
        F.when(~F.trim("country").isin(list(COMPANY_PLACEHOLDERS)), country).alias("country"),
        null_placeholders("region", COMPANY_PLACEHOLDERS).alias("region"),
    )
