"""Conformed dimensions: fund, company and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions import date_key, safe_ratio, surrogate_key
from lookthrough.functions.dates import quarter_end, quarter_start, year_end

FUND_ATTRIBUTES = ["fund_name", "fund_size", "fund_strategy", "country", "region"]
COMPANY_ATTRIBUTES = ["company_id", "company_name", "sector", "country", "region"]
# Name of the balancing line that holds a fund's unallocated assets.
OTHER_ASSETS_NAME = "Other Assets"


def fund_dimension(stg_funds: DataFrame) -> DataFrame:
    """One row per distinct fund attribute combination.

    A fund reported with conflicting attributes keeps one row per variant on
    purpose, so the conflict stays visible (and fails the uniqueness check).
    Commitment totals count every version, superseded ones included, and
    ownership is that total over the row's fund size.
    """
    named = stg_funds.where(F.col("fund_name").isNotNull())
    variants = named.select(*FUND_ATTRIBUTES).distinct()
    stats = named.groupBy("fund_name").agg(
        F.sum(F.when(F.col("transaction_type") == "Commitment", F.col("transaction_amount")))
        .cast("decimal(18,2)")
        .alias("commitment_amount"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("latest_transaction_date"),
    )
    return variants.join(stats, "fund_name").select(
        surrogate_key("fund_name").alias("fund_key"),
        *FUND_ATTRIBUTES,
        "commitment_amount",
        safe_ratio("commitment_amount", "fund_size").alias("ownership_pct"),
        "first_transaction_date",
        "latest_transaction_date",
    )


def company_dimension(stg_companies: DataFrame) -> DataFrame:
    """One row per distinct company attribute combination, with the number
    of funds that ever held the company, its activity span and the plug flag."""
    known = stg_companies.where(F.col("company_id").isNotNull())
    variants = known.select(*COMPANY_ATTRIBUTES).distinct()
    stats = known.groupBy("company_id").agg(
        F.count_distinct("fund_name").alias("holding_fund_count"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("latest_transaction_date"),
    )
    return variants.join(stats, "company_id").select(
        surrogate_key("company_id").alias("company_key"),
        *COMPANY_ATTRIBUTES,
        F.coalesce(F.col("company_name") == F.lit(OTHER_ASSETS_NAME), F.lit(False)).alias("is_other_assets"),
        F.col("holding_fund_count").cast("long"),
        "first_transaction_date",
        "latest_transaction_date",
    )


def calendar_attributes(day: str = "calendar_date") -> list:
    """The calendar columns derived from a date column."""
    d = F.col(day)
    q_end = quarter_end(d)
    y_end = year_end(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "EEE").alias("day_name"),
        F.date_format(d, "yyyy-MM").alias("calendar_month_label"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("calendar_quarter_label"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        quarter_start(d).alias("quarter_start_date"),
        q_end.alias("quarter_end_date"),
        F.trunc(d, "year").alias("year_start_date"),
        y_end.alias("year_end_date"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d == q_end).alias("is_quarter_end"),
        (d == y_end).alias("is_year_end"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ]


def date_spine(dates: DataFrame, column: str) -> DataFrame:
    """Every day from 1 January of the earliest year to 31 December of the latest.

    The bounds are one global partial aggregate, so no data passes through
    the Spark driver.  Years are generated first and spread over tasks, then
    each task expands its years into days, so a long span is not produced by
    a single task.
    """
    bounds = dates.agg(F.year(F.min(column)).alias("lo"), F.year(F.max(column)).alias("hi"))
    years = bounds.select(F.explode(F.sequence("lo", "hi")).alias("y")).repartition("y")
    return years.select(
        F.explode(F.sequence(F.make_date("y", F.lit(1), F.lit(1)), F.make_date("y", F.lit(12), F.lit(31)))).alias("calendar_date")
    )


def date_dimension(stg_funds: DataFrame, stg_companies: DataFrame) -> DataFrame:
    """Day-grain calendar covering every transaction date of both extracts."""
    dates = stg_funds.select("transaction_date").unionByName(stg_companies.select("transaction_date"))
    return date_spine(dates, "transaction_date").select(*calendar_attributes())
