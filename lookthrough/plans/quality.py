"""Data-quality checks on the extracts, the staged tables and the models.

Every function returns violations (no rows = pass) or a per-file/per-feed
measure.  ``quality_report`` runs the full declared suite over built tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.dates import MICROS_PER_DAY, utc_date
from lookthrough.operators import checks
from lookthrough.plans.facts import COMPANY_TXN_KEY, COMPANY_TYPES, FUND_TXN_KEY, FUND_TYPES
from lookthrough.sources.landing import LINE_KEY, loaded_lines

log = logging.getLogger(__name__)

# Earliest transaction date accepted by the date-range rule.
EARLIEST_DATE = "1990-01-01"
# Closed list of fund strategies.
FUND_STRATEGIES = ("Private Equity", "Venture Capital")
FUND_REQUIRED = ("fund_name", "fund_size", "transaction_type", "transaction_index", "transaction_date", "transaction_amount")
COMPANY_REQUIRED = ("fund_name", "company_id")


def _today(today) -> Column:
    return F.current_date() if today is None else F.to_date(F.lit(str(today)))


def check_not_null(stg_funds: DataFrame, stg_companies: DataFrame) -> DataFrame:
    """Staged rows with a NULL required column, one row per row and column."""
    ids = ["source_file", "line_no"]
    funds = checks.null_violations(stg_funds, FUND_REQUIRED, ids).withColumn("dataset", F.lit("fund_data"))
    comps = checks.null_violations(stg_companies, COMPANY_REQUIRED, ids).withColumn("dataset", F.lit("company_data"))
    return funds.unionByName(comps).select("dataset", "source_file", "line_no", "column_name")


def check_unique(fund_dim: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Fund names and company ids repeated in their dimensions."""
    f = checks.repeated_values(fund_dim, "fund_name").select(F.lit("fund_dimension").alias("model"), F.col("value").cast("string"), "occurrences")
    c = checks.repeated_values(company_dim, "company_id").select(F.lit("company_dimension").alias("model"), F.col("value").cast("string"), "occurrences")
    return f.unionByName(c)


def check_unique_combination(fund_rows: DataFrame, company_rows: DataFrame) -> DataFrame:
    """Transaction grains held by more than one row (restatement version ties)."""
    f = checks.repeated_combinations(fund_rows, FUND_TXN_KEY + ["transaction_index"]).select(
        F.lit("fund_data").alias("dataset"), "fund_name", F.lit(None).cast("bigint").alias("company_id"),
        "transaction_type", "transaction_date", "transaction_index", "occurrences",
    )
    c = checks.repeated_combinations(company_rows, COMPANY_TXN_KEY + ["transaction_index"]).select(
        F.lit("company_data").alias("dataset"), "fund_name", "company_id",
        "transaction_type", "transaction_date", "transaction_index", "occurrences",
    )
    return f.unionByName(c)


def check_accepted_values(fund_rows: DataFrame, company_rows: DataFrame, fund_dim: DataFrame) -> DataFrame:
    """Values outside the closed lists of types and strategies, with counts."""
    parts = [
        ("fund_transactions", "transaction_type", fund_rows, FUND_TYPES),
        ("company_valuations", "transaction_type", company_rows, COMPANY_TYPES),
        ("fund_dimension", "fund_strategy", fund_dim, FUND_STRATEGIES),
    ]
    out = None
    for model, column, df, allowed in parts:
        bad = checks.values_outside(df, column, allowed).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences"
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def check_relationship(company_rows: DataFrame, fund_dim: DataFrame) -> DataFrame:
    """Company valuation fund names unknown to the fund extract, with row counts."""
    return (
        checks.orphans(company_rows, "fund_name", fund_dim, "fund_name")
        .groupBy("fund_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_date_range(stg_funds: DataFrame, stg_companies: DataFrame, today=None) -> DataFrame:
    """Staged rows whose date is missing, before 1990 or after tomorrow."""
    bad = checks.date_out_of_range("transaction_date", EARLIEST_DATE, _today(today))
    cols = ["source_file", "line_no", "transaction_date"]
    f = stg_funds.where(bad).select(F.lit("fund_data").alias("dataset"), *cols)
    c = stg_companies.where(bad).select(F.lit("company_data").alias("dataset"), *cols)
    return f.unionByName(c)


def check_one_name_per_id(stg_companies: DataFrame) -> DataFrame:
    """Company ids reported under more than one exact name, names listed."""
    named = stg_companies.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())
    # collect_set de-duplicates on the map side, so a hot id ships only its few names.
    return (
        named.groupBy("company_id")
        .agg(F.array_sort(F.collect_set("company_name")).alias("names"))
        .select("company_id", F.size("names").cast("long").alias("name_count"), "names")
        .where(F.col("name_count") > 1)
    )


def check_equal_rowcount(raw_funds: DataFrame, raw_companies: DataFrame, stg_funds: DataFrame, stg_companies: DataFrame) -> DataFrame:
    """Distinct loaded lines against staged rows, per dataset."""
    def count(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("dataset"), column)

    raw = count(loaded_lines(raw_funds.select(*LINE_KEY)), "fund_data", "raw_rows").unionByName(
        count(loaded_lines(raw_companies.select(*LINE_KEY)), "company_data", "raw_rows")
    )
    staged = count(stg_funds, "fund_data", "staged_rows").unionByName(count(stg_companies, "company_data", "staged_rows"))
    both = raw.join(staged, "dataset")
    return both.withColumn("equal", F.col("raw_rows") == F.col("staged_rows"))


def check_business_rules(stg_funds: DataFrame) -> DataFrame:
    """Fund rows that break sign conventions or have a zero fund size."""
    t, amt = F.col("transaction_type"), F.col("transaction_amount")
    rules = [
        ("distribution_not_negative", (t == "Distribution") & (amt >= 0)),
        ("call_not_positive", (t == "Call") & (amt <= 0)),
        ("commitment_not_positive", (t == "Commitment") & (amt <= 0)),
        ("zero_fund_size", F.col("fund_size") == 0),
    ]
    return (
        stg_funds.select("source_file", "line_no", checks.reasons(rules).alias("_rules"))
        .where(F.size("_rules") > 0)
        .select("source_file", "line_no", F.explode("_rules").alias("rule"))
    )


def version_jumps(fund_rows: DataFrame, company_rows: DataFrame) -> DataFrame:
    """Consecutive versions of a transaction whose numbers skip by more than one."""
    from pyspark.sql import Window

    def jumps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        versions = df.where(F.col("transaction_index").isNotNull()).select(*keys, "transaction_index").distinct()
        w = Window.partitionBy(*keys).orderBy("transaction_index")
        return (
            versions.withColumn("from_index", F.lag("transaction_index").over(w))
            .where(F.col("transaction_index") - F.col("from_index") > 1)
            .withColumnRenamed("transaction_index", "to_index")
        )

    f = jumps(fund_rows, FUND_TXN_KEY).select(
        F.lit("fund_data").alias("dataset"), "fund_name", F.lit(None).cast("bigint").alias("company_id"),
        "transaction_type", "transaction_date", "from_index", "to_index",
    )
    c = jumps(company_rows, COMPANY_TXN_KEY).select(
        F.lit("company_data").alias("dataset"), "fund_name", "company_id",
        "transaction_type", "transaction_date", "from_index", "to_index",
    )
    return f.unionByName(c)


def fund_line_rules(today=None) -> list[tuple[str, Column]]:
    """Validation rules of a raw fund line: every rule name with its test."""
    t = F.col("transaction_type")
    rules = [(f"null_{c}", F.col(c).isNull()) for c in FUND_REQUIRED]
    rules.append(("bad_type", t.isNotNull() & ~t.isin(*FUND_TYPES)))
    rules.append(("bad_date", checks.date_out_of_range("transaction_date", EARLIEST_DATE, _today(today))))
    return rules


def company_line_rules(today=None) -> list[tuple[str, Column]]:
    """Validation rules of a raw company line."""
    t = F.col("transaction_type")
    rules = [(f"null_{c}", F.col(c).isNull()) for c in COMPANY_REQUIRED]
    rules.append(("bad_type", t.isNotNull() & ~t.isin(*COMPANY_TYPES)))
    rules.append(("bad_date", checks.date_out_of_range("transaction_date", EARLIEST_DATE, _today(today))))
    return rules


def with_reasons(lines: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return lines.withColumn("reasons", checks.reasons(rules))


def quarantined(lines_with_reasons: DataFrame) -> DataFrame:
    return lines_with_reasons.where(F.size("reasons") > 0).select("source_file", "line_no", "reasons")


def validated(lines_with_reasons: DataFrame) -> DataFrame:
    return lines_with_reasons.where(F.size("reasons") == 0).drop("reasons")


def manifest_rowcount_check(manifest: DataFrame, fund_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Files whose loaded line count differs from the manifest, or with no manifest row."""
    declared = manifest.select("source_file", "dataset", "row_count").distinct().select(
        "source_file", F.col("dataset").alias("m_dataset"), F.col("row_count").alias("declared_rows")
    )
    loaded = (
        fund_lines.select("source_file", "line_no", F.lit("fund_data").alias("d_dataset"))
        .unionByName(company_lines.select("source_file", "line_no", F.lit("company_data").alias("d_dataset")))
        .groupBy("source_file", "d_dataset")
        .agg(F.count_distinct("line_no").alias("loaded"))
    )
    joined = declared.join(
        loaded,
        (declared["source_file"] == loaded["source_file"]) & (declared["m_dataset"] == loaded["d_dataset"]),
        "full_outer",
    )
    loaded_rows = F.coalesce(F.col("loaded"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("declared_rows").isNull(), "no_manifest")
        .when(loaded_rows < F.col("declared_rows"), "short")
        .when(loaded_rows > F.col("declared_rows"), "long")
    )
    return joined.select(
        F.coalesce(declared["source_file"], loaded["source_file"]).alias("source_file"),
        F.coalesce("m_dataset", "d_dataset").alias("dataset"),
        "declared_rows",
        loaded_rows.alias("loaded_rows"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def duplicate_deliveries(fund_data: DataFrame, company_data: DataFrame) -> DataFrame:
    """Files in which some line arrived more than once (raw rows, before de-duplication)."""
    per_line = (
        fund_data.select(F.lit("fund_data").alias("dataset"), "source_file", "line_no")
        .unionByName(company_data.select(F.lit("company_data").alias("dataset"), "source_file", "line_no"))
        .groupBy("dataset", "source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_line.groupBy("dataset", "source_file")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("n").cast("long").alias("rows"), F.max("n").alias("copies"))
        .where(F.col("copies") > 1)
    )


def check_freshness(manifest: DataFrame, now=None, max_age_days: int = 120) -> DataFrame:
    """Age of the newest extract per feed and dataset, and whether it is overdue."""
    if max_age_days < 1:
        raise ValueError("max_age_days must be positive")
    now_col = F.current_timestamp() if now is None else F.lit(str(now)).cast("timestamp")
    latest = manifest.groupBy("feed", "dataset").agg(F.max("extracted_at").alias("latest_extracted_at"))
    age_micros = F.unix_micros(now_col) - F.unix_micros("latest_extracted_at")
    return latest.select(
        "feed",
        "dataset",
        "latest_extracted_at",
        F.floor(age_micros / F.lit(MICROS_PER_DAY)).cast("int").alias("age_days"),
        (age_micros > F.lit(max_age_days * MICROS_PER_DAY)).alias("is_stale"),
    )


def late_corrections(fund_lines: DataFrame, company_lines: DataFrame, threshold_days: int = 90) -> DataFrame:
    """How long after their effective date lines arrive, per dataset, feed and
    whether they are restatements."""
    cols = ["source_file", "extracted_at", "transaction_date", "transaction_index"]
    lines = fund_lines.select(F.lit("fund_data").alias("dataset"), *cols).unionByName(
        company_lines.select(F.lit("company_data").alias("dataset"), *cols)
    )
    usable = lines.where(F.col("transaction_date").isNotNull() & F.col("transaction_index").isNotNull())
    lag = F.datediff(utc_date("extracted_at"), F.col("transaction_date"))
    return (
        usable.select(
            "dataset",
            F.try_element_at(F.split("source_file", "/"), F.lit(2)).alias("feed"),
            (F.col("transaction_index") > 1).alias("is_restatement"),
            lag.alias("lag_days"),
        )
        .groupBy("dataset", "feed", "is_restatement")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.count(F.when(F.col("lag_days") > threshold_days, True)).alias("late_rows"),
        )
    )


def alert_stale(freshness: DataFrame) -> list[tuple[str, str]]:
    """Log a warning for every overdue (feed, dataset); returns them.

    The freshness result has one row per feed and dataset, a size bounded by
    the number of feeds, so it is safe to bring to the Spark driver.
    """
    stale = [(r["feed"], r["dataset"]) for r in freshness.where("is_stale").select("feed", "dataset").collect()]
    for feed, dataset in stale:
        log.warning("extract overdue: feed %s, dataset %s", feed, dataset)
    return stale
