"""Whose data is missing or misnamed: silent funds and misspelled fund names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Spaces, tabs, line breaks and no-break spaces.
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r\\x85\\u2028\\u2029\\u00A0\\u202F]+"


def silent_funds(fund_lines: DataFrame, nav: DataFrame) -> DataFrame:
    """Funds that later files of their feed leave out although they still carry NAV.

    A feed's files are counted by extract time and summed from the latest one
    back, so funds are not paired with files.
    """
    feed = F.split_part("source_file", F.lit("/"), F.lit(2)).alias("feed")
    last = F.max(F.struct("extracted_at", "source_file")).alias("last")
    funds = fund_lines.where(F.col("fund_name").isNotNull()).groupBy("fund_name").agg(last).select("fund_name", "last.*").select("fund_name", feed, F.col("extracted_at").alias("latest_extracted_at"))
    files = fund_lines.groupBy("source_file").agg(F.max("extracted_at").alias("latest_extracted_at")).select(feed, "latest_extracted_at", F.lit(1).alias("files"))
    keys = ["feed", "latest_extracted_at"]
    moments = files.unionByName(funds.select(*keys, F.lit(0).alias("files"))).groupBy(*keys).agg(F.sum("files").alias("files"))
    later = Window.partitionBy("feed").orderBy(F.desc("latest_extracted_at")).rowsBetween(Window.unboundedPreceding, -1)
    missed = moments.select(*keys, F.coalesce(F.sum("files").over(later), F.lit(0)).alias("missed_files")).where("missed_files > 0")
    latest = nav.groupBy("fund_name").agg(F.max(F.struct("report_date", "nav")).alias("own")).select("fund_name", F.col("own.report_date").alias("latest_report_date"), F.col("own.nav").alias("latest_nav"))
    return funds.join(missed, keys).join(latest.where("latest_nav != 0"), "fund_name").select("fund_name", "feed", "latest_extracted_at", "missed_files", "latest_report_date", "latest_nav")


def normal_name(name: str | Column) -> Column:
    """A fund name in lower case, with single spaces inside and none around it."""
    return F.lower(F.trim(F.regexp_replace(name, WHITE_SPACE, " ")))


def fund_name_map(stg_funds: DataFrame, stg_companies: DataFrame) -> DataFrame:
    """Spellings of fund names that differ from the one to use, which is the fund's most frequent in the fund extract.

    Spellings belong to one fund if only letter case and white space tell them
    apart.  A fund that the fund extract doesn't know has no name to use (NULL).
    """
    named = lambda rows, own, other: rows.where(F.col("fund_name").isNotNull()).groupBy("fund_name").agg(F.count(F.lit(1)).alias(own)).withColumn(other, F.lit(0).cast("long"))
    counts = named(stg_funds, "fund_rows", "company_rows").unionByName(named(stg_companies, "company_rows", "fund_rows"))
    spellings = counts.groupBy("fund_name").agg(F.sum("fund_rows").alias("fund_rows"), F.sum("company_rows").alias("company_rows")).withColumn("normal", normal_name("fund_name"))
    most = F.min(F.struct((-F.col("fund_rows")).alias("order"), F.col("fund_name").alias("canonical_fund_name")))
    known = spellings.where("fund_rows > 0").groupBy("normal").agg(most.alias("best")).select("normal", "best.canonical_fund_name")
    mapped = spellings.join(known, "normal", "left")
    return mapped.where(~F.col("fund_name").eqNullSafe(F.col("canonical_fund_name"))).select("fund_name", "canonical_fund_name", "fund_rows", "company_rows")
