"""Incremental upsert of newly loaded fund lines into the transaction fact.

The stored fact is partitioned by ``fund_bucket``, a hash of the fund name,
under numbered versions (``version=N/fund_bucket=K``).  A transaction key
(fund, type, date) lives inside one bucket, so a batch only rewrites the
buckets of the funds it touches: their rows and the new lines are re-flagged
together and written as the next version of those buckets, and the fund NAV
rows of those buckets are rebuilt the same way.  Nothing is overwritten or
deleted: readers take each bucket's latest version.  Lines already present
(a replayed file, or the same batch merged twice) are skipped by their
(source_file, line_no) key, so merging is idempotent and the final table
does not depend on how lines were batched.

A version counts once the list of buckets it rewrote is stored, which is the
last step of each write.  What an interrupted merge left behind is therefore
never read, and repeating the merge rebuilds the NAV of every bucket whose
fact is newer.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.operators import flag_current_version
from lookthrough.plans import facts, nav, staging
from lookthrough.sources.landing import LINE_KEY, loaded_lines

DEFAULT_BUCKETS = 256
FACT_COLUMNS = [
    "source_file",
    "line_no",
    "fund_transaction_key",
    "fund_key",
    "fund_name",
    "transaction_date_key",
    "transaction_date",
    "transaction_type",
    "transaction_index",
    "is_latest_restatement",
    "transaction_amount",
    "commitment_amount",
    "call_amount",
    "distribution_amount",
    "reported_nav",
]
STAGED_COLUMNS = [
    *LINE_KEY,
    "extracted_at",
    "fund_name",
    "transaction_date_key",
    "transaction_date",
    "transaction_type",
    "transaction_index",
    "transaction_amount",
]


def fund_bucket(buckets: int):
    return F.pmod(F.xxhash64("fund_name"), F.lit(buckets)).cast("int")


def _staged(raw_lines: DataFrame, buckets: int) -> DataFrame:
    """Staged lines in the columns that the fact is worked out from, each line once."""
    return staging.stage_funds(loaded_lines(raw_lines)).select(*STAGED_COLUMNS).withColumn("fund_bucket", fund_bucket(buckets))


def _write_fact(lines: DataFrame, path: str, version: int, buckets: list[int]) -> None:
    """Flag the current versions among all lines of ``buckets`` and write their fact rows.

    Hash keys and measures follow from a line's other columns, so they are
    worked out after the last shuffle.
    """
    _write_version(flag_current_version(lines, facts.FUND_TXN_KEY), path, version, buckets, [*facts.fund_transaction_columns(), "extracted_at", "fund_bucket"])


def _write_version(df: DataFrame, path: str, version: int, buckets: list[int], columns: Sequence[str | Column] = ("*",)) -> None:
    """Write ``columns`` of ``df`` as a new version of ``buckets``, even those left with no rows.

    Adaptive execution splits a large bucket over several tasks and files.
    """
    rows = df.hint("rebalance", F.col("fund_bucket")).select(*columns)
    rows.write.mode("errorifexists").partitionBy("fund_bucket").parquet(f"{path.rstrip('/')}/version={version}")
    _write_touched(df.sparkSession, path, version, buckets)


def _touched_path(path: str) -> str:
    # Folders starting with "_" are skipped when Spark lists the table itself.
    return f"{path.rstrip('/')}/_touched"


def _write_touched(spark: SparkSession, path: str, version: int, buckets: list[int]) -> None:
    """Record which buckets a version rewrote; from then on readers see it."""
    rows = spark.createDataFrame([(int(b),) for b in buckets], "fund_bucket int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{_touched_path(path)}/version={version}")


def _latest_touched(spark: SparkSession, path: str) -> dict[int, int]:
    """Latest version of each bucket from the touched lists: at most one row
    per bucket and version, so it is read on the Spark driver."""
    latest = spark.read.parquet(_touched_path(path)).groupBy("fund_bucket").agg(F.max("version").alias("v"))
    return {r["fund_bucket"]: r["v"] for r in latest.collect()}


def current(spark: SparkSession, path: str) -> DataFrame:
    """Rows of each bucket's latest version.

    A bucket left empty by its latest version reads as empty.  The filter
    names only partition columns, so Spark prunes the older versions' files
    before reading anything.
    """
    keys = [f"{b}:{v}" for b, v in _latest_touched(spark, path).items()]
    part = F.concat_ws(":", F.col("fund_bucket").cast("string"), F.col("version").cast("string"))
    return spark.read.parquet(path).where(part.isin(keys)).drop("version")


def _next_version(*tables: dict[int, int]) -> int:
    """A number above all versions in the tables' lists that no interrupted write has used: the time in microseconds."""
    return max(time.time_ns() // 1000, *(v + 1 for latest in tables for v in latest.values()))


def _nav_rows(fact_rows: DataFrame, buckets: int) -> DataFrame:
    return nav.fund_nav_from_fact(fact_rows).withColumn("fund_bucket", fund_bucket(buckets))


def create(spark: SparkSession, raw_lines: DataFrame, fact_path: str, nav_path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Build the fact and its fund NAV from scratch; repeat it if it was interrupted."""
    every, version = list(range(buckets)), time.time_ns() // 1000
    _write_fact(_staged(raw_lines, buckets), fact_path, version, every)
    _write_version(_nav_rows(current(spark, fact_path), buckets), nav_path, version, every)


def _refresh_nav(spark: SparkSession, fact_path: str, nav_path: str, buckets: int) -> list[int]:
    """Rebuild the NAV of buckets whose fact has a later version; returns those buckets."""
    fact, built = _latest_touched(spark, fact_path), _latest_touched(spark, nav_path)
    stale = sorted(b for b, version in fact.items() if built.get(b, -1) < version)
    if stale:
        rows = current(spark, fact_path).where(F.col("fund_bucket").isin(stale))
        _write_version(_nav_rows(rows, buckets), nav_path, _next_version(fact, built), stale)
    return stale


def merge(
    spark: SparkSession,
    batch_lines: DataFrame,
    fact_path: str,
    nav_path: str,
    buckets: int = DEFAULT_BUCKETS,
) -> list[int]:
    """Upsert a batch of raw fund lines; returns the buckets whose NAV was rebuilt.

    The list of touched buckets is at most ``buckets`` integers; it is read on
    the Spark driver to prune the partitions that are read and rewritten.
    """
    target = current(spark, fact_path)
    # The batch's rows feed several steps; keep them cached (recomputed if an executor is lost).
    new = _staged(batch_lines, buckets).persist()
    try:
        candidates = [r["fund_bucket"] for r in new.select("fund_bucket").distinct().collect()]
        present = target.where(F.col("fund_bucket").isin(candidates)).select(*LINE_KEY)
        fresh = new.join(present, LINE_KEY, "left_anti")
        touched = sorted(r["fund_bucket"] for r in fresh.select("fund_bucket").distinct().collect())
        if touched:
            version = _next_version(_latest_touched(spark, fact_path), _latest_touched(spark, nav_path))
            affected = target.where(F.col("fund_bucket").isin(touched)).select(*STAGED_COLUMNS, "fund_bucket")
            _write_fact(affected.unionByName(fresh), fact_path, version, touched)
    finally:
        new.unpersist()
    return _refresh_nav(spark, fact_path, nav_path, buckets)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fund transaction fact in its published columns."""
    return current(spark, fact_path).select(*FACT_COLUMNS)


def read_nav(spark: SparkSession, nav_path: str) -> DataFrame:
    """The fund NAV kept alongside the fact."""
    return current(spark, nav_path).drop("fund_bucket")
