"""Batch reads of the landing zone.

A landing directory holds one Parquet table per dataset, named
``<dataset>.parquet``.  Whole files are sometimes delivered twice; such
copies are identical line for line, so a delivered line is identified by
``(source_file, line_no)`` and every job counts it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lookthrough.sources.schemas import SCHEMAS


LINE_KEY = ["source_file", "line_no"]
#: Rows that one task gets on average when they are dealt out for comparison.
ROWS_PER_TASK = 250_000


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def dealt_out(df: DataFrame, *columns: str, rows: int | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows dealt out by ``columns`` over as many tasks as their number calls for.

    The session's number of shuffle partitions is fixed, so with it alone a
    task's share would grow with the table.  Without ``rows``, a bound of their
    number, they are counted first.  For a stored table that reads little
    more than the files' footers; give ``rows`` where ``df`` needs a shuffle.
    """
    tasks = -(-(df.count() if rows is None else rows) // rows_per_task)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, *columns)
    return df.repartition(*columns)


def loaded_lines(df: DataFrame, together: Sequence[str] = LINE_KEY) -> DataFrame:
    """Each delivered line once: replayed copies collapse.

    ``df`` needs the line's key and may lack other columns.  Lines are dealt
    out by their key before copies are looked for, or by other columns that
    the next step groups by, which then needs no shuffle of its own.  Few lines
    have copies, so looking for them in each scanned file first would hold
    nearly the whole file in memory and shorten nothing.  Filters on any
    column still reach the scan.
    """
    return dealt_out(df, *together).distinct()


def read_fund_data(spark: SparkSession, source_dir: str, dedupe: bool = True) -> DataFrame:
    df = read_table(spark, source_dir, "fund_data")
    return loaded_lines(df) if dedupe else df


def read_company_data(spark: SparkSession, source_dir: str, dedupe: bool = True) -> DataFrame:
    df = read_table(spark, source_dir, "company_data")
    return loaded_lines(df) if dedupe else df


def read_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "extract_manifest")
