"""Continuous per-file scoring of arriving extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.plans import quality
from lookthrough.sources.landing import LINE_KEY
from lookthrough.streaming.ingest import DEFAULT_MAX_FILES, landing_stream
from lookthrough.streaming.store import BatchTable, run_persisted

FILE_KEY = ["dataset", "source_file"]
# The line ledger is split by a hash bucket of the file name: copies of a line
# share their file, so a batch reads only the ledger buckets of its files.
LEDGER_BUCKETS = 64


def file_bucket():
    return F.pmod(F.xxhash64("source_file"), F.lit(LEDGER_BUCKETS)).cast("int")
SCORE_COLUMNS = ["dataset", "source_file", "extracted_at", "rows", "null_required", "bad_type", "bad_date"]


def line_flags(lines: DataFrame, dataset: str, today=None) -> DataFrame:
    """One row per line with the rule groups it breaks."""
    rules = quality.fund_line_rules(today) if dataset == "fund_data" else quality.company_line_rules(today)
    null_rules = [cond for name, cond in rules if name.startswith("null_")]
    bad = dict(rules)
    any_null = F.lit(False)
    for cond in null_rules:
        any_null = any_null | cond
    return lines.select(
        F.lit(dataset).alias("dataset"),
        *LINE_KEY,
        "extracted_at",
        any_null.alias("null_required"),
        bad["bad_type"].alias("bad_type"),
        bad["bad_date"].alias("bad_date"),
    )


def score_files(ledger: DataFrame) -> DataFrame:
    """Counts per file from the line ledger (one row per distinct line)."""
    return ledger.groupBy(*FILE_KEY).agg(
        F.max("extracted_at").alias("extracted_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("null_required").alias("null_required"),
        F.count_if("bad_type").alias("bad_type"),
        F.count_if("bad_date").alias("bad_date"),
    )


def run_quality_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str, today=None, max_files: int | None = None) -> DataFrame:
    """Score each file of both datasets as its lines arrive.

    A ledger keeps one row of rule flags per distinct line; each batch adds
    its unseen lines and rewrites the counts of the files it touched, as a
    new version of those files' rows in the score table.
    """
    ledger = BatchTable(f"{state_dir}/line_ledger")
    scores = BatchTable(f"{state_dir}/file_scores")
    streams = [line_flags(landing_stream(spark, landing_dir, d, max_files=max_files or DEFAULT_MAX_FILES), d, today) for d in ("fund_data", "company_data")]
    both = streams[0].unionByName(streams[1])

    def update(batch: DataFrame, batch_id: int) -> None:
        run_persisted(batch, lambda rows: score_batch(rows, batch_id))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["dataset"] + LINE_KEY).withColumn("file_bucket", file_bucket())
        buckets = [r["file_bucket"] for r in lines.select("file_bucket").distinct().collect()]
        earlier = ledger.read(spark, before=batch_id)
        if earlier is not None and buckets:
            seen = earlier.where(F.col("file_bucket").isin(buckets)).select("dataset", *LINE_KEY)
            lines = lines.join(seen, ["dataset"] + LINE_KEY, "left_anti")
        ledger.write(lines.hint("rebalance", F.col("file_bucket")), batch_id, partition_by=["file_bucket"])
        stored = ledger.read(spark)
        if stored is None or not buckets:
            return
        touched = stored.where(F.col("batch_id") == batch_id).select(*FILE_KEY).distinct()
        current = stored.where((F.col("batch_id") <= batch_id) & F.col("file_bucket").isin(buckets)).join(touched, FILE_KEY, "left_semi")
        scores.write(score_files(current), batch_id)

    query = (
        both.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    latest = scores.latest_per_key(spark, FILE_KEY)
    return latest.select(*SCORE_COLUMNS)
