"""Streaming jobs over a landing folder holding one file per delivery.

The landing folder is rebuilt from the sf0.001 tables, one Parquet file per
delivered file; jobs run in several micro-batches, are restarted after new
files arrive, and see a replayed file, and must end equal to the batch jobs.
"""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lookthrough import jobs
from lookthrough.plans import quality
from lookthrough.sources import Warehouse, read_table
from lookthrough.streaming import quality_stream
from tests.compare import rows_equal
from tests.conftest import data_root


def _split(src_dir: str, name: str):
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    files = sorted(set(table.column("source_file").to_pylist()))
    return [(f, table.filter(pc.equal(table.column("source_file"), f))) for f in files]


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def deliveries(source):
    parts = []
    for name in ("fund_data", "company_data"):
        parts += [(name, i, t) for i, (_, t) in enumerate(_split(source, name))]
    return parts


def _land(folder: str, parts, tag: str = "") -> None:
    for name, i, table in parts:
        pq.write_table(table, os.path.join(folder, f"{name}_{i:04d}{tag}.parquet"))


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="lookthrough-landing-")


def _tables_as_folders(spark, source: str) -> str:
    landing = _fresh_dir()
    for name in ("fund_data", "company_data"):
        read_table(spark, source, name).repartition(3).write.parquet(f"{landing}/{name}.parquet")
    return landing


def test_quality_stream_reads_tables_of_many_part_files(spark, source):
    landing = _tables_as_folders(spark, source)
    scores = quality_stream.run_quality_stream(spark, landing, f"{landing}/scores", f"{landing}/checkpoint", "2027-01-01")
    files = [read_table(spark, source, name).select("source_file").distinct().count() for name in ("fund_data", "company_data")]
    assert scores.count() == sum(files)


def test_quality_stream_counts_each_line_once(spark, source, deliveries):
    from pyspark.sql import functions as F

    landing = _fresh_dir()
    _land(landing, deliveries)
    _land(landing, deliveries[:3], tag="_replayed")
    wh = Warehouse.for_run(spark, "test-quality-stream")
    today = "2027-01-01"
    got = quality_stream.run_quality_stream(spark, landing, wh.path("state", "q"), wh.path("state", "cp"), today)
    expected = None
    for name, rules in (("fund_data", quality.fund_line_rules(today)), ("company_data", quality.company_line_rules(today))):
        lines = jobs.read_fund_data(spark, source) if name == "fund_data" else jobs.read_company_data(spark, source)
        flags = quality_stream.line_flags(lines, name, today)
        part = quality_stream.score_files(flags)
        expected = part if expected is None else expected.unionByName(part)
    ok, msg = rows_equal(got.collect(), expected.select(*quality_stream.SCORE_COLUMNS).collect())
    assert ok, msg
    assert got.where(F.col("rows") <= 0).count() == 0
