"""Landing reads, layered storage and SQL views."""

import pytest

from lookthrough.sources import Warehouse, publish_view, read_fund_data
from tests.rows import fund_lines


def test_replayed_lines_count_once(spark, sf001):
    raw = read_fund_data(spark, sf001, dedupe=False)
    lines = read_fund_data(spark, sf001)
    assert lines.count() == raw.select("source_file", "line_no").distinct().count()


def test_warehouse_writes_once_and_views_publish(spark):
    wh = Warehouse.for_run(spark, "test-sources")
    df = fund_lines(spark, [dict(fund="F1", type="Call", date="2021-01-01", amount=1)])
    stored = wh.write_and_read(spark, df, "preparation", "lines")
    assert stored.count() == 1
    with pytest.raises(Exception):
        wh.write(df, "preparation", "lines")
    with pytest.raises(ValueError):
        wh.path("nowhere", "lines")
    publish_view(stored, "test_landing_lines")
    assert spark.sql("SELECT count(*) AS n FROM test_landing_lines").collect()[0]["n"] == 1


def test_no_shuffle_files_stay_when_a_table_is_stored(spark):
    import time

    from lookthrough.sources import Warehouse

    def shuffle_files() -> set[str]:
        found = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return {f for f in found.mkString("|").split("|") if "/shuffle_" in f}

    before = shuffle_files()
    Warehouse.for_run(spark, "test-shuffles").write(spark.range(1000).distinct(), "preparation", "numbers")
    until = time.time() + 10
    while (left := shuffle_files() - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
