"""Freshness per feed and dataset on a made-up manifest."""

import datetime as dt
import logging

from lookthrough.plans import quality
from lookthrough.sources import EXTRACT_MANIFEST_SCHEMA


def test_stale_feeds_are_flagged_and_logged(spark, caplog):
    now = dt.datetime(2024, 6, 30, 12, 0, 0)
    rows = [
        ("landing/fresh/fund_data/a.csv", "fresh", "fund_data", dt.date(2024, 6, 1), now - dt.timedelta(days=29, hours=1), 10, "0" * 64),
        ("landing/old/fund_data/b.csv", "old", "fund_data", dt.date(2024, 1, 1), now - dt.timedelta(days=150), 10, "1" * 64),
        ("landing/old/fund_data/b.csv", "old", "fund_data", dt.date(2024, 1, 1), now - dt.timedelta(days=150), 10, "1" * 64),
        ("landing/edge/company_data/c.csv", "edge", "company_data", dt.date(2024, 2, 1), now - dt.timedelta(days=120), 10, "2" * 64),
    ]
    manifest = spark.createDataFrame(rows, EXTRACT_MANIFEST_SCHEMA)
    result = {(r["feed"], r["dataset"]): (r["age_days"], r["is_stale"]) for r in quality.check_freshness(manifest, now.isoformat(), 120).collect()}
    assert result == {("fresh", "fund_data"): (29, False), ("old", "fund_data"): (150, True), ("edge", "company_data"): (120, False)}
    with caplog.at_level(logging.WARNING):
        stale = quality.alert_stale(quality.check_freshness(manifest, now.isoformat(), 120))
    assert stale == [("old", "fund_data")]
    assert "old" in caplog.text
