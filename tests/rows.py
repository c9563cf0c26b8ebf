"""Builders of small landing tables for tests.

All fund, company and file names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lookthrough.sources import COMPANY_DATA_SCHEMA, FUND_DATA_SCHEMA

BASE_TIME = dt.datetime(2022, 1, 15, 12, 0, 0)


def _d(v):
    return None if v is None else Decimal(str(v))


def _date(v):
    return None if v is None else dt.date.fromisoformat(v) if isinstance(v, str) else v


def fund_lines(spark, rows):
    """rows: dicts with fund, type, date, amount and optional index, size,
    sector, country, region, file, line, at (extracted_at)."""
    out = []
    for i, r in enumerate(rows, start=1):
        out.append(
            (
                r.get("file", "landing/test-feed/fund_data/fund_data_1.csv"),
                r.get("line", i),
                r.get("at", BASE_TIME),
                r.get("fund"),
                _d(r.get("size", 1_000_000_000)),
                r.get("type"),
                _d(r.get("index", 1)),
                _date(r.get("date")),
                _d(r.get("amount")),
                r.get("sector", "Private Equity"),
                r.get("country", "Sweden"),
                r.get("region", "Europe"),
            )
        )
    return spark.createDataFrame(out, FUND_DATA_SCHEMA)


def company_lines(spark, rows):
    """rows: dicts with fund, id, date, amount and optional name, type, index,
    sector, country, region, file, line, at."""
    out = []
    for i, r in enumerate(rows, start=1):
        cid = r.get("id")
        out.append(
            (
                r.get("file", "landing/test-feed/company_data/company_data_1.csv"),
                r.get("line", i),
                r.get("at", BASE_TIME),
                r.get("fund"),
                cid,
                r.get("name", "Other Assets" if cid == 1 else f"Company {cid}"),
                r.get("type", "Valuation"),
                _d(r.get("index", 1)),
                _date(r.get("date")),
                _d(r.get("amount")),
                r.get("sector", "Industrials"),
                r.get("country", "Sweden"),
                r.get("region", "Europe"),
            )
        )
    return spark.createDataFrame(out, COMPANY_DATA_SCHEMA)
