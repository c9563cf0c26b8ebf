"""Vintage history against a brute-force replay of every extract day, on
made-up rows: a late correction, a restated NULL valuation that removes rows
and a later version that brings them back, a second fund, a replayed file."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lookthrough.functions import end_of_utc_day
from lookthrough import jobs
from lookthrough.plans import facts, history, nav, staging
from lookthrough.sources import Warehouse
from lookthrough.sources import loaded_lines
from tests.rows import fund_lines

DAY = dt.datetime(2021, 1, 10, 8, 0, 0)


def at(days):
    return DAY + dt.timedelta(days=days)


ROWS = [
    dict(fund="F1", type="Valuation", date="2020-12-31", amount=100, at=at(0), file="f/a", line=1),
    dict(fund="F1", type="Call", date="2021-01-05", amount=10, at=at(0), file="f/a", line=2),
    dict(fund="F2", type="Valuation", date="2020-12-31", amount=50, at=at(0), file="f/a", line=3),
    dict(fund="F1", type="Valuation", date="2021-03-31", amount=130, at=at(90), file="f/b", line=1),
    dict(fund="F1", type="Call", date="2021-01-05", index=2, amount=15, at=at(95), file="f/c", line=1),
    dict(fund="F1", type="Valuation", date="2020-12-31", index=2, amount=None, at=at(100), file="f/d", line=1),
    dict(fund="F2", type="Distribution", date="2021-02-01", amount=-5, at=at(100), file="f/d", line=2),
    dict(fund="F1", type="Valuation", date="2020-12-31", index=3, amount=120, at=at(120), file="f/e", line=1),
    dict(fund="F1", type="Call", date="2021-04-02", amount=7, at=at(120), file="f/e", line=2),
    # A replayed copy of file f/c.
    dict(fund="F1", type="Call", date="2021-01-05", index=2, amount=15, at=at(95), file="f/c", line=1),
]


def brute_force(spark, raw):
    days = sorted({r["extracted_at"].date() for r in raw.select("extracted_at").collect()})
    views, out = {}, []
    for day in days:
        as_of = spark.range(1).select(end_of_utc_day(F.lit(day)).alias("t")).collect()[0]["t"]
        lines = loaded_lines(raw.where(raw["extracted_at"] <= as_of))
        view = {(r["fund_name"], r["report_date"]): r["nav"] for r in nav.fund_nav(facts.current_fund_transactions(staging.stage_funds(lines))).collect()}
        views[day] = view
    prev = {}
    for day in days:
        cur = views[day]
        for key in set(cur) | set(prev):
            if cur.get(key) != prev.get(key):
                out.append((day, key[0], key[1], cur.get(key), prev.get(key)))
        prev = cur
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def raw(spark):
    return fund_lines(spark, ROWS)


def test_nav_vintages_equal_day_by_day_replay(spark, raw):
    views = history.fund_nav_vintage_views(staging.stage_funds(loaded_lines(raw)))
    got = sorted(
        ((r["vintage_date"], r["fund_name"], r["report_date"], r["nav"], r["previous_nav"]) for r in history.nav_vintages(views).collect()),
        key=str,
    )
    expected = brute_force(spark, raw)
    assert got == expected
    assert any(r[3] is None for r in got), "the fixture should make a row vanish"


def test_restatement_impact_against_first_and_final_views(spark, raw):
    views = history.fund_nav_vintage_views(staging.stage_funds(loaded_lines(raw)))
    got = {(r["fund_name"], r["report_date"]): (r["first_reported_nav"], r["nav"]) for r in history.restatement_impact(views).collect()}
    changes = brute_force(spark, raw)
    first, final = {}, {}
    for day, fund, date, now, _ in changes:
        if now is not None and (fund, date) not in first:
            first[(fund, date)] = now
        final[(fund, date)] = now
    expected = {k: (first[k], v) for k, v in final.items() if v is not None and k in first and v != first[k]}
    assert got == expected


def test_history_tables_grow_only_by_what_is_new(spark, sf001, tmp_path):
    wh = Warehouse(str(tmp_path))
    first = sorted(map(tuple, jobs.nav_vintages(spark, sf001, wh).collect()), key=str)
    again = sorted(map(tuple, jobs.nav_vintages(spark, sf001, wh).collect()), key=str)
    assert first == again and len({r[:3] for r in first}) == len(first)
    jobs.reconcile_nav(spark, sf001, warehouse=wh)
    jobs.reconcile_nav(spark, sf001, warehouse=wh)
    assert wh.read(spark, "history", "nav_reconciliation").select("run_at").distinct().count() == 2
