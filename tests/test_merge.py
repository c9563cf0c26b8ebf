"""Incremental merge on made-up rows: a correction that removes every NAV row
of a fund, a replayed batch, and equality with a one-shot build."""

import datetime as dt

import pytest

from lookthrough.plans import facts, merge, nav, staging
from lookthrough.sources import Warehouse, loaded_lines
from tests.rows import BASE_TIME, fund_lines

FIRST = [
    dict(fund="F1", type="Valuation", date="2021-03-31", amount=100, file="f/1", line=1),
    dict(fund="F1", type="Call", date="2021-04-10", amount=10, file="f/1", line=2),
    dict(fund="F2", type="Valuation", date="2021-03-31", amount=50, file="f/1", line=3),
]
LATER = [
    dict(fund="F1", type="Valuation", date="2021-03-31", index=2, amount=None, file="f/2", line=1, at=BASE_TIME + dt.timedelta(days=30)),
    dict(fund="F2", type="Call", date="2021-04-01", amount=5, file="f/2", line=2, at=BASE_TIME + dt.timedelta(days=30)),
]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_removes_vanished_nav_rows_and_is_idempotent(spark):
    wh = Warehouse.for_run(spark, "test-merge")
    fact, navp = wh.path("presentation", "fact"), wh.path("presentation", "nav")
    merge.create(spark, fund_lines(spark, FIRST), fact, navp, buckets=4)
    assert {r["fund_name"] for r in merge.read_nav(spark, navp).collect()} == {"F1", "F2"}
    touched = merge.merge(spark, fund_lines(spark, LATER), fact, navp, buckets=4)
    assert touched
    assert merge.merge(spark, fund_lines(spark, LATER), fact, navp, buckets=4) == []
    everything = staging.stage_funds(loaded_lines(fund_lines(spark, FIRST + LATER)))
    assert rows_of(merge.read_fact(spark, fact)) == rows_of(facts.fund_transactions(everything))
    expected_nav = nav.fund_nav(facts.current_fund_transactions(everything))
    assert rows_of(merge.read_nav(spark, navp)) == rows_of(expected_nav)
    assert "F1" not in {r["fund_name"] for r in merge.read_nav(spark, navp).collect()}


@pytest.mark.parametrize("step", ["fact rows written, not yet listed", "fact complete, NAV not begun", "NAV rows written, not yet listed"])
def test_repeating_an_interrupted_merge_completes_it(spark, monkeypatch, step):
    wh = Warehouse.for_run(spark, "test-merge-retry")
    fact, navp = wh.path("presentation", "fact"), wh.path("presentation", "nav")
    merge.create(spark, fund_lines(spark, FIRST), fact, navp, buckets=4)
    listed = merge._write_touched

    def stop(*_):
        raise InterruptedError

    def list_unless(path):
        return lambda spark, at, *rest: stop() if at == path else listed(spark, at, *rest)

    with monkeypatch.context() as patch:
        if step.startswith("fact complete"):
            patch.setattr(merge, "_nav_rows", stop)
        else:
            patch.setattr(merge, "_write_touched", list_unless(fact if step.startswith("fact") else navp))
        with pytest.raises(InterruptedError):
            merge.merge(spark, fund_lines(spark, LATER), fact, navp, buckets=4)
    assert merge.merge(spark, fund_lines(spark, LATER), fact, navp, buckets=4)
    assert merge.merge(spark, fund_lines(spark, LATER), fact, navp, buckets=4) == []
    everything = staging.stage_funds(loaded_lines(fund_lines(spark, FIRST + LATER)))
    assert rows_of(merge.read_fact(spark, fact)) == rows_of(facts.fund_transactions(everything))
    assert rows_of(merge.read_nav(spark, navp)) == rows_of(nav.fund_nav(facts.current_fund_transactions(everything)))
