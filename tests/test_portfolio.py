"""Jobs over a small landing directory whose results were worked out by hand.

Fund F (size 1000) has commitments of 100 from March 2020 and another 100 from
July, so the investor owns 10 % and then 20 %.  Fund G (size 500) has a
commitment of 50: 10 %.  All names and amounts are made up for the tests.
"""

import datetime as dt

import pytest

from lookthrough import jobs
from tests.rows import company_lines, fund_lines

LATE = dt.datetime(2022, 6, 1)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    fund = lambda name, size, kind, date, amount, **more: {"fund": name, "size": size, "type": kind, "date": date, "amount": amount, **more}
    fund_lines(spark, [
        fund("F", 1000, "Commitment", "2020-03-31", 100), fund("F", 1000, "Commitment", "2020-07-01", 100),
        fund("F", 1000, "Valuation", "2020-06-30", 60), fund("F", 1000, "Call", "2020-07-15", 20),
        fund("F", 1000, "Valuation", "2020-12-31", 90),
        fund("F", 1000, "Valuation", "2020-12-31", 100, index=2, at=LATE, file="landing/test-feed/fund_data/fund_data_2.csv"),
        fund("G", 500, "Commitment", "2020-06-30", 50), fund("G", 500, "Valuation", "2020-12-31", 30),
    ]).write.parquet(f"{folder}/fund_data.parquet")
    held = lambda name, company, date, amount, **more: {"fund": name, "id": company, "date": date, "amount": amount, **more}
    company_lines(spark, [
        held("F", 7, "2019-12-31", 400), held("F", 7, "2020-06-30", 500, sector="Energy"), held("F", 1, "2020-06-30", 100),
        held("F", 7, "2020-12-31", 300), held("F", 8, "2020-12-31", 200, country="Norway"),
        held("G", 7, "2020-12-31", 300),
    ]).write.parquet(f"{folder}/company_data.parquet")
    return folder


def amounts(df, *columns):
    return sorted(tuple(float(v) if hasattr(v, "as_tuple") or isinstance(v, float) else str(v) for v in r) for r in df.select(*columns).collect())


def test_fund_nav(spark, landing):
    assert amounts(jobs.fund_nav(spark, landing), "fund_name", "report_date", "nav") == [("F", "2020-06-30", 60.0), ("F", "2020-07-15", 80.0), ("F", "2020-12-31", 100.0), ("G", "2020-12-31", 30.0)]


def test_fund_nav_as_known_before_the_restatement(spark, landing):
    known = jobs.as_known_at(spark, landing, "2022-02-01T00:00:00Z")
    assert ("F", "2020-12-31", 90.0) in amounts(known, "fund_name", "report_date", "nav")
    moved = jobs.restatement_impact(spark, landing)
    assert amounts(moved, "fund_name", "report_date", "first_reported_nav", "nav") == [("F", "2020-12-31", 90.0, 100.0)]


def test_quarter_ends_leave_out_other_days(spark, landing):
    assert {str(r.report_date) for r in jobs.quarter_end_nav(spark, landing).collect()} <= {"2020-06-30", "2020-09-30", "2020-12-31"}


def test_valuation_before_any_commitment(spark, landing):
    assert jobs.pre_commitment_rows(spark, landing).count() == 1


def test_exposures_add_each_funds_share(spark, landing):
    rows = jobs.company_exposure(spark, landing).collect()
    exposure = {(r.company_id, str(r.report_date)): float(r.exposure) for r in rows}
    assert exposure[7, "2020-06-30"] == 500 * 0.1
    assert exposure[7, "2020-12-31"] == 300 * 0.2 + 300 * 0.1
    assert exposure[8, "2020-12-31"] == 200 * 0.2
