"""Performance, ownership and holdings over small landing tables whose results were worked out by hand.

All names and amounts are made up for the tests.
"""

import datetime as dt
import random

import numpy as np
import pytest

from lookthrough import jobs
from lookthrough.functions.returns import internal_rate_of_return
from lookthrough.plans import facts, holdings, lineage
from lookthrough.sources import Warehouse
from tests.rows import company_lines, fund_lines

FILE = "landing/north/fund_data/{}.csv"
DAY = dt.datetime(2022, 1, 15)
LATER = dt.datetime(2022, 4, 15)


def save(spark, folder, funds, companies=()):
    fund_lines(spark, funds).write.parquet(f"{folder}/fund_data.parquet")
    company_lines(spark, list(companies)).write.parquet(f"{folder}/company_data.parquet")
    return str(folder)


def found(df, *columns):
    plain = lambda v: float(v) if hasattr(v, "as_tuple") else str(v) if isinstance(v, (dt.date, dt.datetime)) else v
    return sorted((tuple(plain(v) for v in r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """F: 100 called, 110 a year later after a distribution of 10; G never called; H is in the first file only."""
    row = lambda fund, kind, date, amount, **more: {"fund": fund, "type": kind, "date": date, "amount": amount, "size": 1000, "file": FILE.format(1), "at": DAY, **more}
    funds = [
        row("F", "Commitment", "2020-01-01", 200), row("F", "Call", "2020-03-31", 100), row("F", "Call", "2020-06-30", None),
        row("F", "Valuation", "2020-06-30", 105), row("F", "Distribution", "2021-02-15", -10), row("F", "Valuation", "2021-03-31", 100),
        row("F", "Valuation", "2021-03-31", 999, index=0, size=500),
        row("F", "Commitment", "2020-01-01", 250, index=2, file=FILE.format(2), at=LATER, size=2000),
        row("G", "Commitment", "2020-05-05", 50), row("G", "Valuation", "2020-12-31", 30), row("G", "Valuation", "2021-01-05", 40, file=FILE.format(2), at=LATER, sector="Venture Capital"),
        row("H", "Commitment", "2021-01-01", 10), row("H", "Call", "2021-01-01", 5), row("H", "Valuation", "2021-12-31", 10, sector=None),
        row(" f ", "Fee", "2020-01-01", 1), row(None, "Valuation", "2020-12-31", 7),
        row("K", "Valuation", "2021-12-31", 0), row("K", "Commitment", None, 10),
    ]
    for i, r in enumerate(funds, 1):
        r["line"] = i
    held = lambda fund, company, date, amount, **more: {"fund": fund, "id": company, "date": date, "amount": amount, **more}
    companies = [
        held("F", 7, "2020-06-30", 300), held("F", 8, "2020-06-30", 100), held("F", 7, "2021-03-31", 100), held("F", 9, "2021-03-31", 300),
        held("G", 7, "2020-12-31", 200), held("G", 7, "2021-03-31", 100), held("F", 7, "2020-12-31", 100), held("F", 1, "2020-12-31", 5), held("G", 1, "2020-12-31", 5),
        held("F  ", 5, "2020-06-30", 1), held("f", 5, "2020-06-30", 1), held("Q", 5, "2020-06-30", 1), held(None, 5, "2020-06-30", 1),
    ]
    return save(spark, tmp_path_factory.mktemp("performance"), funds + funds[:3], companies)


def test_fund_performance(spark, landing):
    rows = found(jobs.fund_performance(spark, landing), "fund_name", "report_date", "paid_in", "distributed", "nav", "dpi", "rvpi", "tvpi")
    assert rows[:3] == [("F", "2020-06-30", 100.0, 0.0, 105.0, 0.0, 1.05, 1.05), ("F", "2021-02-15", 100.0, 10.0, 95.0, 0.1, 0.95, 1.05), ("F", "2021-03-31", 100.0, 10.0, 100.0, 0.1, 1.0, 1.1)]
    assert ("G", "2020-12-31", 0.0, 0.0, 30.0, None, None, None) in rows and len(rows) == 7


def test_fund_irr(spark, landing):
    rates = {(f, d): r for f, d, r in found(jobs.fund_irr(spark, landing), "fund_name", "report_date", "irr")}
    assert set(rates) == {("F", "2020-06-30"), ("F", "2021-03-31"), ("G", "2020-12-31"), ("H", "2021-12-31"), ("K", "2021-12-31")}
    assert rates["F", "2020-06-30"] == pytest.approx(1.05 ** (365 / 91) - 1, abs=1e-9)
    r = rates["F", "2021-03-31"]
    assert -100 + 10 / (1 + r) ** (321 / 365) + 100 / (1 + r) == pytest.approx(0, abs=1e-7)
    assert rates["G", "2020-12-31"] is None and rates["K", "2021-12-31"] is None
    assert rates["H", "2021-12-31"] == pytest.approx(2 ** (365 / 364) - 1, abs=1e-9)


def test_rates_of_return_with_several_or_no_solutions():
    years = lambda *n: np.array(n) * 365
    polynomial = lambda *roots: np.round(1e6 * np.poly([1 + r for r in roots])).astype(int)
    assert internal_rate_of_return(years(0, 1, 2), polynomial(0.1, 0.3)) == pytest.approx(0.1, abs=1e-9)
    assert internal_rate_of_return(years(0, 1, 2, 3), -polynomial(-0.2, 0.5, 2)) == pytest.approx(-0.2, abs=1e-9)
    assert internal_rate_of_return(years(0, 1, 2), np.array([100, -240, 144])) == pytest.approx(0.2, abs=1e-6)  # it only touches 0
    assert internal_rate_of_return(years(0, 1, 2), np.array([100, -240, 145])) is None
    assert internal_rate_of_return(years(0, 1), np.array([-1, 102])) is None and internal_rate_of_return(years(0, 1), np.array([-1, 101])) == pytest.approx(100)
    assert internal_rate_of_return(years(0, 1), np.array([0, 0])) is None and internal_rate_of_return(years(0, 1), np.array([-5, 0])) is None
    assert internal_rate_of_return(years(0, 1), np.array([-5, 5])) == 0
    draw = random.Random(3)
    for _ in range(60):
        days = np.array(sorted(draw.sample(range(6000), 40)))
        flows = np.array([draw.randint(-10**9, 10**9) for _ in days])
        grid = np.linspace(np.log(0.01), np.log(101), 20_001)
        worth = (flows[:, None] * np.exp(-grid * (days - days[0])[:, None] / 365)).sum(axis=0)
        crossed = np.expm1(grid[:-1][np.sign(worth[1:]) != np.sign(worth[:-1])])
        rate = internal_rate_of_return(days, flows)
        assert (rate is None) == (len(crossed) == 0)
        assert rate is None or abs(rate) == pytest.approx(abs(crossed).min(), rel=0.02, abs=1e-3)


def test_nav_bridge_closes(spark, landing):
    rows = found(jobs.nav_bridge(spark, landing).where("fund_name = 'F'"), "quarter_end_date", "opening_nav", "calls", "distributions", "value_change", "closing_nav")
    assert rows == [("2020-06-30", None, 0.0, 0.0, None, 105.0), ("2021-03-31", 105.0, 0.0, -10.0, 5.0, 100.0)]


def test_vintage_performance(spark, landing):
    rows = found(jobs.vintage_performance(spark, landing), "vintage_year", "fund_strategy", "fund_count", "paid_in", "distributed", "nav", "pooled_tvpi", "median_tvpi")
    assert rows == [(2020, "Private Equity", 1, 100.0, 10.0, 100.0, 1.1, 1.1), (2020, "Venture Capital", 1, 0.0, 0.0, 40.0, None, None), (2021, None, 1, 5.0, 0.0, 10.0, 2.0, 2.0)]


def test_ownership(spark, landing):
    rows = found(jobs.historic_ownership(spark, landing).where("fund_name = 'F'"), "report_date", "cumulative_commitment_amount", "fund_size_then", "latest_fund_size", "ownership_then", "ownership_latest")
    assert rows == [("2020-06-30", 250.0, 1000.0, 2000.0, 0.25, 0.125), ("2021-03-31", 250.0, 1000.0, 2000.0, 0.25, 0.125)]
    now = found(jobs.fund_ownership(spark, landing), "fund_name", "fund_size", "commitment_amount", "ownership_pct", "superseded_amount")
    assert ("F", 2000.0, 250.0, 0.125, 200.0) in now and ("K", 1000.0, 10.0, 0.01, 0.0) in now and len(now) == 5


def test_silent_funds(spark, landing):
    rows = found(jobs.silent_funds(spark, landing), "fund_name", "feed", "latest_extracted_at", "missed_files", "latest_report_date", "latest_nav")
    assert rows == [("H", "north", str(DAY), 1, "2021-12-31", 10.0)]


def test_fund_name_map(spark, landing):
    rows = found(jobs.fund_name_map(spark, landing), "fund_name", "canonical_fund_name", "fund_rows", "company_rows")
    assert rows == sorted([(" f ", "F", 1, 0), ("F  ", "F", 0, 1), ("f", "F", 0, 1), ("Q", None, 0, 1)], key=str)


def test_company_nav_changes(spark, landing):
    rows = found(jobs.company_nav_changes(spark, landing), "fund_name", "company_id", "report_date", "previous_report_date", "previous_company_nav", "company_nav", "change", "status")
    assert rows == [("F", 7, "2021-03-31", "2020-06-30", 78.75, 25.0, -53.75, "held"), ("F", 8, "2021-03-31", "2020-06-30", 26.25, 0.0, -26.25, "exited"), ("F", 9, "2021-03-31", "2020-06-30", 0.0, 75.0, 75.0, "new")]


def test_mark_divergence(spark, landing):
    rows = found(jobs.mark_divergence(spark, landing), "company_id", "report_date", "fund_count", "lowest_growth", "highest_growth", "spread", "is_opposite")
    assert rows == [(7, "2021-03-31", 2, -0.5, 0.0, 0.5, False)]


def test_current_portfolio_is_a_view(spark, landing):
    jobs.current_portfolio(spark, landing)
    rows = found(spark.sql("select * from current_portfolio"), "fund_name", "company_id", "report_date", "company_nav", "portfolio_share")
    assert rows == [("F", 7, "2021-03-31", 25.0, 25 / 130), ("F", 9, "2021-03-31", 75.0, 75 / 130), ("G", 1, "2020-12-31", pytest.approx(30 * 5 / 205), pytest.approx(30 * 5 / 205 / 130)), ("G", 7, "2020-12-31", pytest.approx(30 * 200 / 205), pytest.approx(30 * 200 / 205 / 130))]


def test_fund_overlap(spark, landing):
    implied = spark.createDataFrame(
        [("A", 7, 30, 100, 3.0), ("B", 7, 50, 100, 5.0), ("C", 7, None, 100, None), ("A", 8, 20, 100, 2.0), ("B", 8, 10, 100, None), ("A", 1, 50, 100, 5.0), ("B", 1, 40, 100, 4.0), ("D", 9, 1, 0, None)],
        "fund_name string, company_id long, company_valuation long, total_company_valuation long, company_nav double",
    ).selectExpr("*", "date'2021-03-31' as report_date")
    rows = found(holdings.fund_overlap(implied), "fund_name", "other_fund_name", "common_companies", "overlap", "common_nav")
    assert rows == [("A", "B", 2, pytest.approx(0.4), 10.0), ("A", "C", 1, 0.0, 3.0), ("B", "C", 1, 0.0, 5.0)]
    assert found(jobs.fund_overlap(spark, landing), "fund_name") == []


def test_nav_lineage_adds_up_to_nav(spark, landing):
    stated = spark.createDataFrame([(FILE.format(2), "ab12")] * 2, "source_file string, sha256 string")
    lines = facts.fund_transactions(jobs.staged_funds(spark, landing))
    navs = jobs.fund_nav_model(spark, landing)
    rows = lineage.nav_lineage(navs, lines, stated)
    assert found(rows.where("fund_name = 'F'"), "report_date", "line_no", "transaction_amount") == [("2020-06-30", 4, 105.0), ("2021-02-15", 4, 105.0), ("2021-02-15", 5, -10.0), ("2021-03-31", 6, 100.0)]
    assert found(rows.where("sha256 is not null"), "fund_name", "report_date", "sha256") == [("G", "2021-01-05", "ab12")]
    total = rows.groupBy("fund_name", "report_date").agg({"transaction_amount": "sum"}).toDF("fund_name", "report_date", "nav")
    assert found(total, "fund_name", "report_date", "nav") == found(navs, "fund_name", "report_date", "nav")


def test_unfunded_commitment_by_strategy(spark, tmp_path):
    row = lambda fund, kind, date, amount, **more: {"fund": fund, "type": kind, "date": date, "amount": amount, **more}
    folder = save(spark, tmp_path, [
        row("A", "Commitment", "2020-01-10", 100), row("A", "Call", "2020-05-01", 130), row("A", "Commitment", "2020-08-01", 50),
        row("B", "Commitment", "2020-05-05", 40), row("B", "Call", "2020-05-06", None), row("C", "Call", "2020-02-02", 5, sector=None),
        row("A", "Valuation", "2020-03-31", 1), row("B", "Valuation", "2020-06-30", 1), row("B", "Valuation", "2020-12-31", 1), row("B", "Valuation", "2020-11-30", 1),
    ])
    rows = found(jobs.unfunded_commitment_by_strategy(spark, folder), "report_date", "fund_strategy", "commitment_amount", "called_amount", "unfunded_commitment", "fund_count")
    none = lambda date: (date, None, 0.0, 5.0, 0.0, 1)
    equity = [("2020-03-31", "Private Equity", 100.0, 0.0, 100.0, 1), ("2020-06-30", "Private Equity", 140.0, 130.0, 40.0, 2), ("2020-12-31", "Private Equity", 190.0, 130.0, 60.0, 2)]
    assert rows == sorted([*equity, none("2020-03-31"), none("2020-06-30"), none("2020-12-31")], key=str)


def test_nav_vintages_follow_a_late_restatement(spark, tmp_path):
    """The second run sees a file of the same day that restates the valuation."""
    wh, valuation = Warehouse(str(tmp_path / "warehouse")), {"fund": "F", "type": "Valuation", "date": "2020-06-30", "amount": 60, "at": DAY}
    first = save(spark, tmp_path / "first", [valuation, {**valuation, "date": "2020-09-30", "amount": 5}])
    second = save(spark, tmp_path / "second", [valuation, {**valuation, "amount": 70, "index": 2, "file": FILE.format(2)}])
    run = lambda folder: found(jobs.nav_vintages(spark, folder, wh), "report_date", "nav", "previous_nav")
    kept = lambda: found(wh.read(spark, "history", "fund_nav_vintages"), "report_date", "nav", "is_withdrawn")
    assert run(first) == run(first) == [("2020-06-30", 60.0, None), ("2020-09-30", 5.0, None)] and len(kept()) == 2
    assert run(second) == [("2020-06-30", 70.0, None)]
    assert kept() == [("2020-06-30", 60.0, False), ("2020-06-30", 70.0, False), ("2020-09-30", 5.0, False), ("2020-09-30", 5.0, True)]
