"""Estimated NAV, expected cashflows and the causes of breaks, over small tables worked out by hand.

All names and amounts are made up for the tests.
"""

import datetime as dt

from lookthrough import jobs
from tests.test_performance import found, save


def row(fund, kind, date, amount, **more):
    return {"fund": fund, "type": kind, "date": date, "amount": amount, "size": 1000, **more}


def test_estimated_nav(spark, tmp_path):
    """The funds grow by a tenth in each quarter that two reports can show; nobody shows the later ones."""
    folder = save(spark, tmp_path, [
        row("A", "Valuation", "2020-03-31", 100), row("A", "Valuation", "2020-06-30", 110), row("A", "Call", "2020-09-30", 5), row("A", "Valuation", "2020-12-31", 130),
        row("B", "Valuation", "2020-03-31", 100), row("B", "Call", "2020-05-01", 10), row("B", "Valuation", "2020-06-30", 120), row("B", "Valuation", "2020-09-30", 132),
        row("B", "Valuation", "2021-06-30", 999), row("C", "Valuation", "2020-05-31", 70), row(None, "Valuation", "2020-06-30", 7),
    ])
    result = jobs.estimated_nav(spark, folder, dt.date(2021, 3, 31), reach=2)
    rows = [(f, d, round(nav, 6), e, n) for f, d, nav, e, n in found(result, "fund_name", "report_date", "nav", "is_estimated", "quarters_since_report")]
    assert rows == [
        ("A", "2020-03-31", 100, False, 0), ("A", "2020-06-30", 110, False, 0), ("A", "2020-09-30", 126, True, 1), ("A", "2020-12-31", 130, False, 0), ("A", "2021-03-31", 130, True, 1),
        ("B", "2020-03-31", 100, False, 0), ("B", "2020-06-30", 120, False, 0), ("B", "2020-09-30", 132, False, 0), ("B", "2020-12-31", 132, True, 1), ("B", "2021-03-31", 132, True, 2),
    ]


def test_cashflow_forecast(spark, tmp_path):
    """O is the oldest fund, so nothing tells its future; W has little left to call."""
    folder = save(spark, tmp_path, [
        row("O", "Commitment", "2020-01-10", 100), row("O", "Call", "2020-02-01", 30), row("O", "Call", "2020-05-01", 20), row("O", "Call", "2020-08-01", 50), row("O", "Distribution", "2020-09-01", -10),
        row("Y", "Commitment", "2020-08-01", 100), row("Y", "Call", "2020-08-02", 10), row("Y", "Call", "2021-01-01", 90), row("Y", "Distribution", "2020-12-01", None),
        row("W", "Commitment", "2020-10-01", 100), row("W", "Call", "2020-12-31", 95),
        row("Z", "Call", "2019-01-01", 5), row("N", "Commitment", "1980-01-01", 100), row(None, "Commitment", "2020-01-01", 100), row("M", "Commitment", None, 100),
    ])
    rows = found(jobs.cashflow_forecast(spark, folder, dt.date(2020, 12, 31), horizon=2), "fund_name", "quarter_end_date", "expected_calls", "expected_distributions")
    assert rows == [
        ("O", "2021-03-31", None, None), ("O", "2021-06-30", None, None), ("W", "2021-03-31", 5.0, 0.0), ("W", "2021-06-30", 0.0, -10.0), ("Y", "2021-03-31", 50.0, -10.0), ("Y", "2021-06-30", 0.0, 0.0),
    ]


def test_break_causes(spark, tmp_path):
    funds = [
        row("A", "Commitment", "2020-01-01", 100), row("A", "Valuation", "2020-03-31", 100),
        row("A", "Valuation", "2020-06-30", 100), row("A", "Call", "2020-06-30", 20),
        row("A", "Valuation", "2020-09-30", 150, index=3), row("A", "Valuation", "2020-09-30", 100, index=2), row("A", "Valuation", "2020-09-30", 170, index=1),
        row("A", "Valuation", "2020-12-31", 100), row("A", "Valuation", "2021-03-31", 107),
        row("R", "Commitment", "2020-01-01", 100), row("R", "Valuation", "2020-03-31", 100, sector="Venture Capital"),
        row("S", "Commitment", "2020-01-01", 100, at=dt.datetime(2022, 4, 15)), row("S", "Valuation", "2020-03-31", 200, size=500),
    ]
    held = lambda fund, date, *amounts: [{"fund": fund, "id": i, "date": date, "amount": a} for i, a in enumerate(amounts, 7) if a]
    dates = ("2020-03-31", "2020-06-30", "2020-09-30", "2021-03-31")
    companies = [c for date in dates for c in held("A", date, 600, 400)] + held("A", "2020-12-31", 600) + held("R", dates[0], 1000) + held("S", dates[0], 1000)
    rows = found(jobs.break_causes(spark, save(spark, tmp_path, funds + funds[-3:], companies)), "fund_name", "report_date", "residual", "likely_cause", "remaining_residual")
    assert rows == [
        ("A", "2020-06-30", -20.0, "same_day_cashflow", 0.0), ("A", "2020-09-30", -50.0, "restated_valuation", 0.0), ("A", "2020-12-31", -40.0, "missing_company", 0.0),
        ("A", "2021-03-31", -7.0, None, None), ("R", "2020-03-31", 100.0, "repeated_attributes", 0.0), ("S", "2020-03-31", 100.0, "fund_size", 0.0),
    ]


def test_estimates_of_empty_tables(spark, tmp_path):
    folder = save(spark, tmp_path, [])
    assert [job(spark, folder).count() for job in (jobs.estimated_nav, jobs.cashflow_forecast, jobs.break_causes)] == [0, 0, 0]
