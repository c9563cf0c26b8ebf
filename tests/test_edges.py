"""Edge cases of the NAV, version, look-through and cleaning rules, on small
made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from lookthrough.operators import cumulative_as_of, current_versions, flag_current_version
from lookthrough.plans import analysis, dimensions, facts, nav, quality, staging
from tests.rows import BASE_TIME, company_lines, fund_lines

F1 = "Fund One"


def fund_nav_of(spark, rows):
    stg = staging.stage_funds(fund_lines(spark, [dict(fund=F1, **r) for r in rows]))
    out = nav.fund_nav(facts.current_fund_transactions(stg)).orderBy("report_date").collect()
    return [(r["report_date"].isoformat(), float(r["nav"])) for r in out]


def test_same_day_flow_counts(spark):
    assert fund_nav_of(spark, [dict(type="Valuation", date="2021-01-01", amount=100), dict(type="Call", date="2021-01-01", amount=10)]) == [
        ("2021-01-01", 110.0)
    ]


def test_flows_before_first_valuation_are_dropped(spark):
    assert fund_nav_of(spark, [dict(type="Call", date="2021-01-01", amount=10), dict(type="Valuation", date="2021-02-01", amount=100)]) == [
        ("2021-02-01", 100.0)
    ]


def test_valuation_resets_cashflows(spark):
    rows = [
        dict(type="Valuation", date="2021-01-01", amount=100),
        dict(type="Distribution", date="2021-02-01", amount=-30),
        dict(type="Valuation", date="2021-03-01", amount=90),
    ]
    assert fund_nav_of(spark, rows) == [("2021-01-01", 100.0), ("2021-02-01", 70.0), ("2021-03-01", 90.0)]


def test_zero_opens_a_period_null_does_not(spark):
    rows = [
        dict(type="Valuation", date="2021-01-01", amount=100),
        dict(type="Valuation", date="2021-02-01", amount=None),
        dict(type="Valuation", date="2021-03-01", amount=0),
    ]
    assert fund_nav_of(spark, rows) == [("2021-01-01", 100.0), ("2021-02-01", 100.0), ("2021-03-01", 0.0)]


def test_commitment_only_date_has_no_row(spark):
    rows = [dict(type="Valuation", date="2021-01-01", amount=100), dict(type="Commitment", date="2021-02-01", amount=50)]
    assert fund_nav_of(spark, rows) == [("2021-01-01", 100.0)]


def test_numeric_versions_and_ties(spark):
    assert fund_nav_of(spark, [dict(type="Valuation", date="2021-01-01", index=7, amount=100), dict(type="Valuation", date="2021-01-01", index=10, amount=90)]) == [
        ("2021-01-01", 90.0)
    ]
    later = BASE_TIME + dt.timedelta(days=1)
    tie = [
        dict(type="Valuation", date="2021-01-01", index=1, amount=100, at=later),
        dict(type="Valuation", date="2021-01-01", index=1, amount=90),
    ]
    assert fund_nav_of(spark, tie) == [("2021-01-01", 100.0)]
    null_version = [dict(type="Valuation", date="2021-01-01", index=None, amount=100, at=later), dict(type="Valuation", date="2021-01-01", index=1, amount=90)]
    assert fund_nav_of(spark, null_version) == [("2021-01-01", 90.0)]


def test_flag_marks_exactly_one_row_per_key_including_null_keys(spark):
    rows = [
        dict(fund=None, type="Call", date="2021-01-01", amount=1, line=1),
        dict(fund=None, type="Call", date="2021-01-01", amount=2, line=2),
        dict(fund=F1, type=None, date=None, amount=3, line=3),
        dict(fund=F1, type=None, date=None, amount=4, line=4),
    ]
    stg = staging.stage_funds(fund_lines(spark, rows))
    flagged = flag_current_version(stg, facts.FUND_TXN_KEY).collect()
    winners = sorted(r["line_no"] for r in flagged if r["is_latest_restatement"])
    assert winners == [2, 4]
    assert sorted(r["line_no"] for r in current_versions(stg, facts.FUND_TXN_KEY).collect()) == [2, 4]


def test_cumulative_as_of_equals_range_join(spark):
    probes = spark.createDataFrame([("a", dt.date(2021, m, 1)) for m in range(1, 7)] + [("b", dt.date(2021, 3, 1))], "k string, d date")
    events = spark.createDataFrame(
        [("a", dt.date(2021, 2, 1), Decimal("5")), ("a", dt.date(2021, 2, 1), Decimal("1")), ("a", dt.date(2021, 4, 15), None),
         ("a", dt.date(2021, 5, 1), Decimal("2")), ("a", None, Decimal("100")), ("c", dt.date(2020, 1, 1), Decimal("9"))],
        "k string, e date, amt decimal(18,2)",
    )
    got = {(r["k"], r["d"]): r["cum"] for r in cumulative_as_of(probes, events, ["k"], "d", "e", "amt", "cum").collect()}
    brute = {}
    for p in probes.collect():
        brute[(p["k"], p["d"])] = sum(
            (e["amt"] or 0) for e in events.collect() if e["k"] == p["k"] and e["e"] is not None and e["e"] <= p["d"]
        )
    assert got == brute


def test_stepped_and_restated_commitments(spark):
    funds = [
        dict(fund=F1, type="Commitment", date="2021-02-01", amount=100, size=1000),
        dict(fund=F1, type="Commitment", date="2021-03-01", index=1, amount=20, size=1000),
        dict(fund=F1, type="Commitment", date="2021-03-01", index=2, amount=50, size=1000),
    ]
    comps = [dict(fund=F1, id=5, date=d, amount=1000) for d in ("2021-01-01", "2021-02-01", "2021-03-01")]
    stg_f = staging.stage_funds(fund_lines(spark, funds))
    stg_c = staging.stage_companies(company_lines(spark, comps))
    m1 = nav.company_nav_by_commitment(facts.current_valuations(stg_c), facts.current_fund_transactions(stg_f), dimensions.fund_dimension(stg_f))
    got = [(r["report_date"].isoformat(), r["ownership_pct"], r["is_pre_commitment_valuation"]) for r in m1.orderBy("report_date").collect()]
    assert got == [("2021-01-01", 0.0, True), ("2021-02-01", 0.1, False), ("2021-03-01", 0.15, False)]
    dim = dimensions.fund_dimension(stg_f).collect()[0]
    assert dim["ownership_pct"] == pytest.approx(0.17)


def test_zero_denominators_give_null(spark):
    funds = [dict(fund=F1, type="Commitment", date="2021-01-01", amount=10, size=0), dict(fund=F1, type="Valuation", date="2021-01-01", amount=5, size=0)]
    comps = [dict(fund=F1, id=1, date="2021-01-01", amount=0), dict(fund=F1, id=2, date="2021-01-01", amount=0)]
    stg_f = staging.stage_funds(fund_lines(spark, funds))
    cur_v = facts.current_valuations(staging.stage_companies(company_lines(spark, comps)))
    cur_f = facts.current_fund_transactions(stg_f)
    m1 = nav.company_nav_by_commitment(cur_v, cur_f, dimensions.fund_dimension(stg_f)).collect()
    assert all(r["ownership_pct"] is None and r["company_nav"] is None for r in m1)
    m2 = nav.company_nav_implied(cur_v, nav.fund_nav(cur_f)).collect()
    assert len(m2) == 2 and all(r["ownership_pct"] is None and r["company_nav"] is None for r in m2)


def test_conflicting_fund_attributes_fan_out(spark):
    funds = [
        dict(fund=F1, type="Commitment", date="2021-01-01", amount=10, size=100, line=1),
        dict(fund=F1, type="Valuation", date="2021-01-01", amount=5, size=200, line=2),
    ]
    stg_f = staging.stage_funds(fund_lines(spark, funds))
    dim = dimensions.fund_dimension(stg_f)
    assert dim.count() == 2
    assert quality.check_unique(dim, dimensions.company_dimension(staging.stage_companies(company_lines(spark, [dict(fund=F1, id=3, date="2021-01-01", amount=1)])))).count() == 1
    cur_v = facts.current_valuations(staging.stage_companies(company_lines(spark, [dict(fund=F1, id=3, date="2021-01-01", amount=1)])))
    assert nav.company_nav_by_commitment(cur_v, facts.current_fund_transactions(stg_f), dim).count() == 2


def test_cleaning_rules(spark):
    funds = fund_lines(spark, [dict(fund=F1, type="Call", date="2021-01-01", amount=1, country=c, region=" Europe ") for c in (" usa ", "N/A", "", "U.S.", None)])
    got = [r["country"] for r in staging.stage_funds(funds).orderBy("line_no").collect()]
    assert got == ["United States", "N/A", "", "U.S.", None]
    comps = company_lines(
        spark,
        [dict(fund=F1, id=2, date="2021-01-01", amount=a, country=c, sector=s, region=g)
         for a, c, s, g in [(10.50, "USA", "N/A", " "), (-10.50, " usa ", "", "N/A"), (10.49, "N/A", " Tech ", " Nordics "), (1, "", None, None)]],
    )
    rows = staging.stage_companies(comps).orderBy("line_no").collect()
    assert [r["transaction_amount"] for r in rows] == [Decimal(11), Decimal(-11), Decimal(10), Decimal(1)]
    assert [r["country"] for r in rows] == ["United States", "usa", None, None]
    assert [r["sector"] for r in rows] == [None, "", "Tech", None]
    assert [r["region"] for r in rows] == [None, None, "Nordics", None]


def test_date_bounds(spark):
    today = dt.date(2024, 5, 1)
    dates = [None, dt.date(1989, 12, 31), dt.date(1990, 1, 1), today + dt.timedelta(days=1), today + dt.timedelta(days=2)]
    funds = staging.stage_funds(fund_lines(spark, [dict(fund=F1, type="Call", date=d, amount=1) for d in dates]))
    comps = staging.stage_companies(company_lines(spark, [dict(fund=F1, id=2, date="2021-01-01", amount=1)]))
    bad = sorted(r["line_no"] for r in quality.check_date_range(funds, comps, today).collect())
    assert bad == [1, 2, 5]


def test_comparison_tolerance(spark):
    schema = "fund_name string, company_id long, report_date date, company_name string, company_valuation decimal(18,0), ownership_pct double, company_nav double"
    d = dt.date(2021, 1, 1)
    m1 = spark.createDataFrame([(F1, 1, d, "x", Decimal(1), 0.1, 100.0), (F1, 2, d, "y", Decimal(1), 0.1, 100.0), (F1, 3, d, "z", Decimal(1), 0.1, None)], schema)
    m2 = spark.createDataFrame([(F1, 1, d, "x", Decimal(1), 0.1, 100.005), (F1, 2, d, "y", Decimal(1), 0.1, 100.006), (F1, 3, d, "z", Decimal(1), 0.1, 5.0)], schema)
    got = {r["company_name"]: r["comparison"] for r in analysis.method_comparison(m1, m2).collect()}
    assert got == {"x": "agrees", "y": "differs", "z": "differs"}
    order = [r["company_name"] for r in analysis.method_comparison(m1, m2).collect()]
    assert order == ["y", "x", "z"]


def test_check_failures_are_found(spark):
    funds = fund_lines(
        spark,
        [
            dict(fund=F1, type="Distribution", date="2021-01-01", amount=5),
            dict(fund=F1, type="Call", date="2021-01-01", amount=-5, size=0),
            dict(fund=None, type="Fee", date="2021-01-01", amount=None),
        ],
    )
    stg = staging.stage_funds(funds)
    rules = sorted((r["line_no"], r["rule"]) for r in quality.check_business_rules(stg).collect())
    assert rules == [(1, "distribution_not_negative"), (2, "call_not_positive"), (2, "zero_fund_size")]
    reasons = {r["line_no"]: r["reasons"] for r in quality.quarantined(quality.with_reasons(funds, quality.fund_line_rules("2024-01-01"))).collect()}
    assert reasons == {3: ["bad_type", "null_fund_name", "null_transaction_amount"]}
    comps = company_lines(spark, [dict(fund=F1, id=7, name="Acme", date="2021-01-01", amount=1), dict(fund="Nobody", id=7, name="ACME", date="2021-01-01", amount=1)])
    stg_c = staging.stage_companies(comps)
    names = quality.check_one_name_per_id(stg_c).collect()
    assert [(r["company_id"], r["name_count"], r["names"]) for r in names] == [(7, 2, ["ACME", "Acme"])]
    orphans = quality.check_relationship(stg_c, dimensions.fund_dimension(stg)).collect()
    assert [(r["fund_name"], r["rows"]) for r in orphans] == [("Nobody", 1)]


def test_strategy_nav_uses_each_fund_current_strategy(spark):
    from lookthrough.plans import history

    later = BASE_TIME + dt.timedelta(days=40)
    rows = [
        dict(fund="F1", type="Valuation", date="2021-03-31", amount=100, sector="Venture Capital", line=1),
        dict(fund="F1", type="Valuation", date="2021-06-30", amount=110, sector="Private Equity", at=later, line=2),
        dict(fund="F2", type="Valuation", date="2021-03-31", amount=50, sector="Private Equity", line=3),
        dict(fund="F2", type="Call", date="2021-04-15", amount=5, sector="Private Equity", line=4),
    ]
    stg = staging.stage_funds(fund_lines(spark, rows))
    fn = nav.fund_nav(facts.current_fund_transactions(stg))
    got = sorted((r["report_date"].isoformat(), r["fund_strategy"], float(r["total_nav"]), r["fund_count"]) for r in analysis.strategy_nav(fn, history.fund_scd2_history(stg)).collect())
    assert got == [("2021-03-31", "Private Equity", 150.0, 2), ("2021-06-30", "Private Equity", 110.0, 1)]
