"""A reconstructed three-fund portfolio whose published figures are known:
sixteen fund NAVs, both look-through methods, their comparison and the
reconciliation of method 1 to fund NAV.  Fund and company names are made up."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lookthrough.operators import current_versions
from lookthrough.plans import analysis, dimensions, facts, nav, staging
from tests.rows import company_lines, fund_lines

A, B, C = "Fund A", "Fund B", "Fund C"
SIZES = {A: 970_000_000, B: 250_000_000, C: 50_000_000}

FUND_ROWS = [
    (A, "Commitment", "2020-12-31", 1, 9_700_000),
    (A, "Valuation", "2020-12-31", 1, 8_000_000),
    (A, "Valuation", "2020-12-31", 2, 8_500_000),
    (A, "Valuation", "2021-03-31", 1, 9_000_000),
    (A, "Valuation", "2021-06-30", 1, 9_800_000),
    (A, "Call", "2021-07-15", 1, 1_000_000),
    (A, "Distribution", "2021-08-11", 1, -300_000),
    (A, "Valuation", "2021-09-30", 1, 11_000_000),
    (A, "Valuation", "2021-12-31", 1, 12_000_000),
    (B, "Commitment", "2020-12-31", 1, 12_500_000),
    (B, "Valuation", "2020-12-31", 1, 10_000_000),
    (B, "Valuation", "2021-03-31", 1, 11_000_000),
    (B, "Valuation", "2021-06-30", 1, 12_000_000),
    (B, "Distribution", "2021-07-01", 1, -1_000_000),
    (B, "Valuation", "2021-09-30", 1, 12_000_000),
    (B, "Valuation", "2021-12-31", 1, 13_500_000),
    (B, "Valuation", "2021-12-31", 7, 13_000_000),
    (C, "Commitment", "2020-12-31", 1, 50_000_000),
    (C, "Valuation", "2020-12-31", 1, 50_000_000),
    (C, "Valuation", "2021-06-30", 1, 70_000_000),
    (C, "Valuation", "2021-12-31", 1, 70_500_000),
    (C, "Valuation", "2021-12-31", 1.000021, 71_000_000),
]

EXPECTED_NAV = {
    (A, "2020-12-31"): 8_500_000, (A, "2021-03-31"): 9_000_000, (A, "2021-06-30"): 9_800_000,
    (A, "2021-07-15"): 10_800_000, (A, "2021-08-11"): 10_500_000, (A, "2021-09-30"): 11_000_000,
    (A, "2021-12-31"): 12_000_000, (B, "2020-12-31"): 10_000_000, (B, "2021-03-31"): 11_000_000,
    (B, "2021-06-30"): 12_000_000, (B, "2021-07-01"): 11_000_000, (B, "2021-09-30"): 12_000_000,
    (B, "2021-12-31"): 13_000_000, (C, "2020-12-31"): 50_000_000, (C, "2021-06-30"): 70_000_000,
    (C, "2021-12-31"): 71_000_000,
}

# Company gross values in millions per (fund, company id), by date.
DATES = ["2020-06-30", "2020-12-31", "2021-03-31", "2021-06-30", "2021-09-30", "2021-12-31"]
PANEL = {
    (A, 101): [None, 150, 160, 175, 200, 220],
    (A, 102): [None, 120, 130, 140, 150, 170],
    (A, 103): [None, 110, 115, 125, 140, 150],
    (A, 104): [None, 130, 135, 150, 170, 180],
    (A, 105): [None, 100, 105, 110, 125, 140],
    (A, 916): [None, 200, 210, 230, 260, 280],
    (A, 1): [None, 40, 45, 50, 55, 60],
    (B, 201): [None, 15, 18, 20, 20, 22],
    (B, 202): [None, 17, 20, 22, 22, 24],
    (B, 916): [None, 155, 180, 192, 192, 207],
    (B, 1): [None, 5, 6, 6, 6, 7],
    (C, 301): [66, 47, None, None, None, 67],
    (C, 1): [4, 3, None, None, None, 4],
}


@pytest.fixture(scope="module")
def models(spark):
    country = {A: "USA", B: "France", C: "Sweden"}
    raw_f = fund_lines(
        spark,
        [dict(fund=f, type=t, date=d, index=i, amount=a, size=SIZES[f], country=country[f]) for f, t, d, i, a in FUND_ROWS],
    )
    comp = []
    for (fund, cid), values in PANEL.items():
        for d, v in zip(DATES, values):
            if v is not None:
                comp.append(dict(fund=fund, id=cid, date=d, amount=v * 1_000_000))
    raw_c = company_lines(spark, comp)
    stg_f, stg_c = staging.stage_funds(raw_f), staging.stage_companies(raw_c)
    cur_f = facts.current_fund_transactions(stg_f)
    cur_v = facts.current_valuations(stg_c)
    funds = dimensions.fund_dimension(stg_f)
    fn = nav.fund_nav(cur_f)
    m1 = nav.company_nav_by_commitment(cur_v, cur_f, funds)
    m2 = nav.company_nav_implied(cur_v, fn)
    return dict(stg_f=stg_f, stg_c=stg_c, funds=funds, fn=fn, m1=m1, m2=m2)


def test_row_counts(models):
    assert models["funds"].count() == 3
    assert dimensions.company_dimension(models["stg_c"]).count() == 10
    assert facts.fund_transactions(models["stg_f"]).count() == 22
    assert facts.company_valuations(models["stg_c"]).count() == 61
    dates = dimensions.date_dimension(models["stg_f"], models["stg_c"])
    assert dates.count() == 731


def test_fund_nav_matches_published_values(models):
    got = {(r["fund_name"], r["report_date"].isoformat()): r["nav"] for r in models["fn"].collect()}
    assert got == {k: Decimal(v).quantize(Decimal("0.01")) for k, v in EXPECTED_NAV.items()}


def test_latest_ownership(models):
    got = {r["fund_name"]: r["ownership_pct"] for r in models["funds"].collect()}
    assert got == pytest.approx({A: 0.01, B: 0.05, C: 1.0})


def test_method_1_values(models):
    m1 = {(r["fund_name"], r["company_id"], r["report_date"].isoformat()): r for r in models["m1"].collect()}
    assert len(m1) == 61
    assert m1[(A, 101, "2020-12-31")]["company_nav"] == pytest.approx(1_500_000)
    for cid, value in [(201, 750_000), (1, 250_000), (202, 850_000), (916, 7_750_000)]:
        assert m1[(B, cid, "2020-12-31")]["company_nav"] == pytest.approx(value)
    flagged = [k for k, r in m1.items() if r["is_pre_commitment_valuation"]]
    assert sorted(flagged) == [(C, 1, "2020-06-30"), (C, 301, "2020-06-30")]
    assert all(m1[k]["company_nav"] == 0 for k in flagged)


def test_method_2_values(models):
    m2 = {(r["fund_name"], r["company_id"], r["report_date"].isoformat()): r for r in models["m2"].collect()}
    assert len(m2) == 59
    assert round(m2[(B, 1, "2020-12-31")]["ownership_pct"] * 100, 3) == 5.208
    assert round(m2[(B, 1, "2021-03-31")]["ownership_pct"] * 100, 3) == 4.911
    for cid, value in [(201, 781_250), (1, 260_417), (202, 885_417), (916, 8_072_917)]:
        assert round(m2[(B, cid, "2020-12-31")]["company_nav"]) == value
    assert (C, 301, "2020-06-30") not in m2


def test_method_2_sums_to_fund_nav(models):
    sums = models["m2"].groupBy("fund_name", "report_date").agg(F.sum("company_nav").alias("s"), F.first("fund_nav").alias("n"))
    for r in sums.collect():
        assert r["s"] == pytest.approx(float(r["n"]), abs=1e-6)


def test_comparison_verdicts(models):
    cmp = analysis.method_comparison(models["m1"], models["m2"])
    counts = {r["comparison"]: r["count"] for r in cmp.groupBy("comparison").count().collect()}
    assert counts == {"agrees": 51, "differs": 8, "method 1 only - no fund NAV on this date": 2}
    first = cmp.limit(2).collect()
    assert {r["comparison"] for r in first} == {"method 1 only - no fund NAV on this date"}
    summary = {r["label"]: (r["rows"], r["fund_dates"]) for r in analysis.comparison_summary(cmp, models["m1"], models["m2"]).collect()}
    assert summary["method_1"] == (61, 13)
    assert summary["method_2"] == (59, 12)


def test_reconciliation(models):
    recon = analysis.reconcile_nav(models["m1"], models["fn"]).collect()
    status = {}
    for r in recon:
        status[r["status"]] = status.get(r["status"], 0) + 1
    assert status == {"ties": 10, "breaks": 2, "no_fund_nav": 1}
    breaks = sorted(round(r["residual"]) for r in recon if r["status"] == "breaks")
    assert breaks == [-400_000, 200_000]


def test_restated_versions_count(models):
    restated = (
        models["stg_f"].where(F.col("transaction_type") == "Valuation")
        .groupBy("fund_name", "transaction_date").count().where("count > 1").count()
    )
    assert restated == 3
    assert current_versions(models["stg_f"], facts.FUND_TXN_KEY).count() == 19
