"""How often rows are shuffled, and how much a task must hold at once."""

import numpy as np
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from lookthrough import jobs
from lookthrough.functions import returns
from lookthrough.plans import history, staging
from lookthrough.sources import landing as landing_tables
from tests.rows import company_lines, fund_lines
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """One fund with two dates; the second company is restated and its line delivered twice."""
    folder = str(tmp_path_factory.mktemp("landing"))
    funds = [{"fund": "F", "type": kind, "date": day, "amount": 100} for kind in ("Commitment", "Valuation") for day in ("2020-03-31", "2020-06-30")]
    restated = {"fund": "F", "id": 2, "date": "2020-03-31", "amount": 7, "line": 1}
    companies = [restated, restated, restated | {"index": 2, "amount": 9, "line": 2}, {"fund": "F", "id": 3, "date": "2020-06-30", "amount": 5, "line": 3}]
    fund_lines(spark, funds).write.parquet(f"{folder}/fund_data.parquet")
    company_lines(spark, companies).write.parquet(f"{folder}/company_data.parquet")
    return folder


def shuffles(df) -> int:
    return plan_text(df).count("Exchange hashpartitioning")


def test_no_task_compares_all_lines_that_it_scans(spark, landing):
    for df in (jobs.staged_companies(spark, landing), jobs.history.company_scd2_history(jobs.staged_companies(spark, landing, dedupe=False))):
        plan = plan_text(df)
        assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning") :]


def test_more_lines_go_to_more_tasks(spark, monkeypatch):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(landing_tables.dealt_out, "__kwdefaults__", {"rows": None, "rows_per_task": 2})
    lines = company_lines(spark, [{"fund": "F", "id": i, "date": "2020-03-31", "amount": 1} for i in range(2 * partitions + 3)])
    for df, shuffled in ((landing_tables.loaded_lines(lines), 1), (history.company_scd2_history(staging.stage_companies(lines)), 2)):
        assert plan_text(df).count(f", {partitions + 2}), REPARTITION_BY_NUM") == shuffles(df) == shuffled
        assert df.count() == 2 * partitions + 3


def test_counted_lines_are_dealt_out_before_copies_are_looked_for(spark, landing):
    counted = jobs.check_equal_rowcount(spark, landing)
    dealt = [line for line in plan_text(counted).splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 2 and all("REPARTITION_BY_COL" in line for line in dealt)
    assert {(r.dataset, r.raw_rows, r.equal) for r in counted.collect()} == {("fund_data", 4, True), ("company_data", 3, True)}


def test_late_corrections_read_only_what_they_measure(spark, landing):
    late = jobs.late_corrections(spark, landing)
    assert "company_name" not in plan_text(late)
    assert sum(r["rows"] for r in late.collect()) == 7


def test_superseded_versions_are_found_in_one_shuffle_per_extract(spark, landing):
    audit = jobs.restatement_audit(spark, landing)
    assert shuffles(audit) == 2
    assert [(r.line_no, r.transaction_amount, r.current_amount) for r in audit.collect()] == [(1, 7, 9)]


def test_look_through_shuffles_valuations_once(spark, landing):
    for model in (jobs.company_nav_by_commitment_model, jobs.company_nav_implied_model):
        plan = plan_text(model(spark, landing))
        assert not any("company_id" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_year_check_groups_lines_in_one_shuffle(spark, landing):
    plan = plan_text(jobs.shifted_year_suspects(spark, landing))
    assert not any("company_id" in line or "line_no" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_a_rate_of_return_needs_few_sums(monkeypatch):
    counted, exp = [], np.exp
    monkeypatch.setattr(np, "exp", lambda x: counted.append(1) or exp(x))
    days, flows = np.arange(40) * 91, np.where(np.arange(40) < 20, -1000, 1500)
    assert returns.internal_rate_of_return(days, flows) == pytest.approx(0.0844, abs=1e-3)
    assert len(counted) <= 20


def test_merge_shuffles_only_staged_columns(spark, tmp_path, monkeypatch):
    from lookthrough.plans import merge

    lines = fund_lines(spark, [{"fund": "F", "type": "Valuation", "date": "2020-03-31", "amount": 5}])
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: plans.append(plan_text(self._df)) or write(self, path, *a, **b))
    merge.create(spark, lines, f"{tmp_path}/fact", f"{tmp_path}/nav", 2)
    fact = plans[0]
    assert "md5" in fact and "md5" not in fact[fact.index("Exchange") :]
