"""Physical plans stay on the JVM and partition every window."""

import re

import pytest

from lookthrough import jobs

LAZY_JOBS = [
    "fund_nav_model",
    "company_nav_by_commitment_model",
    "company_nav_implied_model",
    "method_comparison",
    "reconcile_nav_model",
    "company_exposure",
    "top_exposures",
    "quarterly_cashflows",
    "missing_quarter_valuations",
    "check_not_null",
    "version_jumps",
    "restatement_impact",
    "restatement_audit",
    "late_corrections",
    "fund_nav_report",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_unpartitioned_window(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"unpartitioned window: {line.strip()[:200]}"


def test_fund_nav_shuffles_are_few(spark, sf001):
    plan = plan_text(jobs.fund_nav_model(spark, sf001))
    # line de-duplication, current versions, daily activity, the per-fund window
    assert plan.count("Exchange hashpartitioning") <= 4


def test_as_of_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.as_known_at(spark, sf001))
    assert "LessThanOrEqual(extracted_at" in plan


def test_copies_and_versions_combine_before_the_shuffle(spark, sf001):
    from lookthrough.plans import facts, staging
    from lookthrough.sources import read_company_data

    lines = read_company_data(spark, sf001)
    plan = plan_text(lines)
    # copies and versions combine within a task's share of the lines, after the one shuffle: no task holds all that it scans
    assert plan.index("HashAggregate") < plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(") == plan.rindex("Exchange hashpartitioning(")
    current = plan_text(facts.current_valuations(staging.stage_companies(lines), facts.VALUATION_INPUT))
    assert "partial_max" in current


def test_company_rows_are_joined_on_fund_and_date(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(jobs.company_nav_by_commitment_model(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The outermost join brings in the company rows.
    joins = re.findall(r"(?:SortMergeJoin|ShuffledHashJoin) \[([^\]]*)\]", plan)
    assert "fund_name" in joins[0] and "transaction_date" in joins[0]


def test_versions_are_compared_without_a_second_copy_of_their_keys(spark, sf001):
    plan = plan_text(jobs.company_nav_implied_model(spark, sf001))
    compared = re.findall(r"partial_max\((?:named_)?struct\(.*?\)\)\]", plan)
    assert compared and not any("company_id" in c or c.count("source_file") > 2 for c in compared)


def test_only_keys_with_several_versions_are_looked_up(spark, sf001):
    from lookthrough.plans import facts

    plan = plan_text(facts.company_valuations(jobs.staged_companies(spark, sf001)))
    assert re.search(r"Filter \(_rows#\d+L > 1\)", plan)


def test_stored_tables_are_compressed_well(spark):
    from lookthrough.sources import Warehouse

    stored = Warehouse.for_run(spark, "test-compression").write_and_read(spark, spark.range(10), "preparation", "numbers")
    assert stored.count() == 10 and all(".zstd." in f for f in stored.inputFiles())
