"""Job entry points: one function per job, each taking (spark, source_dir).

``source_dir`` is a landing directory holding ``fund_data.parquet``,
``company_data.parquet`` and ``extract_manifest.parquet``.  Jobs whose
output is a stored model write it to its layer under a fresh run folder of
the shared work root (see ``sources.layers``) and return the stored table;
the others return a lazy DataFrame for the caller to act on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookthrough.plans import analysis, breaks, build, coverage, dimensions, estimates, facts, history, holdings, lineage, nav, ownership, performance, quality, reports, staging, suite
from lookthrough.sources import Warehouse, loaded_lines, publish_view, read_company_data, read_fund_data, read_manifest


# ---------------------------------------------------------------- inputs


def staged_funds(spark: SparkSession, source_dir: str, dedupe: bool = True) -> DataFrame:
    """Staged fund lines (lazy), typed and cleaned.

    Each loaded line comes once.  Jobs that pick one version of each key or
    only take bounds get the same result from replayed copies, and save a
    shuffle without ``dedupe``.
    """
    return staging.stage_funds(read_fund_data(spark, source_dir, dedupe))


def staged_companies(spark: SparkSession, source_dir: str, dedupe: bool = True) -> DataFrame:
    """Staged company lines (lazy), typed and cleaned; ``dedupe`` as in ``staged_funds``."""
    return staging.stage_companies(read_company_data(spark, source_dir, dedupe))


def _store(spark: SparkSession, df: DataFrame, layer: str, table: str, warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.for_run(spark, table)
    return wh.write_and_read(spark, df, layer, table)


# ---------------------------------------------------------------- staging


def stage_funds(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Staged fund lines, written to the preparation layer."""
    return _store(spark, staged_funds(spark, source_dir), "preparation", "stg_fund_data", warehouse)


def stage_companies(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Staged company lines, written to the preparation layer."""
    return _store(spark, staged_companies(spark, source_dir), "preparation", "stg_company_data", warehouse)


# ---------------------------------------------------------------- dimensions


def fund_dimension(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fund dimension, written to the presentation layer."""
    return _store(spark, dimensions.fund_dimension(staged_funds(spark, source_dir)), "presentation", "dim_fund", warehouse)


def company_dimension(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Company dimension, written to the presentation layer."""
    return _store(spark, dimensions.company_dimension(staged_companies(spark, source_dir)), "presentation", "dim_company", warehouse)


def date_dimension(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Day-grain calendar over both extracts, written to the presentation layer."""
    dim = dimensions.date_dimension(staged_funds(spark, source_dir, dedupe=False), staged_companies(spark, source_dir, dedupe=False))
    return _store(spark, dim, "presentation", "dim_date", warehouse)


# ---------------------------------------------------------------- facts


def fund_transactions(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fund transaction fact with current-version flags and measures, written to the presentation layer."""
    return _store(spark, facts.fund_transactions(staged_funds(spark, source_dir)), "presentation", "fct_fund_transaction", warehouse)


def company_valuations(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Company valuation fact with current-version flags, written to the presentation layer."""
    fact = facts.company_valuations(staged_companies(spark, source_dir))
    return _store(spark, fact, "presentation", "fct_company_valuations", warehouse)


def current_fund_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The winning restatement of each fund transaction key."""
    return facts.current_fund_transactions(staged_funds(spark, source_dir, dedupe=False))


def current_company_valuations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The winning restatement of each company valuation key."""
    return facts.current_company_valuations(staged_companies(spark, source_dir, dedupe=False))


# ---------------------------------------------------------------- NAV


def fund_nav_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund NAV from the current fund transactions (lazy)."""
    return nav.fund_nav(facts.current_fund_transactions(staged_funds(spark, source_dir, dedupe=False), facts.FUND_NAV_INPUT))


def fund_nav(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fund NAV, written to the presentation layer."""
    return _store(spark, fund_nav_model(spark, source_dir), "presentation", "fct_fund_nav", warehouse)


def company_nav_by_commitment_model(spark: SparkSession, source_dir: str, extra_columns=()) -> DataFrame:
    """Method 1 look-through (lazy); ``extra_columns`` carries staged company attributes along."""
    stg_f = staged_funds(spark, source_dir, dedupe=False)
    stg_c = staged_companies(spark, source_dir, dedupe=False)
    return nav.company_nav_by_commitment(
        facts.current_valuations(stg_c, facts.VALUATION_INPUT + tuple(extra_columns)),
        facts.current_fund_transactions(stg_f, facts.FUND_NAV_INPUT),
        dimensions.fund_dimension(stg_f),
        extra_columns,
    )


def company_nav_by_commitment(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Method 1 look-through, written to the presentation layer."""
    return _store(spark, company_nav_by_commitment_model(spark, source_dir), "presentation", "fct_company_nav", warehouse)


def company_nav_implied_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Method 2 look-through (lazy)."""
    stg_f = staged_funds(spark, source_dir, dedupe=False)
    stg_c = staged_companies(spark, source_dir, dedupe=False)
    return nav.company_nav_implied(
        facts.current_valuations(stg_c, facts.VALUATION_INPUT),
        nav.fund_nav(facts.current_fund_transactions(stg_f, facts.FUND_NAV_INPUT)),
    )


def company_nav_implied(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Method 2 look-through, written to the presentation layer."""
    return _store(spark, company_nav_implied_model(spark, source_dir), "presentation", "fct_company_nav_implied", warehouse)


# ---------------------------------------------------------------- reports


def fund_nav_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund NAV with display columns, straight from loaded lines, sorted."""
    return reports.fund_nav_report(read_fund_data(spark, source_dir, dedupe=False))


def implied_nav_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Method 2 look-through with display columns at delivered precision, sorted."""
    return reports.implied_nav_report(read_fund_data(spark, source_dir, dedupe=False), read_company_data(spark, source_dir, dedupe=False))


def _models(spark: SparkSession, source_dir: str, detail: bool = False):
    """Lazy method 1, method 2 and fund NAV over one shared staging plan."""
    stg_f = staged_funds(spark, source_dir, dedupe=False)
    stg_c = staged_companies(spark, source_dir, dedupe=False)
    cur_f = facts.current_fund_transactions(stg_f, facts.FUND_NAV_INPUT)
    extra = facts.VALUATION_DETAIL if detail else ()
    cur_v = facts.current_valuations(stg_c, facts.VALUATION_INPUT + extra)
    m1 = nav.company_nav_by_commitment(cur_v, cur_f, dimensions.fund_dimension(stg_f), extra)
    fn = nav.fund_nav(cur_f)
    m2 = nav.company_nav_implied(cur_v, fn)
    return m1, m2, fn


def method_comparison(spark: SparkSession, source_dir: str, tolerance: float = analysis.DEFAULT_TOLERANCE) -> DataFrame:
    """Both look-through methods aligned, with gap and verdict, exceptions first."""
    m1, m2, _ = _models(spark, source_dir)
    return analysis.method_comparison(m1, m2, tolerance)


def comparison_summary(spark: SparkSession, source_dir: str, tolerance: float = analysis.DEFAULT_TOLERANCE) -> DataFrame:
    """Rows and fund-dates per comparison verdict and per method."""
    m1, m2, _ = _models(spark, source_dir)
    return analysis.comparison_summary(analysis.method_comparison(m1, m2, tolerance), m1, m2)


def reconcile_nav_model(spark: SparkSession, source_dir: str, tolerance: float = analysis.DEFAULT_TOLERANCE) -> DataFrame:
    """Method 1 totals against fund NAV per fund and date (lazy)."""
    m1, _, fn = _models(spark, source_dir)
    return analysis.reconcile_nav(m1, fn, tolerance)


def reconcile_nav(
    spark: SparkSession,
    source_dir: str,
    tolerance: float = analysis.DEFAULT_TOLERANCE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Reconciliation of this run, also appended to a history table keyed by
    run time so that breaks can be trended across runs."""
    from pyspark.sql import functions as F

    wh = warehouse or Warehouse.for_history(spark, source_dir)
    recon = reconcile_nav_model(spark, source_dir, tolerance)
    wh.append(recon.withColumn("run_at", F.current_timestamp()), "history", "nav_reconciliation")
    runs = wh.read(spark, "history", "nav_reconciliation")
    latest = runs.agg(F.max("run_at").alias("run_at"))
    return runs.join(latest, "run_at").drop("run_at")


def residual_trend(spark: SparkSession, source_dir: str, tolerance: float = analysis.DEFAULT_TOLERANCE) -> DataFrame:
    """Each fund's reconciliation residual next to its previous one."""
    return analysis.residual_trend(reconcile_nav_model(spark, source_dir, tolerance))


def quarter_end_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total fund NAV across funds reporting on each quarter end."""
    stg_f = staged_funds(spark, source_dir)
    stg_c = staged_companies(spark, source_dir)
    fn = nav.fund_nav(facts.current_fund_transactions(stg_f, facts.FUND_NAV_INPUT))
    return analysis.quarter_end_nav(fn, dimensions.date_dimension(stg_f, stg_c))


def company_exposure(spark: SparkSession, source_dir: str, include_plug: bool = True) -> DataFrame:
    """Look-through exposure per company and date across funds."""
    m1, _, _ = _models(spark, source_dir)
    return analysis.company_exposure(m1, include_plug)


def sector_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look-through exposure per date and company industry."""
    m1, _, _ = _models(spark, source_dir, detail=True)
    return analysis.attribute_exposure(m1, ["sector"])


def geography_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look-through exposure per date, company country and region."""
    m1, _, _ = _models(spark, source_dir, detail=True)
    return analysis.attribute_exposure(m1, ["country", "region"])


def top_exposures(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k largest company exposures per date, plug excluded."""
    m1, _, _ = _models(spark, source_dir)
    return analysis.top_exposures(analysis.company_exposure(m1, include_plug=False), k)


def quarterly_cashflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls, distributions and net cashflow per fund and quarter."""
    return analysis.quarterly_cashflows(facts.current_fund_transactions(staged_funds(spark, source_dir), facts.FUND_NAV_INPUT))


def other_assets_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each fund-date's portfolio in the Other Assets line."""
    return analysis.other_assets_share(facts.current_valuations(staged_companies(spark, source_dir), facts.VALUATION_INPUT))


def pre_commitment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuations dated before the fund's first commitment."""
    stg_f = staged_funds(spark, source_dir)
    stg_c = staged_companies(spark, source_dir)
    cur_f = facts.current_fund_transactions(stg_f, facts.FUND_NAV_INPUT)
    cur_v = facts.current_valuations(stg_c, facts.VALUATION_INPUT)
    m1 = nav.company_nav_by_commitment(cur_v, cur_f, dimensions.fund_dimension(stg_f))
    return analysis.pre_commitment_rows(m1, cur_f)


def shifted_year_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund valuation dates whose company rows seem dated a year early."""
    stg_f = staged_funds(spark, source_dir, dedupe=False)
    stg_c = staged_companies(spark, source_dir, dedupe=False)
    fn = nav.fund_nav(facts.current_fund_transactions(stg_f, facts.FUND_NAV_INPUT))
    return analysis.shifted_year_suspects(fn, facts.current_valuations(stg_c, facts.VALUATION_INPUT), stg_c)


def holding_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holding span, quarters valued and latest value per fund and company."""
    return analysis.holding_periods(facts.current_valuations(staged_companies(spark, source_dir), facts.VALUATION_INPUT))


def commitment_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commitments and calls to date per fund, with unfunded commitment."""
    return analysis.commitment_drawdown(facts.current_fund_transactions(staged_funds(spark, source_dir), facts.FUND_NAV_INPUT))


def strategy_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund NAV per current fund strategy on each quarter end."""
    stg_f = staged_funds(spark, source_dir, dedupe=False)
    fn = nav.fund_nav(facts.current_fund_transactions(stg_f, facts.FUND_NAV_INPUT))
    return analysis.strategy_nav(fn, history.fund_scd2_history(stg_f))


def missing_quarter_valuations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter ends inside a fund's valuation span without a valuation."""
    return analysis.missing_quarter_valuations(facts.current_fund_transactions(staged_funds(spark, source_dir), facts.FUND_NAV_INPUT))


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows with a NULL required column."""
    return quality.check_not_null(staged_funds(spark, source_dir), staged_companies(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund names and company ids repeated in their dimensions."""
    return quality.check_unique(
        dimensions.fund_dimension(staged_funds(spark, source_dir)),
        dimensions.company_dimension(staged_companies(spark, source_dir)),
    )


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated transaction grains (version ties) in both facts."""
    return quality.check_unique_combination(staged_funds(spark, source_dir), staged_companies(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the closed lists of types and strategies."""
    stg_f = staged_funds(spark, source_dir)
    return quality.check_accepted_values(stg_f, staged_companies(spark, source_dir), dimensions.fund_dimension(stg_f))


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company valuation fund names unknown to the fund extract."""
    return quality.check_relationship(
        staged_companies(spark, source_dir), dimensions.fund_dimension(staged_funds(spark, source_dir))
    )


def check_date_range(spark: SparkSession, source_dir: str, today=None) -> DataFrame:
    """Staged rows dated NULL, before 1990 or after tomorrow."""
    return quality.check_date_range(staged_funds(spark, source_dir), staged_companies(spark, source_dir), today)


def check_one_name_per_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company ids reported under more than one name."""
    return quality.check_one_name_per_id(staged_companies(spark, source_dir))


def check_equal_rowcount(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Loaded lines against the rows of the stored staging tables."""
    wh = warehouse or Warehouse.for_run(spark, "check_equal_rowcount")
    stg_f = wh.write_and_read(spark, staged_funds(spark, source_dir), "preparation", "stg_fund_data")
    stg_c = wh.write_and_read(spark, staged_companies(spark, source_dir), "preparation", "stg_company_data")
    return quality.check_equal_rowcount(
        read_fund_data(spark, source_dir, dedupe=False), read_company_data(spark, source_dir, dedupe=False), stg_f, stg_c
    )


def check_business_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund rows breaking sign conventions or with a zero fund size."""
    return quality.check_business_rules(staged_funds(spark, source_dir))


def version_jumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restatement versions that skip numbers."""
    return quality.version_jumps(staged_funds(spark, source_dir), staged_companies(spark, source_dir))


def _validate(spark, lines: DataFrame, rules, name: str, warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.for_run(spark, f"validate_{name}")
    checked = quality.with_reasons(lines, rules)
    wh.write(quality.validated(checked), "raw", f"{name}_validated")
    return wh.write_and_read(spark, quality.quarantined(checked), "quarantine", name)


def validate_fund_extract(spark: SparkSession, source_dir: str, today=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Failing fund lines with every reason (quarantine); passing lines go to the validated raw table."""
    return _validate(spark, read_fund_data(spark, source_dir), quality.fund_line_rules(today), "fund_data", warehouse)


def validate_company_extract(spark: SparkSession, source_dir: str, today=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Failing company lines with every reason (quarantine); passing lines go to the validated raw table."""
    return _validate(spark, read_company_data(spark, source_dir), quality.company_line_rules(today), "company_data", warehouse)


def manifest_rowcount_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files whose loaded line count differs from the manifest."""
    return quality.manifest_rowcount_check(
        read_manifest(spark, source_dir),
        read_fund_data(spark, source_dir, dedupe=False),
        read_company_data(spark, source_dir, dedupe=False),
    )


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files delivered more than once."""
    return quality.duplicate_deliveries(
        read_fund_data(spark, source_dir, dedupe=False), read_company_data(spark, source_dir, dedupe=False)
    )


def check_freshness(spark: SparkSession, source_dir: str, now=None, max_age_days: int = 120, alert: bool = True) -> DataFrame:
    """Freshness per feed and dataset; logs a warning naming every overdue feed."""
    result = quality.check_freshness(read_manifest(spark, source_dir), now, max_age_days)
    if alert:
        quality.alert_stale(result)
    return result


def late_corrections(spark: SparkSession, source_dir: str, threshold_days: int = 90) -> DataFrame:
    """Arrival lag of lines and restatements per dataset and feed."""
    columns = ["source_file", "line_no", "extracted_at", "transaction_date", "transaction_index"]
    lines = [loaded_lines(read(spark, source_dir, dedupe=False).select(*columns)) for read in (read_fund_data, read_company_data)]
    return quality.late_corrections(*lines, threshold_days)


# ---------------------------------------------------------------- history

# Default moment for point-in-time questions: the end of 2019, UTC.
DEFAULT_AS_OF = "2019-12-31T23:59:59.999999Z"


def as_known_at(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fund NAV from only the lines extracted at or before ``as_of``."""
    lines = read_fund_data(spark, source_dir, dedupe=False)
    stg = staging.stage_funds(history.known_at(lines, as_of))
    return nav.fund_nav(facts.current_fund_transactions(stg, facts.FUND_NAV_INPUT))


def company_nav_as_known_at(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Method 2 look-through from only the lines of both extracts known at ``as_of``."""
    f = history.known_at(read_fund_data(spark, source_dir, dedupe=False), as_of)
    c = history.known_at(read_company_data(spark, source_dir, dedupe=False), as_of)
    cur_f = facts.current_fund_transactions(staging.stage_funds(f), facts.FUND_NAV_INPUT)
    return nav.company_nav_implied(facts.current_valuations(staging.stage_companies(c), facts.VALUATION_INPUT), nav.fund_nav(cur_f))


def nav_vintages(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """NAV changes per extract day, from all lines received by now.

    A late file can alter the changes of earlier days.  The history table
    therefore gets, under the time of the run, every change that is new or
    has other values than before, and those that no longer hold, marked as
    withdrawn.  A repeated run adds nothing.
    """
    wh = warehouse or Warehouse.for_history(spark, source_dir)
    changes = history.nav_vintages(history.fund_nav_vintage_views(staged_funds(spark, source_dir)))
    changes = Warehouse.for_run(spark, "nav_vintages").write_and_read(spark, changes.select(*history.VINTAGE_COLUMNS), "history", "fund_nav_vintages")
    held = wh.read_if_stored(spark, history.vintage_history_schema(changes), "history", "fund_nav_vintages")
    revised = history.revised_vintages(changes, held)
    wh.append(revised.hint("rebalance", "vintage_date"), "history", "fund_nav_vintages", ["vintage_date"])
    return changes


def restatement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund NAV rows that moved from the figure first reported."""
    return history.restatement_impact(history.fund_nav_vintage_views(staged_funds(spark, source_dir)))


def restatement_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every superseded version next to its replacement."""
    return history.restatement_audit(staged_funds(spark, source_dir, dedupe=False), staged_companies(spark, source_dir, dedupe=False))


def fund_scd2_history(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Validity ranges of fund attributes, written to the presentation layer."""
    return _store(spark, history.fund_scd2_history(staged_funds(spark, source_dir, dedupe=False)), "presentation", "fund_scd2", warehouse)


def company_scd2_history(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Validity ranges of company attributes, written to the presentation layer."""
    return _store(spark, history.company_scd2_history(staged_companies(spark, source_dir, dedupe=False)), "presentation", "company_scd2", warehouse)


# ---------------------------------------------------------------- build


def quality_report(spark: SparkSession, source_dir: str, today=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Build every model, then report failures and status of each declared check."""
    wh = warehouse or Warehouse.for_run(spark, "quality_report")
    tables = build.build_models(spark, source_dir, wh)
    return suite.quality_report(tables, today=today)


def publish_if_valid(spark: SparkSession, source_dir: str, today=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Build, check, store failing rows and publish only if every check passes."""
    wh = warehouse or Warehouse.for_run(spark, "publish_if_valid")
    return build.publish_if_valid(spark, build.build_models(spark, source_dir, wh), wh, today)


def build_all(spark: SparkSession, source_dir: str, today=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Full build entry point: stage, model, check, publish.

    Returns one row per stored table (layer, table, rows) and one row per
    published table when the suite passed.
    """
    from pyspark.sql import functions as F

    wh = warehouse or Warehouse.for_run(spark, "build_all")
    tables = build.build_models(spark, source_dir, wh)
    report = build.publish_if_valid(spark, tables, wh, today)
    published = report.select("published").limit(1).collect()[0]["published"]
    layers = {"stg_fund_data": "preparation", "stg_company_data": "preparation"}
    parts = []
    for name, df in tables.items():
        layer = layers.get(name, "presentation")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows"))
        if published and layer == "presentation":
            stored = spark.read.parquet(wh.path("published", name))
            parts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("published").alias("layer"), F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- performance


def _nav_and_transactions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fund NAV, current fund transactions and staged funds (lazy)."""
    stg = staged_funds(spark, source_dir, dedupe=False)
    current = facts.current_fund_transactions(stg, facts.FUND_NAV_INPUT)
    return nav.fund_nav(current), current, stg


def fund_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid-in capital, distributions, NAV and their multiples per fund to date."""
    fund_navs, current, _ = _nav_and_transactions(spark, source_dir)
    return performance.fund_performance(fund_navs, current)


def fund_irr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal rate of return of each fund since inception at every quarter end with a NAV."""
    fund_navs, current, _ = _nav_and_transactions(spark, source_dir)
    return performance.fund_irr(fund_navs, current)


def nav_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fund's quarterly NAV movement, from opening to closing NAV."""
    fund_navs, current, _ = _nav_and_transactions(spark, source_dir)
    return performance.nav_bridge(fund_navs, analysis.quarterly_cashflows(current))


def vintage_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund performance by vintage year and current strategy."""
    fund_navs, current, stg = _nav_and_transactions(spark, source_dir)
    return performance.vintage_performance(performance.fund_performance(fund_navs, current), current, history.fund_scd2_history(stg))


def historic_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ownership of each fund at past valuation dates, by the fund size known then and by today's."""
    _, current, stg = _nav_and_transactions(spark, source_dir)
    return ownership.historic_ownership(stg, current, history.fund_scd2_history(stg))


def fund_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present ownership of each fund from current commitments only."""
    _, current, stg = _nav_and_transactions(spark, source_dir)
    return ownership.fund_ownership(stg, current, history.fund_scd2_history(stg), dimensions.fund_dimension(staged_funds(spark, source_dir)))


def silent_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funds missing from their feed's newest extracts while still carrying NAV."""
    return coverage.silent_funds(read_fund_data(spark, source_dir, dedupe=False), fund_nav_model(spark, source_dir))


def fund_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Misspelled fund names and the name to use instead."""
    return coverage.fund_name_map(staged_funds(spark, source_dir), staged_companies(spark, source_dir))


def company_nav_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies behind each fund's NAV movement between valuation dates."""
    return holdings.company_nav_changes(company_nav_implied_model(spark, source_dir))


def mark_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies that several funds value differently over the same quarter."""
    current = facts.current_valuations(staged_companies(spark, source_dir, dedupe=False), facts.VALUATION_INPUT)
    return holdings.mark_divergence(current)


def current_portfolio(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """What the investor owns now, stored in the presentation layer and published as view ``current_portfolio``."""
    wh = warehouse or Warehouse.for_run(spark, "current_portfolio")
    companies = history.company_scd2_history(staged_companies(spark, source_dir, dedupe=False))
    funds = history.fund_scd2_history(staged_funds(spark, source_dir, dedupe=False))
    rows = holdings.current_portfolio(company_nav_implied_model(spark, source_dir), companies, funds)
    owned = wh.write_and_read(spark, rows, "preparation", "current_portfolio")
    return publish_view(wh.write_and_read(spark, holdings.with_portfolio_share(owned), "presentation", "current_portfolio"), "current_portfolio")


def fund_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of funds that hold the same companies, and how much of their portfolios coincides."""
    return holdings.fund_overlap(company_nav_implied_model(spark, source_dir))


def nav_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered lines behind every fund NAV, for audits against the files."""
    transactions = facts.fund_transactions(staged_funds(spark, source_dir))
    return lineage.nav_lineage(fund_nav_model(spark, source_dir), transactions, read_manifest(spark, source_dir))


def unfunded_commitment_by_strategy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unfunded commitments per current fund strategy at each quarter end, for liquidity planning."""
    fund_navs, current, stg = _nav_and_transactions(spark, source_dir)
    return analysis.unfunded_commitment_by_strategy(current, fund_navs, history.fund_scd2_history(stg))


def estimated_nav(spark: SparkSession, source_dir: str, as_of=estimates.AS_OF, reach: int = 4) -> DataFrame:
    """Quarterly NAV of each fund, estimated where it reported none."""
    fund_navs, current, _ = _nav_and_transactions(spark, source_dir)
    return estimates.estimated_nav(fund_navs, analysis.quarterly_cashflows(current), as_of, reach)


def cashflow_forecast(spark: SparkSession, source_dir: str, as_of=estimates.AS_OF, horizon: int = 4) -> DataFrame:
    """Calls and distributions to expect from each fund over the coming quarters."""
    current = facts.current_fund_transactions(staged_funds(spark, source_dir, dedupe=False), facts.FUND_NAV_INPUT)
    return estimates.cashflow_forecast(current, as_of, horizon)


def break_causes(spark: SparkSession, source_dir: str, tolerance: float = analysis.DEFAULT_TOLERANCE) -> DataFrame:
    """The likely cause of every break between look-through totals and fund NAV."""
    wh = Warehouse.for_run(spark, "break_causes")
    reconciled = wh.write_and_read(spark, reconcile_nav_model(spark, source_dir, tolerance), "preparation", "reconciliation")
    fund_navs, current, stg = _nav_and_transactions(spark, source_dir)
    valuations = facts.current_valuations(staged_companies(spark, source_dir, dedupe=False), facts.VALUATION_INPUT)
    fund_history = history.fund_scd2_history(stg)
    then = ownership.historic_ownership(stg, current, fund_history)
    return breaks.break_causes(reconciled, fund_navs, valuations, facts.fund_transactions(stg), current, fund_history, then)
