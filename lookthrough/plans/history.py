"""Bitemporal history: what was known when, and how attributes changed.

Every delivered line carries ``extracted_at``, the moment the administrator
produced its file.  Filtering on it replays any earlier state of knowledge;
grouping by its UTC day gives the *vintages* in which NAV was revised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lookthrough.functions import utc_date
from lookthrough.operators import current_versions, roll_forward, version_order
from lookthrough.operators.versions import TIEBREAK
from lookthrough.plans.facts import COMPANY_TXN_KEY, FUND_TXN_KEY
from lookthrough.plans.nav import CASHFLOW_TYPES, NAV_TYPES
from lookthrough.sources.landing import dealt_out, loaded_lines

FUND_SCD_ATTRIBUTES = ["fund_size", "fund_strategy", "country", "region"]
COMPANY_SCD_ATTRIBUTES = ["company_name", "sector", "country", "region"]


def known_at(lines: DataFrame, as_of) -> DataFrame:
    """Lines extracted at or before ``as_of`` (a timestamp or ISO text with zone).

    The predicate sits directly on the scanned column, so it is pushed down
    to the Parquet reader.
    """
    return lines.where(F.col("extracted_at") <= F.lit(str(as_of)).cast("timestamp"))


# ---------------------------------------------------------------- vintages


def _vintage_steps(usable: DataFrame) -> DataFrame:
    """Per fund, the sorted array of its vintages (days it received NAV lines).

    Each step holds the vintage ``v``, the earliest transaction date ``m``
    among the lines delivered that day (no NAV row before ``m`` can change at
    ``v``) and an anchor ``a``: the latest valuation date before ``m`` that is
    known at ``v`` and whose every version so far has an amount, so it opens
    a period in the view at ``v``.  Rolling forward from ``a`` reproduces the
    view at ``v`` for every date from ``a`` on.
    """
    touched = usable.groupBy("fund_name", F.col("_day").alias("v")).agg(F.min("transaction_date").alias("m"))
    valuation_keys = (
        usable.where(F.col("transaction_type") == "Valuation")
        .groupBy("fund_name", F.col("transaction_date").alias("vd"))
        .agg(
            F.min("_day").alias("first_day"),
            F.min(F.when(F.col("transaction_amount").isNull(), F.col("_day"))).alias("null_day"),
        )
        .groupBy("fund_name")
        .agg(F.collect_list(F.struct("vd", "first_day", "null_day")).alias("_vals"))
    )

    def opens_before_change(k):
        usable_at_v = (k["first_day"] <= F.col("v")) & (k["null_day"].isNull() | (k["null_day"] > F.col("v")))
        return (k["vd"] < F.col("m")) & usable_at_v

    # One row per fund on the lookup side; the anchor is evaluated over the
    # fund's valuation dates inside each vintage row.
    steps = touched.join(valuation_keys, "fund_name", "left").select(
        "fund_name",
        "v",
        "m",
        F.array_max(F.transform(F.filter(F.coalesce("_vals", F.array()), opens_before_change), lambda k: k["vd"])).alias("a"),
    )
    return steps.groupBy("fund_name").agg(F.array_sort(F.collect_list(F.struct("v", "m", "a"))).alias("_steps"))


def fund_nav_vintage_views(stg_funds: DataFrame) -> DataFrame:
    """The part of each fund's NAV view that can change at each vintage.

    A vintage is a UTC day on which the fund received NAV lines.  For vintage
    ``v`` the rows returned are the fund NAV, as known at the end of ``v``,
    for report dates from ``cover_from`` (the earliest date delivered at
    ``v``) on; earlier dates are unchanged since the previous vintage.  Each
    row also carries, for its report date, the previous and next vintages
    whose part covers that date and the last one overall, which is all the
    diff needs.

    A line is copied only to the later vintages whose recomputed part reaches
    its date (from the step's anchor valuation on), by exploding a per-fund
    array of steps after a one-row-per-fund lookup; typically only the
    latest quarters are recomputed, so the copies stay few.  Later steps
    partition by (fund, vintage), spreading a large fund over many tasks.
    """
    usable = stg_funds.where(
        F.col("transaction_type").isin(*NAV_TYPES) & F.col("fund_name").isNotNull() & F.col("transaction_date").isNotNull()
    ).select(
        "fund_name",
        "transaction_type",
        "transaction_date",
        "transaction_index",
        "transaction_amount",
        "extracted_at",
        "source_file",
        "line_no",
        utc_date("extracted_at").alias("_day"),
    )
    cols = [c for c in usable.columns if c != "_day"]

    def reaches(s):
        return (s["v"] >= F.col("_day")) & (s["a"].isNull() | (F.col("transaction_date") >= s["a"]))

    exploded = usable.join(_vintage_steps(usable), "fund_name").select(
        *cols, "_steps", F.explode(F.filter("_steps", reaches)).alias("_s")
    )
    d, v = F.col("transaction_date"), F.col("vintage_date")

    def covering(s):
        return s["m"] <= d

    expanded = exploded.select(*cols, "_steps", F.col("_s.v").alias("vintage_date"), F.col("_s.m").alias("cover_from")).select(
        *cols,
        "vintage_date",
        "cover_from",
        F.array_max(F.transform(F.filter("_steps", lambda s: covering(s) & (s["v"] < v)), lambda s: s["v"])).alias("prev_cover"),
        F.array_min(F.transform(F.filter("_steps", lambda s: covering(s) & (s["v"] > v)), lambda s: s["v"])).alias("next_cover"),
        F.array_max(F.transform(F.filter("_steps", covering), lambda s: s["v"])).alias("last_cover"),
    )
    current = current_versions(expanded, ["vintage_date"] + FUND_TXN_KEY)
    is_flow = F.col("transaction_type").isin(*CASHFLOW_TYPES)
    daily = current.groupBy("fund_name", "vintage_date", "transaction_date").agg(
        F.max(F.when(F.col("transaction_type") == "Valuation", F.col("transaction_amount"))).alias("valuation"),
        F.coalesce(F.sum(F.when(is_flow, F.coalesce(F.col("transaction_amount"), F.lit(0)))), F.lit(0)).alias("cashflow"),
        F.max("cover_from").alias("cover_from"),
        F.max("prev_cover").alias("prev_cover"),
        F.max("next_cover").alias("next_cover"),
        F.max("last_cover").alias("last_cover"),
    )
    rolled = roll_forward(daily, ["fund_name", "vintage_date"], "transaction_date", "valuation", "cashflow")
    return rolled.where(F.col("transaction_date") >= F.col("cover_from")).select(
        "fund_name",
        "vintage_date",
        F.col("transaction_date").alias("report_date"),
        "valuation_date",
        (F.col("valuation_amount") + F.col("cashflows_since_valuation")).cast("decimal(18,2)").alias("nav"),
        "prev_cover",
        "next_cover",
        "last_cover",
    )


def nav_vintages(views: DataFrame) -> DataFrame:
    """Rows whose NAV appeared, changed or vanished between consecutive views.

    One window per (fund, report date) over the recomputed parts that hold
    the date: a row is new when the previous part covering its date did not
    hold it, changed when its NAV differs from that part's, and vanished at
    the next covering part when that part does not hold it.  Vintages whose
    part does not reach a date leave it unchanged and produce nothing.
    """
    w = Window.partitionBy("fund_name", "report_date").orderBy("vintage_date")
    seen = views.select(
        "fund_name",
        "report_date",
        "vintage_date",
        "prev_cover",
        "next_cover",
        "nav",
        F.lag("vintage_date").over(w).alias("_lag_v"),
        F.lag("nav").over(w).alias("_lag_nav"),
        F.lead("vintage_date").over(w).alias("_lead_v"),
    )
    no_nav = F.lit(None).cast("decimal(18,2)")

    def change(day, now, before):
        return F.struct(day.alias("vintage_date"), now.alias("nav"), before.alias("previous_nav"))

    continued = F.col("_lag_v").isNotNull() & (F.col("_lag_v") == F.col("prev_cover"))
    here = F.when(~continued, change(F.col("vintage_date"), F.col("nav"), no_nav)).when(
        F.col("nav") != F.col("_lag_nav"), change(F.col("vintage_date"), F.col("nav"), F.col("_lag_nav"))
    )
    gone = F.when(
        F.col("next_cover").isNotNull() & (F.col("_lead_v").isNull() | (F.col("_lead_v") != F.col("next_cover"))),
        change(F.col("next_cover"), no_nav, F.col("nav")),
    )
    events = seen.select("fund_name", "report_date", F.explode(F.filter(F.array(here, gone), lambda e: e.isNotNull())).alias("e"))
    return events.select(
        F.col("e.vintage_date").alias("vintage_date"), "fund_name", "report_date", F.col("e.nav").alias("nav"), F.col("e.previous_nav").alias("previous_nav")
    )


VINTAGE_KEY = ["vintage_date", "fund_name", "report_date"]
VINTAGE_COLUMNS = [*VINTAGE_KEY, "nav", "previous_nav"]


def vintage_history_schema(changes: DataFrame) -> StructType:
    """Columns of the table that keeps the vintages' changes from run to run."""
    return StructType([*changes.schema.fields]).add("is_withdrawn", "boolean").add("run_at", "timestamp")


def revised_vintages(changes: DataFrame, held: DataFrame | None) -> DataFrame:
    """What a run adds to the history: changes that differ from what was last held, or no longer hold."""
    if held is None:
        return changes.select("*", F.lit(False).alias("is_withdrawn"), F.current_timestamp().alias("run_at"))
    last = held.groupBy(*VINTAGE_KEY).agg(F.max_by(F.struct("nav", "previous_nav", "is_withdrawn"), "run_at").alias("last"))
    now = changes.select(*VINTAGE_KEY, F.struct("nav", "previous_nav", F.lit(False).alias("is_withdrawn")).alias("now"))
    gone = F.struct(F.col("last.nav"), F.col("last.previous_nav"), F.lit(True).alias("is_withdrawn"))
    both = now.join(last, VINTAGE_KEY, "full").withColumn("now", F.coalesce("now", gone))
    return both.where(~F.col("now").eqNullSafe(F.col("last"))).select(*VINTAGE_KEY, "now.*", F.current_timestamp().alias("run_at"))


def restatement_impact(views: DataFrame) -> DataFrame:
    """Fund NAV rows that moved away from the figure first reported for them.

    One aggregate per (fund, report date): the first part holding the row is
    its first report; the row is in today's NAV when the last part covering
    its date holds it.
    """
    per_row = views.groupBy("fund_name", "report_date").agg(
        F.min("vintage_date").alias("first_reported_date"),
        F.min_by("nav", "vintage_date").alias("first_reported_nav"),
        F.max_by("nav", "vintage_date").alias("nav"),
        F.max("vintage_date").alias("_last_seen"),
        F.max("last_cover").alias("_last_cover"),
    )
    current = F.col("_last_seen") == F.col("_last_cover")
    return per_row.where(current & (F.col("nav") != F.col("first_reported_nav"))).select(
        "fund_name",
        "report_date",
        "first_reported_date",
        "first_reported_nav",
        "nav",
        (F.col("nav") - F.col("first_reported_nav")).cast("decimal(18,2)").alias("impact"),
    )


# ---------------------------------------------------------------- restatements


def _superseded(rows: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Lines that are not their key's current version, with that version's index and amount.

    All versions of a key are brought together once, in only the columns needed.
    """
    lines = loaded_lines(rows.select(*dict.fromkeys([*keys, "transaction_index", *TIEBREAK, amount])), keys)
    versions = F.struct(version_order().alias("order"), F.col(amount).alias("amount"), "source_file", "line_no", "transaction_index")
    judged = lines.withColumn("_best", F.max(versions).over(Window.partitionBy(*keys)))
    replaced = judged.where((F.col("source_file") != F.col("_best.source_file")) | (F.col("line_no") != F.col("_best.line_no")))
    return replaced.select(*lines.columns, F.col("_best.transaction_index").alias("current_index"), F.col("_best.amount").cast("decimal(18,2)").alias("current_amount"))


def restatement_audit(stg_funds: DataFrame, stg_companies: DataFrame) -> DataFrame:
    """Every superseded version next to the version that replaced it."""
    cols = ["source_file", "line_no", "fund_name", "company_id", "transaction_type", "transaction_date", "transaction_index"]

    def shape(df: DataFrame, dataset: str) -> DataFrame:
        return df.select(
            F.lit(dataset).alias("dataset"),
            *cols[:-1],
            "transaction_index",
            F.col("transaction_amount").cast("decimal(18,2)").alias("transaction_amount"),
            "current_index",
            "current_amount",
            (F.col("current_amount") - F.col("transaction_amount")).cast("decimal(18,2)").alias("delta"),
        )

    funds = _superseded(stg_funds, FUND_TXN_KEY, "transaction_amount").withColumn("company_id", F.lit(None).cast("bigint"))
    comps = _superseded(stg_companies, COMPANY_TXN_KEY, "transaction_amount")
    return shape(funds, "fund_data").unionByName(shape(comps, "company_data"))


# ---------------------------------------------------------------- SCD2


def scd2_history(stg: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Validity ranges of a key's attributes across extracts.

    The snapshot of a key at an extract time is the attributes of its line
    with the greatest (source_file, line_no) at that time.  A new version
    starts whenever the snapshot differs from the previous one (NULL equal to
    NULL), including a return to earlier values.  A key's history holds at
    most one snapshot per extract, so the per-key window stays small.  Lines
    are dealt out before they are compared, so that no task compares all that
    it read.
    """
    lines = stg.where(F.col(key).isNotNull())
    rows = lines.count()
    snaps = (
        dealt_out(lines, key, "extracted_at", rows=rows)
        .groupBy(key, "extracted_at")
        .agg(F.max(F.struct("source_file", "line_no", *attributes)).alias("_s"))
        .select(key, "extracted_at", *[F.col(f"_s.{a}").alias(a) for a in attributes])
    )
    snaps = dealt_out(snaps, key, rows=rows)
    w = Window.partitionBy(key).orderBy("extracted_at")
    same = F.lit(True)
    for a in attributes:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = snaps.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same)
    versions = starts.where(F.col("_first") | ~F.col("_same")).select(key, *attributes, F.col("extracted_at").alias("valid_from"))
    return versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def fund_scd2_history(stg_funds: DataFrame) -> DataFrame:
    return scd2_history(stg_funds, "fund_name", FUND_SCD_ATTRIBUTES)


def company_scd2_history(stg_companies: DataFrame) -> DataFrame:
    return scd2_history(stg_companies, "company_id", COMPANY_SCD_ATTRIBUTES)
