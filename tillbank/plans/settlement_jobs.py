"""Jobs over a data folder: settle tenders, classify bank entries, reconcile days.

Each job takes the Spark session and the folder holding the tables, runs
the operators and returns a DataFrame. Jobs that maintain stored tables
write them to a :class:`Store` (a fresh one below the shared checkpoint
folder unless one is passed) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbank.functions.amounts import format_amounts
from tillbank.functions.timestamps import iso_date_text, iso_text, parse_iso
from tillbank.operators import reconcile as R
from tillbank.operators import settlement as S
from tillbank.operators.calendar import BusinessCalendar, roll_business_day as roll_dates
from tillbank.operators.explain import charged_fees as compare_fees, explain_differences as split_differences
from tillbank.operators.matching import match_payouts as match_rows, receivables_by_month as monthly_receivables
from tillbank.operators.rules import classify_entries, classify_finishers as classify_names, classify_tenders, rule_matches
from tillbank.operators.similar import nearest_names
from tillbank.plans.loading import rows_for_keys
from tillbank.plans.store import CurrentTables, Store
from tillbank.session import ensure_checkpoint_dir
from tillbank.sources.tables import Tables


# Reference SQL (DuckDB, tables registered as views under their names) stating what some jobs return.

LATEST_RATE_PER_TYPE_SQL = """
SELECT type_id, rate, start_time
FROM (SELECT *, row_number() OVER (PARTITION BY type_id ORDER BY start_time DESC, id DESC) AS rn FROM fee_rate)
WHERE rn = 1
"""

TENDER_SHIFT_LOOKUP_SQL = """
SELECT t.id, t.report_id, CAST(s.start_time AS DATE) AS sale_date, s.shift, s.id IS NULL AS orphan
FROM tender_total t LEFT JOIN shift_report s ON t.report_id = s.id
"""

DAY_TYPE_GRID_SQL = """
SELECT CAST(d.day AS DATE) AS date, p.id AS type_id
FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS d(day), payment_type p
"""

CURRENCY_TEXT_SQL = """
SELECT cents,
       'R$ ' || CASE WHEN cents < 0 THEN '-' ELSE '' END
       || replace(format('{:,}', abs(cents) // 100), ',', '.') || ','
       || lpad(CAST(abs(cents) % 100 AS VARCHAR), 2, '0') AS text
FROM (SELECT value AS cents FROM tender_total UNION SELECT value FROM bank_entry)
WHERE cents IS NOT NULL
"""

ISO_TEXT_SQL = """
SELECT 'shift' AS kind, id AS ref, start_time AS value,
       CASE WHEN microsecond(start_time) % 1000000 = 0 THEN strftime(start_time, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f') END AS iso,
       start_time AS back
FROM shift_report
UNION ALL
SELECT 'day', id, CAST(date AS TIMESTAMP), strftime(date, '%Y-%m-%d'), CAST(date AS TIMESTAMP) FROM bank_day
"""


def _settled(t: Tables, start_date=None, end_date=None, **kw) -> DataFrame:
    """Settled tenders; given a range, those of every shift whose money can be due in it."""
    calendar = BusinessCalendar(t.bank_holiday)
    shifts = S.shifts_due_between(t.shift_report, t.tender_rule, calendar, start_date, end_date)
    return S.settle(t.tender_total, shifts, t.tender_rule, t.fee_rate, t.bank_holiday, calendar=calendar, **kw)


def _classified(t: Tables, start_date=None, end_date=None) -> DataFrame:
    """Entries (of the bank days in a given range) with their type; aggregations join the days later."""
    entries = t.bank_entry
    if start_date is not None or end_date is not None:
        days = t.bank_day.where(R.in_range(F.col("date"), start_date, end_date))
        entries = rows_for_keys(entries, days.select(F.col("id").alias("statement_id")), "statement_id")
    return classify_entries(entries, t.entry_rule)


# -- settlement -----------------------------------------------------------------

def settle_tenders(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Settle every tender that has a shift and store the result; orphans are stored as violations."""
    store = store or Store.fresh(spark, "settle")
    t = CurrentTables(store, data_dir)
    store.overwrite("violation", S.orphan_tenders(t.tender_total, t.shift_report).select(
        F.lit("tender_total").alias("table_name"), "id", F.lit("missing_parent").alias("rule")
    ))
    settled = _settled(t).select("id", "report_id", "name", "value", "type_id", "payment_date", "payment_value")
    return store.overwrite("settled_tender", settled)


def settle_as_of_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle with the fee rate in force at the shift start instead of the latest rate."""
    t = Tables(spark, data_dir)
    return _settled(t, rate_mode="as_of").select("id", "type_id", "payment_date", "rate", "payment_value")


def classify_finishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct tender name with its payment type and payment term."""
    t = Tables(spark, data_dir)
    return classify_names(t.tender_total, t.tender_rule)


def unmatched_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tender names that no rule types, with how often and how much they occur."""
    t = Tables(spark, data_dir)
    typed = classify_tenders(t.tender_total.select("name", "value"), t.tender_rule)
    return (
        typed.where(F.col("type_id").isNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("value").alias("total_value"))
    )


def join_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (tender, rule) pair where the rule's pattern matches the tender name."""
    t = Tables(spark, data_dir)
    return rule_matches(t.tender_total, t.tender_rule)


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type, the fee rate with the latest start time."""
    return S.latest_rates(Tables(spark, data_dir).fee_rate)


def attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed tender with its type's latest fee rate, 0 when none."""
    t = Tables(spark, data_dir)
    return S.attach_rates(t.tender_total, t.tender_rule, t.fee_rate).select("id", "type_id", "rate")


def net_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tenders netted of the fee in binary floating point."""
    t = Tables(spark, data_dir)
    return S.net_values(t.tender_total, t.tender_rule, t.fee_rate)


def net_values_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tenders netted of the fee in exact decimals."""
    t = Tables(spark, data_dir)
    return S.net_values_exact(t.tender_total, t.tender_rule, t.fee_rate)


def due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar due dates of tenders with a shift, before the business-day roll."""
    t = Tables(spark, data_dir)
    return S.due_dates(t.tender_total, t.shift_report, t.tender_rule)


def roll_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct due date with its first working day on or after it."""
    t = Tables(spark, data_dir)
    dates = S.due_dates(t.tender_total, t.shift_report, t.tender_rule).select("due_date").where(
        F.col("due_date").isNotNull()
    ).distinct()
    return roll_dates(dates, t.bank_holiday).select("due_date", "business_day")


def finisher_report_lookup(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Each tender with its shift's date and number; orphans flagged and stored as violations."""
    store = store or Store.fresh(spark, "lookup")
    t = CurrentTables(store, data_dir)
    out = S.finisher_report_lookup(t.tender_total, t.shift_report)
    written = store.overwrite("tender_lookup", out)
    store.overwrite("violation", written.where("orphan").select(
        F.lit("tender_total").alias("table_name"), "id", F.lit("missing_parent").alias("rule")
    ))
    return written


def format_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tender and entry value with its currency text."""
    t = Tables(spark, data_dir)
    cents = t.tender_total.select(F.col("value").alias("cents")).unionByName(
        t.bank_entry.select(F.col("value").alias("cents"))).where(F.col("cents").isNotNull()).distinct()
    return cents.select("cents", format_amounts(F.col("cents")).alias("text"))


def iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift starts and bank days as ISO-8601 text, and that text read back."""
    t = Tables(spark, data_dir)
    shifts = t.shift_report.select(F.lit("shift").alias("kind"), F.col("id").alias("ref"), F.col("start_time").alias("value"),
                                   iso_text(F.col("start_time")).alias("iso"))
    days = t.bank_day.select(F.lit("day").alias("kind"), F.col("id").alias("ref"),
                             F.col("date").cast("timestamp_ntz").alias("value"), iso_date_text(F.col("date")).alias("iso"))
    both = shifts.unionByName(days)
    return both.withColumn("back", parse_iso(F.col("iso")))


# -- bank side --------------------------------------------------------------------

def classify_bank_entries(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Every bank entry with its bank date and payment type, stored as the classified entry table."""
    store = store or Store.fresh(spark, "classify")
    t = CurrentTables(store, data_dir)
    return store.overwrite("classified_entry", R.classify_bank_entries(t.bank_entry, t.bank_day, t.entry_rule))


def fallback_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narratives classified only by the catch-all rules, to find rules worth adding."""
    t = Tables(spark, data_dir)
    return R.fallback_entries(t.bank_entry, t.bank_day, t.entry_rule)


def received_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank money per statement date and type."""
    t = Tables(spark, data_dir)
    return R.received_totals(_classified(t), t.bank_day)


def expected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net till money per payment date and type."""
    t = Tables(spark, data_dir)
    return R.expected_totals(_settled(t))


# -- reconciliation ---------------------------------------------------------------

def _reconciled(t: Tables, start_date=None, end_date=None, tolerance: int = 0, **kw) -> DataFrame:
    settled, classified = _settled(t, start_date, end_date, **kw), _classified(t, start_date, end_date)
    return R.reconcile(settled, classified, t.bank_day, t.payment_type, start_date, end_date, tolerance)


def store_cells(store: Store, result: DataFrame, verified_on) -> DataFrame:
    """Replace the stored cells and verification rows of the result's days; those of other days stay as they are."""
    ensure_checkpoint_dir(store.spark)
    cells = result.checkpoint()
    dates = cells.select("date").distinct()
    store.replace_days("reconciliation", cells, dates)
    store.replace_days("verification", R.verification_rows(cells, verified_on), dates)
    return cells


def reconcile(spark: SparkSession, data_dir: str, start_date=None, end_date=None, store: Store | None = None,
              verified_on=None, **kw) -> DataFrame:
    """Flagship: expected against received money for every day and payment type of the range."""
    store = store or Store.fresh(spark, "reconcile")
    t = CurrentTables(store, data_dir)
    verified_on = verified_on or dt.datetime.now().replace(microsecond=0)
    return store_cells(store, _reconciled(t, start_date, end_date, **kw), verified_on)


def reconcile_exact(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Reconciliation with net values in exact decimals."""
    return _reconciled(Tables(spark, data_dir), start_date, end_date, exact=True)


def reconcile_as_of(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Reconciliation with each sale's rate taken as of its shift start."""
    return _reconciled(Tables(spark, data_dir), start_date, end_date, rate_mode="as_of")


def reconcile_report(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Printable reconciliation with amounts as currency text."""
    r = _reconciled(Tables(spark, data_dir), start_date, end_date)
    return r.select(
        "date", "type_id",
        format_amounts(F.col("expected")).alias("expected_text"),
        format_amounts(F.col("received")).alias("received_text"),
        format_amounts(F.col("difference")).alias("difference_text"),
        "is_verified",
    )


def reconcile_by_week(spark: SparkSession, data_dir: str, start_date=None, end_date=None, tolerance: int = 0) -> DataFrame:
    """Reconciliation rolled up to Monday-start weeks per type, to tell late payouts from missing ones."""
    return R.weekly_reconciliation(_reconciled(Tables(spark, data_dir), start_date, end_date, tolerance), tolerance)


def late_settlements(spark: SparkSession, data_dir: str, start_date=None, end_date=None, tolerance: int = 0) -> DataFrame:
    """Shortfalls made up by an excess on the next loaded bank day of the same type."""
    t = Tables(spark, data_dir)
    return R.late_settlements(_reconciled(t, start_date, end_date, tolerance), t.bank_day, tolerance)


def match_payouts(spark: SparkSession, data_dir: str, max_cents: int = 1, max_days: int = 5) -> DataFrame:
    """Every sale with the payout that settles it: paid on time, late or never; and payouts without a sale."""
    return _matched(Tables(spark, data_dir), max_cents, max_days).select(
        "tender_id", "entry_id", "type_id", "payment_date", "due", "paid_date", "paid", "status")


def _matched(t: Tables, max_cents: int = 1, max_days: int = 5) -> DataFrame:
    return match_rows(_settled(t), R.classify_bank_entries(t.bank_entry, t.bank_day, t.entry_rule), max_cents, max_days)


def explain_differences(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Each day's and type's difference between tills and bank, split into its causes."""
    t = Tables(spark, data_dir)
    return split_differences(_reconciled(t, start_date, end_date), _matched(t))


def charged_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and type, the share of sales that reaches the bank against the share that the agreed fee leaves."""
    t = Tables(spark, data_dir)
    return compare_fees(_settled(t), R.classify_bank_entries(t.bank_entry, t.bank_day, t.entry_rule), t.fee_rate)


def suggest_types(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """For each tender name that no rule types, the type of the most similar name that has one."""
    t = Tables(spark, data_dir)
    ensure_checkpoint_dir(spark)
    names = classify_names(t.tender_total, t.tender_rule).checkpoint()
    typed = names.where("type_id is not null").select("name", "type_id")
    near = nearest_names(names.where("type_id is null"), typed, max_distance)
    types = typed.withColumnRenamed("name", "similar_name")
    return near.join(types, "similar_name", "left").select("name", "similar_name", "type_id", "distance")


def receivables_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month end and payment type: money sold but not yet due, money overdue and money collected."""
    ensure_checkpoint_dir(spark)
    return monthly_receivables(_matched(Tables(spark, data_dir)).checkpoint())


def unpaid_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts whose money is due on a loaded bank day that holds no entry of its type."""
    t = Tables(spark, data_dir)
    return R.unpaid_shifts(_settled(t), _classified(t), t.bank_day)


def verification_grid(spark: SparkSession, data_dir: str, start_date="2023-01-01", end_date="2025-12-31") -> DataFrame:
    """Every day of an inclusive range with every payment type."""
    return R.verification_grid(Tables(spark, data_dir).payment_type, start_date, end_date)


def verification_status(spark: SparkSession, data_dir: str, start_date=None, end_date=None, tolerance: int = 0,
                        verified_on=None) -> DataFrame:
    """Each cell marked verified when received matches expected within ``tolerance`` cents."""
    verified_on = verified_on or dt.datetime.now().replace(microsecond=0)
    r = _reconciled(Tables(spark, data_dir), start_date, end_date, tolerance)
    return R.verification_status(r, verified_on, tolerance)


def verification_totals(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Gross tender value and entry value of every cell's members."""
    t = Tables(spark, data_dir)
    return R.verification_totals(_settled(t, start_date, end_date), _classified(t, start_date, end_date), t.bank_day, t.payment_type, start_date, end_date)


def link_members(spark: SparkSession, data_dir: str, start_date=None, end_date=None, store: Store | None = None) -> DataFrame:
    """Every settled tender and classified entry with its cell; the cell key is stored on both."""
    store = store or Store.fresh(spark, "link")
    t = CurrentTables(store, data_dir)
    settled = store.overwrite("settled_tender", _settled(t).select(
        "id", "report_id", "name", "value", "type_id", "payment_date", "payment_value"
    ))
    classified = store.overwrite("classified_entry", R.classify_bank_entries(t.bank_entry, t.bank_day, t.entry_rule))
    lo, hi = R.resolve_bounds(settled, t.bank_day, start_date, end_date)
    linked = store.overwrite("member", R.link_members(settled, classified, lo, hi))
    orphans = S.orphan_tenders(t.tender_total, t.shift_report)
    linked_tenders = settled.withColumn("verification_id", R.cell_in_range("payment_date", lo, hi))
    store.overwrite("tender_total", linked_tenders.unionByName(orphans, allowMissingColumns=True))
    store.overwrite("bank_entry", classified.withColumn("verification_id", R.cell_in_range("date", lo, hi)))
    return linked.select("side", "member_id", "date", "type_id", "in_cell")


def store_verifications(spark: SparkSession, data_dir: str, start_date=None, end_date=None, verified_on=None,
                        store: Store | None = None) -> DataFrame:
    """Write one verification cell per day and type of the range, replacing earlier cells there."""
    verified_on = verified_on or dt.datetime.now().replace(microsecond=0)
    store = store or Store.fresh(spark, "verify")
    t = CurrentTables(store, data_dir)
    store_cells(store, _reconciled(t, start_date, end_date), verified_on)
    return store.read("verification")


def insert_with_defaults(spark: SparkSession, data_dir: str, now=None, store: Store | None = None) -> DataFrame:
    """Append one verification record per (bank day, payment type), filling the column defaults."""
    from tillbank.operators.maintenance import insert_with_defaults as fill_defaults

    t = Tables(spark, data_dir)
    now = now or dt.datetime.now().replace(microsecond=0)
    store = store or Store.fresh(spark, "insert")
    records = R.types_on_days(t.payment_type, R.distinct_days(t.bank_day))
    filled = fill_defaults(records, now)
    return store.append("verification", filled.select("id", "type_id", "date", "verified_on", "is_verified"))
