"""Jobs over a data folder: queries, ordered sets and table maintenance on the project's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbank.config import STORED_SCHEMAS
from tillbank.operators import maintenance as M
from tillbank.operators import relational as Q
from tillbank.operators.settlement import settle_tenders
from tillbank.plans.books import Correction, correct_one, shifts_between
from tillbank.plans.store import CurrentTables, Store
from tillbank.sources.tables import Tables
from tillbank.sources.tables import scan_table as read_named


# Reference SQL (DuckDB, tables registered as views under their names) stating what some jobs return.

SHIFT_TABLE_SQL = "SELECT id, shift, employee, start_time, end_time FROM shift_report"

TENDER_EMPLOYEE_SQL = """
SELECT t.id, t.name, t.value, s.employee FROM tender_total t JOIN shift_report s ON t.report_id = s.id
"""

CARD_CREDIT_ENTRIES_SQL = """
SELECT id, statement_id, name, value FROM bank_entry WHERE value > 0 AND starts_with(name, 'LIQUIDACAO')
"""

TENDERS_WITH_SHIFT_SQL = """
SELECT t.id, t.report_id, t.name, t.value, s.shift, s.start_time
FROM tender_total t JOIN shift_report s ON t.report_id = s.id
"""

TENDERS_KEEPING_ORPHANS_SQL = """
SELECT t.id, t.report_id, t.name, t.value, s.shift, s.start_time
FROM tender_total t LEFT JOIN shift_report s ON t.report_id = s.id
"""

DAILY_TILL_AGAINST_BANK_SQL = """
WITH till AS (
  SELECT CAST(s.start_time AS DATE) AS date, CAST(sum(t.value) AS BIGINT) AS till_value
  FROM tender_total t JOIN shift_report s ON t.report_id = s.id GROUP BY 1),
bank AS (
  SELECT d.date, CAST(sum(e.value) AS BIGINT) AS bank_value
  FROM bank_entry e JOIN bank_day d ON e.statement_id = d.id WHERE e.value > 0 GROUP BY 1)
SELECT coalesce(till.date, bank.date) AS date, till_value, bank_value FROM till FULL JOIN bank ON till.date = bank.date
"""

RATES_OF_EVERY_TYPE_SQL = """
SELECT p.id AS type_id, f.id AS rate_id, f.rate, f.start_time FROM fee_rate f RIGHT JOIN payment_type p ON f.type_id = p.id
"""

DAY_TYPE_PAIRS_SQL = "SELECT d.id AS statement_id, d.date, p.id AS type_id FROM bank_day d CROSS JOIN payment_type p"

DISTINCT_ENTRIES_SQL = "SELECT DISTINCT statement_id, name, value FROM bank_entry"

FIRST_TENDER_PER_NAME_SQL = """
SELECT name, id, report_id, value
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY id) AS rn FROM tender_total) WHERE rn = 1
"""

ENTRY_POSITIONS_SQL = """
SELECT id, statement_id, name, value,
       row_number() OVER (ORDER BY value DESC NULLS LAST, name ASC NULLS FIRST, id ASC NULLS FIRST) AS position
FROM bank_entry
"""

ENTRY_PAGE_SQL = "SELECT id, statement_id, name, value FROM bank_entry ORDER BY id LIMIT 50 OFFSET 100"

FIRST_SEEN_NAMES_SQL = """
SELECT name, min(id) AS first_id, row_number() OVER (ORDER BY min(id)) AS position FROM tender_total GROUP BY name
"""

NAMES_THEN_NARRATIVES_SQL = """
WITH l AS (SELECT name AS value, min(id) AS first FROM tender_total GROUP BY name),
r AS (SELECT name AS value, min(id) AS first FROM bank_entry GROUP BY name),
u AS (SELECT value, 'left' AS side, first FROM l
      UNION ALL
      SELECT value, 'right', first FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.value IS NOT DISTINCT FROM r.value))
SELECT value, side, row_number() OVER (ORDER BY side, first) AS position FROM u
"""

POSITIVE_ONLY_NAMES_SQL = """
WITH l AS (SELECT name AS value, min(id) AS first FROM tender_total WHERE value > 0 GROUP BY name),
k AS (SELECT * FROM l WHERE NOT EXISTS (
        SELECT 1 FROM tender_total t WHERE t.value <= 0 AND t.name IS NOT DISTINCT FROM l.value))
SELECT value, row_number() OVER (ORDER BY first) AS position FROM k
"""

ENTRIES_APPENDED_SQL = "SELECT id, statement_id, name, value, max(id) OVER () AS last_id FROM bank_entry"

TENDERS_RENAMED_SQL = """
SELECT id, report_id, CASE WHEN name = 'nova credito' THEN 'NOVA CREDITO' ELSE name END AS name, value,
       coalesce(name = 'nova credito', false) AS changed
FROM tender_total
"""

ENTRIES_WITHOUT_ZERO_SQL = "SELECT id, statement_id, name, value FROM bank_entry WHERE NOT coalesce(value = 0, false)"

AFTER_YEAR_END_DELETE_SQL = """
WITH gone AS (SELECT id FROM shift_report
              WHERE CAST(start_time AS DATE) BETWEEN DATE '2024-12-24' AND DATE '2024-12-31')
SELECT 'shift_report' AS table_name, id FROM shift_report WHERE id NOT IN (SELECT id FROM gone)
UNION ALL
SELECT 'tender_total', id FROM tender_total WHERE report_id NOT IN (SELECT id FROM gone)
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shift_report' AS table_name, id, 'unique_start_time' AS rule FROM shift_report
   WHERE start_time IN (SELECT start_time FROM shift_report GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'shift_report', id, 'unique_end_time' FROM shift_report
   WHERE end_time IN (SELECT end_time FROM shift_report GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'tender_total', id, 'unique_tender' FROM tender_total
   WHERE (report_id, name) IN (SELECT (report_id, name) FROM tender_total WHERE report_id IS NOT NULL AND name IS NOT NULL
                               GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'bank_day', id, 'unique_date' FROM bank_day
   WHERE date IN (SELECT date FROM bank_day GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'tender_total', id, 'missing_parent' FROM tender_total t
   WHERE NOT EXISTS (SELECT 1 FROM shift_report s WHERE s.id = t.report_id)
  UNION ALL SELECT 'bank_entry', id, 'missing_parent' FROM bank_entry e
   WHERE NOT EXISTS (SELECT 1 FROM bank_day d WHERE d.id = e.statement_id)
  UNION ALL SELECT 'shift_report', id, 'not_null' FROM shift_report
   WHERE id IS NULL OR shift IS NULL OR employee IS NULL OR start_time IS NULL OR end_time IS NULL
  UNION ALL SELECT 'tender_total', id, 'not_null' FROM tender_total
   WHERE id IS NULL OR report_id IS NULL OR name IS NULL OR value IS NULL
  UNION ALL SELECT 'bank_day', id, 'not_null' FROM bank_day WHERE id IS NULL OR date IS NULL
  UNION ALL SELECT 'bank_entry', id, 'not_null' FROM bank_entry
   WHERE id IS NULL OR statement_id IS NULL OR name IS NULL OR value IS NULL)
"""

CONFORMED_TENDERS_SQL = """
SELECT id, report_id, CAST(NULL AS VARCHAR) AS type_id, CAST(NULL AS BIGINT) AS verification_id, name, value,
       CAST(NULL AS DATE) AS payment_date, CAST(NULL AS BIGINT) AS payment_value
FROM tender_total
"""


def scan_table(spark: SparkSession, data_dir: str, name: str = "shift_report") -> DataFrame:
    """Every row of a stored table with its declared schema; an unknown name is an error."""
    return read_named(spark, data_dir, name)


def project_columns(spark: SparkSession, data_dir: str, names=("id", "name", "value", "shift_report.employee")) -> DataFrame:
    """Qualified columns of tenders joined to their shifts; bare names mean the tender table."""
    t = Tables(spark, data_dir)
    base = t.tender_total.alias("tender_total")
    shifts = t.shift_report.alias("shift_report")
    joined = base.join(shifts, F.col("tender_total.report_id") == F.col("shift_report.id"))
    return Q.project_columns(joined, "tender_total", {"shift_report": shifts}, list(names))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank entries that are credits and whose narrative starts with a card settlement prefix."""
    return Q.filter_rows(Tables(spark, data_dir).bank_entry, {
        "value": lambda c: c > 0,
        "name": lambda c: c.startswith("LIQUIDACAO"),
    })


def _tender_shift(t: Tables, how: str) -> DataFrame:
    s = t.shift_report.select(F.col("id").alias("report_id"), "shift", "start_time")
    return t.tender_total.join(s, "report_id", how).select("id", "report_id", "name", "value", "shift", "start_time")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tender totals with their shifts; orphan tenders drop out."""
    return _tender_shift(Tables(spark, data_dir), "inner")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tender totals with their shifts; orphan tenders kept with null shift columns."""
    return _tender_shift(Tables(spark, data_dir), "left")


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gross till takings against daily bank credits, keeping days found on one side only."""
    t = Tables(spark, data_dir)
    till = _tender_shift(t, "inner").groupBy(F.to_date("start_time").alias("date")).agg(F.sum("value").alias("till_value"))
    credits = (
        t.bank_entry.where(F.col("value") > 0).groupBy("statement_id").agg(F.sum("value").alias("v"))
        .join(t.bank_day.select(F.col("id").alias("statement_id"), "date"), "statement_id")
        .groupBy("date").agg(F.sum("v").alias("bank_value"))
    )
    return till.join(credits, "date", "full").select("date", "till_value", "bank_value")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee rates with their payment types, keeping types that have no rate."""
    t = Tables(spark, data_dir)
    rates = t.fee_rate.select(F.col("id").alias("rate_id"), "type_id", "rate", "start_time")
    return rates.join(t.payment_type.select(F.col("id").alias("type_id")), "type_id", "right").select(
        "type_id", "rate_id", "rate", "start_time"
    )


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bank day paired with every payment type."""
    t = Tables(spark, data_dir)
    return Q.pair_with_all(t.bank_day, t.payment_type, "id", "type_id").select(
        F.col("id").alias("statement_id"), "date", "type_id"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank entries with identical copies collapsed."""
    return Tables(spark, data_dir).bank_entry.select("statement_id", "name", "value").distinct()


def group_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative tender per name: the one with the smallest id."""
    t = Tables(spark, data_dir).tender_total
    return Q.group_rows(t.select("name", "id", "report_id", "value"), ["name"], "id").select("name", "id", "report_id", "value")


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank entries by value descending, then name and id ascending, nulls lowest, with positions."""
    order = [F.col("value").desc_nulls_last(), F.col("name").asc_nulls_first(), F.col("id").asc_nulls_first()]
    return Q.order_rows(Tables(spark, data_dir).bank_entry, order).select("id", "statement_id", "name", "value", "position")


def page_rows(spark: SparkSession, data_dir: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """One page of bank entries ordered by id."""
    return Q.page_rows(Tables(spark, data_dir).bank_entry, [F.col("id").asc()], offset, limit)


# -- ordered sets -------------------------------------------------------------------------

def first_seen_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tender name once, at its first occurrence by id, numbered in that order."""
    fs = Q.first_seen(Tables(spark, data_dir).tender_total, "name", "id")
    out = Q.with_position(fs, [F.col("first").asc(), F.col("value").asc_nulls_first()])
    return out.select(F.col("value").alias("name"), F.col("first").alias("first_id"), "position")


def ordered_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tender names in first-seen order, then bank narratives not seen yet, in their first-seen order."""
    t = Tables(spark, data_dir)
    left = Q.first_seen(t.tender_total, "name", "id").withColumn("side", F.lit("left"))
    right = Q.null_safe_anti(Q.first_seen(t.bank_entry, "name", "id"), left, "value").withColumn("side", F.lit("right"))
    both = left.unionByName(right)
    return Q.with_position(both, [F.col("side").asc(), F.col("first").asc()]).select("value", "side", "position")


def ordered_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of positive tenders, first-seen by id, that never occur on a zero or negative tender."""
    t = Tables(spark, data_dir).tender_total
    left = Q.first_seen(t.where(F.col("value") > 0), "name", "id")
    right = t.where(F.col("value") <= 0).select(F.col("name").alias("value"))
    kept = Q.null_safe_anti(left, right, "value")
    return Q.with_position(kept, [F.col("first").asc()]).select("value", "position")


# -- maintenance ----------------------------------------------------------------------------

def append_rows(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Append all bank entries to an empty stored entry table after checking parents and not-nulls."""
    t = Tables(spark, data_dir)
    store = store or Store.fresh(spark, "append")
    batch = t.bank_entry.select("id", "statement_id", "name", "value")
    M.validate_batch(batch, t.bank_day, "statement_id", ["id", "statement_id", "name", "value"])
    last_id = batch.agg(F.max("id")).first()[0]
    stored = store.append("entry_table", batch)
    return stored.withColumn("last_id", F.lit(last_id).cast("long"))


def update_where(spark: SparkSession, data_dir: str, condition_value: str = "nova credito",
                 new_value: str = "NOVA CREDITO", store: Store | None = None) -> DataFrame:
    """Rename matching tenders in the stored table, and settle the changed rows anew; every tender, with ``changed``."""
    store = store or Store.fresh(spark, "update")
    t = CurrentTables(store, data_dir)
    renamed = M.update_where(t.tender_total, {"name": new_value}, F.col("name") == condition_value)
    quoted = [value.replace("\\", "\\\\").replace("'", "\\'") for value in (condition_value, new_value)]
    correct_one(t, Correction("tender_total", f"name = '{quoted[0]}'", {"name": f"'{quoted[1]}'"}))
    if not store.exists("settled_tender"):
        store.overwrite("settled_tender", settle_tenders(t.tender_total, t.shift_report, t.tender_rule, t.fee_rate, t.bank_holiday))
    return renamed.select("id", "report_id", "name", "value", "changed")


def delete_where(spark: SparkSession, data_dir: str, store: Store | None = None, condition: str | None = "value = 0") -> DataFrame:
    """Delete the stored bank entries that meet an SQL condition (None: all); returns those that remain."""
    t = CurrentTables(store or Store.fresh(spark, "delete"), data_dir)
    correct_one(t, Correction("bank_entry", "true" if condition is None else condition))
    return t.bank_entry


def delete_cascade(spark: SparkSession, data_dir: str, from_date: str = "2024-12-24", to_date: str = "2024-12-31",
                   store: Store | None = None) -> DataFrame:
    """Delete the stored shifts of a date range together with their tenders; returns the ids that remain in both tables."""
    t = CurrentTables(store or Store.fresh(spark, "cascade"), data_dir)
    correct_one(t, Correction("shift_report", shifts_between(from_date, to_date)))
    return t.shift_report.select(F.lit("shift_report").alias("table_name"), "id").unionByName(
        t.tender_total.select(F.lit("tender_total").alias("table_name"), "id"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of shifts, tenders, bank days and entries that breaks a unique, not-null or parent rule."""
    t = Tables(spark, data_dir)
    return M.check_constraints(t.shift_report, t.tender_total, t.bank_day, t.bank_entry)


def conform_schema(spark: SparkSession, data_dir: str, can_fill: bool = True, can_purge: bool = False,
                   raise_errors: bool = True) -> DataFrame:
    """A raw tender batch brought to the stored tender schema."""
    return M.conform_schema(Tables(spark, data_dir).tender_total, STORED_SCHEMAS["tender_total"], can_fill, can_purge, raise_errors)


# -- seeding ------------------------------------------------------------------------------

SEEDED_TABLES = ("type", "finisher_pattern", "statement_entry_pattern", "rate")


def _seed_store_write(store: Store, inserted: DataFrame) -> None:
    for name in SEEDED_TABLES:
        store.append(f"seed_{name}", inserted.where(F.col("table_name") == name))


def seed_if_absent(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Seed rows inserted into ``store``: each row whose equal is not already there, so a second run inserts none."""
    from tillbank.operators.seeding import seed_if_absent as pick
    from tillbank.sources.seeds import seed_rows_with_supplied

    t = Tables(spark, data_dir)
    store = store or Store.fresh(spark, "seed")
    stored = [store.read(f"seed_{name}") for name in SEEDED_TABLES if store.exists(f"seed_{name}")]
    inserted = pick(seed_rows_with_supplied(t.seed_file), reduce(DataFrame.unionByName, stored) if stored else None)
    written = store.overwrite("seed_inserted", inserted)
    _seed_store_write(store, written)
    return written
