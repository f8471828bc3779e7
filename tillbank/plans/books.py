"""Corrections of stored shifts, tenders, entries and rates, with everything that follows from them.

Each correction works on the rows as the earlier ones left them and rewrites only the files that it changes.
What a correction concerns is logged before any row changes: shifts, tenders and entries by id, fees by payment
type. Settling, classifying and the day totals are brought up to date from that log. A run that stops anywhere
leaves the log, and the next one finishes its work first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbank.functions.timestamps import wall_clock
from tillbank.operators import reconcile as R
from tillbank.operators.settlement import latest_rate_column, net_value, rate_rows, settle_tenders
from tillbank.plans.store import CurrentTables, Store
from tillbank.session import broadcast_if_small, collect_dimension, ensure_checkpoint_dir

#: What has derived rows that are out of date: shifts, tenders and entries by id, fees by payment type.
CHANGE_LOG, CHANGE_SCHEMA = "correction_log", "table string, id long, type_id string"
#: Money due and received per day and payment type, for every day that has any.
DAY_TOTALS = "day_total"
SETTLED = ["id", "report_id", "name", "value", "type_id", "payment_date", "payment_value"]
CORRECTED_TABLES = ("shift_report", "tender_total", "bank_entry", "fee_rate")


@dataclass(frozen=True)
class Correction:
    """Delete the rows of a table that meet an SQL condition, or set columns of them to SQL expressions.

    Deleted shifts take their tenders with them. ``condition`` can be a function of the current tables that gives the text.
    """

    table: str
    condition: str | Callable[[CurrentTables], str]
    assignments: dict[str, str] = field(default_factory=dict)


def shifts_between(first: str, last: str) -> str:
    """Condition for the shifts that start on the days of an inclusive range; it reaches the scan as a range of times."""
    return f"start_time >= timestamp_ntz'{first}' and start_time < timestamp_ntz'{last}' + interval 1 day"


def latest_rate_of(type_id: str) -> Callable[[CurrentTables], str]:
    """Condition for the fee rate of a type that applies now."""

    def condition(t: CurrentTables) -> str:
        best = t.fee_rate.where(F.col("type_id") == type_id).agg(F.max(F.struct("start_time", "id"))["id"]).first()[0]
        return "false" if best is None else f"id = {best}"

    return condition


#: Two weeks of shifts entered twice, spellings that no rule knows, and a renegotiated fee.
USUAL_CORRECTIONS = (
    Correction("shift_report", shifts_between("2024-06-03", "2024-06-09")),
    Correction("shift_report", shifts_between("2024-12-24", "2024-12-31")),
    Correction("tender_total", "name = 'nova credito'", {"name": "'NOVA CREDITO'"}),
    Correction("bank_entry", "startswith(name, 'deposito dinheiro')", {"name": "'DEPÓSITO DINHEIRO' || substr(name, 18)"}),
    Correction("fee_rate", latest_rate_of("card.debit.nova"), {"rate": "0.02D"}),
)


def _with(keys: DataFrame, column: str = "id") -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.join(keys.select(F.col("id").alias(column)), column, "left_semi")


def _without(keys: DataFrame, column: str = "id") -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.join(keys.select(F.col("id").alias(column)), column, "left_anti").select(*rows.columns)


def _assign(rows: DataFrame, condition: str, assignments: dict[str, str]) -> DataFrame:
    hit = F.coalesce(F.expr(condition), F.lit(False))
    return rows.withColumns({name: F.when(hit, F.expr(value).cast(rows.schema[name].dataType)).otherwise(F.col(name)) for name, value in assignments.items()})


def _concerned(correction: Correction, hit: DataFrame) -> DataFrame:
    """What the change log notes of the rows ``hit`` before they are corrected."""
    table = F.lit(correction.table).alias("table")
    if correction.table != "fee_rate":
        return hit.select(table, "id", F.lit(None).cast("string").alias("type_id"))
    types = hit.select("type_id").unionByName(_assign(hit, "true", correction.assignments).select("type_id")).distinct()
    return types.select(table, F.lit(None).cast("long").alias("id"), "type_id")


def correct(t: CurrentTables, correction: Correction) -> None:
    """Make one correction of the stored rows and log what it concerns.

    :func:`refresh` then brings the derived rows up to date. A store without any needs no log.
    """
    if correction.table not in CORRECTED_TABLES:
        raise ValueError(f"{correction.table!r} cannot be corrected; the tables are {', '.join(CORRECTED_TABLES)}")
    store, table = t.store, correction.table
    t.adopt(table)
    derived = store.exists("settled_tender") or store.exists("classified_entry")
    if derived:
        open_books(t, finish=False)
    condition = correction.condition if isinstance(correction.condition, str) else correction.condition(t)
    hit = getattr(t, table).where(condition)
    if derived:
        store.append(CHANGE_LOG, _concerned(correction, hit))
    if correction.assignments:
        store.edit(table, lambda rows: rows.where(condition), lambda rows: _assign(rows, condition, correction.assignments))
        return
    if table == "shift_report":  # tenders go first, so that a run that stops here finds the shifts again
        ensure_checkpoint_dir(t.spark)
        t.adopt("tender_total")
        gone = broadcast_if_small(hit.select("id").checkpoint())
        store.edit("tender_total", _with(gone, "report_id"), _without(gone, "report_id"))
    store.delete(table, condition)


def _by_day(store: Store) -> DataFrame:
    """Money due and received per day and payment type, from all settled tenders and classified entries."""
    due = store.read("settled_tender").select(F.col("payment_date").alias("date"), "type_id", F.col("payment_value").alias("expected"), F.lit(0).alias("received"))
    paid = store.read("classified_entry").select("date", "type_id", F.lit(0).alias("expected"), F.col("value").alias("received"))
    dated = due.unionByName(paid).where("date is not null and type_id is not null and expected is not null and received is not null")
    return dated.groupBy("date", "type_id").agg(F.sum("expected").alias("expected"), F.sum("received").alias("received"))


def _settle(t: CurrentTables, tenders: DataFrame) -> DataFrame:
    return settle_tenders(tenders, t.shift_report, t.tender_rule, t.fee_rate, t.bank_holiday).select(*SETTLED)


def _classify(t: CurrentTables, entries: DataFrame) -> DataFrame:
    return R.classify_bank_entries(entries, t.bank_day, t.entry_rule)


def add_up_days(store: Store) -> None:
    """Add up the day totals anew from all settled tenders and classified entries."""
    store.overwrite(DAY_TOTALS, _by_day(store))


def open_books(t: CurrentTables, *, finish: bool = True) -> None:
    """Settle the tenders, classify the entries and add up the days, as far as the store lacks them.

    With ``finish``, corrections that an earlier run left half done are brought to their end.
    """
    store = t.store
    if not store.exists("settled_tender"):
        store.overwrite("settled_tender", _settle(t, t.tender_total))
    if not store.exists("classified_entry"):
        store.overwrite("classified_entry", _classify(t, t.bank_entry))
    if not store.exists(DAY_TOTALS):
        add_up_days(store)
    if finish and store.exists(CHANGE_LOG) and not store.read(CHANGE_LOG).isEmpty():
        refresh(t)


def refresh(t: CurrentTables, verified_on=None) -> DataFrame:
    """Bring all derived rows of what is logged up to date.

    Returns the day totals that change: date, type_id, old_expected, new_expected, old_received, new_received.
    """
    ensure_checkpoint_dir(t.spark)
    store = t.store
    log = store.read(CHANGE_LOG, T.StructType.fromDDL(CHANGE_SCHEMA)).distinct().checkpoint()
    shifts, tenders, entries = (
        broadcast_if_small(log.where(F.col("table") == table).select("id")) for table in ("shift_report", "tender_total", "bank_entry"))
    _refresh_settled(t, shifts, tenders, log.where("table = 'fee_rate'").select("type_id"))
    if not entries.isEmpty():
        store.edit("classified_entry", _with(entries), _without(entries), _classify(t, _with(entries)(t.bank_entry)))
    sides = ("expected", "received")
    old, new = (totals.select("date", "type_id", *[F.col(side).alias(f"{age}_{side}") for side in sides])
                for age, totals in (("old", store.read(DAY_TOTALS)), ("new", _by_day(store).checkpoint())))
    names = [f"{age}_{side}" for side in sides for age in ("old", "new")]
    both = old.join(new, ["date", "type_id"], "full").fillna(0, names).select("date", "type_id", *names)
    changes = both.where("old_expected != new_expected or old_received != new_received").checkpoint()
    _refresh_cells(store, changes, verified_on or dt.datetime.now().replace(microsecond=0))
    store.overwrite(DAY_TOTALS, new.select("date", "type_id", *[F.col(f"new_{side}").alias(side) for side in sides]))
    store.overwrite(CHANGE_LOG, t.spark.createDataFrame([], CHANGE_SCHEMA))
    return changes


def _refresh_settled(t: CurrentTables, shifts: DataFrame, tenders: DataFrame, types: DataFrame) -> None:
    """Settle the given tenders and those of the given shifts again, and take the latest fee of the given types off the others."""
    repriced = F.col("type_id").isin([row.type_id for row in collect_dimension(types, "list of changed fees")])
    rate = latest_rate_column(F.col("type_id"), rate_rows(t.fee_rate))

    def concerned(rows: DataFrame) -> DataFrame:
        return _with(shifts, "report_id")(rows).unionByName(_with(tenders)(_without(shifts, "report_id")(rows)))

    def change(rows: DataFrame) -> DataFrame:
        others = _without(tenders)(_without(shifts, "report_id")(rows))
        return others.withColumn("payment_value", F.when(repriced, net_value(F.col("value"), rate)).otherwise(F.col("payment_value")))

    t.store.edit("settled_tender", lambda rows: concerned(rows).unionByName(rows.where(repriced)), change, _settle(t, concerned(t.tender_total)))


def _refresh_cells(store: Store, changes: DataFrame, verified_on) -> None:
    """Give the stored verification cells of changed days and types their new amounts."""
    now = F.broadcast(changes.select("date", "type_id", F.col("new_expected").alias("_expected"), F.col("new_received").alias("_received")))
    verified = F.col("_expected") == F.col("_received")
    cells: dict[str, dict[str, Column]] = {
        "reconciliation": {"expected": F.col("_expected"), "received": F.col("_received"), "difference": F.col("_received") - F.col("_expected"), "is_verified": verified},
        "verification": {"is_verified": verified, "verified_on": wall_clock(verified_on)},
    }
    for name, columns in cells.items():
        if store.exists(name):
            store.edit(
                name,
                lambda rows: rows.join(now, ["date", "type_id"], "left_semi"),
                lambda rows, columns=columns: rows.join(now, ["date", "type_id"], "left").select(
                    *[F.when(F.col("_expected").isNotNull(), columns[c]).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns]
                ),
            )


def correct_books(spark: SparkSession, data_dir: str, corrections: Sequence[Correction] = USUAL_CORRECTIONS, store: Store | None = None,
                  verified_on=None) -> DataFrame:
    """Make corrections one after the other and list every day and payment type whose expected or received money changes."""
    store = store or Store.fresh(spark, "books")
    t = CurrentTables(store, data_dir)
    open_books(t)
    for correction in corrections:
        correct(t, correction)
    types = t.payment_type.select(F.col("id").alias("type_id")).distinct()
    return refresh(t, verified_on).join(types, "type_id", "left_semi").select(
        "date", "type_id", "old_expected", "new_expected", "old_received", "new_received")


def correct_one(t: CurrentTables, correction: Correction) -> None:
    """Make one correction and bring everything the store has derived from its rows up to date."""
    if t.store.exists(CHANGE_LOG):
        open_books(t)
    correct(t, correction)
    if t.store.exists(DAY_TOTALS):
        refresh(t)
