"""Reconciliation: expected against received money per day and payment type.

Both sides are aggregated before anything is joined: settled tenders by
(payment_date, type_id) and bank entries by (statement_id, type_id), with
map-side partial aggregation absorbing hot days. Only the small aggregates
meet the (days x types) grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbank.functions.timestamps import wall_clock
from tillbank.operators.rules import classify_entries, entry_fallback, entry_rules, entry_type
from tillbank.session import ensure_checkpoint_dir


def entries_with_date(entries: DataFrame, days: DataFrame) -> DataFrame:
    """Each entry with the date of its bank day (null when the day is missing)."""
    d = days.select(F.col("id").alias("statement_id"), "date")
    return entries.join(d, "statement_id", "left")


def classify_bank_entries(entries: DataFrame, days: DataFrame, rules: DataFrame) -> DataFrame:
    """Every bank entry with its bank date and payment type."""
    return classify_entries(entries_with_date(entries, days), rules).select(
        "id", "statement_id", "date", "name", "value", "type_id"
    )


def fallback_entries(entries: DataFrame, days: DataFrame, rules: DataFrame) -> DataFrame:
    """Narratives that only the catch-all rules (or no rule) classify, with counts and totals."""
    rs = entry_rules(rules)
    df = entries.select(
        "name", "value",
        entry_type(F.col("name"), F.col("value"), rs).alias("type_id"),
        entry_fallback(F.col("name"), F.col("value"), rs).alias("_fallback"),
    ).where("_fallback")
    return df.groupBy("name", "type_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("value").alias("total_value"))


def payment_day_totals(settled: DataFrame) -> DataFrame:
    """Net till money per (payment_date, type_id) for every dated tender, untyped ones too."""
    return (
        settled.where(F.col("payment_date").isNotNull())
        .groupBy("payment_date", "type_id")
        .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("long").alias("expected"), F.count(F.lit(1)).alias("n_tenders"))
    )


def expected_totals(settled: DataFrame) -> DataFrame:
    """Net till money per (payment_date, type_id), both not null."""
    return payment_day_totals(settled).where(F.col("type_id").isNotNull())


def received_totals(classified: DataFrame, days: DataFrame) -> DataFrame:
    """Bank money per (date, type_id), both not null.

    Entries are first summed per (statement_id, type_id), so the join to the
    bank-day table sees one row per day and type, however hot a day is.
    """
    per_day = (
        classified.where(F.col("type_id").isNotNull())
        .groupBy("statement_id", "type_id")
        .agg(F.sum("value").alias("received"), F.count(F.lit(1)).alias("n_entries"))
    )
    d = days.select(F.col("id").alias("statement_id"), "date").where(F.col("date").isNotNull())
    return (
        per_day.join(d, "statement_id")
        .groupBy("date", "type_id")
        .agg(F.sum("received").cast("long").alias("received"), F.sum("n_entries").cast("long").alias("n_entries"))
    )


def types_on_days(types: DataFrame, days: Column) -> DataFrame:
    """Every payment type with every date of the array ``days``, which has one element per calendar day at most."""
    return types.select(F.col("id").alias("type_id")).where(F.col("type_id").isNotNull()).distinct().select(
        F.explode(days).alias("date"), "type_id")


def distinct_days(rows: DataFrame) -> Column:
    """The distinct values of ``date`` as an array literal; they are at most one per calendar day."""
    days = rows.select("date").where(F.col("date").isNotNull()).distinct().collect()
    return F.array(*[F.lit(r.date) for r in days]).cast("array<date>")


def as_date(value) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def day_totals_once(settled: DataFrame) -> DataFrame:
    """The per-(payment_date, type_id) totals, checkpointed: at most days x types rows.

    Both the default date range and the expected side read this one small
    result, so the tenders are scanned and settled once.
    """
    ensure_checkpoint_dir(settled.sparkSession)
    return payment_day_totals(settled).checkpoint()


def date_bounds(day_totals: DataFrame, days: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """One row (start_date, end_date): given values, else the span of payment and bank dates.

    ``day_totals`` is :func:`payment_day_totals` (or any frame with a
    ``payment_date`` column).
    """
    if start_date is not None and end_date is not None:
        return day_totals.sparkSession.range(1).select(as_date(start_date).alias("start_date"), as_date(end_date).alias("end_date"))
    pay = day_totals.where(F.col("payment_date").isNotNull()).groupBy().agg(
        F.min("payment_date").alias("lo"), F.max("payment_date").alias("hi"))
    bank = days.groupBy().agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    both = pay.unionByName(bank).groupBy().agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return both.select(
        (F.col("lo") if start_date is None else as_date(start_date)).alias("start_date"),
        (F.col("hi") if end_date is None else as_date(end_date)).alias("end_date"),
    )


def grid_from_bounds(bounds: DataFrame, types: DataFrame) -> DataFrame:
    """Every date of [start_date, end_date] with every type; a reversed or unknown range gives no rows."""
    lo, hi = bounds.first()
    if lo is None or hi is None or lo > hi:
        return types_on_days(types, F.array().cast("array<date>"))
    return types_on_days(types, F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY")))


def verification_grid(types: DataFrame, start_date="2023-01-01", end_date="2025-12-31") -> DataFrame:
    """Every day of an inclusive range paired with every payment type."""
    bounds = types.sparkSession.range(1).select(as_date(start_date).alias("start_date"), as_date(end_date).alias("end_date"))
    return grid_from_bounds(bounds, types)


def reconcile(
    settled: DataFrame,
    classified: DataFrame,
    days: DataFrame,
    types: DataFrame,
    start_date=None,
    end_date=None,
    tolerance: int = 0,
) -> DataFrame:
    """Expected and received money for every (date, type_id) of the range; 0 where none."""
    per_day = day_totals_once(settled) if start_date is None or end_date is None else payment_day_totals(settled)
    exp = per_day.where(F.col("type_id").isNotNull()).select(F.col("payment_date").alias("date"), "type_id", "expected")
    rec = received_totals(classified, days).select("date", "type_id", "received")
    grid = grid_from_bounds(date_bounds(per_day, days, start_date, end_date), types)
    out = (
        grid.join(exp, ["date", "type_id"], "left")
        .join(rec, ["date", "type_id"], "left")
        .select(
            "date", "type_id",
            F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
            F.coalesce("received", F.lit(0)).cast("long").alias("received"),
        )
    )
    diff = F.col("received") - F.col("expected")
    return out.select("*", diff.alias("difference"), (F.abs(diff) <= F.lit(tolerance)).alias("is_verified"))


def weekly_reconciliation(reconciled: DataFrame, tolerance: int = 0) -> DataFrame:
    """The cells of :func:`reconcile` summed per week (weeks start on Monday) and type.

    A payout that lands a day late shows as a shortfall and an excess on two
    days but balances within the week, so the weekly view separates slow
    settlement from missing money. The input holds one row per day and type,
    so this is one small aggregate at any data size. ``n_days`` shows the
    partial weeks at the ends of the range; ``unverified_days`` counts the
    days whose own cell did not match.
    """
    return (
        reconciled.groupBy(F.trunc("date", "week").alias("week_start"), "type_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum("expected").cast("long").alias("expected"),
            F.sum("received").cast("long").alias("received"),
            F.sum(F.when(F.col("is_verified"), 0).otherwise(1)).cast("long").alias("unverified_days"),
        )
        .select(
            "week_start", "type_id", "n_days", "expected", "received",
            (F.col("received") - F.col("expected")).alias("difference"),
            (F.abs(F.col("received") - F.col("expected")) <= F.lit(tolerance)).alias("is_verified"),
            "unverified_days",
        )
    )


def late_settlements(reconciled: DataFrame, days: DataFrame, tolerance: int = 0) -> DataFrame:
    """Shortfalls that the next loaded bank day of the same type makes up, fully or in part.

    Only dates with a loaded statement are judged, and each is paired with
    the next such date, so every excess is set against one shortfall only.
    One row per short cell whose next loaded day of its type shows an
    excess: ``covered`` is the part of the shortfall that excess makes up,
    ``remaining`` what is still missing, and ``is_settled_late`` says the
    shortfall was made up within ``tolerance`` cents. The window runs per
    type over one row per loaded day, so a task holds one type's calendar,
    not its tenders or entries.
    """
    loaded = days.where(F.col("date").isNotNull()).select("date").distinct()
    cells = reconciled.join(loaded, "date")
    following = F.lead(F.struct("date", "difference")).over(Window.partitionBy("type_id").orderBy("date"))
    paired = cells.select("date", "type_id", (-F.col("difference")).alias("shortfall"), following.alias("_next"))
    excess = F.col("_next.difference")
    covered = F.least(F.col("shortfall"), excess)
    return (
        paired.where((F.col("shortfall") > F.lit(tolerance)) & (excess > 0))
        .select(
            "date", "type_id", "shortfall",
            F.col("_next.date").alias("next_date"),
            excess.alias("next_excess"),
            covered.alias("covered"),
            (F.col("shortfall") - covered).alias("remaining"),
            ((F.col("shortfall") - covered) <= F.lit(tolerance)).alias("is_settled_late"),
        )
    )


def unpaid_shifts(settled: DataFrame, classified: DataFrame, days: DataFrame) -> DataFrame:
    """Each shift's money that is due on a loaded bank day carrying no entry of its type.

    One row per (date, type_id, report_id) with the shift's net value due and
    its tender count, for money that was never paid in at all rather than
    paid short. Only dates with a loaded statement count: a date past the
    last statement is not yet seen. The loaded dates and the (date, type_id)
    cells holding any entry are at most days x types rows, so they are sent to
    the tenders: only unpaid ones are added up, shift by shift, and none is
    gathered by its date.
    """
    bank_dates = days.select("date").where(F.col("date").isNotNull()).distinct()
    paid = received_totals(classified, days).select("date", "type_id")
    owed = settled.where(
        F.col("payment_date").isNotNull() & F.col("type_id").isNotNull() & F.col("payment_value").isNotNull()
    ).withColumn("date", F.col("payment_date"))
    unpaid = owed.join(F.broadcast(bank_dates), "date", "left_semi").join(F.broadcast(paid), ["date", "type_id"], "left_anti")
    return (
        unpaid.groupBy("date", "type_id", "report_id")
        .agg(F.sum("payment_value").cast("long").alias("expected"), F.count(F.lit(1)).alias("n_tenders"))
        .where(F.col("expected") != 0)
    )


def verification_status(reconciled: DataFrame, verified_on, tolerance: int = 0) -> DataFrame:
    """Each cell verified when |received - expected| <= tolerance, stamped with the check time."""
    return reconciled.select(
        "date", "type_id",
        (F.abs(F.col("received") - F.col("expected")) <= F.lit(tolerance)).alias("is_verified"),
        wall_clock(verified_on).alias("verified_on"),
    )


def cell_id(date: Column, type_id: Column) -> Column:
    """A verification key that is the same on every run for the same (date, type_id)."""
    return F.xxhash64(F.lit("verification"), date.cast("string"), type_id)


def in_range(date: Column, start_date=None, end_date=None) -> Column:
    """Whether ``date`` lies in an inclusive range; a bound of None leaves that side open."""
    after = F.lit(True) if start_date is None else date >= as_date(start_date)
    return after if end_date is None else after & (date <= as_date(end_date))


def cell_in_range(date: str, start_date, end_date) -> Column:
    """The cell key of a row's ``date`` column and type; null without either or outside the range."""
    inside = F.col("type_id").isNotNull() & in_range(F.col(date), start_date, end_date)
    return F.when(inside, cell_id(F.col(date), F.col("type_id")))


def verification_rows(cells: DataFrame, verified_on) -> DataFrame:
    """Reconciled cells in the layout of the stored verification table, stamped with the check time."""
    return cells.select(
        cell_id(F.col("date"), F.col("type_id")).alias("id"), "type_id", "date",
        wall_clock(verified_on).alias("verified_on"), "is_verified",
    )


def resolve_bounds(settled: DataFrame, days: DataFrame, start_date=None, end_date=None) -> tuple:
    """The range as two Python dates (one small aggregate when a bound is not given)."""
    row = date_bounds(settled.select("payment_date"), days, start_date, end_date).first()
    return row.start_date, row.end_date


def link_members(settled: DataFrame, classified: DataFrame, start_date, end_date) -> DataFrame:
    """Every settled tender and classified entry with its cell and whether the cell is in range."""
    tenders = settled.select(F.lit("tender").alias("side"), F.col("id").alias("member_id"), F.col("payment_date").alias("date"), "type_id")
    entries = classified.select(F.lit("entry").alias("side"), F.col("id").alias("member_id"), "date", "type_id")
    both = tenders.unionByName(entries)
    cell = cell_in_range("date", start_date, end_date)
    return both.select("side", "member_id", "date", "type_id", cell.isNotNull().alias("in_cell"), cell.alias("verification_id"))


def verification_totals(
    settled: DataFrame, classified: DataFrame, days: DataFrame, types: DataFrame, start_date=None, end_date=None
) -> DataFrame:
    """Gross tender value and entry value of the members of every cell of the range."""
    ensure_checkpoint_dir(settled.sparkSession)
    gross = (
        settled.where(F.col("payment_date").isNotNull())
        .groupBy("payment_date", "type_id")
        .agg(F.sum("value").alias("finishers_value"))
        .checkpoint()
    )
    grid = grid_from_bounds(date_bounds(gross, days, start_date, end_date), types)
    fin = gross.where(F.col("type_id").isNotNull()).select(F.col("payment_date").alias("date"), "type_id", "finishers_value")
    ent = received_totals(classified, days).select("date", "type_id", F.col("received").alias("statement_entries_value"))
    return grid.join(fin, ["date", "type_id"], "left").join(ent, ["date", "type_id"], "left").select(
        "date", "type_id",
        F.coalesce("finishers_value", F.lit(0)).cast("long").alias("finishers_value"),
        F.coalesce("statement_entries_value", F.lit(0)).cast("long").alias("statement_entries_value"),
    )
