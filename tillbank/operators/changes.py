"""Keeping derived columns current after edits, by recomputing only the affected rows.

Edits arrive as DataFrames keyed like the stored rows; each function returns
the whole new table with a ``changed`` flag, ready to be written as the
table's next version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbank.config import CASH_TYPE
from tillbank.operators.calendar import BusinessCalendar
from tillbank.operators.rules import classify_entries, classify_tenders, entry_rules, entry_type
from tillbank.operators.settlement import due_date, latest_rate_column, net_value, rate_rows, settle_sold


def refresh_on_report_change(settled: DataFrame, tenders: DataFrame, edited_shifts: DataFrame, rules: DataFrame,
                             holidays: DataFrame, cash_type: str = CASH_TYPE) -> DataFrame:
    """Tenders of edited shifts get type and payment date re-derived; net values stay as they were.

    ``settled`` holds (id, type_id, payment_date, payment_value); ``tenders``
    the raw (id, report_id, name); ``edited_shifts`` the new (id, shift,
    start_time) of every edited shift.
    """
    cal = BusinessCalendar(holidays)
    shifts = edited_shifts.select(F.col("id").alias("report_id"), "shift", "start_time")
    hit = tenders.select("id", "report_id", "name").join(shifts, "report_id")
    hit = classify_tenders(hit, rules)
    hit = hit.withColumn("_due", due_date(F.to_date("start_time"), F.col("payment_interval"), F.col("type_id"), F.col("shift"), cash_type))
    hit = cal.roll_column(hit, "_due", "new_payment_date").select("id", F.col("type_id").alias("new_type_id"), "new_payment_date")
    return _refresh_select(settled, hit)


def _refresh_select(settled: DataFrame, hit: DataFrame) -> DataFrame:
    marked = hit.withColumn("_hit", F.lit(True))
    out = settled.join(marked, "id", "left").withColumn("_hit", F.coalesce("_hit", F.lit(False)))
    return out.select(
        "id",
        F.when(F.col("_hit"), F.col("new_type_id")).otherwise(F.col("type_id")).alias("type_id"),
        F.when(F.col("_hit"), F.col("new_payment_date")).otherwise(F.col("payment_date")).alias("payment_date"),
        "payment_value",
        F.col("_hit").alias("changed"),
    )


def reprice_on_rate_change(settled: DataFrame, rates_after: DataFrame, changed_types: list[str]) -> DataFrame:
    """Tenders whose type had a rate change get the type's latest rate after the change applied.

    ``settled`` holds (id, type_id, value, payment_value); ``rates_after`` is
    the whole rate table after the change; ``changed_types`` lists the types
    of the added or edited rate rows.
    """
    rows = rate_rows(rates_after)
    hit = F.col("type_id").isin(list(changed_types)) if changed_types else F.lit(False)
    new_value = net_value(F.col("value"), latest_rate_column(F.col("type_id"), rows))
    return settled.select(
        "id", "type_id",
        F.when(hit, new_value).otherwise(F.col("payment_value")).alias("payment_value"),
        F.coalesce(hit, F.lit(False)).alias("changed"),
    )


def reclassify_on_entry_change(classified: DataFrame, edits: DataFrame, rules: DataFrame) -> DataFrame:
    """Edited entries (id, name) take the new name and a recomputed type; others stay as they were."""
    e = edits.select("id", F.col("name").alias("_new_name"), F.lit(True).alias("_hit"))
    out = classified.join(e, "id", "left").withColumn("_hit", F.coalesce("_hit", F.lit(False)))
    out = out.withColumn("name", F.when(F.col("_hit"), F.col("_new_name")).otherwise(F.col("name")))
    out = out.withColumn("_new_type", entry_type(F.col("name"), F.col("value"), entry_rules(rules)))
    return out.select(
        "id", "name",
        F.when(F.col("_hit"), F.col("_new_type")).otherwise(F.col("type_id")).alias("type_id"),
        F.col("_hit").alias("changed"),
    )


SETTLED = ["type_id", "payment_date", "payment_value"]


def resettle(sold: DataFrame, old_rules: DataFrame, new_rules: DataFrame, rates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Tenders that have their shift, settled by two sets of rules: ``old_`` columns, ``new_`` columns and ``changed``.

    Both run over the same row, so nothing is joined to compare them.
    """
    calendar = BusinessCalendar(holidays)
    for side, rules in (("old", old_rules), ("new", new_rules)):
        columns = sold.columns
        sold = settle_sold(sold, rules, rates, calendar).select(*columns, *[F.col(c).alias(f"{side}_{c}") for c in SETTLED])
    return sold.withColumn("changed", _differs(SETTLED))


def reclassify(entries: DataFrame, old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Bank entries classified by two sets of rules: old_type_id, new_type_id and ``changed``."""
    for side, rules in (("old", old_rules), ("new", new_rules)):
        entries = classify_entries(entries, rules).withColumnRenamed("type_id", f"{side}_type_id")
    return entries.withColumn("changed", _differs(["type_id"]))


def _differs(columns: list[str]) -> Column:
    return ~F.struct(*[f"old_{c}" for c in columns]).eqNullSafe(F.struct(*[F.col(f"new_{c}").alias(f"old_{c}") for c in columns]))
