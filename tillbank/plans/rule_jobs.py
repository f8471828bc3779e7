"""Jobs that set up the rule tables and carry changes of rules through to the stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbank.operators import changes
from tillbank.operators.reconcile import entries_with_date
from tillbank.operators.rules import changed_rules
from tillbank.operators.seeding import seed_if_absent, stored_rule_rows
from tillbank.operators.settlement import with_shift
from tillbank.plans.books import DAY_TOTALS, add_up_days
from tillbank.plans.store import CurrentTables, Store
from tillbank.sources.seeds import seed_rows_with_supplied
from tillbank.sources.tables import Tables

#: The stored table that each list of a seed document fills.
SEEDED = {"type": "payment_type", "finisher_pattern": "tender_rule", "statement_entry_pattern": "entry_rule", "rate": "fee_rate"}

#: Rules for two spellings that tills and banks use and that no other rule knows.
LOWER_CASE_CREDIT = {"type_id": "card.credit.nova", "pattern": "^nova credito$", "payment_interval": 30}
LOWER_CASE_DEPOSIT = {"type_id": "cash", "pattern": "^deposito dinheiro.*$", "value_pattern": r"^\d+$"}


def _current(store: Store, t: Tables, name: str) -> DataFrame:
    """A table as the store has it, or as it was delivered if the store has none yet."""
    return store.read(name) if store.exists(name) else getattr(t, name)


def seed_rules(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Store the type, rule and rate tables with the seed rows that they lack; return all their rows.

    New rules and rates get ascending ids above the stored ones, in the order of the seed documents.
    """
    t = Tables(spark, data_dir)
    store = store or Store.fresh(spark, "seed-rules")
    tables = {name: _current(store, t, name) for name in SEEDED.values()}
    inserted = store.overwrite("seed_inserted", seed_if_absent(seed_rows_with_supplied(t.seed_file), stored_rule_rows(*tables.values())))
    for source, name in SEEDED.items():
        old, new = tables[name], inserted.where(F.col("table_name") == source)
        if name == "payment_type":
            new = new.withColumn("id", F.col("type_id"))
        else:
            last = old.agg(F.max("id")).first()[0] or 0
            new = new.withColumn("id", F.row_number().over(Window.partitionBy("table_name").orderBy("path", "position")) + F.lit(last))
        tables[name] = store.overwrite(name, old.unionByName(new.select([F.col(f.name).cast(f.dataType) for f in old.schema])))
    parts = [table.withColumn("table_name", F.lit(name)).withColumn("id", F.col("id").cast("string")) for name, table in tables.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.select("table_name", "id", "type_id", "pattern", "value_pattern", "payment_interval", "rate", "start_time")


def apply_rule_changes(spark: SparkSession, data_dir: str, tender_changes: Sequence[dict] = (LOWER_CASE_CREDIT,),
                       entry_changes: Sequence[dict] = (LOWER_CASE_DEPOSIT,), store: Store | None = None) -> DataFrame:
    """Store changed tender and entry rules, settle and classify again, and list every row that they change."""
    store = store or Store.fresh(spark, "rule-changes")
    t = CurrentTables(store, data_dir)
    rules = {name: _current(store, t, name) for name in ("tender_rule", "entry_rule")}
    sold = with_shift(t.tender_total, t.shift_report)
    tenders = changes.resettle(sold, rules["tender_rule"], changed_rules(rules["tender_rule"], list(tender_changes)), t.fee_rate, t.bank_holiday)
    entries = changes.reclassify(entries_with_date(t.bank_entry, t.bank_day), rules["entry_rule"],
                                 changed_rules(rules["entry_rule"], list(entry_changes)))
    listed = tenders.where("changed").withColumn("side", F.lit("tender")).unionByName(
        entries.where("changed").withColumn("side", F.lit("entry")), allowMissingColumns=True)
    listed = store.overwrite("rule_change", listed.select(
        "side", "id", "old_type_id", "new_type_id", "old_payment_date", "new_payment_date", "old_payment_value", "new_payment_value"))
    store.overwrite("settled_tender", tenders.select(
        "id", "report_id", "name", "value", *[F.col(f"new_{c}").alias(c) for c in changes.SETTLED]))
    store.overwrite("classified_entry", entries.select("id", "statement_id", "date", "name", "value", F.col("new_type_id").alias("type_id")))
    if store.exists(DAY_TOTALS):
        add_up_days(store)
    # The rules are stored last, so a run that stops before has them still to apply.
    store.overwrite("tender_rule", changed_rules(rules["tender_rule"], list(tender_changes)))
    store.overwrite("entry_rule", changed_rules(rules["entry_rule"], list(entry_changes)))
    return listed
