"""Jobs over the raw file tables of a data folder: each stage of ingestion, and whole loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbank.functions.amounts import amounts_to_cents as cents_of
from tillbank.functions.timestamps import local_date, local_timestamp
from tillbank.operators import reconcile as R
from tillbank.plans import loading as L
from tillbank.plans.settlement_jobs import store_cells
from tillbank.plans.store import Store
from tillbank.session import ensure_checkpoint_dir
from tillbank.sources import files as FS
from tillbank.sources import reports as RP
from tillbank.sources import seeds as SD
from tillbank.sources import statements as ST
from tillbank.sources.tables import Tables


def _all_files(t: Tables) -> DataFrame:
    return t.report_file.withColumn("kind", F.lit("report")).unionByName(t.bank_file.withColumn("kind", F.lit("bank")))


def _report_lines(t: Tables) -> DataFrame:
    return RP.report_lines(t.report_file)


def _statement_lines(t: Tables) -> DataFrame:
    return ST.statement_lines(ST.parse_statements(t.bank_file))


def scan_files(spark: SparkSession, data_dir: str, folder: str = "inbox/", name_glob: str = "*") -> DataFrame:
    """Inbox files of both kinds under ``folder`` whose name matches ``name_glob``."""
    files = FS.scan_files(_all_files(Tables(spark, data_dir)), folder, name_glob)
    return files.select("path", "kind", "length", "modification_time")


def decode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw file as text, with the encoding decided per file."""
    return FS.decode_files(_all_files(Tables(spark, data_dir))).select("path", "encoding", "text")


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed report and bank files, each with the first problem found."""
    t = Tables(spark, data_dir)
    rep = RP.file_verdicts(RP.report_lines(t.report_file)).select("path", F.lit("report").alias("kind"), "reason")
    bank = ST.parse_statements(t.bank_file).select("path", F.lit("bank").alias("kind"), "reason")
    return rep.unionByName(bank).where(F.col("reason").isNotNull())


def scan_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered body lines of every report file, split into fields."""
    return _report_lines(Tables(spark, data_dir)).select(
        "path", F.col("line_no").cast("int"), F.col("n_fields").cast("int"), "fields"
    )


def sectionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section number of every report line: the count of header lines at or before it."""
    return _report_lines(Tables(spark, data_dir)).select(
        "path", F.col("line_no").cast("int"), F.col("section_no").cast("int"), "is_header"
    )


def fill_section_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each section line with its header's employee, date and clocks."""
    return _report_lines(Tables(spark, data_dir)).where("section_no > 0").select(
        "path", F.col("line_no").cast("int"), F.col("section_no").cast("int"), "employee", "date_text", "start_text", "end_text"
    )


def section_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tender lines of every section with their tender name and amount text."""
    return _report_lines(Tables(spark, data_dir)).where("is_detail").select(
        "path", F.col("line_no").cast("int"), F.col("section_no").cast("int"), "name", "amount_text"
    )


def number_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift number of every section: its rank by start clock text within the file."""
    return _report_lines(Tables(spark, data_dir)).where("is_header").select(
        "path", F.col("section_no").cast("int"), "start_text", F.col("shift").cast("int")
    )


def scan_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional fields of every non-empty data line of every bank file."""
    return _statement_lines(Tables(spark, data_dir)).select(
        "path", F.col("line_no").cast("int"), F.col("n_fields").cast("int"), "date_text", "name", "value_text"
    )


def type_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shift and tender fields of the detail lines of accepted report files."""
    return RP.typed_report_rows(RP.report_lines(Tables(spark, data_dir).report_file)).select(
        "path", F.col("line_no").cast("int"), "shift", "employee", "start_time", "end_time", "name", "value"
    )


def type_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed date, narrative and cents of the data lines of accepted bank files."""
    return ST.typed_statement_rows(ST.parse_statements(Tables(spark, data_dir).bank_file)).select(
        "path", F.col("line_no").cast("int"), "date", "name", "value"
    )


def _union(t: Tables) -> DataFrame:
    rep = RP.typed_report_rows(RP.report_lines(t.report_file)).select(
        F.lit("report").alias("kind"), "path", F.col("line_no").cast("int"), "shift", "employee", "start_time",
        F.lit(None).cast("date").alias("date"), "name", "value", "end_time",
    )
    bank = ST.typed_statement_rows(ST.parse_statements(t.bank_file)).select(
        F.lit("bank").alias("kind"), "path", F.col("line_no").cast("int"), F.lit(None).cast("int").alias("shift"),
        F.lit(None).cast("string").alias("employee"), F.lit(None).cast("timestamp_ntz").alias("start_time"),
        "date", "name", "value", F.lit(None).cast("timestamp_ntz").alias("end_time"),
    )
    return rep.unionByName(bank)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed report and bank rows of all accepted files together, duplicates kept."""
    return _union(Tables(spark, data_dir)).drop("end_time")


def _headers(rows: DataFrame) -> DataFrame:
    shifts = rows.where(F.col("kind") == "report").select(
        F.lit("shift").alias("kind"), "shift", "employee", "start_time", "end_time", F.lit(None).cast("date").alias("date")
    )
    days = rows.where(F.col("kind") == "bank").select(
        F.lit("day").alias("kind"), F.lit(None).cast("int").alias("shift"), F.lit(None).cast("string").alias("employee"),
        F.lit(None).cast("timestamp_ntz").alias("start_time"), F.lit(None).cast("timestamp_ntz").alias("end_time"), "date",
    )
    return shifts.unionByName(days).distinct()


def extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shifts and bank days found in the typed detail rows."""
    return _headers(_union(Tables(spark, data_dir)))


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable surrogate keys of shifts, bank days, tenders and entries from their natural keys."""
    ensure_checkpoint_dir(spark)
    rows = _union(Tables(spark, data_dir))
    heads = _headers(rows)
    shifts = heads.where(F.col("kind") == "shift").select(
        "kind", L.natural_key(F.col("start_time")).alias("natural_key"), L.shift_key(F.col("start_time")).alias("id"))
    days = heads.where(F.col("kind") == "day").select(
        "kind", L.natural_key(F.col("date")).alias("natural_key"), L.day_key(F.col("date")).alias("id"))
    tenders = rows.where(F.col("kind") == "report").select(*L.TENDER_NATURAL).distinct()
    tenders = tenders.withColumn("id", L.tender_key(*map(F.col, L.TENDER_NATURAL))).checkpoint()
    entries = L.number_identical(rows.where(F.col("kind") == "bank"), ["date", "name", "value"]).select(*L.ENTRY_NATURAL)
    entries = entries.withColumn("id", L.entry_key(*map(F.col, L.ENTRY_NATURAL))).checkpoint()
    keyed = shifts.unionByName(days)
    for kind, found, natural in (("tender", tenders, L.TENDER_NATURAL), ("entry", entries, L.ENTRY_NATURAL)):
        keyed = keyed.unionByName(L.tell_keys_apart(found, "id", natural).select(
            F.lit(kind).alias("kind"), L.natural_key(*map(F.col, natural)).alias("natural_key"), "id"))
    return keyed


def attach_header_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detail row with the key of its header: its shift for tenders, its bank day for entries.

    Header keys are functions of the header's natural key, so the lookup is a
    column expression rather than a join of detail rows to headers.
    """
    rows = _union(Tables(spark, data_dir))
    parent = F.when(F.col("kind") == "report", L.shift_key(F.col("start_time"))).otherwise(L.day_key(F.col("date")))
    parent = F.when(F.coalesce(F.col("start_time").cast("string"), F.col("date").cast("string")).isNotNull(), parent)
    return rows.select("kind", "path", "line_no", parent.alias("parent_id"), "name", "value")


def amounts_to_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct amount text of reports and statements with its integer cents."""
    t = Tables(spark, data_dir)
    texts = _report_lines(t).where("is_detail").select("amount_text").unionByName(
        _statement_lines(t).select(F.col("value_text").alias("amount_text"))
    ).distinct()
    return texts.select("amount_text", cents_of(F.col("amount_text")).alias("cents"))


def local_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct day-first date and clock text with its parsed date and timestamp."""
    t = Tables(spark, data_dir)
    pairs = _report_lines(t).where("section_no > 0").select("date_text", "start_text").unionByName(
        _statement_lines(t).select("date_text", F.lit(None).cast("string").alias("start_text"))
    ).distinct()
    ts = F.when(F.col("start_text").isNotNull(), local_timestamp(F.concat_ws(" ", "date_text", "start_text")))
    return pairs.select("date_text", "start_text", local_date(F.col("date_text")).alias("date"), ts.alias("ts"))


def scan_seed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed documents split into ordered rows of the type, rule and rate tables."""
    return SD.scan_seed_json(Tables(spark, data_dir).seed_file)


def merge_statements(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """One statement per day from bank files that overlap; stores its days and entries.

    Equal lines of one file are transactions of their own, and those of another file are the same ones again.
    So a day has as many of them as the file that lists most.
    """
    store = store or Store.fresh(spark, "merged")
    lines = ["date", "name", "value"]
    by_file = type_statement_rows(spark, data_dir).groupBy("path", *lines).agg(F.count(F.lit(1)).alias("n"))
    merged = by_file.groupBy(*lines).agg(F.max("n").alias("n_rows"), F.sum("n").alias("n_delivered"))
    merged = store.overwrite("merged_line", merged)
    store.overwrite("bank_day", merged.select(L.day_key(F.col("date")).alias("id"), "date").distinct())
    entries = merged.select("*", F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("occurrence"))
    ensure_checkpoint_dir(spark)
    entries = entries.withColumn("id", L.entry_key(*map(F.col, L.ENTRY_NATURAL)))
    store.overwrite("bank_entry", L.tell_keys_apart(entries, "id", L.ENTRY_NATURAL).select(
        "id", L.day_key(F.col("date")).alias("statement_id"), "name", "value"))
    return merged


# -- whole loads ---------------------------------------------------------------------------

def load_reports(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Load every report file into a store: shifts and settled tenders, malformed and repeated files rejected."""
    t = Tables(spark, data_dir)
    store = store or Store.fresh(spark, "load-reports")
    rows = L.load_reports(t.report_file, t.tender_rule, t.fee_rate, t.bank_holiday, store)
    return rows.select("path", "shift", "employee", "start_time", "end_time", "name", "value", "type_id",
                       "payment_date", "payment_value")


def load_statements(spark: SparkSession, data_dir: str, store: Store | None = None, stored_days=None) -> DataFrame:
    """Load every bank file into a store: bank days and classified entries, malformed files rejected."""
    t = Tables(spark, data_dir)
    store = store or Store.fresh(spark, "load-statements")
    return L.load_statements(t.bank_file, t.entry_rule, store, stored_days).select(*L.BANK_ROW_COLUMNS)


def reconcile_store(store: Store, types: DataFrame, start_date=None, end_date=None, verified_on=None) -> DataFrame:
    """Reconcile what a store has loaded and write its verification cells."""
    verified_on = verified_on or dt.datetime.now().replace(microsecond=0)
    settled = store.read("report_row").select(F.col("tender_id").alias("id"), "type_id", "payment_date", "payment_value", "value")
    entries = store.read("bank_row").select(F.col("entry_id").alias("id"), "statement_id", "type_id", "value")
    days = L.stored_days(store)
    result = R.reconcile(settled, entries, days, types, start_date, end_date)
    return store_cells(store, result, verified_on)


def load_all(spark: SparkSession, data_dir: str, store: Store | None = None, verified_on=None) -> DataFrame:
    """Load report and bank files, then reconcile the loaded days and store the verification cells."""
    t = Tables(spark, data_dir)
    store = store or Store.fresh(spark, "load-all")
    L.load_reports(t.report_file, t.tender_rule, t.fee_rate, t.bank_holiday, store)
    L.load_statements(t.bank_file, t.entry_rule, store)
    return reconcile_store(store, t.payment_type, verified_on=verified_on)


def load_audit(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Per input file: loaded, rejected or skipped as a repeat, how many rows it gave, and whether it came late (null without a date)."""
    t = Tables(spark, data_dir)
    store = store or Store.fresh(spark, "audit")
    L.load_reports(t.report_file, t.tender_rule, t.fee_rate, t.bank_holiday, store)
    L.load_statements(t.bank_file, t.entry_rule, store)
    log = L.file_log(store)
    rep_dates = RP.report_lines(t.report_file).where("is_header").groupBy("path").agg(
        F.max(local_date(F.col("date_text"))).alias("latest"))
    bank_dates = ST.statement_lines(ST.parse_statements(t.bank_file)).groupBy("path").agg(F.max("date").alias("latest"))
    mtimes = _all_files(t).select("path", "modification_time")
    latest = rep_dates.unionByName(bank_dates)
    late = F.datediff(F.to_date("modification_time"), F.col("latest")) > 2
    return log.join(mtimes, "path", "left").join(latest, "path", "left").select(
        "path", "kind", "status", "n_rows", late.alias("late")
    )
