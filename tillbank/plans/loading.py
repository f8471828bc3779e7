"""Loading raw report and bank files into the store, all or nothing per file.

Steps for reports: skip files already in the file log, decode, parse and
quarantine per file, reject files that repeat a start or a tender within
themselves, drop files that repeat a shift start of an accepted earlier file,
settle the tender lines, give every shift and tender a stable key, write the
shift and tender tables, and only then log the consumed files. Bank files follow the same path,
with identical lines numbered so that their keys stay distinct.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbank.config import CASH_TYPE
from tillbank.operators.calendar import BusinessCalendar
from tillbank.operators.rules import classify_entries, classify_tenders
from tillbank.operators.settlement import due_date, latest_rate_column, net_value, rate_rows
from tillbank.plans.store import Store
from tillbank.session import ensure_checkpoint_dir
from tillbank.sources.reports import file_verdicts, report_lines, typed_report_rows
from tillbank.sources.statements import parse_statements, typed_statement_rows

FILE_LOG = "file_log"
#: Every consumed file as it was read, rejected ones too.
ARCHIVE = "file_archive"
PENDING = "pending"


# -- keys ---------------------------------------------------------------------------

#: Low bits of a tender's or entry's key, a hash; the day stands above them, so a batch's keys lie close together.
HASH_BITS = 47


def shift_key(start_time: Column) -> Column:
    """The start in microseconds since 1970, by the clock on the wall: no two starts share a key."""
    minutes = F.hour(start_time) * 60 + F.minute(start_time)
    seconds = minutes * 60 + F.date_part(F.lit("SECOND"), start_time)
    return F.unix_date(F.to_date(start_time)) * F.lit(86_400_000_000) + (seconds * 1_000_000).cast("long")


def day_key(date: Column) -> Column:
    """The days since 1970."""
    return F.unix_date(date).cast("long")


def _hashed_key(day: Column, natural: list[Column], attempt: int = 0) -> Column:
    hashed = F.xxhash64(F.lit(attempt), *natural, *[value.isNull() for value in natural])  # a null alone leaves a hash as it is
    return F.shiftleft(F.unix_date(day).cast("long"), HASH_BITS).bitwiseOR(hashed.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))


def tender_key(start_time: Column, name: Column) -> Column:
    return _hashed_key(F.to_date(start_time), [start_time.cast("string"), name])


def entry_key(date: Column, name: Column, value: Column, occurrence: Column) -> Column:
    return _hashed_key(date, [date.cast("string"), name, value.cast("string"), occurrence.cast("string")])


TENDER_NATURAL, ENTRY_NATURAL = ["start_time", "name"], ["date", "name", "value", "occurrence"]


def tell_keys_apart(rows: DataFrame, key: str, natural: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Hash a row anew if another row, here or in ``stored``, has its ``key`` but other ``natural`` values.

    The first of ``natural`` is the row's date or start. A stored row keeps its key, else the row with the smallest
    values does, so loading the same rows in the same order gives the same keys. A key holds its day, so only
    stored rows of the batch's days are read. Without a collision, and they are rare, ``rows`` come back as they are.
    """
    values = F.struct(*natural)
    for attempt in itertools.count(1):
        shared = rows.groupBy(key).agg(F.min(values).alias("_keeper"), F.max(values).alias("_other"))
        if stored is not None:
            held = rows_for_keys(stored.select(key, *natural), rows, key).groupBy(key).agg(F.min(values).alias("_held"))
            shared = shared.join(held, key, "left").select(
                key, F.coalesce("_held", "_keeper").alias("_keeper"),
                F.when(F.col("_held").eqNullSafe(F.col("_other")), F.col("_keeper")).otherwise(F.col("_other")).alias("_other"))
        shared = shared.where(~F.col("_keeper").eqNullSafe(F.col("_other"))).select(key, "_keeper")
        if shared.isEmpty():
            return rows
        moves = F.col("_keeper").isNotNull() & ~values.eqNullSafe(F.col("_keeper"))
        again = _hashed_key(F.to_date(natural[0]), [F.col(c).cast("string") for c in natural], attempt)
        found = rows.join(shared, key, "left").withColumn(key, F.when(moves, again).otherwise(F.col(key)))
        found = found.select(*rows.columns).checkpoint()
        rows.unpersist()
        rows = found


def natural_key(*cols: Column) -> Column:
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def number_identical(rows: DataFrame, keys: list[str], order_within: str = "line_no", group: str = "path") -> DataFrame:
    """Add ``occurrence``: identical rows numbered from 1 in (path, line_no) order.

    Numbering is two-level so that no task holds a whole hot key: rows are
    numbered within their file, and each file's offset comes from the counts
    of identical rows in earlier files (one pre-aggregated row per file).
    """
    within = Window.partitionBy(*keys, group).orderBy(order_within)
    numbered = rows.withColumn("_within", F.row_number().over(within))
    per_file = rows.groupBy(*keys, group).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    joined = numbered.join(offsets, [*keys, group], "left")
    return joined.withColumn("occurrence", (F.col("_within") + F.col("_offset")).cast("long")).drop("_within", "_offset")


# -- repeated shifts ------------------------------------------------------------------

def repeated_start_files(rows: DataFrame, stored_starts: DataFrame | None = None) -> DataFrame:
    """Files that repeat the start time of a shift of an accepted earlier file (or a stored shift).

    Acceptance is sequential in (modification_time, path) order, so it is
    resolved in rounds over the few start times that occur in more than one
    file: per start time the earliest accepted and earliest undecided file are
    aggregated (no pairs are formed), a file is rejected once an earlier
    accepted file shares a start time with it, and accepted once it is the
    earliest undecided file for all its start times. Each round decides at
    least the earliest undecided file, so the loop ends; a chain of files
    each sharing a start with the next needs one round per link, and is
    followed to its end rather than cut off.
    """
    spark = rows.sparkSession
    member = rows.select("path", "modification_time", "start_time").distinct().withColumn(
        "ord", F.struct("modification_time", "path")
    )
    shared = member.groupBy("start_time").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("start_time")
    if stored_starts is not None:
        # Only stored starts that this batch repeats matter; the batch side of this semi-join is small.
        batch_starts = member.select("start_time").distinct()
        stored = stored_starts.select("start_time").join(batch_starts, "start_time", "left_semi").distinct()
        stored = stored.withColumn("stored", F.lit(True))
        shared = shared.unionByName(stored.select("start_time")).distinct()
    else:
        stored = spark.createDataFrame([], "start_time timestamp_ntz, stored boolean")
    conf = member.join(shared, "start_time", "left_semi").join(stored, "start_time", "left").withColumn(
        "stored", F.coalesce("stored", F.lit(False))
    )
    ensure_checkpoint_dir(spark)
    conf = conf.checkpoint()
    state = conf.select("path", "ord").distinct().withColumn("status", F.lit("undecided")).checkpoint()
    while not state.where(F.col("status") == "undecided").isEmpty():
        # Each round reads the state twice, so the lineage is cut after every round.
        state = _acceptance_round(conf, state).checkpoint()
    return state.where(F.col("status") != "accepted").select("path")


def _acceptance_round(conf: DataFrame, state: DataFrame) -> DataFrame:
    """Decide every undecided file that an accepted earlier file or a stored shift already settles."""
    m = conf.join(state.select("path", "status"), "path")
    per_t = m.groupBy("start_time").agg(
        F.min(F.when(F.col("status") == "accepted", F.col("ord"))).alias("acc"),
        F.min(F.when(F.col("status") == "undecided", F.col("ord"))).alias("und"),
        F.max("stored").alias("stored_t"),
    )
    v = m.where(F.col("status") == "undecided").join(per_t, "start_time").groupBy("path").agg(
        F.max(F.col("stored_t") | F.coalesce(F.col("acc") < F.col("ord"), F.lit(False))).alias("reject"),
        F.min(F.col("und") == F.col("ord")).alias("first"),
    )
    decided = v.select(
        "path",
        F.when(F.col("reject"), "rejected").when(F.col("first"), "accepted").otherwise("undecided").alias("new"),
    )
    return state.join(decided, "path", "left").select("path", "ord", F.coalesce("new", "status").alias("status"))


def inconsistent_files(rows: DataFrame) -> DataFrame:
    """Files in which two shifts share a start time or a shift has the same tender twice: (path, reason).

    One aggregation per file and start time; a task holds the tender names of one start time at a time.
    """
    starts = rows.groupBy("path", "start_time").agg(
        (F.min("section_no") != F.max("section_no")).alias("shared"),
        (F.count("name") > F.size(F.collect_set("name"))).alias("repeated"),
    )
    return starts.where("shared or repeated").groupBy("path").agg(
        F.when(F.max("shared"), "two shifts share a start time").otherwise("a shift has the same tender twice").alias("reason"))


# -- settling parsed tender lines -----------------------------------------------------------

def settle_report_rows(rows: DataFrame, rules: DataFrame, rates: DataFrame, holidays: DataFrame,
                       cash_type: str = CASH_TYPE) -> DataFrame:
    """Typed report rows with type_id, payment_date and payment_value, as for stored tenders."""
    cal = BusinessCalendar(holidays)
    df = classify_tenders(rows, rules)
    df = df.withColumn("_due", due_date(F.to_date("start_time"), F.col("payment_interval"), F.col("type_id"), F.col("shift"), cash_type))
    df = cal.roll_column(df, "_due", "payment_date")
    rate = latest_rate_column(F.col("type_id"), rate_rows(rates))
    return df.withColumn("payment_value", F.when(F.col("type_id").isNotNull(), net_value(F.col("value"), rate))).drop("_due", "payment_interval")


# -- loads ------------------------------------------------------------------------------

def rows_for_keys(stored: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Stored rows whose ``col`` is one of the batch's ``keys``, read without scanning the whole table.

    The batch's smallest and largest key become a literal range filter that
    reaches the Parquet scan, so row groups outside it are skipped by their
    statistics (appends keep a batch's rows together); the semi-join then
    keeps exactly the batch's keys. Only the two bounds reach the driver.
    """
    distinct = keys.select(col).where(F.col(col).isNotNull()).distinct()
    # Bounds travel as text and are cast back to the column's type, so no time zone enters.
    lo, hi = distinct.agg(F.min(col).cast("string"), F.max(col).cast("string")).first()
    if lo is None:
        return stored.limit(0)
    dtype = stored.schema[col].dataType
    bounds = F.col(col).between(F.lit(lo).cast(dtype), F.lit(hi).cast(dtype))
    return stored.where(bounds).join(distinct, col, "left_semi")


def file_log(store: Store, kind: str | None = None) -> DataFrame:
    """The final status of every consumed file (entries a batch wrote before its data are left out)."""
    log = store.read(FILE_LOG).where(F.col("status") != PENDING)
    return log if kind is None else log.where(F.col("kind") == kind)


def _unlogged(files: DataFrame, store: Store, kind: str, rows_table: str) -> DataFrame:
    """Files of this batch that no earlier batch finished.

    A file logged as pending but never finished belongs to a batch that died. Its rows were written whole or
    not at all, so it counts as loaded if any of them is stored, and then gets the final log entry it lacks.
    """
    if not store.exists(FILE_LOG):
        return files
    paths = files.select("path")
    log = store.read(FILE_LOG).where(F.col("kind") == kind).join(paths, "path", "left_semi")
    finished = log.where(F.col("status") != PENDING).select("path").distinct()
    pending = log.where(F.col("status") == PENDING).select("path").join(finished, "path", "left_anti").distinct()
    if not pending.isEmpty() and store.exists(rows_table):
        written = store.read(rows_table).join(pending, "path", "left_semi").groupBy("path").agg(
            F.count(F.lit(1)).alias("n_rows")).checkpoint()
        archive_files(files.join(written, "path", "left_semi"), store, kind)
        store.append(FILE_LOG, written.select(
            "path", F.lit(kind).alias("kind"), F.lit("loaded").alias("status"),
            F.lit(None).cast("string").alias("reason"), "n_rows"))
        finished = finished.unionByName(written.select("path"))
    return files.join(finished, "path", "left_anti")


def _nothing_new(paths: DataFrame, store: Store, rows_table: str) -> bool:
    """Whether a batch has no file to load; a store's first batch is written even so, to have its tables."""
    return store.exists(rows_table) and store.exists(FILE_LOG) and paths.isEmpty()


def archive_files(files: DataFrame, store: Store, kind: str) -> None:
    """Keep a copy of each consumed file in the store, unless it has one from a run that stopped."""
    if store.exists(ARCHIVE):
        files = files.join(store.read(ARCHIVE).where(F.col("kind") == kind).select("path"), "path", "left_anti")
    store.append(ARCHIVE, files.select("path", F.lit(kind).alias("kind"), "modification_time", "length", "content"))


def require_readable(files: DataFrame, store: Store, kind: str) -> None:
    """Fail if there were files to load and every one of them is rejected."""
    log = file_log(store, kind).join(files.select("path"), "path", "left_semi")
    if log.where(F.col("status") != "rejected").isEmpty() and not log.isEmpty():
        raise ValueError(f"none of the {kind} files could be read; the store's file log has a reason for each")


def rows_of_finished_files(files: DataFrame, store: Store, kind: str, rows_table: str) -> DataFrame | None:
    """Stored rows of those ``files`` that an earlier run of the same batch began or finished; None without any."""
    if not store.exists(FILE_LOG) or not store.exists(rows_table):
        return None
    known = store.read(FILE_LOG).where(F.col("kind") == kind).select("path").join(files.select("path"), "path", "left_semi")
    return None if known.isEmpty() else store.read(rows_table).join(known.distinct(), "path", "left_semi")


def _log_pending(store: Store, new: DataFrame, kind: str) -> None:
    """Record the batch's files before its data append, so a crash after the append is recognisable."""
    store.append(FILE_LOG, new.select(
        "path", F.lit(kind).alias("kind"), F.lit(PENDING).alias("status"),
        F.lit(None).cast("string").alias("reason"), F.lit(0).cast("long").alias("n_rows")))


REPORT_ROW_COLUMNS = ["path", "line_no", "shift", "employee", "start_time", "end_time", "name", "value",
                      "type_id", "payment_date", "payment_value"]
BANK_ROW_COLUMNS = ["path", "line_no", "date", "name", "value", "type_id"]


def load_report_batch(files: DataFrame, rules: DataFrame, rates: DataFrame, holidays: DataFrame,
                      store: Store) -> DataFrame:
    """Load new report files into the store; returns the rows this batch wrote (persisted).

    A batch is written as one append of ``report_row`` (shift and tender
    fields together, with their keys); the shift and tender tables are its
    projections. The files are logged as pending before the append and with
    their final status after it, so a replayed batch finds its files done.
    Every lookup into stored rows is bounded by the batch's own keys, so a
    batch costs the same however large the store has grown. The caller
    unpersists the returned rows.
    """
    ensure_checkpoint_dir(files.sparkSession)
    new = _unlogged(files, store, "report", "report_row")
    new_paths = new.select("path").checkpoint()
    if _nothing_new(new_paths, store, "report_row"):
        return store.read("report_row").limit(0)
    new = new.persist(StorageLevel.MEMORY_AND_DISK)  # parsed now, archived later
    # Parse once: the typed rows and the per-file verdicts are what every later step reads.
    lines = report_lines(new).persist(StorageLevel.MEMORY_AND_DISK)
    rows = typed_report_rows(lines).checkpoint()
    verdicts = file_verdicts(lines).checkpoint()
    lines.unpersist()
    faults = inconsistent_files(rows).checkpoint()
    rows = rows.join(faults, "path", "left_anti")
    stored_starts = (rows_for_keys(store.read("report_row").select("start_time"), rows, "start_time")
                     if store.exists("report_row") else None)
    repeats = repeated_start_files(rows, stored_starts)
    accepted = rows.join(repeats, "path", "left_anti")
    settled = settle_report_rows(accepted, rules, rates, holidays).withColumns({
        "shift_id": shift_key(F.col("start_time")),
        "tender_id": tender_key(F.col("start_time"), F.col("name")),
    }).select(*REPORT_ROW_COLUMNS, "shift_id", "tender_id").persist(StorageLevel.MEMORY_AND_DISK)
    stored = store.read("report_row") if store.exists("report_row") else None
    settled = tell_keys_apart(settled, "tender_id", TENDER_NATURAL, stored)
    _log_pending(store, new_paths, "report")
    store.append("report_row", settled)
    archive_files(new, store, "report")
    new.unpersist()
    counts = settled.groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))
    rejected = verdicts.where(F.col("reason").isNotNull()).unionByName(faults).select(
        "path", F.lit("rejected").alias("status"), "reason")
    dup = repeats.select("path", F.lit("duplicate").alias("status"), F.lit("repeats the start time of an earlier shift").alias("reason"))
    log = (
        new_paths
        .join(rejected.unionByName(dup), "path", "left")
        .join(counts, "path", "left")
        .select("path", F.lit("report").alias("kind"), F.coalesce("status", F.lit("loaded")).alias("status"),
                "reason", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    )
    store.append(FILE_LOG, log)
    return settled


def load_reports(files: DataFrame, rules: DataFrame, rates: DataFrame, holidays: DataFrame, store: Store) -> DataFrame:
    """Load new report files into the store; returns every loaded report row of the store.

    If none of the files can be read, they are logged and archived as rejected and the load fails.
    """
    load_report_batch(files, rules, rates, holidays, store).unpersist()
    require_readable(files, store, "report")
    return store.read("report_row")


def stored_shifts(store: Store) -> DataFrame:
    """The shift table of a store: one row per loaded shift."""
    return store.read("report_row").select(
        F.col("shift_id").alias("id"), "shift", "employee", "start_time", "end_time").distinct()


def stored_tenders(store: Store) -> DataFrame:
    """The settled tender table of a store."""
    return store.read("report_row").select(
        F.col("tender_id").alias("id"), F.col("shift_id").alias("report_id"), "type_id",
        F.lit(None).cast("long").alias("verification_id"), "name", "value", "payment_date", "payment_value")


def stored_days(store: Store) -> DataFrame:
    """The bank-day table of a store."""
    return store.read("bank_row").select(F.col("statement_id").alias("id"), "date").distinct()


def stored_entries(store: Store) -> DataFrame:
    """The classified entry table of a store."""
    return store.read("bank_row").select(
        F.col("entry_id").alias("id"), "statement_id", "type_id", F.lit(None).cast("long").alias("verification_id"), "name", "value")


def load_statement_batch(files: DataFrame, rules: DataFrame, store: Store,
                         stored_days: DataFrame | None = None) -> DataFrame:
    """Load new bank files into the store; returns the rows this batch wrote (persisted).

    ``stored_days`` is a bank-day table kept elsewhere: a file holding one of
    its dates is rejected whole. Days this loader stored itself are shared by
    later files, so loading in batches equals loading everything at once.
    Identical lines already stored are counted only for the batch's dates.
    The caller unpersists the returned rows.
    """
    ensure_checkpoint_dir(files.sparkSession)
    new = _unlogged(files, store, "bank", "bank_row")
    new_paths = new.select("path").checkpoint()
    if _nothing_new(new_paths, store, "bank_row"):
        return store.read("bank_row").limit(0)
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    parsed = parse_statements(new).persist(StorageLevel.MEMORY_AND_DISK)
    rows = typed_statement_rows(parsed).checkpoint()
    verdicts = parsed.select("path", "reason").checkpoint()
    parsed.unpersist()
    if stored_days is not None:
        clash = rows.join(stored_days.select("date").distinct(), "date", "left_semi").select("path").distinct()
    else:
        clash = rows.sparkSession.createDataFrame([], "path string")
    accepted = rows.join(clash, "path", "left_anti")
    numbered = number_identical(accepted, ["date", "name", "value"])
    if store.exists("bank_row"):
        # Identical lines already stored count first, so keys stay distinct across batches.
        stored = rows_for_keys(store.read("bank_row").select("date", "name", "value", "occurrence"), accepted, "date")
        seen = stored.groupBy("date", "name", "value").agg(F.max("occurrence").alias("_seen"))
        numbered = numbered.join(seen, ["date", "name", "value"], "left").withColumn(
            "occurrence", F.col("occurrence") + F.coalesce("_seen", F.lit(0))).drop("_seen")
    classified = classify_entries(numbered, rules).withColumns({
        "statement_id": day_key(F.col("date")),
        "entry_id": entry_key(F.col("date"), F.col("name"), F.col("value"), F.col("occurrence")),
    }).select(*BANK_ROW_COLUMNS, "occurrence", "statement_id", "entry_id").persist(StorageLevel.MEMORY_AND_DISK)
    stored = store.read("bank_row") if store.exists("bank_row") else None
    classified = tell_keys_apart(classified, "entry_id", ENTRY_NATURAL, stored)
    _log_pending(store, new_paths, "bank")
    store.append("bank_row", classified)
    archive_files(new, store, "bank")
    new.unpersist()
    counts = classified.groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))
    rejected = verdicts.where(F.col("reason").isNotNull()).select("path", F.lit("rejected").alias("status"), "reason")
    dup = clash.select("path", F.lit("duplicate").alias("status"), F.lit("holds a day already stored").alias("reason"))
    log = (
        new_paths
        .join(rejected.unionByName(dup), "path", "left")
        .join(counts, "path", "left")
        .select("path", F.lit("bank").alias("kind"), F.coalesce("status", F.lit("loaded")).alias("status"),
                "reason", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    )
    store.append(FILE_LOG, log)
    return classified


def load_statements(files: DataFrame, rules: DataFrame, store: Store, stored_days: DataFrame | None = None) -> DataFrame:
    """Load new bank files into the store; returns every loaded bank row of the store.

    If none of the files can be read, they are logged and archived as rejected and the load fails.
    """
    load_statement_batch(files, rules, store, stored_days).unpersist()
    require_readable(files, store, "bank")
    return store.read("bank_row")
