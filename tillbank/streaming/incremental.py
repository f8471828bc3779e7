"""Incremental ingestion of inbox files with Structured Streaming.

Report and bank files are read with the ``binaryFile`` stream source, oldest
modification time first. Each micro-batch runs the batch loader inside
``foreachBatch``; the stream checkpoint records which files were consumed,
and the loaders skip files whose rows are already stored, so a replayed
batch or a restart adds nothing twice. The loaders keep a copy of each
consumed file in the store; the source can also move the files out of the
inbox (``cleanSource='archive'``) once the next batch has started.

The stream's driver remembers the files of the last two months only and passes
over older ones that arrive late. :func:`load_waiting` loads those: it lists
the inbox and takes every file that the store's log does not have.

Reconciliation state is the store itself: after each batch the cells of
every day touched by new rows are recomputed from everything loaded so far
and replace that day's cells. Nothing is dropped for lateness; a late file
simply touches an older day again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillbank.operators import reconcile as R
from tillbank.plans import loading as L
from tillbank.plans.store import Store
from tillbank.session import ensure_checkpoint_dir
from tillbank.sources.files import read_inbox


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


#: Files this much older than the newest one are left to :func:`load_waiting`, so that the stream can forget them.
MAX_FILE_AGE = "60d"


#: Without this, Spark lists every file of a batch in a task of its own, up to 10,000 of them.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "64"


def file_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None,
                archive_dir: str | None = None) -> DataFrame:
    """New files below ``inbox`` as (path, modification_time, length, content), oldest first.

    The session keeps the setting for listing, which a stream reads again with every batch.
    """
    spark.conf.set(*LISTING_TASKS)
    reader = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true").option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(inbox).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content"
    )


def relative_paths(files: DataFrame, root: str) -> DataFrame:
    """Paths relative to ``root`` (the inbox's parent), as the file tables name them."""
    prefix = root.rstrip("/") + "/"
    rel = F.when(F.col("path").contains(prefix), F.substring_index(F.col("path"), prefix, -1)).otherwise(F.col("path"))
    return files.withColumn("path", rel)


def reconcile_days(store: Store, types: DataFrame, touched: DataFrame, verified_on) -> None:
    """Recompute the cells of the ``touched`` dates from all loaded rows and replace them in the store.

    Stored rows are read only for the touched dates (a pruned range scan plus
    a semi-join), so a batch costs the same however many days are stored. The
    cell tables hold one row per day and type, bounded by the calendar.
    """
    ensure_checkpoint_dir(store.spark)
    dates = touched.select("date").where(F.col("date").isNotNull()).distinct().checkpoint()
    out = R.types_on_days(types, R.distinct_days(dates))
    if store.exists("report_row"):
        pay = dates.select(F.col("date").alias("payment_date"))
        tenders = L.rows_for_keys(store.read("report_row"), pay, "payment_date")
        exp = R.expected_totals(tenders)
        out = out.join(exp.select(F.col("payment_date").alias("date"), "type_id", "expected"), ["date", "type_id"], "left")
    else:
        out = out.withColumn("expected", F.lit(None).cast("long"))
    if store.exists("bank_row"):
        entries = L.rows_for_keys(store.read("bank_row"), dates, "date")
        days = entries.select(F.col("statement_id").alias("id"), "date").distinct()
        rec = R.received_totals(entries, days)
        out = out.join(rec.select("date", "type_id", "received"), ["date", "type_id"], "left")
    else:
        out = out.withColumn("received", F.lit(None).cast("long"))
    out = out.select(
        "date", "type_id",
        F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
        F.coalesce("received", F.lit(0)).cast("long").alias("received"),
    )
    diff = F.col("received") - F.col("expected")
    cells = out.select("*", diff.alias("difference"), (diff == 0).alias("is_verified"))
    cells = cells.checkpoint()
    store.replace_days("reconciliation", cells, dates)
    store.replace_days("verification", R.verification_rows(cells, verified_on), dates)


def ingest_batch(kind: str, store: Store, tables: dict, root: str, reconcile: bool = False, verified_on=None):
    """A ``foreachBatch`` function that loads one micro-batch of files of ``kind``.

    The days to reconcile again are read off the rows the batch itself wrote. A replayed batch, whose first
    run may have stopped before that, takes its files' stored rows as well.
    """
    table, date_col = ("report_row", "payment_date") if kind == "report" else ("bank_row", "date")

    def run(batch: DataFrame, batch_id: int) -> None:
        # Spark reads a few dozen small files per task; gathered by path, they need few tasks in the steps after it.
        files = relative_paths(batch, root).repartition("path")
        earlier = L.rows_of_finished_files(files, store, kind, table) if reconcile else None
        if kind == "report":
            rows = L.load_report_batch(files, tables["tender_rule"], tables["fee_rate"], tables["bank_holiday"], store)
        else:
            rows = L.load_statement_batch(files, tables["entry_rule"], store)
        try:
            if reconcile:
                touched = rows.select(F.col(date_col).alias("date"))
                if earlier is not None:
                    touched = touched.unionByName(earlier.select(F.col(date_col).alias("date")))
                reconcile_days(store, tables["payment_type"], touched, verified_on or dt.datetime.now().replace(microsecond=0))
        finally:
            rows.unpersist()

    return run


def start_ingest(spark: SparkSession, inbox: str, kind: str, store: Store, checkpoint: str, tables: dict,
                 root: str, max_files_per_trigger: int | None = None, archive_dir: str | None = None,
                 reconcile: bool = False, available_now: bool = True, verified_on=None) -> StreamingQuery:
    """Start the stream of one file kind into ``store``; ``checkpoint`` must be a shared, durable folder."""
    stream = file_stream(spark, inbox, max_files_per_trigger, archive_dir)
    writer = stream.writeStream.foreachBatch(ingest_batch(kind, store, tables, root, reconcile, verified_on)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_waiting(spark: SparkSession, inbox: str, kind: str, store: Store, tables: dict, root: str, reconcile: bool = False,
                 verified_on=None) -> None:
    """Load every file below ``inbox`` that the store has not consumed, whatever its age.

    To be run now and then while no stream writes to the store, such as between two ``availableNow`` runs.
    """
    ingest_batch(kind, store, tables, root, reconcile, verified_on)(read_inbox(spark, inbox), -1)


def loaded_rows(store: Store) -> DataFrame:
    """Every detail line of accepted report files and data line of accepted bank files, as one table."""
    rep = store.read("report_row").select(
        F.lit("report").alias("kind"), "path", F.lit(None).cast("int").alias("line_no"), "shift", "start_time",
        F.lit(None).cast("date").alias("date"), "name", "value", "type_id", "payment_date", "payment_value",
    ) if store.exists("report_row") else None
    bank = store.read("bank_row").select(
        F.lit("bank").alias("kind"), "path", F.col("line_no").cast("int"), F.lit(None).cast("int").alias("shift"),
        F.lit(None).cast("timestamp_ntz").alias("start_time"), "date", "name", "value", "type_id",
        F.lit(None).cast("date").alias("payment_date"), F.lit(None).cast("long").alias("payment_value"),
    ) if store.exists("bank_row") else None
    parts = [p for p in (rep, bank) if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
