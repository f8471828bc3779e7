"""Loads that stop half-way, bad files among good ones, and changes to single days only."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.test_files import REPORT, STATEMENT, _dims, _files
from tillbank.operators.settlement import latest_rate_column, net_value, rate_rows
from tillbank.plans import loading as L
from tillbank.plans import settlement_jobs as SJ
from tillbank.plans.store import Store
from tillbank.streaming.incremental import ingest_batch, load_waiting, reconcile_days

NEXT_DAY = REPORT.replace("18/04/2025", "19/04/2025").replace("17/04/2025", "18/04/2025")


def _content(store, kind, table):
    return sorted(map(str, store.read(table).collect())), sorted(map(str, L.file_log(store, kind).collect()))


def test_a_batch_without_new_files_writes_nothing(spark):
    rules, rates, holidays, erules, _ = _dims(spark)
    store = Store.fresh(spark, "nothing-new")
    reports, statements = _files(spark, [("a", REPORT.encode())]), _files(spark, [("b", STATEMENT.encode())])
    versions = []
    for _ in range(2):
        L.load_reports(reports, rules, rates, holidays, store)
        L.load_statements(statements, erules, store)
        versions.append([store.version(name) for name in ("report_row", "bank_row", L.FILE_LOG, L.ARCHIVE)])
    assert versions[0] == versions[1]


@pytest.mark.parametrize("kind", ["report", "bank"])
def test_a_load_stopped_at_any_write_resumes_to_the_same_rows_and_log(spark, monkeypatch, kind):
    rules, rates, holidays, erules, _ = _dims(spark)
    if kind == "report":
        files, table = _files(spark, [("a", REPORT.encode()), ("b", NEXT_DAY.encode()), ("copy", REPORT.encode()), ("bad", b"x")]), "report_row"
        load = lambda store: L.load_reports(files, rules, rates, holidays, store)
    else:
        files, table = _files(spark, [("a", STATEMENT.encode()), ("b", STATEMENT.encode())]), "bank_row"
        load = lambda store: L.load_statements(files, erules, store)
    clean = Store.fresh(spark, "clean")
    load(clean)
    append = Store.append
    for stop_at in (1, 2, 3, 4):
        store, writes = Store.fresh(spark, "stopped"), []

        def half_written(self, name, df):
            writes.append(name)
            if len(writes) < stop_at:
                return append(self, name, df)
            unmarked = df.limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            unmarked.parquet(self._new_batch(name, 1))
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(Store, "append", half_written)
            with pytest.raises(InterruptedError):
                load(store)
        load(store)
        rows, log = _content(store, kind, table)
        assert rows == _content(clean, kind, table)[0]
        assert log == _content(clean, kind, table)[1]
        archived = [r.path for r in store.read(L.ARCHIVE).collect()]
        assert sorted(archived) == sorted(r.path for r in files.collect())


def test_bad_files_are_rejected_one_by_one(spark):
    rules, rates, holidays, _, _ = _dims(spark)
    # Deliberately faulty reports made up for the test.
    tender_twice = NEXT_DAY.replace(";FIADO;;;70,00;;;;;;\n", ";FIADO;;;70,00;;;;;;\n;FIADO;;;1,00;;;;;;\n")
    start_twice = NEXT_DAY.replace("18/04/2025 14:00:05", "18/04/2025 06:00:00")
    clock = NEXT_DAY.replace("18/04/2025 06:00:00", "18/04/2025 06:00:00 X")
    files = [("a", REPORT), ("b", tender_twice), ("c", start_twice), ("d", clock), ("e", NEXT_DAY)]
    store = Store.fresh(spark, "faulty")
    rows = L.load_reports(_files(spark, [(p, t.encode()) for p, t in files]), rules, rates, holidays, store)
    assert {(r.path, r["count"]) for r in rows.groupBy("path").count().collect()} == {("a", 6), ("e", 6)}
    log = {r.path: (r.status, r.reason) for r in L.file_log(store).collect()}
    assert [log[p][0] for p in "abcde"] == ["loaded", "rejected", "rejected", "rejected", "loaded"]
    assert log["b"][1] == "a shift has the same tender twice"
    assert log["c"][1] == "two shifts share a start time"
    assert log["d"][1] is not None


def test_only_touched_days_change(spark, sf_small):
    store, first, later = Store.fresh(spark, "touched"), dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 2)
    before = set(map(tuple, SJ.store_verifications(spark, sf_small, verified_on=first, store=store).collect()))
    day = dt.date(2024, 12, 2)
    touched = spark.createDataFrame([(day,), (day,), (None,)], "date date")
    reconcile_days(store, SJ.Tables(spark, sf_small).payment_type, touched, later)
    after = set(map(tuple, store.read("verification").collect()))
    assert {r for r in before if r[2] != day} == {r for r in after if r[2] != day}
    assert {r[3] for r in after if r[2] == day} == {later}
    assert len(after) == len(before)


def test_a_replayed_batch_reconciles_its_days(spark):
    rules, rates, holidays, erules, types = _dims(spark)
    tables = {"tender_rule": rules, "fee_rate": rates, "bank_holiday": holidays, "entry_rule": erules, "payment_type": types}
    store, files = Store.fresh(spark, "replayed"), _files(spark, [("a", STATEMENT.encode())])
    L.load_statements(files, erules, store)  # the first run stopped after loading
    ingest_batch("bank", store, tables, "/none", reconcile=True)(files, 0)
    got = {(r.date, r.type_id): r.received for r in store.read("reconciliation").where("received != 0").collect()}
    assert got[dt.date(2025, 4, 17), "cash"] == 120000 and got[dt.date(2025, 4, 22), "outcome"] == -1250


def test_a_date_range_reads_less_and_gives_the_same_cells(spark, sf_small):
    start, end = dt.date(2024, 11, 29), dt.date(2024, 12, 4)
    whole = SJ.reconcile_as_of(spark, sf_small).where(F.col("date").between(start, end))
    part = SJ.reconcile_as_of(spark, sf_small, start, end)
    want = sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, part.collect())) == want and any(r[2] for r in want) and any(r[3] for r in want)
    plan = part._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(start_time" in plan and "GreaterThanOrEqual(statement_id" in plan


def test_every_digit_of_a_rate_counts(spark):
    rate = 0.30000000000000004
    rates = spark.createDataFrame([(1, "t", rate, dt.datetime(2025, 1, 1))], "id long, type_id string, rate double, start_time timestamp_ntz")
    row = spark.range(1).select(F.lit("t").alias("t"), F.lit(10**18).alias("v"))
    exact = latest_rate_column(F.col("t"), rate_rows(rates), exact=True)
    assert row.select(net_value(F.col("v"), exact, exact=True)).first()[0] == 699999999999999960


def test_a_load_without_a_readable_file_fails(spark):
    rules, rates, holidays, erules, _ = _dims(spark)
    broken = REPORT.replace("17/04/2025", "99/04/2025").encode()  # made up for the test
    store, bad = Store.fresh(spark, "unreadable"), _files(spark, [("x", broken), ("y", broken)])
    with pytest.raises(ValueError, match="could be read"):
        L.load_reports(bad, rules, rates, holidays, store)
    assert {r.status for r in L.file_log(store).collect()} == {"rejected"} and store.read(L.ARCHIVE).count() == 2
    L.load_reports(_files(spark, [("a", REPORT.encode()), ("x", broken)]), rules, rates, holidays, store)
    L.load_statements(_files(spark, []), erules, store)


def test_old_files_are_taken_from_the_inbox_once(spark, tmp_path):
    rules, rates, holidays, erules, types = _dims(spark)
    tables = {"tender_rule": rules, "fee_rate": rates, "bank_holiday": holidays, "entry_rule": erules, "payment_type": types}
    store, inbox = Store.fresh(spark, "inbox-test"), tmp_path / "bank"
    inbox.mkdir()
    for name, age in (("new.csv", 0), ("old.csv", 400)):
        (inbox / name).write_bytes(STATEMENT.encode())
        when = dt.datetime.now().timestamp() - age * 86_400
        os.utime(inbox / name, (when, when))
        for _ in range(2):
            load_waiting(spark, str(inbox), "bank", store, tables, str(tmp_path))
    lines = spark.read.text(str(inbox / "new.csv")).where("value like '%/%'").count()
    assert store.read("bank_row").count() == 2 * lines and {r.path for r in store.read(L.ARCHIVE).collect()} == {"bank/new.csv", "bank/old.csv"}
