import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillbank.operators import reconcile as R
from tillbank.operators.rules import classify_entries
from tillbank.plans import loading as L
from tillbank.plans.store import Store
from tillbank.sources.files import decode_files, scan_files
from tillbank.sources.reports import file_verdicts, report_lines, typed_report_rows
from tillbank.sources.statements import parse_statements, typed_statement_rows

# A shift report and a bank export made up for the test, in the layouts the loaders read.
REPORT = """banner 1
banner 2
banner 3
banner 4
banner 5
BRUNO;;;17/04/2025 14:00:05;18/04/2025 00:10:00;;;;;;
;Finalizadora;;;Total;Dinheiro;;;;;
;RECEBIMENTO DINHEIRO;;;999,99;500,00;;;;;
;NOVA CRÉDITO;;;1.000,00;;;;;;
;Total;;;1.500,00;;;;;;
ANA;;;17/04/2025 06:00:00;17/04/2025 14:00:00;;;;;;
;Finalizadora;;;Total;Dinheiro;;;;;
;RECEBIMENTO DINHEIRO;;;999,99;1.200,00;;;;;
;NOVA DEBITO;;;200,00;;;;;;
;FIADO;;;70,00;;;;;;
;VALE;;;10,00;;;;;;
;Total;;;1.480,00;;;;;;
footer 1
footer 2
"""
STATEMENT = """Data;Histórico;Valor
17/04/2025;DEPÓSITO EM CONTA;1.200,00
22/04/2025;DEPÓSITO EM CONTA;490,00
22/04/2025;REPASSE NOVA DEBITO;198,70
22/04/2025;TRANSFERÊNCIA;30,00
22/04/2025;TARIFA;-12,50
"""
TYPES = ["cash", "on_account", "card.debit.nova", "card.credit.nova", "transfer", "income", "outcome"]
MTIME = dt.datetime(2025, 4, 23, 6, 0)


def _files(spark, items):
    rows = [(p, MTIME, len(b), bytearray(b)) for p, b in items]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def _dims(spark):
    rules = spark.createDataFrame([
        (1, "cash", "^RECEBIMENTO DINHEIRO$", 0), (2, "on_account", "^FIADO$", None),
        (3, "card.credit.nova", "^NOVA CR.DITO$", 30), (4, "card.debit.nova", "^NOVA DEBITO$", 1),
    ], "id long, type_id string, pattern string, payment_interval int")
    rates = spark.createDataFrame([
        (1, "card.credit.nova", 0.0128, dt.datetime(2025, 3, 19)), (2, "card.debit.nova", 0.0065, dt.datetime(2025, 3, 19)),
    ], "id long, type_id string, rate double, start_time timestamp_ntz")
    holidays = spark.createDataFrame([(dt.date(2025, 4, 18), "sexta-feira santa"), (dt.date(2025, 4, 21), "abril")],
                                     "day date, name string")
    erules = spark.createDataFrame([
        (1, "cash", "^DEPÓSITO", r"^\d+$"), (2, "transfer", "^TED ", r"^\d+$"),
        (3, "card.debit.nova", "^REPASSE NOVA DEBITO", r"^\d+$"),
        (4, "income", None, r"^\d+$"), (5, "outcome", None, r"^-\d+$"),
    ], "id long, type_id string, pattern string, value_pattern string")
    types = spark.createDataFrame([(t,) for t in TYPES], "id string")
    return rules, rates, holidays, erules, types


def _encode(text, encoding, crlf):
    if crlf:
        text = text.replace("\n", "\r\n")
    return text.encode(encoding)


WANT_REPORT = {
    (0, "ANA", "RECEBIMENTO DINHEIRO", 120000, "cash", dt.date(2025, 4, 17), 120000),
    (0, "ANA", "NOVA DEBITO", 20000, "card.debit.nova", dt.date(2025, 4, 22), 19870),
    (0, "ANA", "FIADO", 7000, "on_account", None, 7000),
    (0, "ANA", "VALE", 1000, None, None, None),
    (1, "BRUNO", "RECEBIMENTO DINHEIRO", 50000, "cash", dt.date(2025, 4, 22), 50000),
    (1, "BRUNO", "NOVA CRÉDITO", 100000, "card.credit.nova", dt.date(2025, 5, 19), 98720),
}


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1", "utf-8-sig"])
@pytest.mark.parametrize("crlf", [False, True])
def test_report_fixture(spark, encoding, crlf):
    rules, rates, holidays, _, _ = _dims(spark)
    files = _files(spark, [("inbox/r.txt", _encode(REPORT, encoding, crlf))])
    dec = decode_files(files).collect()[0]
    assert dec.encoding == {"utf-8": "utf-8", "latin-1": "latin-1", "utf-8-sig": "utf-8-bom"}[encoding]
    assert dec.text == REPORT
    rows = L.settle_report_rows(typed_report_rows(report_lines(files)), rules, rates, holidays).collect()
    got = {(r.shift, r.employee, r.name, r.value, r.type_id, r.payment_date, r.payment_value) for r in rows}
    assert got == WANT_REPORT
    bruno = [r for r in rows if r.employee == "BRUNO"][0]
    assert bruno.end_time == dt.datetime(2025, 4, 17, 0, 10) < bruno.start_time


def test_reconcile_fixture(spark):
    rules, rates, holidays, erules, types = _dims(spark)
    rep = _files(spark, [("inbox/r.txt", REPORT.encode())])
    bank = _files(spark, [("inbox/b.csv", STATEMENT.encode("latin-1"))])
    settled = L.settle_report_rows(typed_report_rows(report_lines(rep)), rules, rates, holidays)
    lines = typed_statement_rows(parse_statements(bank)).withColumn("statement_id", L.day_key(F.col("date")))
    days = lines.select(F.col("statement_id").alias("id"), "date").distinct()
    entries = classify_entries(lines, erules)
    out = R.reconcile(settled, entries, days, types, "2025-04-17", "2025-04-22").collect()
    assert len(out) == 6 * len(TYPES)
    nonzero = {(r.date, r.type_id, r.expected, r.received, r.difference, r.is_verified)
               for r in out if r.expected or r.received}
    assert nonzero == {
        (dt.date(2025, 4, 17), "cash", 120000, 120000, 0, True),
        (dt.date(2025, 4, 22), "cash", 50000, 49000, -1000, False),
        (dt.date(2025, 4, 22), "card.debit.nova", 19870, 19870, 0, True),
        (dt.date(2025, 4, 22), "income", 0, 3000, 3000, False),
        (dt.date(2025, 4, 22), "outcome", 0, -1250, -1250, False),
    }
    assert R.reconcile(settled, entries, days, types, "2025-04-22", "2025-04-17").count() == 0


def test_malformed_files_are_rejected_whole(spark):
    blank = REPORT.replace(";VALE;;;10,00;;;;;;\n", ";VALE;;;10,00;;;;;;\n\n")
    early = REPORT.replace("BRUNO;;;17/04/2025", ";;;17/04/2025", 1)
    bad_date = REPORT.replace("17/04/2025 06:00:00", "31/02/2025 06:00:00")
    bad_amount = REPORT.replace("200,00", "2x0,00")
    files = _files(spark, [("a", REPORT.encode()), ("b", blank.encode()), ("c", early.encode()),
                           ("d", bad_date.encode()), ("e", bad_amount.encode())])
    verdicts = {r.path: r.reason for r in file_verdicts(report_lines(files)).collect()}
    assert verdicts["a"] is None
    assert all(verdicts[p] for p in "bcde")
    four = STATEMENT.replace("22/04/2025;TARIFA;-12,50", "22/04/2025;TARIFA;-12,50;x")
    money = STATEMENT.replace(";490,00", ";R$ 490,00")
    bank = {r.path: r.reason for r in parse_statements(_files(spark, [("ok", STATEMENT.encode()), ("four", four.encode()),
                                                                       ("money", money.encode())])).collect()}
    assert bank["ok"] is None and bank["four"] and bank["money"]


def test_identical_bank_lines_are_kept_with_distinct_keys(spark):
    twice = STATEMENT + "22/04/2025;TARIFA;-12,50\n"
    _, _, _, erules, _ = _dims(spark)
    store = Store.fresh(spark, "test-bank")
    rows = L.load_statements(_files(spark, [("b1", twice.encode()), ("b2", twice.encode())]), erules, store).collect()
    assert len(rows) == 12
    assert len({r.entry_id for r in rows}) == 12
    again = L.load_statements(_files(spark, [("b1", twice.encode()), ("b2", twice.encode())]), erules, store).collect()
    assert len(again) == 12


def test_repeated_report_is_rejected_and_reload_adds_nothing(spark):
    rules, rates, holidays, _, _ = _dims(spark)
    store = Store.fresh(spark, "test-reports")
    later = dt.datetime(2025, 4, 24)
    files = spark.createDataFrame(
        [("first", MTIME, 1, bytearray(REPORT.encode())), ("copy", later, 1, bytearray(REPORT.encode()))],
        "path string, modification_time timestamp_ntz, length long, content binary")
    rows = L.load_reports(files, rules, rates, holidays, store).collect()
    assert {r.path for r in rows} == {"first"} and len(rows) == 6
    log = {r.path: r.status for r in L.file_log(store).collect()}
    assert log == {"first": "loaded", "copy": "duplicate"}
    assert len(L.load_reports(files, rules, rates, holidays, store).collect()) == 6


def test_scan_files_filters_and_fails_on_empty(spark):
    files = _files(spark, [("inbox/caixa/a.txt", b"x"), ("inbox/banco/b.csv", b"y"), ("other/c.txt", b"z")])
    assert {r.path for r in scan_files(files, "inbox/", "*.csv").collect()} == {"inbox/banco/b.csv"}
    assert scan_files(files).count() == 2
    with pytest.raises(FileNotFoundError):
        scan_files(files, "missing/")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_pipeline_matches_row_by_row_parser(spark, data_root, folder):
    import os

    import duckdb

    from tests import brute
    from tillbank.plans import ingest_jobs as IJ

    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    rep = con.execute(f"select path, content from '{path}/report_file.parquet'").fetchall()
    bank = con.execute(f"select path, content from '{path}/bank_file.parquet'").fetchall()
    want_rej, want_rep, want_bank = set(), set(), set()
    for p, c in rep:
        reason, rows = brute.parse_report(bytes(c))
        want_rej |= {p} if reason else set()
        want_rep |= {(p,) + r for r in rows}
    for p, c in bank:
        reason, rows = brute.parse_statement(bytes(c))
        want_rej |= {p} if reason else set()
        want_bank |= {(p,) + r for r in rows}
    assert {r.path for r in IJ.quarantine_files(spark, path).collect()} == want_rej
    assert {tuple(r) for r in IJ.type_report_rows(spark, path).collect()} == want_rep
    assert {tuple(r) for r in IJ.type_statement_rows(spark, path).collect()} == want_bank
    decoded = {r.path: (r.encoding, r.text) for r in IJ.decode_files(spark, path).collect()}
    assert all(brute.decode(bytes(c)) == decoded[p] for p, c in rep + bank)


def test_copy_arriving_in_a_later_load_repeats_a_stored_shift(spark):
    rules, rates, holidays, _, _ = _dims(spark)
    store = Store.fresh(spark, "test-later-copy")
    first = _files(spark, [("first", REPORT.encode())])
    L.load_reports(first, rules, rates, holidays, store)
    copy = _files(spark, [("copy", REPORT.encode("latin-1"))])
    rows = L.load_reports(copy, rules, rates, holidays, store).collect()
    assert {r.path for r in rows} == {"first"}
    assert {r.path: r.status for r in L.file_log(store).collect()} == {"first": "loaded", "copy": "duplicate"}


def test_file_left_pending_by_a_crashed_batch(spark):
    rules, rates, holidays, _, _ = _dims(spark)
    store = Store.fresh(spark, "test-pending")
    files = _files(spark, [("written", REPORT.encode())])
    # A batch that died after its append: pending log entry and rows, no final status.
    L._log_pending(store, files.select("path"), "report")
    rows = L.load_report_batch(files, rules, rates, holidays, Store.fresh(spark, "test-pending-rows"))
    store.append("report_row", rows)
    rows.unpersist()
    # A batch that died before its append: pending log entry only.
    other = REPORT.replace("17/04/2025", "18/04/2025").replace("18/04/2025 00:10:00", "19/04/2025 00:10:00")
    lost = _files(spark, [("lost", other.encode())])
    L._log_pending(store, lost.select("path"), "report")
    both = _files(spark, [("written", REPORT.encode()), ("lost", other.encode())])
    loaded = L.load_report_batch(both, rules, rates, holidays, store)
    assert {r.path for r in loaded.collect()} == {"lost"}
    loaded.unpersist()
    assert {r.path for r in store.read("report_row").collect()} == {"written", "lost"}
    assert store.read("report_row").count() == 12
    assert {r.path: r.status for r in L.file_log(store).collect()} == {"written": "loaded", "lost": "loaded"}


def test_rows_for_keys_matches_a_plain_filter(spark):
    stored = spark.createDataFrame(
        [(dt.date(2025, 1, d % 28 + 1), d) for d in range(200)] + [(None, -1)], "date date, v int")
    keys = spark.createDataFrame([(dt.date(2025, 1, 3),), (dt.date(2025, 1, 3),), (dt.date(2025, 1, 20),), (None,)],
                                 "date date")
    got = sorted(r.v for r in L.rows_for_keys(stored, keys, "date").collect())
    want = sorted(v for v in range(200) if v % 28 + 1 in (3, 20))
    assert got == want
    assert L.rows_for_keys(stored, keys.where("date is null"), "date").count() == 0


def _repeats_by_hand(files, stored):
    """Accept files in (modification time, path) order unless a start is stored or already accepted."""
    taken, rejected = set(stored), set()
    for mtime, path, starts in sorted(files):
        if starts & taken:
            rejected.add(path)
        else:
            taken |= starts
    return rejected


def test_repeated_start_files_matches_sequential_acceptance(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    files = []
    for i in range(40):
        starts = {base + dt.timedelta(hours=rng.randrange(30)) for _ in range(rng.randrange(1, 4))}
        files.append((MTIME + dt.timedelta(minutes=rng.randrange(5)), f"r{i:02d}", starts))
    # A chain of files each sharing one start with the next, longer than any fixed round count.
    for i in range(70):
        starts = {base + dt.timedelta(days=10, hours=i), base + dt.timedelta(days=10, hours=i + 1)}
        files.append((MTIME + dt.timedelta(seconds=i), f"c{i:02d}", starts))
    stored = {base + dt.timedelta(hours=3)}
    rows = spark.createDataFrame(
        [(p, m, s) for m, p, starts in files for s in starts], "path string, modification_time timestamp_ntz, start_time timestamp_ntz")
    stored_df = spark.createDataFrame([(s,) for s in stored], "start_time timestamp_ntz")
    got = {r.path for r in L.repeated_start_files(rows, stored_df).collect()}
    assert got == _repeats_by_hand(files, stored)
    assert {f"c{i:02d}" for i in range(1, 70, 2)} <= got


def test_rows_that_share_a_hash_get_keys_of_their_own(spark, monkeypatch):
    """With 6 bits a day almost every row's hash meets another's, within a batch and with stored rows."""
    monkeypatch.setattr(L, "HASH_BITS", 6)
    start = dt.datetime(2024, 3, 1, 8)
    rows = [(start + dt.timedelta(hours=n // 10), None if n % 10 == 9 else f"T{n % 10}") for n in range(30)]

    def keyed(some, stored=None):
        df = spark.createDataFrame(some, "start_time timestamp_ntz, name string")
        df = df.withColumn("id", L.tender_key(F.col("start_time"), F.col("name")))
        return L.tell_keys_apart(df, "id", L.TENDER_NATURAL, stored)

    first = keyed(rows[:15]).checkpoint()
    second = keyed(rows[15:] + rows[15:17], first)
    found = {(r.start_time, r.name): r.id for r in first.union(second).collect()}
    assert set(found) == set(rows) and len(set(found.values())) == len(rows)
    assert found == {(r.start_time, r.name): r.id for r in keyed(rows[:15]).union(keyed(rows[15:], first)).collect()}


def test_keys_of_shifts_and_days_are_never_shared(spark):
    """Clocks around a change to daylight saving, where two wall-clock times can be one instant."""
    spark_zone = spark.conf.get("spark.sql.session.timeZone")
    starts = [dt.datetime(2025, 3, 30, 1, 30) + dt.timedelta(minutes=30 * n, microseconds=n % 2) for n in range(6)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        df = spark.createDataFrame([(s,) for s in starts], "start_time timestamp_ntz")
        got = [r[0] for r in df.select(L.shift_key(F.col("start_time"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", spark_zone)
    assert got == [(s - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for s in starts]
