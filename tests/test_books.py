"""Corrections of stored rows, one on top of the other, against the same corrections of plain Python tables."""

import datetime as dt
from collections import Counter

import pytest

from tests import brute
from tests.test_settlement import _load
from tillbank.operators.settlement import orphan_tenders
from tillbank.plans import books, settlement_jobs
from tillbank.plans.store import CurrentTables, Store


def day_totals(d):
    """(date, type): money due and received, for every day that has any."""
    due, paid = Counter(), Counter()
    for r in brute.settle(d["tenders"], d["shifts"], d["rules"], d["rates"], d["holidays"]).values():
        if r["type_id"] in d["types"] and r["payment_date"]:
            due[r["payment_date"], r["type_id"]] += r["payment_value"]
    for _, statement, name, value in d["entries"]:
        kind = brute.entry_class(name, value, d["erules"])[0]
        if kind in d["types"] and statement in d["days"]:
            paid[d["days"][statement], kind] += value
    return due, paid


def corrected(d):
    """The tables as they would have been delivered with the usual corrections made."""
    weeks = (dt.date(2024, 6, 3), dt.date(2024, 6, 9)), (dt.date(2024, 12, 24), dt.date(2024, 12, 31))
    gone = {key for key, (_, start) in d["shifts"].items() if any(first <= start.date() <= last for first, last in weeks)}
    best = max((r for r in d["rates"] if r[1] == "card.debit.nova"), key=lambda r: (r[3], r[0]))
    old = "deposito dinheiro"
    return d | {
        "shifts": {key: shift for key, shift in d["shifts"].items() if key not in gone},
        "tenders": [(i, r, "NOVA CREDITO" if name == "nova credito" else name, v) for i, r, name, v in d["tenders"] if r not in gone],
        "entries": [(i, s, "DEPÓSITO DINHEIRO" + name[len(old):] if name.startswith(old) else name, v) for i, s, name, v in d["entries"]],
        "rates": [(i, t, 0.02 if i == best[0] else rate, at) for i, t, rate, at in d["rates"]],
    }


def test_corrections_equal_tables_delivered_correct(spark, sf_small):
    store, d = Store.fresh(spark, "books-test"), _load(sf_small)
    cells = settlement_jobs.store_verifications(spark, sf_small, store=store)
    untouched = {(r.date, r.type_id): r for r in cells.collect()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in books.correct_books(spark, sf_small, store=store, verified_on=dt.datetime(2030, 1, 1)).collect()}
    before, after = day_totals(d), day_totals(corrected(d))
    keys = set().union(*before, *after)
    want = {key: tuple(side[key] for old, new in zip(before, after) for side in (old, new)) for key in keys}
    assert got == {key: row for key, row in want.items() if row[0] != row[1] or row[2] != row[3]} and got
    for r in store.read("verification").collect():
        if (r.date, r.type_id) in got:
            assert r.verified_on.year == 2030 and r.is_verified == (after[0][r.date, r.type_id] == after[1][r.date, r.type_id])
        else:
            assert r == untouched[r.date, r.type_id]
    assert books.correct_books(spark, sf_small, store=store).count() == 0


def test_a_stopped_correction_is_finished_by_the_next_run(spark, sf_small, monkeypatch):
    clean = sorted(map(tuple, books.correct_books(spark, sf_small).collect()))
    publish = Store._publish
    for stop_at in ("tender_total", books.DAY_TOTALS):
        store = Store.fresh(spark, "stopped-books")
        books.open_books(CurrentTables(store, sf_small))
        before = {tuple(r)[:2]: tuple(r)[2:4] for r in store.read(books.DAY_TOTALS).collect()}

        def stop(self, name, version, parts, stop_at=stop_at):
            publish(self, name, version, parts)
            if name == stop_at and version > 1:
                raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(Store, "_publish", stop)
            with pytest.raises(InterruptedError):
                books.correct_books(spark, sf_small, store=store)
        books.correct_books(spark, sf_small, store=store)
        after = {tuple(r)[:2]: tuple(r)[2:4] for r in store.read(books.DAY_TOTALS).collect()}
        types = {r.id for r in CurrentTables(store, sf_small).payment_type.collect()}
        rows = [(*key, old[0], new[0], old[1], new[1]) for key in before | after if key[1] in types
                for old, new in [(before.get(key, (0, 0)), after.get(key, (0, 0)))] if old != new]
        assert sorted(rows) == clean


def test_a_changed_fee_is_logged_by_type_not_by_tender(spark, sf_small):
    store = Store.fresh(spark, "fee-test")
    t = CurrentTables(store, sf_small)
    books.open_books(t)
    books.correct(t, books.USUAL_CORRECTIONS[-1])
    assert [r.type_id for r in store.read(books.CHANGE_LOG).collect()] == ["card.debit.nova"]


def test_corrections_of_many_rows_equal_those_of_few(spark, sf_small, monkeypatch):
    few = sorted(map(tuple, books.correct_books(spark, sf_small).collect()))
    monkeypatch.setattr("tillbank.session.MAX_BROADCAST_KEYS", 0)
    assert sorted(map(tuple, books.correct_books(spark, sf_small).collect())) == few


def test_edits_hold_and_leave_other_files_alone(spark):
    store = Store.fresh(spark, "edit-test")
    for start in range(0, 40, 10):
        store.append("t", spark.range(start, start + 10).selectExpr("id", "id % 2 as v"))
    parts = store._version("t")[1]
    store.delete("t", "id = 3")
    store.delete("t", "id between 4 and 12")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, *range(13, 40)]
    assert set(parts[2:]) <= set(store._version("t")[1]) and not set(parts[:2]) & set(store._version("t")[1])
    now = store.version("t")
    store.delete("t", "id = 99 or null")
    assert store.version("t") == now and store.delete("t", "true").count() == 0


def test_tables_are_packed_with_zstd_and_orphans_found_by_key(spark):
    tenders = spark.createDataFrame([(1, 7), (2, 8), (3, None), (4, 8)], "id long, report_id long")
    rows = Store.fresh(spark, "packed").overwrite("t", orphan_tenders(tenders, spark.range(7, 8)))
    assert sorted(r.id for r in rows.collect()) == [2, 3, 4] and all(".zstd." in file for file in rows.inputFiles())


def test_many_small_batches_become_few(spark, monkeypatch):
    monkeypatch.setattr("tillbank.plans.store.MERGED_BATCHES", 5)
    store = Store.fresh(spark, "merge-test")
    for n in range(23):
        seen = store.append("t", spark.range(n, n + 1))
        assert sorted(r.id for r in seen.collect()) == list(range(n + 1))
    assert len(store._version("t")[1]) <= 5
