import datetime as dt
import os

import pytest

from tests import brute
from tests.test_settlement import _load
from tillbank.operators import reconcile as R
from tillbank.operators.rules import classify_entries
from tillbank.operators.settlement import settle
from tillbank.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconcile_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    d = _load(path)
    t = Tables(spark, path)
    settled = brute.settle(d["tenders"], d["shifts"], d["rules"], d["rates"], d["holidays"])
    entries = [(e[0], e[1], e[2], e[3], brute.entry_class(e[2], e[3], d["erules"])[0]) for e in d["entries"]]
    want = brute.reconcile(settled, entries, d["days"], d["types"])
    s = settle(t.tender_total, t.shift_report, t.tender_rule, t.fee_rate, t.bank_holiday)
    got = R.reconcile(s, classify_entries(t.bank_entry, t.entry_rule), t.bank_day, t.payment_type).collect()
    assert {(r.date, r.type_id): (r.expected, r.received) for r in got} == want
    assert all(r.difference == r.received - r.expected and r.is_verified == (r.difference == 0) for r in got)
    # Conservation: every dated, typed net value in range is counted once.
    assert sum(r.expected for r in got) == sum(
        v["payment_value"] for v in settled.values() if v["payment_date"] is not None and v["type_id"] in d["types"])


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    t = Tables(spark, sf_small)
    settled = settle(t.tender_total, t.shift_report, t.tender_rule, t.fee_rate, t.bank_holiday)
    a = R.reconcile(settled, classify_entries(t.bank_entry, t.entry_rule), t.bank_day, t.payment_type).collect()
    settled2 = settle(t.tender_total.repartition(7), t.shift_report.repartition(3), t.tender_rule, t.fee_rate, t.bank_holiday)
    b = R.reconcile(settled2, classify_entries(t.bank_entry.repartition(5), t.entry_rule), t.bank_day, t.payment_type).collect()
    assert sorted(a) == sorted(b)


def _typed_entries(d):
    return [(e[0], e[1], e[2], e[3], brute.entry_class(e[2], e[3], d["erules"])[0]) for e in d["entries"]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_reconciliation_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    d = _load(path)
    t = Tables(spark, path)
    settled = brute.settle(d["tenders"], d["shifts"], d["rules"], d["rates"], d["holidays"])
    daily = brute.reconcile(settled, _typed_entries(d), d["days"], d["types"])
    want = {}
    for (day, type_id), (exp, rec) in daily.items():
        w = want.setdefault((day - dt.timedelta(days=day.weekday()), type_id), [0, 0, 0, 0])
        w[0] += 1
        w[1] += exp
        w[2] += rec
        w[3] += exp != rec
    s = settle(t.tender_total, t.shift_report, t.tender_rule, t.fee_rate, t.bank_holiday)
    daily_cells = R.reconcile(s, classify_entries(t.bank_entry, t.entry_rule), t.bank_day, t.payment_type)
    got = R.weekly_reconciliation(daily_cells).collect()
    assert {(r.week_start, r.type_id): [r.n_days, r.expected, r.received, r.unverified_days] for r in got} == want
    assert all(r.week_start.weekday() == 0 for r in got)
    assert all(r.difference == r.received - r.expected and r.is_verified == (r.difference == 0) for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unpaid_shifts_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    d = _load(path)
    t = Tables(spark, path)
    settled = brute.settle(d["tenders"], d["shifts"], d["rules"], d["rates"], d["holidays"])
    bank_dates = {day for day in d["days"].values() if day is not None}
    paid = {(d["days"].get(sid), type_id) for _, sid, _, _, type_id in _typed_entries(d) if type_id is not None}
    want = {}
    for r in settled.values():
        cell = (r["payment_date"], r["type_id"])
        if None in cell or r["payment_value"] is None or cell[0] not in bank_dates or cell in paid:
            continue
        w = want.setdefault(cell + (r["report_id"],), [0, 0])
        w[0] += r["payment_value"]
        w[1] += 1
    want = {k: v for k, v in want.items() if v[0] != 0}
    s = settle(t.tender_total, t.shift_report, t.tender_rule, t.fee_rate, t.bank_holiday)
    got = R.unpaid_shifts(s, classify_entries(t.bank_entry, t.entry_rule), t.bank_day).collect()
    assert len(got) == len(want)
    assert {(r.date, r.type_id, r.report_id): [r.expected, r.n_tenders] for r in got} == want


def test_unpaid_tenders_are_not_gathered_by_date(spark, sf_small):
    t = Tables(spark, sf_small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        s = settle(t.tender_total, t.shift_report, t.tender_rule, t.fee_rate, t.bank_holiday)
        plan = R.unpaid_shifts(s, classify_entries(t.bank_entry, t.entry_rule), t.bank_day)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin [report_id" in plan and "SortMergeJoin [date" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_settlements_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    d = _load(path)
    t = Tables(spark, path)
    settled = brute.settle(d["tenders"], d["shifts"], d["rules"], d["rates"], d["holidays"])
    daily = brute.reconcile(settled, _typed_entries(d), d["days"], d["types"])
    loaded = sorted({day for day in d["days"].values() if day is not None})
    want = {}
    for type_id in d["types"]:
        for day, nxt in zip(loaded, loaded[1:]):
            if (day, type_id) not in daily or (nxt, type_id) not in daily:
                continue
            exp, rec = daily[(day, type_id)]
            nexp, nrec = daily[(nxt, type_id)]
            if exp - rec > 0 and nrec - nexp > 0:
                covered = min(exp - rec, nrec - nexp)
                want[(day, type_id)] = (exp - rec, nxt, nrec - nexp, covered, exp - rec - covered)
    s = settle(t.tender_total, t.shift_report, t.tender_rule, t.fee_rate, t.bank_holiday)
    cells = R.reconcile(s, classify_entries(t.bank_entry, t.entry_rule), t.bank_day, t.payment_type)
    got = R.late_settlements(cells, t.bank_day).collect()
    assert want
    assert len(got) == len(want)
    assert {(r.date, r.type_id): (r.shortfall, r.next_date, r.next_excess, r.covered, r.remaining) for r in got} == want
    assert all(r.is_settled_late == (r.remaining == 0) for r in got)
