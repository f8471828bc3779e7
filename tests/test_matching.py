import datetime as dt
import os
from collections import Counter

import pytest

from tests import brute
from tests.test_settlement import _load
from tillbank.operators.matching import match_payouts, receivables_by_month
from tillbank.plans import settlement_jobs

FIELDS = ["tender_id", "entry_id", "type_id", "payment_date", "due", "paid_date", "paid", "status"]


def plain_match(tenders, entries, max_cents=1, max_days=5):
    """tenders (id, type, payment date, due), entries (id, type, date, value): rows of ``FIELDS``, one by one."""
    types = {t[1] for t in tenders}
    tenders, entries = sorted(tenders, key=lambda t: t[0]), sorted((e for e in entries if e[1] in types), key=lambda e: e[0])
    out = []
    for cents in [0, *(s * n for n in range(1, max_cents + 1) for s in (-1, 1))]:
        waiting = {}
        for e in entries:
            waiting.setdefault(e[1:], []).append(e)
        left = []
        for t in tenders:
            found = waiting.get((t[1], t[2], t[3] + cents))
            if found:
                out.append((t, found.pop(0), "inexact" if cents else "exact"))
            else:
                left.append(t)
        tenders, entries = left, sorted((e for rest in waiting.values() for e in rest), key=lambda e: e[0])
    by_amount = {}
    for t in sorted(tenders, key=lambda t: (t[2], t[0])):
        by_amount.setdefault((t[1], t[3]), []).append(t)
    for e in sorted(entries, key=lambda e: (e[2], e[0])):
        queue = by_amount.get((e[1], e[3]), [])
        hit = next((t for t in queue if 1 <= (e[2] - t[2]).days <= max_days), None)
        if hit:
            queue.remove(hit)
        out.append((hit, e, "late" if hit else "unexplained"))
    out += [(t, None, "unpaid") for queue in by_amount.values() for t in queue]
    return [(t and t[0], e and e[0], (t or e)[1], t and t[2], t and t[3], e and e[2], e and e[3], s) for t, e, s in out]


def plain_sides(path):
    d = _load(path)
    settled = []
    for row in d["tenders"]:  # one by one, since ids may repeat
        for r in brute.settle([row], d["shifts"], d["rules"], d["rates"], d["holidays"]).values():
            if r["type_id"] and r["payment_date"] and r["payment_value"] > 0:
                settled.append((r["id"], r["type_id"], r["payment_date"], r["payment_value"]))
    entries = [(e[0], brute.entry_class(e[2], e[3], d["erules"])[0], d["days"].get(e[1]), e[3]) for e in d["entries"]]
    return settled, [e for e in entries if e[2] and e[3] > 0]


def test_payouts_match_one_by_one(spark, sf_small):
    got = Counter(tuple(r) for r in settlement_jobs.match_payouts(spark, sf_small).select(FIELDS).collect())
    want = Counter(plain_match(*plain_sides(sf_small)))
    assert got == want
    assert {r[-1] for r in got} >= {"exact", "inexact", "unpaid"}


@pytest.mark.parametrize("max_days", [1, 3])
def test_crowded_amounts_match_one_by_one(spark, max_days):
    """Few amounts and days, so that queues of late payouts overlap, run dry and expire. The rows are made up."""
    day = dt.date(2024, 1, 1)
    tenders = [(n, "ab"[n % 2], day + dt.timedelta(n * 7 % 23), 100 + n * 5 % 3 * 10) for n in range(160)]
    entries = [(n, "abc"[n % 3], day + dt.timedelta(n * n % 29), 100 + n * 11 % 4 * 10) for n in range(190)]
    sold = spark.createDataFrame([(i, t, d, d, v) for i, t, d, v in tenders],
                                 "id long, type_id string, sale_date date, payment_date date, payment_value long")
    paid = spark.createDataFrame(entries, "id long, type_id string, date date, value long")
    got = match_payouts(sold, paid, 1, max_days).select(FIELDS).collect()
    assert Counter(map(tuple, got)) == Counter(plain_match(tenders, entries, 1, max_days))
    assert sum(r.status == "late" for r in got) > 10


def test_odd_rows_are_all_kept(spark, data_root):
    path = os.path.join(data_root, "odd")
    rows = settlement_jobs.match_payouts(spark, path).collect()
    settled = settlement_jobs._settled(settlement_jobs.Tables(spark, path))
    assert sum(r.tender_id is not None for r in rows) == settled.where(
        "type_id is not null and payment_date is not null and payment_value > 0").count()


def test_receivables_follow_each_sale(spark):
    sale, d = dt.date(2024, 1, 20), dt.date
    rows = [
        (1, sale, d(2024, 2, 10), 100, d(2024, 2, 10)), (2, sale, d(2024, 2, 28), 50, d(2024, 3, 1)),
        (3, sale, d(2024, 1, 31), 7, None), (4, d(2024, 3, 5), d(2024, 4, 5), 20, d(2024, 4, 5)),
    ]
    matched = spark.createDataFrame([("a", *r) for r in rows] + [("a", None, None, None, None, sale)],
                                    "type_id string, tender_id long, sale_date date, payment_date date, due long, paid_date date")
    got = [tuple(r) for r in receivables_by_month(matched).orderBy("month_end").collect()]
    assert got == [(d(2024, 1, 31), "a", 150, 7, 0), (d(2024, 2, 29), "a", 0, 57, 100),
                   (d(2024, 3, 31), "a", 20, 7, 150), (d(2024, 4, 30), "a", 0, 7, 170)]
