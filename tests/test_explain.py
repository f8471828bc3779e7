"""Causes of differences, charged fees, similar names and merged statements against plain Python."""

import random
from collections import Counter, defaultdict
from statistics import median

import duckdb

from tests import brute
from tests.test_matching import plain_match, plain_sides
from tests.test_settlement import _load
from tillbank.operators.similar import fold, nearest_names
from tillbank.plans import ingest_jobs, settlement_jobs
from tillbank.plans.store import Store


def test_causes_add_up_to_each_difference(spark, sf_small):
    want = defaultdict(Counter)
    for _, _, type_id, payment_date, due, paid_date, paid, status in plain_match(*plain_sides(sf_small)):
        if status in ("unpaid", "late"):
            want[payment_date, type_id]["unpaid" if status == "unpaid" else "paid_later"] -= due
        if status in ("unexplained", "late"):
            want[paid_date, type_id]["unexplained" if status == "unexplained" else "from_earlier"] += paid
        if status == "inexact":
            want[payment_date, type_id]["wrong_amount"] += paid - due
    cells = {(r.date, r.type_id): r.difference for r in settlement_jobs.reconcile(spark, sf_small).collect()}
    got = {(r.date, r.type_id): r for r in settlement_jobs.explain_differences(spark, sf_small).collect()}
    for key, r in got.items():
        assert {c: r[c] for c in ("unpaid", "paid_later", "from_earlier", "wrong_amount", "unexplained") if r[c]} == {c: n for c, n in want[key].items() if n}
        assert r.difference == cells[key] == r.unpaid + r.paid_later + r.from_earlier + r.wrong_amount + r.unexplained + r.other
    assert all(not cells[key] and not any(want[key].values()) for key in cells.keys() - got.keys()) and got


def test_charged_fees_are_medians_of_days(spark, sf_small):
    d, gross, paid, months = _load(sf_small), Counter(), Counter(), defaultdict(list)
    values = {row[0]: row[3] for row in d["tenders"]}
    for r in brute.settle(d["tenders"], d["shifts"], d["rules"], d["rates"], d["holidays"]).values():
        gross[r["payment_date"], r["type_id"]] += values[r["id"]]
    for _, statement, name, value in d["entries"]:
        paid[d["days"].get(statement), brute.entry_class(name, value, d["erules"])[0]] += value
    for (day, kind), money in gross.items():
        if day and kind and money > 0 and paid[day, kind] > 0:
            months[day.replace(day=1), kind].append(paid[day, kind] / money)
    got = {(r.month, r.type_id): r for r in settlement_jobs.charged_fees(spark, sf_small).collect()}
    assert got.keys() == months.keys()
    for key, shares in months.items():
        assert got[key].n_days == len(shares) and abs(got[key].paid_share - median(shares)) < 1e-12
        assert abs(got[key].agreed_share - (1 - brute.latest_rate(key[1], d["rates"]))) < 1e-12


def edits(a, b):
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        last, row[0] = row[0], n
        for m, y in enumerate(b, 1):
            last, row[m] = row[m], min(row[m] + 1, row[m - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_comparing_all(spark):
    chosen = random.Random(2)
    make = lambda: "".join(chosen.choices("abcé ́B", k=chosen.randint(0, 9)))
    names, known = sorted({make() for _ in range(150)}), sorted({make() for _ in range(150)})
    assert fold("  Crédito  NOVA ") == "credito nova"
    for limit in (0, 1, 2):
        rows = nearest_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(n,) for n in known], "name string"), limit)
        for r in rows.collect():
            best = min((edits(fold(r.name), fold(k)), k.encode(), k) for k in known)
            assert (r.distance, r.similar_name) == ((best[0], best[2]) if best[0] <= limit else (None, None))


def test_untyped_names_get_the_type_of_a_similar_one(spark, sf_small):
    rows = {r.name: r for r in settlement_jobs.suggest_types(spark, sf_small).collect()}
    rules = _load(sf_small)["rules"]
    names = {r[0] for r in duckdb.sql(f"select distinct name from '{sf_small}/tender_total.parquet'").fetchall()}
    assert rows.keys() == {n for n in names if brute.tender_class(n, rules)[0] is None}
    assert rows["nova credito"].similar_name == "NOVA CREDITO" and rows["nova credito"].distance == 0
    assert all(r.type_id == (r.similar_name and brute.tender_class(r.similar_name, rules)[0]) for r in rows.values())


def test_merged_statements_do_not_change_with_repeated_files(spark, sf_small):
    files, most, total = defaultdict(Counter), Counter(), Counter()
    for path, content in duckdb.sql(f"select path, content from '{sf_small}/bank_file.parquet'").fetchall():
        reason, lines = brute.parse_statement(content)
        files[path].update((date, name, value) for *_, date, name, value in ([] if reason else lines))
    for lines in files.values():
        most |= lines
        total += lines
    store = Store.fresh(spark, "merge-statements")
    got = {(r.date, r.name, r.value): (r.n_rows, r.n_delivered) for r in ingest_jobs.merge_statements(spark, sf_small, store).collect()}
    assert got == {line: (most[line], total[line]) for line in total}
    assert store.read("bank_entry").count() == store.read("bank_entry").select("id").distinct().count() == sum(most.values())
    assert {r.date for r in store.read("bank_day").collect()} == {line[0] for line in most}
