from pyspark.sql import functions as F

from tests import brute
from tests.test_settlement import _load
from tillbank.operators.settlement import settle
from tillbank.plans import rule_jobs
from tillbank.plans.store import Store
from tillbank.sources.tables import Tables


def test_seeded_tables_settle_tenders_and_are_seeded_once(spark, sf_small):
    t, store = Tables(spark, sf_small), Store.fresh(spark, "seed-test")
    first = rule_jobs.seed_rules(spark, sf_small, store).collect()
    for name in ("tender_rule", "entry_rule", "fee_rate"):
        old, ids = getattr(t, name).collect(), [r.id for r in store.read(name).collect()]
        assert len(set(ids)) == len(ids) >= len(old)
    again = rule_jobs.seed_rules(spark, sf_small, store).collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and store.read("seed_inserted").count() == 0
    settled = settle(t.tender_total, t.shift_report, store.read("tender_rule"), store.read("fee_rate"), t.bank_holiday)
    assert settled.where("type_id is not null").count() > 0


def test_rule_changes_list_what_differs_and_nothing_the_second_time(spark, sf_small):
    d, store = _load(sf_small), Store.fresh(spark, "change-test")
    got = rule_jobs.apply_rule_changes(spark, sf_small, store=store).collect()
    top = max(r[0] for r in d["rules"]) + 1
    new, old = rule_jobs.LOWER_CASE_CREDIT, brute.settle(d["tenders"], d["shifts"], d["rules"], d["rates"], d["holidays"])
    after = brute.settle(d["tenders"], d["shifts"], [*d["rules"], (top, new["type_id"], new["pattern"], new["payment_interval"])],
                         d["rates"], d["holidays"])
    fields = ("type_id", "payment_date", "payment_value")
    want = {i: [x for f in fields for x in (old[i][f], after[i][f])] for i in old if any(old[i][f] != after[i][f] for f in fields)}
    assert {r.id: list(r)[2:] for r in got if r.side == "tender"} == want and want
    new = rule_jobs.LOWER_CASE_DEPOSIT
    rules = [*d["erules"], (max(r[0] for r in d["erules"]) + 1, new["type_id"], new["pattern"], new["value_pattern"])]
    want = {e[0]: (a, b) for e in d["entries"]
            if (a := brute.entry_class(e[2], e[3], d["erules"])[0]) != (b := brute.entry_class(e[2], e[3], rules)[0])}
    assert {r.id: (r.old_type_id, r.new_type_id) for r in got if r.side == "entry"} == want
    stored = {r.id: r.payment_value for r in store.read("settled_tender").collect()}
    assert stored == {i: r["payment_value"] for i, r in after.items()}
    assert rule_jobs.apply_rule_changes(spark, sf_small, store=store).count() == 0


def test_a_changed_rule_replaces_the_one_of_its_id(spark, sf_small):
    stored = Tables(spark, sf_small).tender_rule
    rule = stored.orderBy("id").first()
    after = rule_jobs.changed_rules(stored, [{"id": rule.id, "type_id": "cash", "pattern": "x"}])
    assert after.count() == stored.count()
    assert after.where(F.col("id") == rule.id).first().pattern == "x"
