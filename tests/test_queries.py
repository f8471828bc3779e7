import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillbank.operators import maintenance as M
from tillbank.operators import relational as Q
from tillbank.operators.seeding import seed_if_absent
from tillbank.plans.store import Store
from tillbank.sources.seeds import scan_seed_json, seed_rows_with_supplied

# Bank lines made up for the test, with nulls and repeated rows.
ENTRIES = [(1, 10, "B", 5), (2, 10, "A", 5), (3, 11, None, 7), (4, 11, "A", None), (5, 12, "A", 5), (6, 12, "A", 5),
           (7, 13, "LIQUIDACAO X", 9), (8, 13, "LIQUIDACAO Y", -9), (9, 13, "liquidacao", 3)]


def _entries(spark):
    return spark.createDataFrame(ENTRIES, "id long, statement_id long, name string, value long")


def test_order_rows_positions(spark):
    order = [F.col("value").desc_nulls_last(), F.col("name").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = [r.id for r in Q.order_rows(_entries(spark).repartition(3), order).orderBy("position").collect()]

    def key(r):
        return (r[3] is None, -(r[3] or 0), r[2] is not None, r[2] or "", r[0])

    assert got == [r[0] for r in sorted(ENTRIES, key=key)]
    pos = sorted(r.position for r in Q.order_rows(_entries(spark), order).collect())
    assert pos == list(range(1, len(ENTRIES) + 1))


def test_page_rows(spark):
    df = spark.range(1, 301).withColumnRenamed("id", "id")
    got = [r.id for r in Q.page_rows(df, [F.col("id")], 100, 50).collect()]
    assert got == list(range(101, 151))
    assert Q.page_rows(df, [F.col("id")], 0, 0).count() == 300
    with pytest.raises(ValueError):
        Q.page_rows(df, [F.col("id")], -1, 0)


def test_filter_group_and_pairs(spark):
    df = _entries(spark)
    kept = Q.filter_rows(df, {"value": lambda c: c > 0, "name": lambda c: c.startswith("LIQUIDACAO")})
    assert [r.id for r in kept.collect()] == [7]
    reps = {r.name: r.id for r in Q.group_rows(df.select("name", "id", "value"), ["name"]).collect()}
    assert reps == {"B": 1, "A": 2, None: 3, "LIQUIDACAO X": 7, "LIQUIDACAO Y": 8, "liquidacao": 9}
    types = spark.createDataFrame([("x",), ("y",)], "id string")
    assert Q.pair_with_all(df, types, "id", "type_id").count() == 2 * len(ENTRIES)


def test_ordered_sets(spark):
    df = _entries(spark)
    fs = Q.with_position(Q.first_seen(df, "name", "id"), [F.col("first")])
    assert [(r.value, r.position) for r in fs.orderBy("position").collect()] == [
        ("B", 1), ("A", 2), (None, 3), ("LIQUIDACAO X", 4), ("LIQUIDACAO Y", 5), ("liquidacao", 6)]
    right = spark.createDataFrame([(None,), ("A",)], "value string")
    kept = Q.null_safe_anti(Q.first_seen(df, "name", "id"), right, "value")
    assert {r.value for r in kept.collect()} == {"B", "LIQUIDACAO X", "LIQUIDACAO Y", "liquidacao"}


def test_update_and_delete(spark):
    df = _entries(spark)
    up = M.update_where(df, {"name": "Z"}, F.col("name") == "A").collect()
    assert sorted(r.id for r in up if r.changed) == [2, 4, 5, 6]
    assert all(r.name == "Z" for r in up if r.changed)
    with pytest.raises(ValueError):
        M.update_where(df, {}, F.lit(True))
    left = M.delete_where(df, F.col("value") == 5)
    assert sorted(r.id for r in left.collect()) == [3, 4, 7, 8, 9]
    assert M.delete_where(df, None).count() == 0


def test_check_constraints(spark):
    t0 = dt.datetime(2025, 1, 1, 8)
    shifts = spark.createDataFrame([(1, 0, "A", t0, t0), (2, 1, "B", t0, dt.datetime(2025, 1, 1, 9)), (3, 0, None, None, None)],
                                   "id long, shift int, employee string, start_time timestamp_ntz, end_time timestamp_ntz")
    tenders = spark.createDataFrame([(1, 1, "X", 1), (2, 1, "X", 2), (3, 9, "Y", 3)], "id long, report_id long, name string, value long")
    days = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 1))], "id long, date date")
    entries = spark.createDataFrame([(1, 1, "A", 1), (2, 1, "A", 1), (3, 5, "B", 2)], "id long, statement_id long, name string, value long")
    got = {(r.table_name, r.id, r.rule) for r in M.check_constraints(shifts, tenders, days, entries).collect()}
    assert got == {
        ("shift_report", 1, "unique_start_time"), ("shift_report", 2, "unique_start_time"),
        ("shift_report", 3, "not_null"),
        ("tender_total", 1, "unique_tender"), ("tender_total", 2, "unique_tender"),
        ("tender_total", 3, "missing_parent"),
        ("bank_day", 1, "unique_date"), ("bank_day", 2, "unique_date"),
        ("bank_entry", 3, "missing_parent"),
    }


def test_conform_schema_permissions(spark):
    from tillbank.config import STORED_SCHEMAS

    df = spark.createDataFrame([(1, 2, "X", 3, "extra")], "id long, report_id long, name string, value long, junk string")
    with pytest.raises(PermissionError):
        M.conform_schema(df, STORED_SCHEMAS["tender_total"])
    out = M.conform_schema(df, STORED_SCHEMAS["tender_total"], can_purge=True)
    assert out.columns == [f.name for f in STORED_SCHEMAS["tender_total"].fields]
    with pytest.warns(UserWarning):
        M.conform_schema(df, STORED_SCHEMAS["tender_total"], raise_errors=False)


SEEDS = [
    ("a.json", '{"type": [{"id": "cash"}, {"id": "pix"}], "finisher_pattern": [{"type_id": "cash", "pattern": "^C$", '
               '"payment_interval": 0}, {"type_id": "v", "pattern": "^V$"}], "rate": [{"type_id": "x", "rate": 0.1, '
               '"start_time": "2024-01-01T00:00:00"}]}'),
    ("b.json", '{"type": [{"id": "cash"}], "finisher_pattern": [{"type_id": "v", "pattern": "^V$", "payment_interval": 3}], '
               '"rate": [{"type_id": "x", "rate": 0.2, "start_time": "2024-01-01T00:00:00"}], "other": [1]}'),
    ("c.json", "{}"),
]


def test_seed_json_and_seed_if_absent(spark):
    seeds = spark.createDataFrame(SEEDS, "path string, content string")
    rows = scan_seed_json(seeds).collect()
    assert len(rows) == 8
    assert {(r.table_name, r.position) for r in rows if r.path == "a.json"} == {
        ("type", 0), ("type", 1), ("finisher_pattern", 0), ("finisher_pattern", 1), ("rate", 0)}
    inserted = seed_if_absent(seed_rows_with_supplied(seeds)).collect()
    keys = {(r.path, r.table_name, r.position) for r in inserted}
    # b's cash type and b's rate repeat a's; b's rule supplies an interval a's rule lacks, so it is new.
    assert keys == {("a.json", "type", 0), ("a.json", "type", 1), ("a.json", "finisher_pattern", 0),
                    ("a.json", "finisher_pattern", 1), ("a.json", "rate", 0), ("b.json", "finisher_pattern", 0)}
    stored = spark.createDataFrame([(r.table_name, r.type_id, r.pattern, r.value_pattern, r.payment_interval, r.rate, r.start_time)
                                    for r in inserted],
                                   "table_name string, type_id string, pattern string, value_pattern string, "
                                   "payment_interval int, rate double, start_time timestamp_ntz")
    assert seed_if_absent(seed_rows_with_supplied(seeds), stored).count() == 0


def test_store_versions(spark):
    store = Store.fresh(spark, "test-store")
    assert not store.exists("t")
    schema = "id long, v string"
    store.append("t", spark.createDataFrame([(1, "a")], schema))
    store.append("t", spark.createDataFrame([(2, "b")], schema))
    assert store.read("t").count() == 2
    cur = store.read("t")
    store.overwrite("t", cur.where("id = 2"))
    assert [r.id for r in store.read("t").collect()] == [2]
    with pytest.raises(KeyError):
        store.read("never_written_and_undeclared")
