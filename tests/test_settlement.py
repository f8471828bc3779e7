import datetime as dt
import os
from decimal import Decimal, localcontext

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import brute
from tillbank.operators.calendar import roll_business_day
from tillbank.operators.reconcile import verification_grid
from tillbank.operators.settlement import Rate, latest_rate_column, net_value, settle
from tillbank.sources.tables import Tables


def _load(folder):
    con = duckdb.connect()

    def q(sql):
        return con.execute(sql.replace("@", folder + "/")).fetchall()

    return dict(
        tenders=q("select id, report_id, name, value from '@tender_total.parquet'"),
        shifts={r[0]: (r[1], r[2]) for r in q("select id, shift, start_time from '@shift_report.parquet'")},
        rules=q("select id, type_id, pattern, payment_interval from '@tender_rule.parquet'"),
        erules=q("select id, type_id, pattern, value_pattern from '@entry_rule.parquet'"),
        rates=q("select id, type_id, rate, start_time from '@fee_rate.parquet'"),
        holidays={r[0] for r in q("select day from '@bank_holiday.parquet'")},
        days={r[0]: r[1] for r in q("select id, date from '@bank_day.parquet'")},
        types=[r[0] for r in q("select id from '@payment_type.parquet'")],
        entries=q("select id, statement_id, name, value from '@bank_entry.parquet'"),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mode,exact", [("latest", False), ("as_of", False), ("latest", True)])
def test_settle_matches_brute_force(spark, data_root, folder, mode, exact):
    path = os.path.join(data_root, folder)
    d = _load(path)
    t = Tables(spark, path)
    want = brute.settle(d["tenders"], d["shifts"], d["rules"], d["rates"], d["holidays"], mode, exact)
    got = settle(t.tender_total, t.shift_report, t.tender_rule, t.fee_rate, t.bank_holiday, rate_mode=mode, exact=exact).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.id]
        assert (r.type_id, r.payment_date, r.payment_value) == (w["type_id"], w["payment_date"], w["payment_value"]), r


def test_float_truncation_loses_a_cent(spark):
    df = spark.createDataFrame([(29, 0.0), (-29, 0.0), (0, 0.0128), (20000, 0.0065)], "v long, r double")
    got = df.select(net_value(F.col("v"), F.col("r")).alias("b")).collect()
    assert [r.b for r in got] == [28, -28, 0, brute.net(20000, 0.0065)]


def test_roll_laws(spark):
    holidays = spark.createDataFrame([(dt.date(2025, 4, 18), "a"), (dt.date(2025, 4, 21), "b"), (dt.date(2025, 12, 25), "c")],
                                     "day date, name string")
    days = [dt.date(2025, 4, 10) + dt.timedelta(days=i) for i in range(300)]
    df = spark.createDataFrame([(d,) for d in days], "due_date date")
    got = {r.due_date: r.business_day for r in roll_business_day(df, holidays).collect()}
    hol = {dt.date(2025, 4, 18), dt.date(2025, 4, 21), dt.date(2025, 12, 25)}
    for d in days:
        assert got[d] == brute.roll(d, hol)
    assert got[dt.date(2025, 4, 17)] == dt.date(2025, 4, 17)
    assert got[dt.date(2025, 4, 18)] == dt.date(2025, 4, 22)


def test_long_runs_of_holidays_are_walked_to_their_end(spark):
    """More holidays than any real calendar has, in runs of every length, from before 1970 on."""
    first = dt.date(1960, 1, 1)
    hol = {first + dt.timedelta(days=i) for i in range(18_000) if i < 200 or i > 6_000 or i % 7 < i % 5}
    holidays = spark.createDataFrame([(d,) for d in hol], "day date")
    days = [first + dt.timedelta(days=i) for i in range(-10, 18_010, 13)]
    got = roll_business_day(spark.createDataFrame([(d,) for d in days], "due_date date"), holidays).collect()
    assert {r.due_date: r.business_day for r in got} == {d: brute.roll(d, hol) for d in days}


def test_reconcile_takes_any_number_of_payment_types(spark, sf_small):
    t = Tables(spark, sf_small)
    more = spark.range(10_001).selectExpr("concat('extra.', id) as id")
    grid = verification_grid(t.payment_type.unionByName(more), "2024-01-30", "2024-02-02")
    assert grid.count() == 4 * (10_001 + t.payment_type.count()) == grid.distinct().count()


def test_exact_net_values_lose_no_digit(spark):
    rates = [0.012345678901234568, 0.00012345678901234567, 0.0139, 0.0, 1.0, 0.3333333333333333]
    values = [10**18, -(10**18), 9223372036854775807, 123456789, -1, 0, 999999999, 10**9]
    for rate in rates:
        column = latest_rate_column(F.lit("x"), [Rate(1, "x", rate, dt.datetime(2025, 1, 1))], exact=True)
        rows = spark.createDataFrame([(v,) for v in values], "v long").select("v", net_value(F.col("v"), column, exact=True).alias("n")).collect()
        with localcontext() as context:
            context.prec = 60
            assert [r.n for r in rows] == [int(Decimal(r.v) * (1 - Decimal(repr(rate)))) for r in rows]
