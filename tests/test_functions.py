import datetime as dt

from pyspark.sql import functions as F

from tests.brute import format_cents
from tillbank.functions.amounts import amounts_to_cents, format_amounts
from tillbank.functions.timestamps import iso_text, local_date, local_timestamp, parse_iso, wall_clock


def test_amounts_to_cents(spark):
    rows = [("1.234,56", 123456), ("-12,50", -1250), ("12,5", 125), ("12", 12), ("R$ 1,00", None),
            (" 12", None), ("", None), ("abc", None), ("99999999999999999999", None), (None, None)]
    df = spark.createDataFrame(rows, "t string, want long")
    got = df.select("want", amounts_to_cents(F.col("t")).alias("got")).collect()
    assert all(r.got == r.want for r in got)


def test_format_amounts(spark):
    values = [12830123, 5, -5, 0, -99, 100, -123456789, 999]
    df = spark.createDataFrame([(v,) for v in values], "c long")
    got = {r.c: r.t for r in df.select("c", format_amounts(F.col("c")).alias("t")).collect()}
    assert got[12830123] == "R$ 128.301,23"
    assert got[5] == "R$ 0,05" and got[-5] == "R$ -0,05" and got[0] == "R$ 0,00"
    assert all(got[v] == format_cents(v) for v in values)


def test_local_dates_and_times(spark):
    df = spark.createDataFrame([("03/04/2023", "14:00:55"), ("31/02/2023", "10:00:00"), ("3/4/2023", "9:0:5"), ("x", None)],
                               "d string, t string")
    got = df.select(local_date(F.col("d")).alias("date"),
                    local_timestamp(F.concat_ws(" ", "d", "t")).alias("ts")).collect()
    assert got[0].date == dt.date(2023, 4, 3) and got[0].ts == dt.datetime(2023, 4, 3, 14, 0, 55)
    assert got[1].date is None and got[1].ts is None
    assert got[2].ts == dt.datetime(2023, 4, 3, 9, 0, 5)
    assert got[3].date is None


def test_iso_round_trip(spark):
    values = [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 120)]
    df = spark.createDataFrame([(v,) for v in values], "v timestamp_ntz")
    got = df.select("v", iso_text(F.col("v")).alias("iso")).select("v", "iso", parse_iso(F.col("iso")).alias("back")).collect()
    assert got[0].iso == "2024-01-02T03:04:05" and got[1].iso == "2024-01-02T03:04:05.000120"
    assert all(r.back == r.v for r in got)


def test_wall_clock_keeps_the_written_time_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = spark.range(1).select(
            wall_clock(dt.datetime(2025, 4, 17, 14, 0, 5)).alias("a"),
            wall_clock("2025-04-17 14:00:05").alias("b"),
            wall_clock(dt.date(2025, 4, 17)).alias("c"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.a == row.b == dt.datetime(2025, 4, 17, 14, 0, 5)
    assert row.c == dt.datetime(2025, 4, 17)
