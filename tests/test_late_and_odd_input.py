"""Late files, second seedings, odd clocks, damaged text and wall-clock times in a zone with daylight saving."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillbank.functions.timestamps import iso_text
from tillbank.plans.query_jobs import seed_if_absent
from tillbank.plans.store import Store
from tillbank.sources.files import decode_files
from tillbank.sources.reports import _clock
from tillbank.streaming.incremental import file_stream


def test_a_file_thirty_days_late_is_read(spark, tmp_path):
    inbox, seen = tmp_path / "inbox", []
    inbox.mkdir()
    for name, age in (("new", 0), ("late", 30 * 86_400)):
        (inbox / name).write_text(name)
        changed = (inbox / name).stat().st_mtime - age
        os.utime(inbox / name, (changed, changed))
        query = (
            file_stream(spark, str(inbox)).writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True)
            .foreachBatch(lambda batch, _: seen.extend(bytes(r["content"]).decode() for r in batch.collect())).start()
        )
        query.awaitTermination(60)
    assert seen == ["new", "late"]


def test_a_second_seeding_inserts_nothing(spark, sf_small):
    store = Store.fresh(spark, "seeding")
    assert seed_if_absent(spark, sf_small, store).count() > 0
    assert seed_if_absent(spark, sf_small, store).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_text_keeps_wall_clock_times(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("select explode(array(timestamp_ntz'2025-03-09 02:30:00', timestamp_ntz'2025-03-09 02:30:00.0105')) t")
        assert [r[0] for r in times.select(iso_text(F.col("t"))).collect()] == ["2025-03-09T02:30:00", "2025-03-09T02:30:00.010500"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_after_a_clock_stays_with_it(spark):
    text = spark.createDataFrame([("01/02/2025 06:00:00 X",)], "t string")
    assert text.select(_clock(F.col("t"), 0), _clock(F.col("t"), 1)).first() == ("01/02/2025", "06:00:00 X")


def test_one_damaged_file_does_not_stop_the_others(spark):
    """The second file is deliberately corrupted."""
    rows = [(name, dt.datetime(2025, 1, 1), 5, bytearray(b"\xef\xbb\xbf" + body)) for name, body in (("a", b"ok"), ("b", b"o\xff"))]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")
    assert {r["path"]: r["text"] for r in decode_files(files).collect()} == {"a": "ok", "b": "o�"}
