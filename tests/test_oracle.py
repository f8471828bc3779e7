"""Each job with reference SQL is compared with DuckDB running that SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tillbank.plans import query_jobs as QJ
from tillbank.plans import settlement_jobs as SJ

TABLES = ["shift_report", "tender_total", "bank_entry", "bank_day", "payment_type", "tender_rule", "entry_rule",
          "fee_rate", "bank_holiday"]

CASES = [
    (SJ.latest_rates, SJ.LATEST_RATE_PER_TYPE_SQL),
    (SJ.finisher_report_lookup, SJ.TENDER_SHIFT_LOOKUP_SQL),
    (SJ.verification_grid, SJ.DAY_TYPE_GRID_SQL),
    (SJ.format_amounts_job, SJ.CURRENCY_TEXT_SQL),
    (SJ.iso_timestamps, SJ.ISO_TEXT_SQL),
    (QJ.scan_table, QJ.SHIFT_TABLE_SQL),
    (QJ.project_columns, QJ.TENDER_EMPLOYEE_SQL),
    (QJ.filter_rows, QJ.CARD_CREDIT_ENTRIES_SQL),
    (QJ.join_inner, QJ.TENDERS_WITH_SHIFT_SQL),
    (QJ.join_left, QJ.TENDERS_KEEPING_ORPHANS_SQL),
    (QJ.join_full, QJ.DAILY_TILL_AGAINST_BANK_SQL),
    (QJ.join_right, QJ.RATES_OF_EVERY_TYPE_SQL),
    (QJ.join_cross, QJ.DAY_TYPE_PAIRS_SQL),
    (QJ.distinct_rows, QJ.DISTINCT_ENTRIES_SQL),
    (QJ.group_rows, QJ.FIRST_TENDER_PER_NAME_SQL),
    (QJ.order_rows, QJ.ENTRY_POSITIONS_SQL),
    (QJ.page_rows, QJ.ENTRY_PAGE_SQL),
    (QJ.first_seen_distinct, QJ.FIRST_SEEN_NAMES_SQL),
    (QJ.ordered_union, QJ.NAMES_THEN_NARRATIVES_SQL),
    (QJ.ordered_except, QJ.POSITIVE_ONLY_NAMES_SQL),
    (QJ.append_rows, QJ.ENTRIES_APPENDED_SQL),
    (QJ.update_where, QJ.TENDERS_RENAMED_SQL),
    (QJ.delete_where, QJ.ENTRIES_WITHOUT_ZERO_SQL),
    (QJ.delete_cascade, QJ.AFTER_YEAR_END_DELETE_SQL),
    (QJ.check_constraints, QJ.CONSTRAINT_VIOLATIONS_SQL),
    (QJ.conform_schema, QJ.CONFORMED_TENDERS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("v", v)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in ("sf0.001", "odd"):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, t)}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, duck, folder, job, sql):
    got = job(spark, os.path.join(data_root, folder))
    want = duck[folder].execute(sql)
    cols = [d[0] for d in want.description]
    assert got.columns == cols
    assert _rows(got.collect()) == _rows(want.fetchall())
