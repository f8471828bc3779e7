"""Settlement: when each till tender should reach the bank, and for how much.

A tender is joined to its shift (the only fact-to-fact join), classified by
the tender rules, given a due date (sale date + the rule's term, + 1 day for
cash taken after the first shift), rolled to a business day, and netted of
its type's fee. Rules, rates and the holiday calendar are literal
expressions, so everything after the shift join is one narrow stage.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbank.config import CASH_TYPE
from tillbank.functions.timestamps import wall_clock
from tillbank.operators.calendar import BusinessCalendar
from tillbank.operators.rules import classify_tenders, tender_rules
from tillbank.session import broadcast_if_small, collect_dimension, ensure_checkpoint_dir


#: An exact rate: room for all digits of a double from 0.0001 on.
EXACT_RATE = "decimal(22,21)"
#: Exact products take the upper and lower digits of an amount by themselves, since a decimal has 38 digits at most.
LOWER_DIGITS = 10**9


@dataclass(frozen=True)
class Rate:
    id: int
    type_id: str
    rate: float
    start_time: object


def rate_rows(rates: DataFrame) -> list[Rate]:
    rows = collect_dimension(rates.select("id", "type_id", "rate", "start_time"), "fee rate table")
    return [Rate(r.id, r.type_id, r.rate, r.start_time) for r in rows if r.type_id is not None and r.rate is not None]


def latest_rates(rates: DataFrame) -> DataFrame:
    """Per type, the rate with the greatest start time (then greatest id), whatever today's date."""
    winner = F.max_by(F.struct("rate", "start_time"), F.struct("start_time", "id"))
    return rates.groupBy("type_id").agg(winner.alias("w")).select("type_id", "w.rate", "w.start_time")


def _latest_by_type(rows: list[Rate]) -> dict[str, Rate]:
    best: dict[str, Rate] = {}
    for r in rows:
        cur = best.get(r.type_id)
        if cur is None or (r.start_time, r.id) > (cur.start_time, cur.id):
            best[r.type_id] = r
    return best


def _exact(rate: float) -> Decimal:
    """The rate as its shortest decimal text: 0.0139 is exactly 139/10000."""
    return Decimal(repr(float(rate)))


def _rate_literal(value: float, exact: bool) -> Column:
    return F.lit(_exact(value)).cast(EXACT_RATE) if exact else F.lit(float(value))


def latest_rate_column(type_id: Column, rows: list[Rate], exact: bool = False) -> Column:
    """The latest rate of ``type_id`` as an expression; 0 when the type has no rate."""
    best = _latest_by_type(rows)
    zero = _rate_literal(0.0, exact)
    if not best:
        return zero
    lookup = F.create_map(*[x for t, r in sorted(best.items()) for x in (F.lit(t), _rate_literal(r.rate, exact))])
    return F.coalesce(F.try_element_at(lookup, type_id), zero)


def as_of_rate_column(type_id: Column, at: Column, rows: list[Rate], exact: bool = False) -> Column:
    """The rate of ``type_id`` in force at ``at``: greatest start time not after it; 0 before any."""
    zero = _rate_literal(0.0, exact)
    by_type: dict[str, list[Rate]] = defaultdict(list)
    for r in rows:
        by_type[r.type_id].append(r)
    expr = None
    for t in sorted(by_type):
        for r in sorted(by_type[t], key=lambda x: (x.start_time, x.id), reverse=True):
            cond = (type_id == F.lit(t)) & (at >= wall_clock(r.start_time))
            value = _rate_literal(r.rate, exact)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return zero if expr is None else expr.otherwise(zero)


def net_value(value: Column, rate: Column, exact: bool = False) -> Column:
    """Take the fee off a gross value, truncating toward zero.

    Binary mode reproduces ((value / 100.0) * (1 - rate)) * 100 in IEEE
    doubles, which loses a cent on some values (29 at rate 0 gives 28).
    Exact mode computes value * (1 - rate) in decimals.
    """
    if exact:
        left = (F.lit(1).cast("decimal(1,0)") - rate).cast(EXACT_RATE)
        upper = F.call_function("div", value.cast("long"), F.lit(LOWER_DIGITS)).cast("decimal(10,0)") * left
        whole = upper.cast("long")
        rest = (upper - whole.cast("decimal(10,0)")).cast(EXACT_RATE) * F.lit(LOWER_DIGITS).cast("decimal(10,0)")
        return whole * LOWER_DIGITS + (rest + (value % LOWER_DIGITS).cast("decimal(9,0)") * left).cast("long")
    return (((value.cast("double") / F.lit(100.0)) * (F.lit(1.0) - rate)) * F.lit(100.0)).cast("long")


def due_date(sale_date: Column, interval: Column, type_id: Column, shift: Column, cash_type: str = CASH_TYPE) -> Column:
    """Sale date plus the term, plus one day for cash taken after the first shift; null without a term."""
    late_cash = F.when((type_id == F.lit(cash_type)) & (shift > 0), 1).otherwise(0)
    return F.when(interval.isNotNull(), F.date_add(sale_date, (interval + late_cash).cast("int")))


def shifts_due_between(shifts: DataFrame, rules: DataFrame, calendar: BusinessCalendar, start_date=None, end_date=None) -> DataFrame:
    """Shifts whose tenders can be due in an inclusive range; a bound of None leaves that side open.

    Money is due at the earliest after the shortest term, and at the latest after the longest term, a late-cash
    day and the longest roll. Both bounds are literals, so they reach the scan of the shifts.
    """
    terms = [r.payment_interval for r in tender_rules(rules) if r.payment_interval is not None] or [0]
    if start_date is not None:
        first = F.date_sub(F.lit(start_date).cast("date"), max(terms) + 1 + calendar.longest_roll())
        shifts = shifts.where(F.col("start_time") >= first.cast("timestamp_ntz"))
    if end_date is not None:
        end = F.date_add(F.lit(end_date).cast("date"), 1 - min(terms))
        shifts = shifts.where(F.col("start_time") < end.cast("timestamp_ntz"))
    return shifts


def with_shift(tenders: DataFrame, shifts: DataFrame, how: str = "inner") -> DataFrame:
    """Give each tender its shift number and start time (equi-join on report_id)."""
    s = shifts.select(F.col("id").alias("report_id"), "shift", "start_time")
    return tenders.join(s, "report_id", how)


def orphan_tenders(tenders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Tenders whose report_id names no shift: parent-constraint violations.

    Only the distinct keys are compared with the shifts; the few without one are then looked up among the tenders.
    """
    ensure_checkpoint_dir(tenders.sparkSession)
    missing = tenders.select("report_id").distinct().join(shifts.select(F.col("id").alias("report_id")), "report_id", "left_anti").checkpoint()
    found = tenders.join(broadcast_if_small(missing), "report_id", "left_semi")
    return found.unionByName(tenders.where(F.col("report_id").isNull()))


def finisher_report_lookup(tenders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each tender with its shift's sale date and shift number; orphans flagged, not dropped."""
    s = shifts.select(F.col("id").alias("report_id"), "shift", "start_time", F.lit(True).alias("_found"))
    return tenders.join(s, "report_id", "left").select(
        "id", "report_id",
        F.to_date("start_time").alias("sale_date"),
        F.col("shift").cast("int").alias("shift"),
        F.col("_found").isNull().alias("orphan"),
    )


def attach_rates(tenders: DataFrame, rules: DataFrame, rates: DataFrame, exact: bool = False) -> DataFrame:
    """Typed tenders with the latest rate of their type (0 when none); untyped tenders dropped."""
    rows = rate_rows(rates)
    typed = classify_tenders(tenders, rules).where(F.col("type_id").isNotNull())
    return typed.withColumn("rate", latest_rate_column(F.col("type_id"), rows, exact))


def net_values(tenders: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """Typed tenders netted of the latest fee in binary floating point."""
    rated = attach_rates(tenders, rules, rates)
    return rated.select("id", "value", "rate", net_value(F.col("value"), F.col("rate")).alias("payment_value"))


def net_values_exact(tenders: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """Typed tenders netted of the latest fee in exact decimals, flagged where floats differ."""
    rows = rate_rows(rates)
    typed = classify_tenders(tenders, rules).where(F.col("type_id").isNotNull())
    out = typed.select(
        "id", "value",
        latest_rate_column(F.col("type_id"), rows, False).alias("rate"),
        latest_rate_column(F.col("type_id"), rows, True).alias("_exact_rate"),
    )
    exact = net_value(F.col("value"), F.col("_exact_rate"), exact=True)
    binary = net_value(F.col("value"), F.col("rate"))
    return out.select("id", "value", "rate", exact.alias("payment_value"), (exact != binary).alias("differs"))


def settle(
    tenders: DataFrame,
    shifts: DataFrame,
    rules: DataFrame,
    rates: DataFrame,
    holidays: DataFrame,
    *,
    rate_mode: str = "latest",
    exact: bool = False,
    cash_type: str = CASH_TYPE,
    calendar: BusinessCalendar | None = None,
) -> DataFrame:
    """Every tender with a shift, settled: type, interval, sale and payment dates, rate and net value.

    ``rate_mode`` is 'latest' (the newest rate of the type, whatever the sale
    date) or 'as_of' (the rate in force at the shift start).
    """
    return settle_sold(with_shift(tenders, shifts), rules, rates, calendar or BusinessCalendar(holidays),
                       rate_mode=rate_mode, exact=exact, cash_type=cash_type)


def settle_sold(sold: DataFrame, rules: DataFrame, rates: DataFrame, calendar: BusinessCalendar, *,
                rate_mode: str = "latest", exact: bool = False, cash_type: str = CASH_TYPE) -> DataFrame:
    """:func:`settle` for tenders that already have their shift's number and start time."""
    rows = rate_rows(rates)
    df = classify_tenders(sold, rules)
    df = df.withColumn("sale_date", F.to_date("start_time"))
    df = df.withColumn("due_date", due_date(F.col("sale_date"), F.col("payment_interval"), F.col("type_id"), F.col("shift"), cash_type))
    df = calendar.roll_column(df, "due_date", "payment_date")
    if rate_mode == "latest":
        rate = latest_rate_column(F.col("type_id"), rows, exact)
    elif rate_mode == "as_of":
        rate = as_of_rate_column(F.col("type_id"), F.col("start_time"), rows, exact)
    else:
        raise ValueError(f"unknown rate_mode {rate_mode!r}")
    df = df.withColumn("rate", rate)
    df = df.withColumn("payment_value", F.when(F.col("type_id").isNotNull(), net_value(F.col("value"), F.col("rate"), exact)))
    if exact:
        df = df.withColumn("rate", F.col("rate").cast("double"))
    return df


def settle_tenders(tenders, shifts, rules, rates, holidays, **kw) -> DataFrame:
    """Settled tenders in the stored column layout."""
    return settle(tenders, shifts, rules, rates, holidays, **kw).select(
        "id", "report_id", "name", "value", "type_id", "payment_date", "payment_value"
    )


def due_dates(tenders: DataFrame, shifts: DataFrame, rules: DataFrame) -> DataFrame:
    """Calendar due dates before the business-day roll, for tenders that have a shift."""
    df = classify_tenders(with_shift(tenders, shifts), rules).withColumn("sale_date", F.to_date("start_time"))
    return df.select(
        "id", "sale_date", "type_id",
        due_date(F.col("sale_date"), F.col("payment_interval"), F.col("type_id"), F.col("shift")).alias("due_date"),
    )
