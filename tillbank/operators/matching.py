"""Matching bank payouts to the sales they settle, row to row, and what stays owed at each month end.

Rows are never compared with each other. Equal keys are numbered on both sides and joined on key and number,
so each row meets one partner at most, however common an amount is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbank.session import ensure_checkpoint_dir

TENDER = ["tender_id", "sale_date", "payment_date", "due"]
ENTRY = ["entry_id", "paid_date", "paid"]


def match_payouts(settled: DataFrame, classified: DataFrame, max_cents: int = 1, max_days: int = 5) -> DataFrame:
    """Every sale with its payout: on the due day to the cent, on it within ``max_cents``, or up to ``max_days`` late.

    ``settled`` has id, type_id, sale_date, payment_date and payment_value, ``classified`` id, type_id, date and
    value; rows with a null there or no positive amount take no part, nor do payouts of types that no sale has.
    Each row is matched once at most. Sales left over are 'unpaid', payouts left over 'unexplained'.
    """
    ensure_checkpoint_dir(settled.sparkSession)
    tenders = settled.where("type_id is not null and payment_date is not null and payment_value > 0").select(
        "type_id", F.col("id").alias("tender_id"), "sale_date", "payment_date", F.col("payment_value").alias("due")).checkpoint()
    entries = classified.where("date is not null and value > 0").select(
        "type_id", F.col("id").alias("entry_id"), F.col("date").alias("paid_date"), F.col("value").alias("paid"))
    entries = entries.join(tenders.select("type_id").distinct(), "type_id", "left_semi")
    found = []
    for cents in [0, *(sign * n for n in range(1, max_cents + 1) for sign in (-1, 1))]:
        pairs, tenders, entries = _same_day(tenders, entries, cents)
        found.append(pairs.withColumn("status", F.lit("inexact" if cents else "exact")))
    pairs, tenders, entries = _split(_late(tenders, entries, max_days))
    found.append(pairs.withColumn("status", F.lit("late")))
    found.append(tenders.withColumn("status", F.lit("unpaid")))
    found.append(entries.withColumn("status", F.lit("unexplained")))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part, allowMissingColumns=True)
    return result


def _split(joined: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The pairs of a full join, the sales without a payout and the payouts without a sale; each row is read from disk."""
    joined = joined.select("type_id", *TENDER, *ENTRY).checkpoint()
    sold, paid = F.col("tender_id").isNotNull(), F.col("entry_id").isNotNull()
    return joined.where(sold & paid), joined.where(~paid).select("type_id", *TENDER), joined.where(~sold).select("type_id", *ENTRY)


def _numbered(rows: DataFrame, day: str, row_id: str) -> DataFrame:
    """Number the rows of equal type, day and amount from 1 in the order of their ids."""
    return rows.withColumn("n", F.row_number().over(Window.partitionBy("type_id", day, "amount").orderBy(row_id)))


def _same_day(tenders: DataFrame, entries: DataFrame, cents: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pair sales with payouts of their due day that differ from the amount due by exactly ``cents``."""
    sold = _numbered(tenders.withColumn("amount", F.col("due") + cents), "payment_date", "tender_id")
    paid = _numbered(entries.withColumn("amount", F.col("paid")), "paid_date", "entry_id")
    return _split(sold.withColumn("day", F.col("payment_date")).join(
        paid.withColumn("day", F.col("paid_date")), ["type_id", "day", "amount", "n"], "full"))


def _late(tenders: DataFrame, entries: DataFrame, max_days: int) -> DataFrame:
    """Join each payout, oldest first, to the oldest sale of its type and amount due 1 to ``max_days`` days before.

    Sales of one type and amount form a queue ordered by due day and id. A day's payouts take the next sales of
    the queue that are neither taken nor too old. So the places that a day takes follow from counts per day
    alone, and only those, at most one per calendar day, are walked in order.
    """
    sold = _numbered(tenders.withColumn("amount", F.col("due")), "payment_date", "tender_id")
    paid = _numbered(entries.withColumn("amount", F.col("paid")), "paid_date", "entry_id")
    key = ["type_id", "amount"]
    counts = (
        sold.select(*key, F.col("payment_date").alias("day"), F.lit(1).alias("sold"), F.lit(0).alias("paid"))
        .unionByName(paid.select(*key, F.col("paid_date").alias("day"), F.lit(0).alias("sold"), F.lit(1).alias("paid")))
        .groupBy(*key, "day").agg(F.sum("sold").alias("sold"), F.sum("paid").alias("paid"))
    )
    queue = Window.partitionBy(*key).orderBy(F.unix_date("day"))

    def sold_until(days_before: int):
        return F.coalesce(F.sum("sold").over(queue.rangeBetween(Window.unboundedPreceding, -days_before)), F.lit(0))

    days = counts.select("*", sold_until(1).alias("open"), sold_until(max_days + 1).alias("expired"))
    walk = F.aggregate(
        F.array_sort(F.collect_list(F.struct("day", "paid", "open", "expired"))),
        F.expr("named_struct('last', 0L, 'days', cast(array() as array<struct<day: date, first: bigint, last: bigint>>))"),
        lambda state, day: _take(state, day),
    )
    taken = (
        days.where("paid > 0 and open > expired").groupBy(*key).agg(walk.alias("walk"))
        .select(*key, F.inline("walk.days")).withColumnRenamed("day", "paid_date")
    )
    place = F.col("first") + F.col("n")
    paid = paid.join(taken, [*key, "paid_date"], "left").withColumn("place", F.when(place <= F.col("last"), place))
    before = days.where("sold > 0").select(*key, F.col("day").alias("payment_date"), F.col("open").alias("before"))
    sold = sold.join(before, [*key, "payment_date"]).withColumn("place", F.col("before") + F.col("n"))
    # Payouts that take nothing have no place; their own ids keep them from sharing one join key.
    spread = F.when(F.col("place").isNull(), F.col("entry_id"))
    return sold.withColumn("spread", F.lit(0).cast("long")).join(
        paid.withColumn("spread", F.coalesce(spread, F.lit(0))).select(*key, "place", "spread", *ENTRY), [*key, "place", "spread"], "full")


def _take(state, day):
    """Move the end of the queue's taken part over one day's payouts."""
    first = F.greatest(state["last"], day["expired"])
    last = F.least(first + day["paid"], day["open"])
    step = F.struct(day["day"].alias("day"), first.alias("first"), last.alias("last"))
    return F.struct(last.alias("last"), F.concat(state["days"], F.array(step)).alias("days"))


def receivables_by_month(matched: DataFrame) -> DataFrame:
    """Per month end and type, the net money of all sales so far: not yet due, overdue and collected.

    ``matched`` is :func:`match_payouts`. Each sale adds to a column in the month in which it enters that state
    and takes away in the month in which it leaves it; the columns are running totals of these changes.
    """
    sales = matched.where(F.col("tender_id").isNotNull())
    sold = F.last_day("sale_date")
    fell_due = F.greatest(sold, F.last_day("payment_date"))
    collected = F.when(F.col("paid_date").isNotNull(), F.greatest(fell_due, F.last_day("paid_date")))
    states = (  # month, and the signs of the change to: not due, overdue, collected
        (sold, 1, 0, 0), (fell_due, -1, 1, 0), (collected, 0, -1, 1),
    )
    columns = ["not_due", "overdue", "collected"]
    changes = F.array(*[
        F.struct(month.alias("month_end"), *[(F.col("due") * sign).alias(c) for sign, c in zip(signs, columns, strict=True)])
        for month, *signs in states
    ])
    monthly = (
        sales.select("type_id", F.inline(changes)).where(F.col("month_end").isNotNull())
        .groupBy("type_id", "month_end").agg(*[F.sum(c).alias(c) for c in columns])
    )
    span = sales.agg(F.min("sale_date").alias("first"), F.max("payment_date").alias("last")).first()
    months = F.sequence(F.trunc(F.lit(span["first"]).cast("date"), "month"), F.lit(span["last"]).cast("date"), F.expr("interval 1 month"))
    grid = monthly.select("type_id").distinct().select("type_id", F.explode(months).alias("month")).select(
        "type_id", F.last_day("month").alias("month_end"))
    so_far = Window.partitionBy("type_id").orderBy("month_end")
    return grid.join(monthly, ["type_id", "month_end"], "left").select(
        "month_end", "type_id", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in columns])
