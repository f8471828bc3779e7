"""Why tills and bank differ: the causes of each day's difference, and the fees that are really charged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbank.operators.settlement import latest_rates

CAUSES = ["unpaid", "paid_later", "from_earlier", "wrong_amount", "unexplained"]


def explain_differences(cells: DataFrame, matched: DataFrame) -> DataFrame:
    """Split the difference of each reconciled cell into signed causes, by the payouts matched to sales.

    A late payout is missing on the day it was due and surplus on the day it came, so each matched row
    counts on up to two days. ``other`` is what the cell holds beside matched rows: reversals, refunds and bank
    fees. Cells without any amount are left out.
    """
    status, due, paid = F.col("status"), F.col("due"), F.col("paid")
    when_due = F.struct(
        F.col("payment_date").alias("date"),
        F.when(status == "late", "paid_later").when(status == "inexact", "wrong_amount").when(status == "unpaid", "unpaid").alias("cause"),
        F.when(status == "inexact", paid - due).otherwise(-due).alias("amount"),
    )
    when_paid = F.struct(
        F.col("paid_date").alias("date"),
        F.when(status == "late", "from_earlier").when(status == "unexplained", "unexplained").alias("cause"),
        paid.alias("amount"),
    )
    parts = matched.select("type_id", F.explode(F.array(when_due, when_paid)).alias("part")).select("type_id", "part.*").where("cause is not null")
    sums = parts.groupBy("date", "type_id").agg(*[F.sum(F.when(F.col("cause") == cause, F.col("amount"))).alias(cause) for cause in CAUSES])
    split = cells.select("date", "type_id", "difference").join(sums, ["date", "type_id"], "left").fillna(0, CAUSES)
    known = sum((F.col(cause) for cause in CAUSES), F.lit(0))
    split = split.withColumn("other", F.col("difference") - known)
    some = F.greatest(*[F.abs(F.col(name)) for name in ("difference", "other", *CAUSES)]) > 0
    return split.where(some).select("date", "type_id", "difference", *CAUSES, "other")


def charged_fees(settled: DataFrame, classified: DataFrame, rates: DataFrame) -> DataFrame:
    """Per month and type, the median share of a day's gross sales that the bank pays, and the share that the agreed fee leaves.

    Only days with money on both sides count, each the same, so unpaid or doubled days do not move the result much.
    """
    def by_day(rows: DataFrame, date: str, name: str) -> DataFrame:
        known = rows.where(F.col(date).isNotNull() & F.col("type_id").isNotNull())
        return known.groupBy(F.col(date).alias("date"), "type_id").agg(F.sum("value").alias(name)).where(F.col(name) > 0)

    days = by_day(settled, "payment_date", "gross").join(by_day(classified, "date", "received"), ["date", "type_id"])
    months = days.groupBy(F.trunc("date", "month").alias("month"), "type_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.percentile(F.col("received") / F.col("gross"), F.lit(0.5)).alias("paid_share"))
    agreed = latest_rates(rates).select("type_id", "rate")
    return months.join(agreed, "type_id", "left").select(
        "month", "type_id", "n_days", "paid_share", (1 - F.coalesce("rate", F.lit(0.0))).alias("agreed_share"))
