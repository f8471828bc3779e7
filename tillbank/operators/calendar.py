"""Business days: the first day on or after a date that is neither a weekend nor a holiday.

A date first skips a weekend arithmetically. If it then falls on a holiday, it moves to the first working day
after that holiday, which a broadcast table of holidays gives: it has one row per calendar day at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weekdays are numbered from this day.
A_MONDAY = "1970-01-05"


def skip_weekend(day: Column) -> Column:
    """Saturday moves to Monday, Sunday to Monday, any other day stays."""
    dow = F.dayofweek(day)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_add(day, 2)).when(dow == 1, F.date_add(day, 1)).otherwise(day)


def is_weekend(day: Column) -> Column:
    return F.dayofweek(day).isin(1, 7)


def holiday_rolls(holidays: DataFrame) -> DataFrame:
    """For every holiday on a weekday, the first working day after it: (day, business_day).

    Weekdays are numbered through, so a run of holidays is a run of numbers, and the day after the run is the
    working day. The one window holds a row per holiday, at most one per calendar day.
    """
    days = holidays.select(F.col("day").cast("date").alias("day")).where(F.col("day").isNotNull()).distinct()
    since_monday = F.datediff("day", F.lit(A_MONDAY).cast("date"))
    weekday = F.floor(since_monday / 7) * 5 + F.pmod(since_monday, F.lit(7))
    runs = days.where(~is_weekend(F.col("day"))).select("day", weekday.alias("weekday")).select(
        "*", (F.col("weekday") - F.row_number().over(Window.orderBy("weekday"))).alias("run"))
    after = F.max("weekday").over(Window.partitionBy("run")) + 1
    days_on = (F.floor(after / 5) * 7 + F.pmod(after, F.lit(5))).cast("int")
    return runs.select("day", F.date_add(F.lit(A_MONDAY).cast("date"), days_on).alias("business_day"))


class BusinessCalendar:
    """Weekends plus a supplied holiday table."""

    def __init__(self, holidays: DataFrame):
        self.rolls = holiday_rolls(holidays)

    def longest_roll(self) -> int:
        """Most days that a date can move: over a weekend and then past a run of holidays."""
        return 2 + (self.rolls.agg(F.max(F.datediff("business_day", "day"))).first()[0] or 0)

    def roll_column(self, df: DataFrame, source: str, target: str) -> DataFrame:
        """Add ``target`` = ``source`` rolled to a working day."""
        first, after = f"__{target}_weekday", f"__{target}_holiday"
        rolls = self.rolls.select(F.col("day").alias(first), F.col("business_day").alias(after))
        rolled = df.withColumn(first, skip_weekend(F.col(source))).join(F.broadcast(rolls), first, "left")
        return rolled.withColumn(target, F.coalesce(after, first)).drop(first, after)


def roll_business_day(dates: DataFrame, holidays: DataFrame, column: str = "due_date") -> DataFrame:
    """Each date with its first working day on or after it."""
    cal = BusinessCalendar(holidays)
    return cal.roll_column(dates, column, "business_day")
