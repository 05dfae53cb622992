"""Working-day ages.

The working-day age of a timestamp ``t`` at ``as_of`` is the number of UTC dates ``d`` with
``date(t) < d <= date(as_of)`` that fall Monday to Friday and are not holidays; null when ``t`` is
null, 0 when ``t`` is after ``as_of``.

Weekdays come from a closed form: with ``W(d) = 5 * floor(days(d) / 7) + least(weekday(d), 4)``,
counting days from a Monday, the weekdays in ``(a, b]`` number ``W(b) - W(a)``. Holidays are then
subtracted, each distinct weekday holiday once. The distinct dates are inlined into the expression: a
calendar has about 260 weekdays a year, whatever the number of tickets.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MONDAY = "1970-01-05"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def as_of_date(as_of: datetime) -> date:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc).date()


def weekday_index(d: Column) -> Column:
    """W(d): differences of it count Monday-Friday dates."""
    return F.lit(5) * F.floor(F.datediff(d, F.lit(MONDAY).cast("date")) / F.lit(7)) + F.least(
        F.weekday(d), F.lit(4)
    )


class WorkCalendar:
    """Monday-Friday calendar minus holidays, evaluated at a fixed ``as_of``."""

    def __init__(self, holidays: DataFrame, as_of: datetime):
        self.as_of = as_of
        self.end = as_of_date(as_of)
        # Only weekday holidays up to as_of can change an age.
        days = (
            holidays.select(F.col("day").cast("date").alias("day"))
            .where(F.col("day").isNotNull() & (F.weekday("day") < 5) & (F.col("day") <= F.lit(self.end)))
            .distinct()
        )
        self.holidays = sorted(r["day"].isoformat() for r in days.collect())

    def age_column(self, ts: Column) -> Column:
        d, end = utc_date(ts), F.lit(self.end)
        after = F.lit(0)
        if self.holidays:
            days = F.split(F.lit(",".join(self.holidays)), ",").cast("array<date>")
            after = F.size(F.filter(days, lambda h: h > d))
        age = weekday_index(end) - weekday_index(d) - after
        return F.when(d.isNull(), F.lit(None)).otherwise(F.greatest(age, F.lit(0))).cast("int")

    def with_ages(self, df: DataFrame, columns: dict[str, str]) -> DataFrame:
        """Add one age column per ``{output: timestamp column}``."""
        return df.select("*", *[self.age_column(F.col(src)).alias(out) for out, src in columns.items()])
