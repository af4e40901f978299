"""Closed-form business-day arithmetic: the cost per row doesn't depend on the date range."""

import json
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    size,
    weekday,
    when,
)

# Days are counted from this Monday, which precedes every date that the jobs accept.
EPOCH_MONDAY = date(1899, 12, 25)


def _count_weekdays_before(day: Column) -> Column:
    """Count the weekdays from `EPOCH_MONDAY` up to, but not including, `day`."""
    elapsed_days = datediff(day, lit(EPOCH_MONDAY))
    return floor(elapsed_days / 7) * 5 + least(pmod(elapsed_days, lit(7)), lit(5))


def business_days(start: Column, end: Column) -> Column:
    """Count the weekdays from `start` through `end`, inclusive; null if either is null.

    If `end` is before `start`, the result is the negated count from two days after `end`
    through `start`, matching NumPy's `busday_count(start, end + 1)`.
    """
    shift = (end < start).cast("int")
    weekdays_through_end = _count_weekdays_before(date_add(end, shift + 1))
    return (weekdays_through_end - _count_weekdays_before(date_add(start, shift))).cast(
        "int"
    )


def nth_business_day(start: Column, days: Column) -> Column:
    """Return the first date on which `business_days(start, date)` reaches `days` (at least 1)."""
    index = _count_weekdays_before(start) + days - 1
    elapsed_days = floor(index / 5) * 7 + pmod(index, lit(5))
    return date_add(lit(EPOCH_MONDAY), elapsed_days.cast("int"))


class PlantCalendar:
    """Calendar of the plant's working days: Monday to Friday, excluding holidays.

    The calendar is embedded in the query plan as an array of cumulative holiday counts per day,
    so counting working days takes two array lookups and no join.
    """

    def __init__(self, holidays: Iterable[date] = ()):
        self.holidays = frozenset(day for day in holidays if day.weekday() < 5)

    @classmethod
    def from_table(cls, holidays: DataFrame) -> "PlantCalendar":
        """Build the calendar from a DataFrame with a `holiday` date column.

        Only distinct dates are collected to the driver. Valid dates span 300 years, so this is
        fewer than 110,000 rows regardless of table size.
        """
        dates_df = holidays.select("holiday").dropna().distinct()
        return cls(row.holiday for row in dates_df.collect())

    def working_days(self, start: Column, end: Column) -> Column:
        """Count working days from `start` through `end`; 0 if either is null or `end` < `start`."""
        end_exclusive = date_add(end, 1)
        weekday_count = _count_weekdays_before(end_exclusive) - _count_weekdays_before(
            start
        )
        holiday_count = self._holidays_before(end_exclusive) - self._holidays_before(
            start
        )
        return (
            when(start <= end, weekday_count - holiday_count).otherwise(0).cast("int")
        )

    def _holidays_before(self, day: Column) -> Column:
        if not self.holidays:
            return lit(0)
        first_holiday = min(self.holidays)
        span_days = (max(self.holidays) - first_holiday).days + 1
        holiday_flags = (
            int(first_holiday + timedelta(offset) in self.holidays)
            for offset in range(span_days)
        )
        cumulative_counts = from_json(
            lit(json.dumps([0, *accumulate(holiday_flags)])), "array<int>"
        )
        offset = least(
            greatest(datediff(day, lit(first_holiday)), lit(0)), lit(span_days)
        )
        return get(cumulative_counts, offset)


class RowCalendar(PlantCalendar):
    """Per-row calendar that reads its holidays from an array column of distinct dates."""

    def __init__(self, column: str):
        super().__init__()
        self.column = column

    def _holidays_before(self, day: Column) -> Column:
        return size(
            F.filter(
                self.column, lambda holiday: (holiday < day) & (weekday(holiday) < 5)
            )
        )
