"""Test business-day arithmetic against NumPy as the reference implementation."""

import itertools
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from leadwise.functions.workdays import PlantCalendar, business_days, nth_business_day
from leadwise.session import create_local_df

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(-8, 20)]
SPANS = list(
    itertools.product([*DAYS, date(1900, 1, 1), date(2199, 12, 31), None], repeat=2)
)


def evaluate_over_spans(spark, func):
    spans_df = create_local_df(spark, SPANS, "start date, end date")
    return [row[0] for row in spans_df.select(func(col("start"), col("end"))).collect()]


def test_business_days_includes_endpoints_and_handles_reversed_ranges(spark):
    expected = [
        np.busday_count(start, end + timedelta(1)) if start and end else None
        for start, end in SPANS
    ]
    assert evaluate_over_spans(spark, business_days) == expected


@pytest.mark.parametrize("january_days", [[], [6], [1, 1, 6, 9]])
def test_working_days_deducts_each_weekday_holiday_once(spark, january_days):
    holidays = [date(2024, 1, day) for day in january_days]
    holidays_df = create_local_df(
        spark, [(day,) for day in [*holidays, None]], "holiday date"
    )
    expected = [
        (
            np.busday_count(start, end + timedelta(1), holidays=holidays)
            if start and end and start <= end
            else 0
        )
        for start, end in SPANS
    ]
    assert (
        evaluate_over_spans(spark, PlantCalendar.from_table(holidays_df).working_days)
        == expected
    )


def test_nth_business_day_includes_start_date(spark):
    cases = list(itertools.product(DAYS, range(1, 13)))
    cases_df = create_local_df(spark, cases, "start date, days int")
    actual = cases_df.select(nth_business_day(col("start"), col("days"))).collect()
    expected = [
        np.busday_offset(start, days - 1, roll="forward").item()
        for start, days in cases
    ]
    assert [row[0] for row in actual] == expected
