"""Test dashboard metrics against hand-computed values on synthetic data with ties, nulls and outliers."""

import math
from datetime import date

import pytest

from leadwise.plans.production import queries as production
from tests.support import collect_sorted_tuples, write_export

DONE = "已完成"
RUNNING = "進行中"
NOT_STARTED = "未開始"
ROOT_2 = math.sqrt(2)
ROOT_3 = math.sqrt(3)
DRILL_STD = math.sqrt(1902.5)


def assert_rows(df, *expected) -> None:
    assert collect_sorted_tuples(df) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def shop_floor(tmp_path_factory) -> str:
    steps = [("drill", DONE, days, "1.5") for days in ("1", "2", "3", "4", "100")]
    steps += [("mill", RUNNING, "-2", None), ("mill", DONE, None, None)]
    steps += [("cut", DONE, "2", None), ("cut", DONE, "#VALUE!", "nan")]
    steps += [
        ("pack", DONE, "-1", None),
        ("pack", DONE, "1", None),
        ("once", DONE, "5", None),
    ]
    steps += [
        (None, DONE, "7", None),
        ("drill", NOT_STARTED, "50", "6"),
        ("cut", None, "10", None),
    ]
    columns = (
        "process_name",
        "process_status",
        "material_delay_days",
        "labour_delay_days",
    )
    log_rows = [dict(zip(columns, step, strict=True)) for step in steps]
    return write_export(tmp_path_factory.mktemp("shop-floor"), process_log=log_rows)


def test_volatile_process_boxes(spark, shop_floor):
    assert_rows(
        production.volatile_process_boxes(spark, shop_floor),
        (1, "drill", DRILL_STD, 5, 2, 3, 4, 1, 4, 1),
        (2, "cut", ROOT_2, 2, 0.5, 1, 1.5, 0, 2, 0),
        (3, "mill", ROOT_2, 2, -1.5, -1, -0.5, -2, 0, 0),
        (4, "pack", ROOT_2, 2, -0.5, 0, 0.5, -1, 1, 0),
    )


def test_process_risk_segments(spark, shop_floor):
    drill = ("drill", 5, 22, DRILL_STD, math.hypot(22, DRILL_STD))
    cut = ("cut", 2, 1, ROOT_2, ROOT_3)
    mill = ("mill", 2, -1, ROOT_2, ROOT_3)
    pack = ("pack", 2, 0, ROOT_2, ROOT_2)
    assert_rows(
        production.process_risk_segments(spark, shop_floor),
        *[
            ("core", 1, *pack),
            ("core", 2, *cut),
            ("core", 3, *mill),
            ("core", 4, *drill),
        ],
        *[
            ("delayed", 1, *drill),
            ("delayed", 2, *cut),
            ("early", 1, *mill),
            ("early", 2, *pack),
        ],
    )


def test_process_cleaning_effect(spark, shop_floor):
    assert_rows(
        production.process_cleaning_effect(spark, shop_floor),
        ("labour", 15, 13.5 / 15, 13, 7.5 / 13),
        ("material", 15, 182 / 15, 13, 122 / 13),
    )


def test_computed_delay_totals(spark, tmp_path):
    # Three working days are planned, and Thursday the 6th is a holiday.
    planned_dates = {"planned_start": "20250303", "planned_end": "20250305"}
    steps = [
        (DONE, "0304", "0310"),
        (DONE, "0304", "0307"),
        *[(DONE, "0303", "0307")] * 2,
    ]
    steps += [(RUNNING, "0303", "1231"), (DONE, "", ""), (NOT_STARTED, "0304", "0310")]
    log_rows = [
        {
            **planned_dates,
            "process_status": status,
            "actual_start": f"2025{start}",
            "actual_end": f"2025{end}",
        }
        for status, start, end in steps
    ]
    data_dir = write_export(
        tmp_path, process_log=log_rows, holidays=[{"holiday": "20250306"}]
    )
    assert_rows(production.computed_delay_totals(spark, data_dir), (7, 6, 2, 3, 1, 2))
