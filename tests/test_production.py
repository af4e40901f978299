"""Tests for delay attribution and the production dashboard."""

from leadwise.operators.production import STEP_DATES
from leadwise.plans.production import jobs
from leadwise.sources.erp import ErpExport
from tests.support import (
    copy_export_with_changes,
    assert_same_rows,
    run_reference_sql,
    collect_sorted_tuples,
    write_export,
)


def step(name, status, planned, actual):
    dates = [f"202401{day:02d}" if day else None for day in (*planned, *actual)]
    return {
        "process_name": name,
        "process_status": status,
        **dict(zip(STEP_DATES, dates, strict=True)),
    }


def test_delays_are_attributed_by_start_date_and_working_days(spark, store, tmp_path):
    export_dir = write_export(
        tmp_path / "export",
        holidays=[
            {"holiday": day} for day in ("日期", "2024/1/1", "2024-01-01", "20240106")
        ],
        process_log=[
            step("across a holiday", "已完成", (2, 8), (1, 8)),
            step("both", "已完成", (2, 3), (3, 8)),
            step("reversed", "已完成", (2, 3), (10, 8)),
            step("running", "進行中", (None, 3), (3, 8)),
            step("unknown", "nan", (2, 3), (3, 8)),
            step("unstarted", " 未開始", (2, 3), (3, 8)),
        ],
    )
    columns = [
        "planned_workdays",
        "actual_workdays",
        "is_material_delay",
        "is_labour_delay",
    ]
    flagged_df = jobs.attribute_delays(ErpExport(spark, export_dir), store)
    assert collect_sorted_tuples(flagged_df, "process_name", *columns) == [
        ("across a holiday", 5, 5, False, False),
        ("both", 2, 4, True, True),
        ("reversed", 2, 0, True, False),
        ("running", 0, 4, False, False),
    ]

    erp_without_holidays = ErpExport(
        spark, copy_export_with_changes(export_dir, tmp_path / "bare", holidays=None)
    )
    flagged_df = jobs.attribute_delays(erp_without_holidays, store)
    assert collect_sorted_tuples(flagged_df, "process_name", *columns)[0] == (
        "across a holiday",
        5,
        6,
        False,
        True,
    )

    jobs.measure_durations(erp_without_holidays, store)
    assert store.read("process_durations").count() == 6
    assert store.read("started_process_durations").count() == 4


def test_dashboard_job_writes_all_tables(spark, store, small_dir):
    jobs.report_bottlenecks(ErpExport(spark, small_dir), store)
    assert len(store.root.names()) == 5
    for name in store.root.names():
        assert_same_rows(store.read(name), run_reference_sql(name, small_dir))
