"""Tests for the report of quantities that overflow a 64-bit integer."""

from leadwise.plans.intake.queries import oversized_quantities
from tests.support import collect_sorted_tuples, write_export


def test_reports_only_quantities_that_overflow_int64(spark, tmp_path):
    required_quantities = [5.0, 1e19, 9e18, None, float("nan"), float("inf"), 1e19]
    export_dir = write_export(
        tmp_path,
        item_master=[
            {"item_id": " M01 ", "on_hand": -1e30},
            {"item_id": "M02", "on_hand": 3.5},
        ],
        bom_lines=[
            {"item_id": "M02", "required_qty": qty} for qty in required_quantities
        ],
        po_lines=[{"order_qty": 2e19}],
    )
    assert collect_sorted_tuples(oversized_quantities(spark, export_dir)) == [
        ("bom_lines", 2, "M02", "required_qty", 1e19),
        ("bom_lines", 7, "M02", "required_qty", 1e19),
        ("item_master", 1, "M01", "on_hand", -1e30),
        ("po_lines", 1, None, "order_qty", 2e19),
    ]


def test_returns_no_rows_for_empty_tables(spark, tmp_path):
    assert oversized_quantities(spark, write_export(tmp_path)).isEmpty()
