"""Tests that receipts without IDs load from overlapping exports with no loss or duplication."""

import random
from datetime import date

import pyarrow.compute as pc
import pyarrow.csv as csv
import pyarrow.parquet as pq
import pytest
from leadwise.errors import InputError, MissingInput
from leadwise.plans.purchasing.history import (
    LINE_VALUE_COLUMNS,
    Coverage,
    ReceiptHistory,
)
from leadwise.session import create_local_df
from leadwise.sources.store import Store
from tests.support import (
    copy_export_with_changes,
    run_reference_sql,
    collect_sorted_tuples,
)

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def lines(spark, *rows):
    """Build typed receipt lines from (item, quantity, inspection date), with row IDs from 1."""
    schema = "row_id long, item_id string, accepted_qty double, inspection_date date"
    df = create_local_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows, start=1)], schema
    )
    missing_columns = [name for name in LINE_VALUE_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"string(NULL) AS {name}" for name in missing_columns))


def test_load_inserts_and_soft_deletes_only_within_export_date_range(
    spark, store, monkeypatch
):
    history = ReceiptHistory(store)
    nut_row = ("nut", 5.0, FEBRUARY)
    first_df = lines(
        spark,
        ("bolt", 1.0, JANUARY),
        nut_row,
        nut_row,
        nut_row,
        ("pin", None, FEBRUARY),
    )
    second_df = lines(
        spark,
        ("pin", 2.0, FEBRUARY),
        nut_row,
        ("cap", 1.0, None),
        nut_row,
        ("nut", 5.0, MARCH),
    )
    second_coverage = Coverage(first=FEBRUARY, undated=True)
    assert history.load(first_df, Coverage(last=FEBRUARY)) == (5, 0)

    with pytest.raises(InputError, match="1 lines of the export lie outside"):
        history.load(second_df, Coverage(first=FEBRUARY))
    with monkeypatch.context() as patch:
        patch.setattr(Store, "write_json", lambda *_: None)
        history.load(second_df, second_coverage)
    assert (
        collect_sorted_tuples(history.read(), "export_no", "is_current")
        == [(1, True)] * 5
    )

    assert history.load(second_df, second_coverage) == (3, 2)
    files = store.root.find("*/*/*/*")
    assert (
        history.load(second_df, second_coverage) == (0, 0)
        and store.root.find("*/*/*/*") == files
    )
    assert history.load(
        lines(spark, nut_row, nut_row, nut_row), Coverage(FEBRUARY, FEBRUARY)
    ) == (1, 1)
    assert collect_sorted_tuples(
        history.read(), "export_no", "line_no", "item_id", "is_current"
    ) == [
        (1, 1, "bolt", True),
        (1, 2, "nut", True),
        (1, 3, "nut", True),
        (1, 4, "nut", False),
        (1, 5, "pin", False),
        (2, 1, "pin", False),
        (2, 3, "cap", True),
        (2, 5, "nut", True),
        (3, 3, "nut", True),
    ]
    assert (
        collect_sorted_tuples(history.read(as_of=1), "export_no", "is_current")
        == [(1, True)] * 5
    )
    assert collect_sorted_tuples(
        history.current_lines(as_of=2).filter("item_id = 'pin'"), "accepted_qty"
    ) == [(2,)]
    with pytest.raises(MissingInput, match="export 4 is not among the 3"):
        history.read(as_of=4)


@pytest.fixture(scope="module")
def overlapping(small_dir, tmp_path_factory):
    """Return two overlapping exports without row IDs and the expected lookup in load order."""
    typed_lines = run_reference_sql("typed_receipt_lines", small_dir)
    inspection_date = pc.field("inspection_date")
    is_old, is_new = (
        pc.field("row_id").isin(typed_lines.filter(date_filter)["row_id"].to_pylist())
        for date_filter in (
            inspection_date < date(2025, 7, 1),
            (inspection_date >= JANUARY) | inspection_date.is_null(),
        )
    )
    raw_lines = pq.read_table(f"{small_dir}/receipt_lines.parquet").sort_by("row_id")
    old_ids = set(raw_lines.filter(is_old)["row_id"].to_pylist())
    load_order_ids = [
        row_id + (row_id not in old_ids) * 2**62
        for row_id in raw_lines["row_id"].to_pylist()
    ]
    full_export_dir = copy_export_with_changes(
        small_dir,
        tmp_path_factory.mktemp("whole"),
        receipt_lines=lambda _: raw_lines.set_column(0, "row_id", [load_order_ids]),
    )
    exports = [
        raw_lines.filter(predicate).drop_columns("row_id")
        for predicate in (is_old, is_new)
    ]
    return *exports, run_reference_sql("item_feature_lookup", full_export_dir)
