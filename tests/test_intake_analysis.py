"""Test analyses that read from the extract, uploads or CSV. All input files are synthetic."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from leadwise.model.features import transformed_quantity
from leadwise.operators.audit import audit_values
from leadwise.plans import datasets
from leadwise.plans.ordering.jobs import plan_replenishment
from leadwise.plans.production.jobs import attribute_uploaded_delays
from leadwise.session import create_local_df
from leadwise.sources.erp import ErpExport
from leadwise.sources.schemas import TABLES
from tests.support import (
    collect_sorted_tuples,
)


def dictionary(*table_names: str, exclude_codes: tuple[str, ...] = ()) -> list[dict]:
    """Build data dictionary entries that assign the same label to every column of the given tables."""
    return [
        {"table_code": table.erp_code, "column_code": code, "column_label": "欄"}
        for table in map(TABLES.get, table_names)
        for position in range(1, len(table.fields))
        if (code := f"{table.erp_code[-2:]}{position:03d}") not in exclude_codes
    ]


@pytest.mark.parametrize("title", ["", "休假日\n", "日期\n"])
def test_calendar_header_is_optional(spark, tmp_path, title):
    (tmp_path / "holidays.csv").write_text(
        f"\ufeff{title}20250306\n2025/3/7\n", "utf-8"
    )
    calendar = datasets.load_calendar(ErpExport(spark, str(tmp_path)))
    assert calendar.holidays == {date(2025, 3, 6), date(2025, 3, 7)}


def test_string_quantities_are_parsed_and_audited(spark, tmp_path):
    raw_values = ["\u30005\u3000", "1e2", "abc", "5d", "NaN", ""]
    lines = [
        "item_id,item_attr,on_hand",
        *(f"E{i},P,{value}" for i, value in enumerate(raw_values)),
    ]
    (tmp_path / "item_master.csv").write_text("\n".join(lines), "utf-8")
    erp = ErpExport(spark, str(tmp_path))
    assert collect_sorted_tuples(erp.read("item_master"), "on_hand") == [
        (5.0,),
        (100.0,),
        *[(None,)] * 4,
    ]
    audit_df = audit_values(erp.raw("item_master"), "items").filter(
        "column_name = 'on_hand'"
    )
    assert collect_sorted_tuples(audit_df, "missing_count", "invalid_count") == [(2, 2)]


def test_unfitted_quantity_transform_uses_log1p_where_defined(spark):
    df = create_local_df(spark, [(-0.5,), (-1.0,), (-3.0,)], "order_qty double")
    assert collect_sorted_tuples(df, transformed_quantity({})) == [
        (math.log(0.5),),
        (0.0,),
        (0.0,),
    ]
