"""Schema definitions for the exported tables.

Keys and dates are declared as strings because they are exported that way and leading zeros are
significant. `leadwise.functions.values` parses them into typed values.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. `captions` are its header names in exports from the ERP's UI."""

    name: str
    captions: tuple[str, ...] = ()
    type: str = "string"
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A table definition. If it has a `key`, rows are re-exported whenever they change.

    `links` are the foreign key columns of its many-to-one relationships with other tables.
    """

    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    links: tuple[str, ...] = ()
    erp_code: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _string_field(name: str, *captions: str, required: bool = True) -> Field:
    return Field(name, captions, "string", required)


def _double_field(name: str, *captions: str) -> Field:
    return Field(name, captions, "double")


# Export sequence number: unique within a table, but does not imply date order.
_ROW_ID_FIELD = Field("row_id", type="bigint")

# Composite keys list the most selective column first to speed up sort comparisons.
TABLES = {
    "item_master": Table(
        (
            _ROW_ID_FIELD,
            _string_field("item_id", "品號"),
            _string_field("item_attr", "品號屬性"),
            _double_field("on_hand", "庫存數量"),
        ),
        key=("item_id",),
        erp_code="INVMB",
    ),
    "po_headers": Table(
        (
            _ROW_ID_FIELD,
            _string_field("po_type", "採購單別"),
            _string_field("po_no", "採購單號"),
            _string_field("order_date", "採購日期"),
            _string_field("remark", "備註", required=False),
            _string_field("spare", required=False),
        ),
        key=("po_no", "po_type"),
        erp_code="PURTC",
    ),
    "po_lines": Table(
        (
            _ROW_ID_FIELD,
            _string_field("po_type", "採購單別"),
            _string_field("po_no", "採購單號"),
            _string_field("po_seq", "序號", "採購序號"),
            _string_field("item_id", "品號"),
            _string_field("item_name", "品名"),
            _string_field("spec", "規格"),
            _double_field("order_qty", "採購數量"),
            _double_field("delivered_qty", "已交數量"),
            _string_field("due_date", "預交日"),
            _string_field("confirmed_date", "交期確認日", required=False),
        ),
        key=("po_no", "po_seq", "po_type"),
        links=("po_type", "po_no", "item_id"),
        erp_code="PURTD",
    ),
    "receipt_headers": Table(
        (
            _ROW_ID_FIELD,
            _string_field("receipt_type", "單別"),
            _string_field("receipt_no", "單號"),
            _string_field("receipt_date", "進貨日期"),
            _string_field("document_date", "單據日期"),
            _double_field("total_qty", "數量合計"),
            _string_field("remark", "備註", required=False),
        ),
        key=("receipt_no", "receipt_type"),
        erp_code="PURTG",
    ),
    "receipt_lines": Table(
        (
            _ROW_ID_FIELD,
            _string_field("receipt_type", "單別"),
            _string_field("receipt_no", "單號"),
            _string_field("po_type", "採購單別"),
            _string_field("po_no", "採購單號"),
            _string_field("po_seq", "採購序號"),
            _string_field("item_id", "品號"),
            _string_field("item_name", "品名"),
            _string_field("spec", "規格"),
            _double_field("accepted_qty", "驗收數量"),
            _string_field("inspection_date", "驗收日期"),
            _string_field("unit", "單位", required=False),
        ),
        links=(
            "receipt_type",
            "receipt_no",
            "po_type",
            "po_no",
            "po_seq",
            "item_id",
            "item_name",
        ),
        erp_code="PURTH",
    ),
    "work_orders": Table(
        (
            _ROW_ID_FIELD,
            _string_field("mo_type", "製令單別"),
            _string_field("mo_no", "製令單號"),
            _string_field("product_name", "產品品名"),
            _string_field("product_spec", "產品規格", required=False),
        ),
        key=("mo_no", "mo_type"),
        erp_code="MOCTA",
    ),
    "bom_lines": Table(
        (
            _ROW_ID_FIELD,
            _string_field("mo_type", "製令單別"),
            _string_field("mo_no", "製令單號"),
            _string_field("item_id", "材料品號"),
            _string_field("item_name", "材料品名"),
            _string_field("spec", "材料規格"),
            _double_field("required_qty", "需領用量"),
            _double_field("issued_qty", "已領用量"),
            _string_field("warehouse", "庫別"),
        ),
        links=("mo_type", "mo_no", "item_id"),
        erp_code="MOCTB",
    ),
    "production_plan": Table(
        (
            _ROW_ID_FIELD,
            _string_field("work_order", "製令單號"),
            _string_field("product_name", "規格"),
            _string_field("process_name", "製程名稱"),
            _string_field("planned_start", "預計開工日"),
            _string_field("production_status", "製令工單生產狀態"),
            _string_field("execution_status", "執行狀態"),
        ),
        links=("work_order",),
    ),
    "process_log": Table(
        (
            _string_field("work_order", "製令單號", required=False),
            _string_field("process_name", "製程名稱整機計畫", "製程名稱"),
            _string_field("process_status", "製程狀態"),
            _string_field("planned_start", "預計開工日"),
            _string_field("planned_end", "預計完工日"),
            _string_field("actual_start", "實際開工日"),
            _string_field("actual_end", "實際完工日"),
            _string_field("material_flag", "物料延遲_判斷"),
            _string_field("labour_flag", "人為延遲_判斷"),
            _string_field("material_delay_days", "物料延遲_總天數"),
            _string_field("labour_delay_days", "人為延遲_總天數"),
        )
    ),
    "holidays": Table((_string_field("holiday", "日期"),)),
    "data_dictionary": Table(
        (
            _ROW_ID_FIELD,
            _string_field("table_code", "檔案代號"),
            _string_field("column_code", "欄位代號"),
            _string_field("column_label", "中文名稱"),
        )
    ),
    "workbook_files": Table(
        (
            Field("file_id", type="bigint"),
            Field("file_name"),
            Field("file_bytes", type="binary"),
        )
    ),
}
