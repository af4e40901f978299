"""Tests for the value parsing rules, checked against pure Python reference implementations."""

import itertools
import math
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from leadwise.functions import labels, values
from leadwise.plans.intake.queries import AUDITED_TABLES, value_audit
from leadwise.session import create_local_df
from tests.support import collect_by_key

WHITE_SPACE = "".join(
    character
    for character in map(chr, range(0x3001))
    if character.isspace() and not "\x1c" <= character <= "\x1f"
)

# Synthetic cell values, both valid and malformed.
CELLS = [
    *[
        "",
        "nan",
        "NaN",
        "nAn.0",
        "nano",
        "N",
        "()",
        "螺絲 M4",
        "a\nb",
        "🔧",
        "x\u200b",
        "\x1fx",
    ],
    *[
        "0001",
        "1.0",
        "1.05",
        "1.0.0",
        ".0",
        "1 .0",
        "12345",
        "3.5",
        ".5",
        "a. b",
        "-3",
        "+2.50",
    ],
    *["1e3", "1.", "１２", "#VALUE!", "9" * 400],
    *[
        "20250307",
        "20250307.0",
        "20250307.5",
        "20250307 .0",
        "2025-03-07",
        "2025/3/7.0",
        "2025031",
    ],
    *[
        "2025-03-07 00:00:00",
        "20250307 x\ny",
        "2025-03/07",
        "2025-03-07T00",
        "2025-003-07",
    ],
    *[
        "20240229",
        "20230229",
        "00000000",
        "99991231",
        "18991231",
        "19000101",
        "21991231",
    ],
    *["22000101", "2025-13-1", "2025/0/1", "２０２５0307", "2025-03-07\t1", "待定"],
]
PADDED_CELLS = [
    None,
    *map("".join, itertools.product(["", " ", "\u3000"], CELLS, ["", "\t", "\xa0 "])),
    *(f"{space}20250307{space}" for space in WHITE_SPACE),
]


def read_text(cell):
    text = (cell or "").strip(WHITE_SPACE)
    return None if text.lower() in ("", "nan") else text


def read_key(cell):
    return (read_text(cell) or "").removesuffix(".0") or None


def read_date(cell):
    text = (read_text(cell) or "").split(" ")[0].removesuffix(".0")
    for pattern in (
        r"(\d{4})(\d\d)(\d\d)",
        r"(\d{4})-(\d\d?)-(\d\d?)",
        r"(\d{4})/(\d\d?)/(\d\d?)",
    ):
        if (match := re.fullmatch(pattern, text, re.ASCII)) and 1900 <= int(
            match[1]
        ) <= 2199:
            try:
                return date(*map(int, match.groups()))
            except ValueError:
                return None
    return None


def read_quantity(number):
    return number if number is not None and math.isfinite(number) else None


def read_number(cell):
    text = read_text(cell) or ""
    return (
        read_quantity(float(text))
        if re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII)
        else None
    )


def read_loose_key(cell):
    return (read_text(cell) or "").split(".")[0].strip(WHITE_SPACE) or None


def read_loose_sequence(cell):
    return read_loose_key(cell) and read_loose_key(cell).rjust(4, "0")


def read_loose_date(cell):
    text = read_loose_key(cell) or ""
    return read_date(text) if text.isdigit() else None


def evaluate(spark, expression, cells):
    df = create_local_df(spark, [(cell,) for cell in cells], "`a cell.` string")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (values.text, read_text),
        (values.key, read_key),
        (values.date, read_date),
        (values.number, read_number),
        (values.loose_key, read_loose_key),
        (values.loose_sequence, read_loose_sequence),
        (values.loose_date, read_loose_date),
    ],
)
def test_parser_matches_reference_implementation(spark, reader, expected):
    actual = evaluate(spark, reader("a cell."), PADDED_CELLS)
    assert dict(zip(PADDED_CELLS, actual, strict=True)) == {
        cell: expected(cell) for cell in PADDED_CELLS
    }


def test_spreadsheet_date_parser_accepts_serial_numbers(spark):
    cells = ["45723", " 45723.75", "2025/3/7", "4572", "457230", "00000", None]
    expected_date = date(2025, 3, 7)
    assert (
        evaluate(spark, values.parse_spreadsheet_date("a cell."), cells)
        == [expected_date] * 3 + [None] * 4
    )


def test_quantities_are_finite_and_truncate_toward_zero(spark):
    rows = [(2.7,), (-2.7,), (math.nan,), (-math.inf,), (None,)]
    quantity = values.quantity("qty")
    df = create_local_df(spark, rows, "qty double").select(
        quantity, values.whole_units(quantity)
    )
    assert list(map(tuple, df.collect())) == [(2.7, 2), (-2.7, -2), *[(None, 0)] * 3]


def test_clean_name_strips_parentheses_and_keeps_their_content(spark):
    name = labels.clean_name(col("`a cell.`"))
    assert evaluate(spark, name, ["bolt（M4）(x)", "( a )", "()", None]) == [
        "boltM4x",
        "a",
        "",
        None,
    ]


def test_item_prefix_matches_upper_or_lower_case(spark):
    prefix = labels.item_prefix(col("`a cell.`"), ("M0", "E"))
    assert evaluate(spark, prefix, ["M01", "m01", "e", "M1", None]) == [
        "M0",
        "M0",
        "E",
        None,
        None,
    ]


def test_audit_counts_missing_and_invalid_values(spark, rough_dir):
    expected = {}
    for table in AUDITED_TABLES:
        for column, cells in (
            pq.read_table(f"{rough_dir}/{table}.parquet").to_pydict().items()
        ):
            if column == "row_id":
                continue
            parse, missing_count = read_text, sum(cell is None for cell in cells)
            if column.endswith(("_qty", "on_hand")):
                parse = read_quantity
            else:
                missing_count = sum(read_text(cell) is None for cell in cells)
            if column.endswith(("work_order", "_type", "_no", "_seq")):
                parse = read_key
            elif column.endswith(("holiday", "_date", "_start", "_end")):
                parse = read_date
            elif column.endswith("_days"):
                parse = read_number
            invalid_count = sum(parse(cell) is None for cell in cells) - missing_count
            expected[table, column] = [
                len(cells),
                missing_count,
                invalid_count,
                missing_count == len(cells),
            ]
    audit = collect_by_key(value_audit(spark, rough_dir), "table_name", "column_name")
    assert {key: list(row.values())[2:] for key, row in audit.items()} == expected
