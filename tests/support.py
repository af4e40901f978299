"""Helpers for building small exports and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from leadwise.plans import plain_sql
from leadwise.sources.files import Location
from leadwise.sources.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema. Omitted columns are null; `row_id` starts at 1."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in TABLES[table_name].fields]
    )
    rows_with_ids = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def write_export(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write an export folder with one Parquet file per table. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def copy_export_with_changes(source_dir: str, folder: Path, **transforms) -> str:
    """Copy an export folder, applying per-table transforms. Pass None to omit a table."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        transform = transforms.get(table_name, lambda table: table)
        if transform is not None:
            table = pq.read_table(f"{source_dir}/{table_name}.parquet")
            pq.write_table(transform(table), folder / f"{table_name}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each exported table registered as a view."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            if Path(path := f"{data_dir}/{table_name}.parquet").exists():
                connection.read_parquet(path).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for a named query or intermediate table."""
    return run_sql(plain_sql.build_statement(name), data_dir)


def read_in_file_order(folder: Location) -> list[dict]:
    """Return a written table's rows, reading its Parquet files in filename order."""
    files = sorted(Path(folder.path).glob("*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_by_key(data: DataFrame | pa.Table, *key_columns: str) -> dict:
    """Collect rows as dictionaries indexed by key, asserting that the key is unique."""
    records = _as_arrow(data).to_pylist()
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in records}
    assert len(rows_by_key) == len(records), f"{key_columns} is not unique"
    return (
        rows_by_key
        if len(key_columns) > 1
        else {value: row for (value,), row in rows_by_key.items()}
    )


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    tables = [_as_arrow(actual), _as_arrow(expected)]
    assert tables[0].column_names == tables[1].column_names
    # Sort by non-float columns first so rounding error does not change the row order.
    sort_fields = sorted(
        tables[0].schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual_rows, expected_rows = (
        sorted(
            zip(*[table[field.name].to_pylist() for field in sort_fields], strict=True),
            key=_sort_key,
        )
        for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def compute_reference_colours(need_dates: Sequence, arrivals: Sequence) -> list[str]:
    """Compute expected colours for one item's candidate orders by scanning need and arrival dates."""
    colours, deadline = [], None
    for need_date, arrival in zip(need_dates, arrivals, strict=True):
        if deadline is None and arrival <= need_date:
            deadline = need_date
        if deadline is None:
            colours.append("red")
        else:
            colours.append(
                "grey" if arrival > deadline or "grey" in colours[-1:] else "yellow"
            )
    return colours
