"""Tests for ERP exports, the store, CSV files, keyed tables and databases."""

import os
import uuid
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadwise.errors import CheckFailed, InputError, MissingColumnsError, MissingInput
from leadwise.plans.ordering.jobs import publish_reports
from leadwise.session import create_local_df
from leadwise.sources import csv_files, scratch
from leadwise.sources.erp import ErpExport
from tests.support import (
    copy_export_with_changes,
    read_in_file_order,
    collect_sorted_tuples,
)

# Synthetic strings that are often corrupted by file and database round trips.
EDGE_CASE_TEXTS = [
    "007",
    'a,"b"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    " padded\t",
    "#note",
    "null",
    "螺絲 🔧",
    "長" * 40_000,
    None,
]


def numbers(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "n int")


def test_error_lists_all_missing_tables_and_columns(spark, small_dir, tmp_path):
    export_dir = copy_export_with_changes(
        small_dir,
        tmp_path,
        item_master=lambda table: table.drop_columns(["item_id", "item_attr"]),
        po_headers=lambda table: table.drop_columns(["remark"]),
        po_lines=None,
    )
    erp = ErpExport(spark, export_dir)
    with pytest.raises(MissingColumnsError, match="item_master .* item_id, item_attr"):
        erp.read("item_master")
    with pytest.raises(InputError, match="item_attr; table po_lines not found"):
        erp.require("item_master", "po_headers", "po_lines")
    assert erp.read("po_headers").filter("remark IS NOT NULL").isEmpty()


def test_float_key_columns_are_rejected(spark, tmp_path):
    headers = {
        "row_id": [1],
        "po_type": ["3301"],
        "po_no": [2.024e13],
        "order_date": ["20240101"],
    }
    pq.write_table(pa.table(headers), tmp_path / "po_headers.parquet")
    with pytest.raises(InputError, match="po_headers.po_no is double"):
        ErpExport(spark, str(tmp_path)).read("po_headers")


def test_csv_export_with_erp_headers_is_conformed_to_schema(spark, tmp_path):
    csv_text = (
        '品號屬性 (MB),"庫存\n數量(MB)",備註,品號 (MB)\nP,2.5,x, 007 \nM,n/a,,E1\n'
    )
    (tmp_path / "item_master.csv").write_text(csv_text, "utf-8-sig")
    items_df = ErpExport(spark, str(tmp_path)).read("item_master")
    assert collect_sorted_tuples(items_df) == [
        (1, "007", "P", 2.5),
        (2, "E1", "M", None),
    ]


def test_deduplication_keeps_last_row_in_file_without_row_ids(spark, tmp_path):
    items = pa.table(
        {"item_id": ["E1", "E1"], "item_attr": ["P", "M"], "on_hand": [1.0, 2.0]}
    )
    pq.write_table(items, tmp_path / "item_master.parquet", row_group_size=1)
    assert collect_sorted_tuples(
        ErpExport(spark, str(tmp_path)).current("item_master"), "item_attr"
    ) == [("M",)]
    pq.write_to_dataset(items, tmp_path / "parts" / "item_master.parquet")
    with pytest.raises(MissingColumnsError, match="row_id"):
        ErpExport(spark, str(tmp_path / "parts")).current("item_master")


def test_store_overwrites_output_atomically(spark, store):
    with pytest.raises(MissingInput, match="a, b not found"):
        store.require("a", "b")
    store.write("a", numbers(spark, 1))
    with pytest.raises(KeyboardInterrupt), store.new_version("a") as version_dir:
        numbers(spark, 2).write.parquet(version_dir.path)
        raise KeyboardInterrupt
    assert collect_sorted_tuples(store.read("a")) == [(1,)]
    store.write("a", store.read("a").selectExpr("n + 10 AS n"))
    assert collect_sorted_tuples(store.read("a")) == [(11,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    long_lived_df = scratch.materialize(numbers(spark, 1), "test")
    with scratch.short_lived_scratch(spark):
        [short_lived_file] = scratch.materialize(numbers(spark, 2), "test").inputFiles()
    assert (
        scratch.get_checkpoint_folder(spark).removeprefix("file:") in short_lived_file
    )
    assert not os.path.exists(short_lived_file.removeprefix("file://"))
    assert collect_sorted_tuples(long_lived_df) == [(1,)]


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInput, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    records = [
        (n, text, n / 3, date(2025, 1, n + 1)) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records.append((None, None, None, None))
    df = create_local_df(spark, records, "id long, text string, qty double, day date")
    csv_files.write_csv(df.repartition(3, "id"), str(tmp_path / "csv"))
    for file in (tmp_path / "csv").glob("*.csv"):
        assert file.read_bytes().startswith(b"\xef\xbb\xbfid,text,qty,day\n")
    assert collect_sorted_tuples(
        csv_files.read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_tuples(df)


def test_csv_reader_reports_missing_input_and_columns(spark, tmp_path):
    schema = create_local_df(spark, [], "n int, day date").schema
    with pytest.raises(MissingInput):
        csv_files.read_csv(spark, str(tmp_path / "csv"), schema)
    csv_files.write_csv(numbers(spark, 1), str(tmp_path / "csv"))
    with pytest.raises(MissingColumnsError, match="day"):
        csv_files.read_csv(spark, str(tmp_path / "csv"), schema)


def count_spark_jobs(spark, action) -> int:
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(job_group))


def test_row_count_is_collected_during_write_without_extra_jobs(spark, store):
    df = spark.range(500).selectExpr("id % 7 AS n", "int(NULL) AS empty").orderBy("n")
    baseline_job_count = count_spark_jobs(spark, lambda: store.write("plain", df))
    assert (
        count_spark_jobs(spark, lambda: store.write("counted", df, count=True))
        == baseline_job_count
        > 0
    )
    assert count_spark_jobs(spark, lambda: store.row_count("counted")) == 0
    assert store.row_count("counted") == store.row_count("plain") == 500
    assert read_in_file_order(store.current("counted")) == read_in_file_order(
        store.current("plain")
    )

    observed_df, get_null_columns = csv_files.observe_null_columns(df)
    store.write("watched", observed_df)
    assert get_null_columns() == ["empty"]


def test_publish_raises_on_row_count_mismatch(spark):
    stats_df = create_local_df(
        spark, [("a", 1), ("b", 2)], "item_name string, receipt_count bigint"
    )
    lossy_database = SimpleNamespace(
        spark=spark, replace=lambda *_: None, read=lambda _: stats_df.limit(1)
    )
    with pytest.raises(CheckFailed, match="2 rows, but 1"):
        publish_reports({"item_delay_stats": stats_df}, lossy_database)
