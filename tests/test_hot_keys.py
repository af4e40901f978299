"""Test the skew-handling operators that distribute a hot key's rows across tasks."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from leadwise.operators import netting, ordered, quantiles
from leadwise.operators.joins import (
    hot_values,
    join_on,
    left_join_details,
    with_hot_values,
)
from leadwise.operators.versions import get_latest_per_key
from leadwise.plans import datasets
from leadwise.session import create_local_df
from leadwise.sources import sampling
from leadwise.sources.erp import ErpExport
from leadwise.sources.scratch import materialize
from tests.support import (
    copy_export_with_changes,
    assert_same_rows,
    collect_by_key,
    run_reference_sql,
    collect_sorted_tuples,
)

# Key "hot" spans most range partitions; "few" has fewer rows than there are partitions.
ROWS_PER_KEY = {"a": 1, "few": 7, "hot": 300, "": 20, "z": 2}

# Disable AQE and broadcast joins so that only salting can mitigate join skew.
SALTING_ONLY_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def series(spark):
    rng = random.Random(1)
    amounts_by_key = {
        key: [rng.randint(-9, 9) for _ in range(size)]
        for key, size in ROWS_PER_KEY.items()
    }
    rows = [
        (key, i, amount)
        for key, amounts in amounts_by_key.items()
        for i, amount in enumerate(amounts)
    ]
    rng.shuffle(rows)
    return amounts_by_key, create_local_df(
        spark, rows, "key string, at int, amount int"
    )


def test_running_total_and_peak_carry_across_partitions(series, many_slices):
    amounts_by_key, df = series
    actual = collect_by_key(
        ordered.running_total(df, "key", ["at"], col("amount")), "key", "at"
    )
    assert len(actual) == sum(ROWS_PER_KEY.values())
    for key, amounts in amounts_by_key.items():
        totals = list(itertools.accumulate(amounts))
        for i, total in enumerate(totals):
            assert actual[key, i]["running_total"] == total
            assert actual[key, i]["earlier_peak"] == max(totals[:i], default=None)


@pytest.mark.parametrize("longest", [300, 6])
def test_preceding_values_span_multiple_partitions(series, many_slices, longest):
    amounts_by_key, df = series
    lagged_df = ordered.with_preceding_values(
        df.filter(col("at") < longest), "key", ["at"], "amount", 5
    )
    assert collect_sorted_tuples(lagged_df, "key", "at", "preceding") == sorted(
        (key, i, amounts[max(i - 5, 0) : i])
        for key, amounts in amounts_by_key.items()
        for i in range(len(amounts[:longest]))
    )


def test_row_number_distributes_hot_key_across_tasks(spark, many_slices):
    df = spark.range(26_000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    numbered_df = ordered.with_row_number(df, "key", ["id"], "number")
    task_counts_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) < 2 * 26_000 / 13
    assert numbered_df.filter("number != IF(key = 0, id / 2 + 1, 1)").isEmpty()


def test_sort_and_join_adds_columns_and_preserves_sort_order(
    spark, series, many_slices
):
    _, df = series
    notes_df = create_local_df(
        spark, [(key, key * 3) for key in ROWS_PER_KEY], "key string, note string"
    )
    actual = ordered.sort_and_join(df, "key", ["at"], notes_df).collect()
    assert [tuple(row) for row in actual] == [
        (*row, row[0] * 3) for row in collect_sorted_tuples(df)
    ]


@pytest.mark.parametrize("method", [quantiles.day_quantiles, quantiles.exact_quantiles])
def test_quantiles_are_exact(series, many_slices, method):
    amounts_by_key, df = series
    actual = method(
        quantiles.value_counts(df, "key", "amount"), "key", quantiles.QUARTILES
    )
    assert collect_sorted_tuples(actual) == sorted(
        (key, len(amounts), *np.quantile(amounts, [0.25, 0.5, 0.75]))
        for key, amounts in amounts_by_key.items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "hot",
    [{}, {"a": ["x", "y", None], "b": ["x", "y", None]}, {"a": [None], "b": [None]}],
)
def test_join_on_matches_native_join_with_and_without_salting(spark, how, hot):
    keys = list(itertools.product(["x", "", None], ["x", None]))
    left_df = create_local_df(spark, [*keys, ("y", "y")] * 5, "a string, b string")
    right_df = create_local_df(
        spark, [(*key, r) for key in keys for r in (1, 2)], "a string, b string, r int"
    )
    joined_df = join_on(with_hot_values(left_df, hot), right_df, ["a", "b"], how)
    assert_same_rows(joined_df, left_df.join(right_df, ["a", "b"], how))


def test_left_join_details_matches_native_left_join(spark):
    headers_df = create_local_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, h int"
    )
    details_df = create_local_df(
        spark, [("a", 5), ("a", 5), ("c", 6), (None, 7)], "key string, d int"
    )
    assert_same_rows(
        left_join_details(headers_df, details_df, ["key"]),
        headers_df.join(details_df, "key", "left"),
    )


def rows_per_task(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def set_constant_columns(**values):
    """Return a table transform that sets the given columns to constant values."""

    def transform(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [row | values for row in table.to_pylist()], table.schema
        )

    return transform


def assert_balanced_partitions(df) -> None:
    partition_sizes = rows_per_task(df)
    assert (
        sum(partition_sizes) > 1000 and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_open_lines_for_hot_item_have_balanced_partitions(
    spark, medium_dir, tmp_path, with_settings
):
    item_id = run_reference_sql("purchased_items", medium_dir)["item_id"][0].as_py()
    data_dir = copy_export_with_changes(
        medium_dir,
        tmp_path,
        po_lines=set_constant_columns(item_id=item_id, delivered_qty=0),
    )
    with with_settings(SALTING_ONLY_CONF):
        assert_balanced_partitions(datasets.load_open_lines(ErpExport(spark, data_dir)))


def test_net_supplies_for_hot_item_and_date_has_balanced_partitions(
    spark, with_settings
):
    demand_df = spark.range(4000).selectExpr(
        "id AS plan_row_id",
        "id AS bom_row_id",
        "id AS cum_shortage",
        "true AS is_short",
        "left(id + 10000, 1) AS item_id",
        "date_from_unix_date(int(id / 10000)) AS planned_start",
    )
    supply_df = demand_df.selectExpr(
        "item_id", "planned_start AS arrival", "1L AS supply_qty"
    )
    with with_settings(SALTING_ONLY_CONF):
        assert_balanced_partitions(
            netting.net_supplies(
                with_hot_values(demand_df, {"item_id": ["1"]}), supply_df
            )
        )


def test_hot_values_sampled_from_large_files_depend_on_partition_count(
    spark, with_settings, monkeypatch
):
    monkeypatch.setattr(sampling, "SCANNED_BYTES", 1)
    df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "string(IF(id % 100 = 0, 0, id)) AS key"
    )
    materialized_df = materialize(df, "test")
    for num_partitions, expected in (("32", []), ("2000", ["0"])):
        with with_settings(
            {**SALTING_ONLY_CONF, "spark.sql.shuffle.partitions": num_partitions}
        ):
            assert (
                hot_values(
                    sampling.with_sampled_hot_values(materialized_df, ["key"]), "key"
                )
                == expected
            )


def test_salting_distributes_identical_rows_without_id(spark, with_settings):
    left_df = spark.range(0, 3200, numPartitions=32).selectExpr(
        "substring(id + 10000, 1, 1) AS key"
    )
    right_df = create_local_df(spark, [("1",), ("2",)], "key string")
    with with_settings(SALTING_ONLY_CONF):
        partition_sizes = rows_per_task(
            join_on(with_hot_values(left_df, {"key": ["1"]}), right_df, "key")
        )
    assert sum(partition_sizes) == 3200 and max(partition_sizes) < 3200 / 4


@pytest.mark.parametrize(
    ("items", "expected"),
    [
        ([], []),
        ([""] * 9, [None]),
        ([" E1"] * 60 + [f"K{n}" for n in range(120)], ["E1"]),
    ],
)
def test_hot_values_are_sampled_only_when_table_cannot_be_broadcast(
    spark, tmp_path, with_settings, items, expected
):
    (tmp_path / "bom_lines.csv").write_text(
        "\n".join(["mo_no,item_id", *(f"1,{item_id}" for item_id in items)])
    )
    assert ErpExport(spark, str(tmp_path)).hot_values("bom_lines") == {}
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            ErpExport(spark, str(tmp_path)).hot_values("bom_lines")["item_id"]
            == expected
        )


def test_join_on_allows_aqe_skew_join_between_aggregations(spark, with_settings):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    joined_df = join_on(df, df.groupBy("key").agg(F.max("id").alias("last")), "key")
    summary_df = joined_df.groupBy("key").agg(F.sum(col("last") - col("id")))
    with with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    ):
        summary_df.collect()
    assert "skew=true" in summary_df._jdf.queryExecution().executedPlan().toString()


def test_get_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [
        ("k", 1, "old", 1.0),
        ("k", 9, None, 2.0),
        ("k", 5, "mid", 3.0),
        (None, 7, "x", 4.0),
    ]
    df = create_local_df(
        spark, versions, "key string, row_id long, name string, qty double"
    )
    assert collect_sorted_tuples(get_latest_per_key(df, ["key"])) == [
        ("k", 9, None, 2.0)
    ]
