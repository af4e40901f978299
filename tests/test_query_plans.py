"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from leadwise.cli import discover_queries
from leadwise.operators import delivery_risk, item_history
from leadwise.operators.joins import join_on
from leadwise.plans import datasets
from leadwise.sources.erp import ErpExport

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "FlatMapGroups",
)


def physical_plan(df) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@pytest.fixture
def unbroken_lineage(monkeypatch):
    """Disable materialization to scratch tables so that a single plan covers the whole query."""
    modules = [
        "operators.ordered",
        "operators.replenishment",
        "plans.datasets",
        "plans.ordering.queries",
        "plans.purchasing.queries",
    ]
    for module in modules:
        monkeypatch.setattr(f"leadwise.{module}.materialize", lambda df, label: df)


@pytest.mark.parametrize(
    "name",
    [
        "item_delay_boxes",
        "lagged_lead_averages",
        "plan_bom_coverage",
        "process_risk_segments",
        "scoring_features",
        "supply_aware_netting",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, small_dir, unbroken_lineage, name
):
    plan = physical_plan(discover_queries()[name](spark, small_dir))
    assert [
        operator
        for operator in (*FORBIDDEN_OPERATORS, "SinglePartition")
        if operator in plan
    ] == []


def test_scans_prune_unused_columns(spark, small_dir, unbroken_lineage):
    plan = physical_plan(discover_queries()["delay_histogram"](spark, small_dir))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert "item_name" in scanned_columns
    assert not scanned_columns & {
        "spec",
        "remark",
        "unit",
        "order_qty",
        "inspection_date",
        "on_hand",
    }


def test_key_normalization_is_not_repeated_in_filters(spark, small_dir):
    plan = physical_plan(datasets.facts(ErpExport(spark, small_dir)))
    assert not [
        line for line in plan.splitlines() if "Condition" in line and "regexp" in line
    ]


def test_header_deduplication_and_join_share_one_shuffle(
    spark, small_dir, with_settings
):
    erp = ErpExport(spark, small_dir)
    erp.require(*datasets.RECEIPT_TABLES)
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert physical_plan(datasets.facts(erp)).count("ENSURE_REQUIREMENTS") <= 7


def test_join_shuffles_only_input_columns(spark, with_settings):
    df = spark.range(9).selectExpr("string(nullif(id, 0)) AS key", "id AS own")
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_on(df, df.toDF("key", "theirs"), "key")
        exchange_column_counts = re.findall(
            r"\) Exchange\nInput \[(\d+)\]", physical_plan(joined_df)
        )
        assert exchange_column_counts == ["2", "2"]
        assert sorted(joined_df.collect()) == [(str(i), i, i) for i in range(1, 9)]


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, unbroken_lineage):
    clean_df = datasets.clean(
        ErpExport(spark, small_dir), *item_history.HISTORY_COLUMNS
    )
    risk_lists_df = delivery_risk.risk_lists(delivery_risk.item_delay_stats(clean_df))
    assert "row_number(), 15, Partial" in physical_plan(risk_lists_df)
    assert "row_number(), 5, Partial" in physical_plan(
        item_history.get_latest_receipts(clean_df)
    )
