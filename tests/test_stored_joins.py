"""Tests for reducing join shuffles with bucketed lookup tables and Bloom filter prefiltering."""

import re

import pyarrow as pa
import pytest

from leadwise.operators.bloom import BloomFilter
from leadwise.plans import datasets
from leadwise.sources.erp import ErpExport
from tests.support import copy_export_with_changes, assert_same_rows
from tests.test_hot_keys import SALTING_ONLY_CONF


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("max_bytes", "most_false"), [(1 << 20, 0.02), (4000, 0.6)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most_false):
    df = spark.range(60_000).selectExpr("id", "concat('E', id) AS key")
    bloom = BloomFilter.of(df.filter("id < 10000"), "key", 10_000, max_bytes)
    filtered_df = bloom.thin_out(df)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 1e4)", "count_if(id >= 1e4)"
    ).first()
    assert (
        true_positives == 10_000
        and false_positives < most_false * 50_000
        and 8 * bloom.size <= max_bytes
    )
    assert BloomFilter.of(df.filter("false"), "key", 0).thin_out(df).isEmpty()


def test_bloom_filter_evaluates_key_expression_once(spark):
    df = spark.range(100).selectExpr("regexp_replace(string(id), '0', 'x') AS key")
    filtered_df = BloomFilter.of(df, "key", 100).thin_out(df)
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("regexp_replace") == 1
        and filtered_df.columns == ["key"]
        and filtered_df.count() == 100
    )


def count_shuffled_rows(df) -> int:
    """Run the query and return the total shuffle records written for joins and aggregations."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if (
            node.nodeName() == "Exchange"
            and "ENSURE" in node.shuffleOrigin().toString()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
    return total


def test_non_purchased_item_lines_are_filtered_before_shuffle(
    spark, medium_dir, tmp_path, with_settings, monkeypatch
):
    def take_first_quarter(items: pa.Table) -> pa.Table:
        return items.slice(0, len(items) // 4)

    export_dir = copy_export_with_changes(
        medium_dir, tmp_path, item_master=take_first_quarter
    )
    with with_settings({**SALTING_ONLY_CONF, "spark.sql.shuffle.partitions": "4"}):
        shuffled_with_filter = count_shuffled_rows(
            eligible_df := datasets.load_eligible_receipts(
                erp := ErpExport(spark, export_dir)
            )
        )
        lines_df = erp.read("receipt_lines")
        dropped_count = (
            lines_df.count()
            - datasets.prefilter_purchased_lines(lines_df, erp)[0].count()
        )
        monkeypatch.setattr(datasets, "is_large", lambda _: False)
        shuffled_without_filter = count_shuffled_rows(
            unfiltered_df := datasets.load_eligible_receipts(erp)
        )
    assert (
        dropped_count > 2000
        and shuffled_without_filter - shuffled_with_filter > 2 * dropped_count
    )
    assert_same_rows(eligible_df, unfiltered_df)
