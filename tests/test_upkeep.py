"""Tests for lookup refresh, model retraining and item clustering."""

import random
from datetime import date, timedelta

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import regexp_extract
from leadwise.model import clusters
from leadwise.plans.forecasting import queries
from leadwise.session import create_local_df
from tests.support import collect_sorted_tuples


def export(spark, first_row_id, *receipts):
    """Build a DataFrame of eligible receipts from (item, name, delay) tuples."""
    rows = [
        (row_id, date(2025, 1, 1) + timedelta(row_id), *receipt)
        for row_id, receipt in enumerate(receipts, start=first_row_id)
    ]
    schema = (
        "row_id long, order_date date, item_id string, item_name string, delay_days int"
    )
    return create_local_df(spark, rows, schema).selectExpr(
        "*",
        "'M4' AS spec",
        "1D AS order_qty",
        "5 AS promised_days",
        "5 + delay_days AS lead_days",
    )


def test_clustering_separates_delivery_patterns_and_flags_outlier(spark):
    rng = random.Random(4)
    delivery_patterns = {"early": (-8, 5), "late": (12, 40)}
    receipts = [
        (f"{pattern}{n}", delay + rng.randint(-2, 2), lead + rng.randint(-2, 2))
        for pattern, (delay, lead) in delivery_patterns.items()
        for n in range(50)
        for _ in range(30)
    ]
    receipts += [("odd", -40, 20), ("odd", 0, 20), ("odd", 60, 20), ("rare", 500, 500)]
    receipts_df = create_local_df(
        spark, receipts, "item_id string, delay_days int, lead_days int"
    )
    clustered_df = clusters.cluster_items(
        clusters.compute_delivery_features(receipts_df), clusters=2
    )
    assert collect_sorted_tuples(clustered_df.filter("is_unusual"), "item_id") == [
        ("odd",)
    ]
    pattern_col = regexp_extract("item_id", "[a-z]+", 0)
    assert collect_sorted_tuples(clustered_df.filter("item_id = 'rare'"), "reason") == [
        ("too_few_receipts",)
    ]
    assert set(
        collect_sorted_tuples(
            clustered_df.filter("reason IS NULL"), pattern_col, "cluster_no"
        )
    ) == {("early", 1), ("late", 2)}


@pytest.mark.parametrize("items", [0, 1, 4])
def test_identical_items_form_one_cluster_without_outliers(spark, items):
    receipts = [(str(item), 1, 5) for item in range(items)] * 3
    receipts_df = create_local_df(
        spark, receipts, "item_id string, delay_days int, lead_days int"
    )
    clustered_df = clusters.cluster_items(
        clusters.compute_delivery_features(receipts_df)
    )
    assert (
        collect_sorted_tuples(clustered_df, "cluster_no", "is_unusual")
        == [(1, False)] * items
    )
