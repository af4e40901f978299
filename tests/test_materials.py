"""Tests for bills of materials (BOM) and stock netting."""

import random
from datetime import date, timedelta

import pytest
from leadwise.operators import bom, netting
from leadwise.plans.materials import queries
from leadwise.session import create_local_df
from tests.support import collect_by_key, run_reference_sql, collect_sorted_tuples

DEMANDS_SCHEMA = (
    "plan_row_id long, bom_row_id long, work_order string, planned_start date, item_id string, "
    "required_qty long, stock long"
)


def test_zero_demand_after_shortage_is_not_flagged_short(spark):
    rows = [
        (n, 0, "w", date(2026, 1, 1), "i", qty, 10)
        for n, qty in enumerate([4, 6, 3, 0, 5])
    ]
    netted_df = netting.net_stock(create_local_df(spark, rows, DEMANDS_SCHEMA))
    assert collect_sorted_tuples(
        netted_df, "plan_row_id", "stock_after", "is_short", "cum_shortage"
    ) == [
        (0, 6, False, 0),
        (1, 0, False, 0),
        (2, 0, True, 3),
        (3, 0, False, 3),
        (4, 0, True, 8),
    ]


def test_netting_matches_sequential_allocation(spark, many_slices):
    rng = random.Random(5)
    stock_by_item = {
        "hot": 400,
        **{f"item{n}": rng.randint(-10, 30) for n in range(40)},
    }
    start_dates = [None, *(date(2026, 1, 1) + timedelta(n) for n in range(4))]
    demands = []
    for n in range(900):
        item = "hot" if n % 2 else rng.choice(list(stock_by_item))
        demand = (rng.randrange(9), n, rng.choice("Ab"), rng.choice(start_dates), item)
        demands.append((*demand, rng.randint(-12, 15), stock_by_item[item]))

    balance = dict(stock_by_item)
    cum_shortage = dict.fromkeys(stock_by_item, 0)
    expected = []
    sorted_demands = sorted(
        demands, key=lambda demand: (demand[3] or date.max, demand[2], demand)
    )
    for _, bom_row_id, _, _, item, quantity, _ in sorted_demands:
        unmet_qty = max(quantity - balance[item], 0)
        balance[item] = 0 if unmet_qty else balance[item] - quantity
        cum_shortage[item] += unmet_qty
        expected.append(
            (bom_row_id, balance[item], unmet_qty > 0, cum_shortage[item], unmet_qty)
        )

    netted_df = netting.net_stock(create_local_df(spark, demands, DEMANDS_SCHEMA))
    columns = ["bom_row_id", "stock_after", "is_short", "cum_shortage", "unmet_qty"]
    assert cum_shortage["hot"] > 0
    assert collect_sorted_tuples(netted_df, *columns) == sorted(expected)


def test_usage_estimates_are_exact_at_low_cardinality(spark, rough_dir):
    bom_pdf = run_reference_sql("typed_bom_lines", rough_dir).to_pandas()
    bom_pdf = bom_pdf.dropna(subset=["mo_type", "mo_no", "item_id", "warehouse"])
    groups = [(False, *group) for group in bom_pdf.groupby("warehouse")] + [
        (True, "ALL", bom_pdf)
    ]
    work_order_key = ["mo_type", "mo_no"]
    assert collect_sorted_tuples(queries.approx_material_usage(spark, rough_dir)) == [
        (
            is_total,
            warehouse,
            len(pdf),
            pdf.groupby(work_order_key).ngroups,
            pdf.item_id.nunique(),
        )
        for is_total, warehouse, pdf in groups
    ]


def test_usage_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    def build_sketches(start, end, num_partitions):
        return bom.build_warehouse_sketches(
            spark.range(start, end, numPartitions=num_partitions).selectExpr(
                "'5101' AS mo_type",
                "string(id) AS mo_no",
                "string(id % 50001) AS item_id",
                "string(id % 2) AS warehouse",
            )
        )

    baseline = collect_by_key(
        bom.estimate_warehouse_usage(build_sketches(0, 200_000, 1)), "warehouse"
    )
    assert baseline["ALL"]["work_order_estimate"] == pytest.approx(200_000, rel=0.03)
    assert baseline["0"]["item_estimate"] == pytest.approx(50_001, rel=0.03)
    overlapping_df = bom.estimate_warehouse_usage(
        build_sketches(0, 150_000, 3).union(build_sketches(50_000, 200_000, 7))
    )
    for warehouse, row in collect_by_key(overlapping_df, "warehouse").items():
        assert row == {
            **baseline[warehouse],
            "line_count": baseline[warehouse]["line_count"] * 3 // 2,
        }
    assert collect_sorted_tuples(
        bom.estimate_warehouse_usage(build_sketches(0, 0, 1))
    ) == [(True, "ALL", 0, 0, 0)]
