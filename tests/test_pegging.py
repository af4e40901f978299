"""Tests for pegging open order lines to shortages, checked against unit-by-unit allocation."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, chain, repeat

from pyspark.sql.functions import count_distinct, lit

from leadwise.operators import pegging
from leadwise.operators.lead_times import RuleBasedLeadTimes
from leadwise.plans.ordering import jobs
from leadwise.session import create_local_df
from leadwise.settings import ReviewCycle
from tests.support import collect_sorted_tuples

TODAY = date(2026, 3, 2)
DEMAND_SCHEMA = "item_id string, plan_row_id long, bom_row_id long, work_order string"
ORDER_LINE_SCHEMA = "po_type string, po_no string, po_seq string, item_id string"


def day(offset: int) -> date:
    return TODAY + timedelta(offset)


def test_pegging_matches_unit_by_unit_fifo_allocation(spark, many_slices):
    rng = random.Random(4)
    demands = []
    supplies = []
    expected = Counter()

    def random_quantities(count: int) -> list[int]:
        return [rng.randint(1, 4) for _ in range(count)]

    quantities_by_item = {
        "short": (random_quantities(150), random_quantities(120)),
        "plenty": (random_quantities(20), random_quantities(60)),
        "one large order": (random_quantities(150), [1000]),
        "one large need": ([1000], random_quantities(150)),
        "exact": ([2, 3], [2, 3]),
        "not ordered": (random_quantities(3), []),
        "not needed": ([], random_quantities(3)),
    }
    for item, (demand_qtys, supply_qtys) in quantities_by_item.items():
        for i, (quantity, cum_qty) in enumerate(
            zip(demand_qtys, accumulate(demand_qtys), strict=True)
        ):
            demands.append((item, i, 1, "W", day(i), quantity, cum_qty))
        for i, quantity in enumerate(supply_qtys):
            supplies.append(("P", item, f"{i:03d}", item, day(i // 3), quantity))
        demand_units = [i for i, count in enumerate(demand_qtys) for _ in range(count)]
        supply_units = [
            f"{i:03d}" for i, count in enumerate(supply_qtys) for _ in range(count)
        ]
        expected.update(
            zip(
                repeat(item),
                demand_units,
                chain(supply_units, repeat(None)),
                strict=False,
            )
        )

    pegs_df = pegging.peg_supplies(
        create_local_df(
            spark,
            demands[::-1],
            f"{DEMAND_SCHEMA}, need_date date, demand_qty long, cum_qty long",
        ),
        create_local_df(
            spark, supplies[::-1], f"{ORDER_LINE_SCHEMA}, arrival date, supply_qty long"
        ),
    )
    actual = collect_sorted_tuples(
        pegs_df, "item_id", "plan_row_id", "po_seq", "pegged_qty"
    )
    assert (
        len(actual) == len(expected) and {row[:3]: row[3] for row in actual} == expected
    )


def test_hot_key_is_spread_across_tasks_without_row_explosion(spark, many_slices):
    skewed_df = spark.range(13_000).withColumns(
        {"item_id": lit("hot"), "day": lit(TODAY)}
    )
    demands_df = skewed_df.selectExpr(
        *("item_id", "id AS plan_row_id", "id AS bom_row_id", "'W' AS work_order"),
        *("day AS need_date", "2L AS demand_qty", "2 * id + 2 AS cum_qty"),
    )
    supplies_df = skewed_df.selectExpr(
        *("'P' AS po_type", "string(id) AS po_no", "'1' AS po_seq"),
        *("item_id", "day AS arrival", "2L AS supply_qty"),
    )
    pegs_df = pegging.peg_supplies(demands_df, supplies_df)
    task_counts_df = (
        spark.read.parquet(*pegs_df.inputFiles()).groupBy("_metadata.file_name").count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) < 2 * 26_000 / 13
    assert collect_sorted_tuples(
        pegs_df.groupBy("pegged_qty").agg(count_distinct("po_no"))
    ) == [(2, 13_000)]


def test_open_lines_are_classified_as_keep_expedite_defer_or_unclaimed(spark, store):
    shortages = [
        ("bolt", 1, 1, "overdue", day(-3), True, 4, 4),
        ("bolt", 2, 1, "soon", day(2), True, 3, 7),
        ("bolt", 3, 1, "undated", None, True, 9, 16),
        ("nut", 4, 2, "at the limit", day(35), True, 1, 1),
        ("nut", 5, 2, "far off", day(36), True, 5, 6),
    ]
    shortage_schema = f"{DEMAND_SCHEMA}, planned_start date, is_short boolean, unmet_qty long, cum_shortage long"
    store.write(
        "material_shortages", create_local_df(spark, shortages, shortage_schema)
    )
    order_lines = [
        ("P", "1", "1", "bolt", 5.9, day(-20)),
        ("P", "2", "1", "bolt", 6.0, None),
        ("P", "3", "1", "bolt", 2.0, day(1)),
        ("P", "4", "1", "nut", 1.0, TODAY),
        ("P", "5", "1", "nut", 3.0, TODAY),
        ("P", "6", "1", "nut", None, TODAY),
    ]
    open_lines_df = create_local_df(
        spark, order_lines, f"{ORDER_LINE_SCHEMA}, order_qty double, order_date date"
    )
    lead_times_df = create_local_df(
        spark, [("bolt", 5.0), ("nut", 5.0)], "item_id string, promised_median double"
    )

    actions_df = jobs.peg_open_orders(
        open_lines_df, store, ReviewCycle(TODAY), RuleBasedLeadTimes(lead_times_df)
    )
    pegs_df = store.read("supply_pegging")
    assert collect_sorted_tuples(
        pegs_df, "plan_row_id", "po_no", "pegged_qty", "days_late"
    ) == [
        (1, "1", 4, 3),
        (2, "1", 1, 0),
        (2, "2", 2, 3),
        (4, "4", 1, 0),
        (5, "5", 3, 0),
        (5, None, 2, None),
    ]
    assert collect_sorted_tuples(actions_df.drop("po_type", "po_seq", "item_id")) == [
        ("1", TODAY, 5, 2, 5, 4, TODAY, "keep"),
        ("2", day(5), 6, 1, 2, 2, day(2), "expedite"),
        ("3", day(6), 2, 0, 0, 0, None, "unclaimed"),
        ("4", day(5), 1, 1, 1, 0, day(35), "keep"),
        ("5", day(5), 3, 1, 3, 0, day(36), "defer"),
    ]
