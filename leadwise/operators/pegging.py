"""Pegging: allocate open order lines to shortages and recommend actions for buyers.

Allocation is FIFO per item, with shortages ordered by date and open order lines by arrival. Each
row is an interval of cumulative quantity, and a *peg* is the overlap of a demand interval and a
supply interval. A range join would compare every pair within an item, so the interval starts are
instead merged into one sorted sequence, in which each start produces at most one peg.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from leadwise.operators.netting import REQUIREMENT_KEY
from leadwise.operators.ordered import forward_fill, running_total
from leadwise.operators.purchasing import ORDER_LINE_KEY
from leadwise.settings import ReviewCycle

_DEMAND_FIELDS = [*REQUIREMENT_KEY, "work_order", "need_date"]
_SUPPLY_FIELDS = [*ORDER_LINE_KEY, "arrival"]


def _interval_starts(
    df: DataFrame, side: str, start_offset: Column, fields: list[str]
) -> DataFrame:
    """Return the start of each row's quantity interval, with `fields` in a struct named `side`."""
    return df.select(
        "item_id",
        start_offset.alias("units_before"),
        lit(side == "demand").alias("is_demand"),
        struct(*fields).alias(side),
    )


def peg_supplies(demands: DataFrame, supplies: DataFrame) -> DataFrame:
    """Allocate `netting.forecast_supplies` to `netting.get_dated_demands` in FIFO order.

    Returns one row per demand and allocated order line, with `pegged_qty` and `days_late` (0 if on
    time). Uncovered demand gets a row with a null order line, so each demand's rows sum to its
    quantity. Lines arriving on the same day are ordered by their key.
    """
    cumulative_supply = running_total(
        supplies, "item_id", ["arrival", *ORDER_LINE_KEY], col("supply_qty")
    )
    supply_intervals = cumulative_supply.withColumn(
        "earlier", col("running_total") - col("supply_qty")
    )
    # Append an unbounded interval with no order line to each item to capture uncovered demand.
    sentinel_intervals = cumulative_supply.groupBy("item_id").agg(
        F.max("running_total").alias("earlier")
    )
    supply_intervals = supply_intervals.unionByName(
        sentinel_intervals, allowMissingColumns=True
    )

    starts = _interval_starts(
        supply_intervals, "supply", col("earlier"), [*_SUPPLY_FIELDS, "running_total"]
    ).unionByName(
        _interval_starts(
            demands,
            "demand",
            col("cum_qty") - col("demand_qty"),
            [*_DEMAND_FIELDS, "cum_qty"],
        ),
        allowMissingColumns=True,
    )
    merged = forward_fill(
        starts, "item_id", ["units_before", "is_demand"], ["demand", "supply"]
    )
    overlaps = merged.filter("demand IS NOT NULL").selectExpr(
        "item_id",
        *(f"demand.{name}" for name in _DEMAND_FIELDS),
        *(f"supply.{name}" for name in _SUPPLY_FIELDS),
        "least(demand.cum_qty, supply.running_total) - units_before AS pegged_qty",
    )
    days_late = datediff("arrival", least("arrival", "need_date"))
    return overlaps.filter("pegged_qty > 0").withColumn("days_late", days_late)


def recommend_order_actions(
    supplies: DataFrame, pegs: DataFrame, cycle: ReviewCycle
) -> DataFrame:
    """Recommend an action for each open order line based on the shortages pegged to it.

    `wanted_date` is the earliest pegged need date, or the run date if that has passed. `action` is
    `expedite` if the line arrives later, `defer` if it arrives more than a review period earlier,
    `unclaimed` if no dated shortage is pegged to it, and `keep` otherwise. `late_qty` is the part of
    `pegged_qty` that arrives after its need date.
    """
    is_late = col("days_late") > 0
    peg_totals = pegs.groupBy(ORDER_LINE_KEY).agg(
        count("*").alias("need_count"),
        F.sum("pegged_qty").alias("pegged_qty"),
        F.sum(when(is_late, col("pegged_qty"))).alias("late_qty"),
        greatest(F.min("need_date"), lit(cycle.run_date)).alias("wanted_date"),
    )
    days_early = datediff("wanted_date", "arrival")
    action = (
        when(days_early.isNull(), "unclaimed")
        .when(days_early < 0, "expedite")
        .when(days_early > cycle.review_days, "defer")
        .otherwise("keep")
    )
    return (
        supplies.join(peg_totals, ORDER_LINE_KEY, "left")
        .fillna(0, ["need_count", "pegged_qty", "late_qty"])
        .withColumn("action", action)
    )
