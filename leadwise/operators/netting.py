"""Netting: allocate each item's stock to its requirements in date order to find shortages."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from leadwise.functions.values import whole_units
from leadwise.operators.joins import join_on
from leadwise.operators.lead_times import LeadTimeProvider
from leadwise.operators.ordered import with_row_number, running_total
from leadwise.operators.purchasing import ORDER_LINE_KEY

REQUIREMENT_KEY = ["plan_row_id", "bom_row_id"]
DEMAND_COLUMNS = ["need_date", "demand_qty", "cum_qty"]
REQUIREMENT_COLUMNS = [
    *REQUIREMENT_KEY,
    "work_order",
    "planned_start",
    "product_name",
    "process_name",
    "item_id",
    "item_name",
    "spec",
    "required_qty",
    "stock_after",
    "is_short",
    "cum_shortage",
]


def demand_order() -> list[Column]:
    """Return the sort order for allocating stock to requirements: by planned start, nulls last."""
    return [
        asc_nulls_last("planned_start"),
        *map(col, ["work_order", *REQUIREMENT_KEY]),
    ]


def net_stock(requirements: DataFrame) -> DataFrame:
    """Allocate each item's `stock` to its requirements in demand order.

    A requirement that exceeds the balance is short by the difference and leaves the balance at 0.
    The cumulative shortage therefore equals the largest amount by which cumulative demand has
    exceeded the stock so far, even when stock or requirements are negative. Only a running sum
    and its running maximum are needed.

    Adds `stock_after`, `is_short`, `cum_shortage` and `unmet_qty`, the row's own shortage.
    """
    totals = running_total(requirements, "item_id", demand_order(), col("required_qty"))
    cumulative_shortages = totals.selectExpr(
        "*",
        "greatest(earlier_peak - stock, 0) AS earlier_shortage",
        "greatest(earlier_peak - stock, running_total - stock, 0) AS cum_shortage",
    )
    return cumulative_shortages.selectExpr(
        *requirements.columns,
        "stock - running_total + cum_shortage AS stock_after",
        "cum_shortage > earlier_shortage AS is_short",
        "cum_shortage",
        "cum_shortage - earlier_shortage AS unmet_qty",
    )


def shortages(requirements: DataFrame) -> DataFrame:
    """Return the requirements that have a shortage, with their `unmet_qty`."""
    return requirements.filter("is_short").select(*REQUIREMENT_COLUMNS, "unmet_qty")


def get_dated_demands(requirements: DataFrame) -> DataFrame:
    """Return dated shortages with an incremental `demand_qty`, so nothing is ordered twice.

    Undated requirements sort last, so `cum_shortage` is already the running total of an item's
    demands. It is renamed to `cum_qty`, which is strictly increasing and also serves as a sort key.
    """
    return requirements.filter(
        "is_short AND planned_start IS NOT NULL"
    ).withColumnsRenamed(
        {
            "planned_start": "need_date",
            "unmet_qty": "demand_qty",
            "cum_shortage": "cum_qty",
        }
    )


def _open_quantities(open_lines: DataFrame) -> DataFrame:
    return open_lines.groupBy("item_id").agg(
        F.sum(whole_units(col("order_qty"))).alias("open_qty")
    )


def net_open_orders(demands: DataFrame, open_lines: DataFrame) -> DataFrame:
    """Return the demand remaining after applying `open_lines` to each item's earliest demands."""
    remaining_qty = col("cum_qty") - greatest("open_qty", lit(0))
    return (
        join_on(demands, _open_quantities(open_lines), "item_id", "left")
        .withColumns(
            {"cum_qty": remaining_qty, "demand_qty": least("demand_qty", remaining_qty)}
        )
        .filter("cum_qty > 0")
        .drop("open_qty")
    )


def reschedule(requirements: DataFrame, new_starts: DataFrame) -> DataFrame:
    """Shift work orders to their `new_start` and net the requirements against `stock` again.

    All requirements of a work order shift by the days from its earliest planned start to that date,
    preserving their spacing. Nothing moves earlier, and a work order missing either date stays put.
    """
    shift_days = greatest(datediff("new_start", "first_start"), lit(0))
    shifts = (
        requirements.groupBy("work_order")
        .agg(F.min("planned_start").alias("first_start"))
        .join(new_starts, "work_order", "left")
        .select("work_order", shift_days.alias("shift_days"))
    )
    passthrough_cols = [
        *REQUIREMENT_KEY,
        "work_order",
        "item_id",
        "required_qty",
        "shift_days",
    ]
    rescheduled = join_on(requirements, shifts, "work_order").selectExpr(
        *passthrough_cols,
        "planned_start AS old_start",
        "date_add(planned_start, shift_days) AS planned_start",
        "is_short AS was_short",
        "stock",
    )
    netted = net_stock(rescheduled).withColumnRenamed("planned_start", "new_start")
    return netted.drop("stock", "unmet_qty")


def with_demand_number(demands: DataFrame) -> DataFrame:
    """Add `demand_no`, the 1-based row number of each demand within its item."""
    return with_row_number(demands, "item_id", ["cum_qty"], "demand_no")


def summarize_item_shortages(requirements: DataFrame) -> DataFrame:
    """Return requirement and shortage counts, total shortage and the first shortage per item."""
    is_first_short = col("is_short") & (col("cum_shortage") == col("unmet_qty"))
    return requirements.groupBy("item_id").agg(
        count("*").alias("need_count"),
        count_if("is_short").alias("short_count"),
        F.max("cum_shortage").alias("shortage_qty"),
        F.max(when(is_first_short, col("work_order"))).alias("first_work_order"),
        F.max(when(is_first_short, col("planned_start"))).alias("first_short_date"),
    )


def compute_stock_position(
    purchased_items: DataFrame, requirements: DataFrame, open_lines: DataFrame
) -> DataFrame:
    """Compute each purchased item's balance from its stock, pending requirements and open orders."""
    requirement_totals = requirements.groupBy("item_id").agg(
        F.sum("required_qty").alias("required_qty"),
        F.min(when(col("is_short"), col("planned_start"))).alias("first_short_date"),
    )
    balance = col("stock") - col("required_qty") + col("open_qty")
    return (
        purchased_items.join(requirement_totals, "item_id", "left")
        .join(_open_quantities(open_lines), "item_id", "left")
        .fillna(0, ["required_qty", "open_qty"])
        .select(
            "item_id",
            "stock",
            "required_qty",
            "open_qty",
            balance.alias("balance"),
            greatest(-balance, lit(0)).alias("to_buy_qty"),
            "first_short_date",
        )
    )


def forecast_supplies(
    open_lines: DataFrame, lead_times: LeadTimeProvider, run_date: date
) -> DataFrame:
    """Forecast when each open order line's `supply_qty` arrives, no earlier than `run_date`."""
    supplies = open_lines.withColumn("supply_qty", whole_units(col("order_qty")))
    run_date_lit = lit(run_date)
    arrival = greatest(
        date_add(coalesce("order_date", run_date_lit), col("lead_days")), run_date_lit
    )
    return lead_times.attach(supplies.filter("supply_qty > 0"), "supply_qty").select(
        *ORDER_LINE_KEY, "item_id", arrival.alias("arrival"), "supply_qty"
    )


def net_supplies(requirements: DataFrame, supplies: DataFrame) -> DataFrame:
    """Net each dated requirement's cumulative shortage against the supply arriving by its date.

    Supplies and requirements are first aggregated to one row per item and day. This limits the
    running sum to one row per date for each item and lets requirements look it up with an equi-join.
    """
    dated_requirements = requirements.filter("planned_start IS NOT NULL")
    item_date_key = ["item_id", "planned_start"]
    cumulative_window = Window.partitionBy("item_id").orderBy("planned_start")
    cumulative_supply = (
        supplies.selectExpr("item_id", "arrival AS planned_start", "supply_qty")
        .unionByName(
            dated_requirements.select(*item_date_key, lit(0).alias("supply_qty"))
        )
        .groupBy(*item_date_key)
        .agg(F.sum("supply_qty").alias("supply_qty"))
        .select(
            *item_date_key,
            F.sum("supply_qty").over(cumulative_window).alias("arrived_qty"),
        )
    )
    uncovered_qty = greatest(col("cum_shortage") - col("arrived_qty"), lit(0))
    coverage = (
        when(~col("is_short"), "stock")
        .when(uncovered_qty == 0, "open_order")
        .otherwise("uncovered")
    )
    return join_on(
        dated_requirements, cumulative_supply, item_date_key, hot_by=["item_id"]
    ).select(
        *REQUIREMENT_KEY,
        *item_date_key,
        "is_short",
        "cum_shortage",
        "arrived_qty",
        uncovered_qty.alias("uncovered_qty"),
        coverage.alias("coverage"),
    )
