"""Lead-time estimates for planning, from either a simple rule or the trained model."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
)

from leadwise.functions.workdays import nth_business_day
from leadwise.operators.joins import join_on
from leadwise.operators.purchasing import ITEM_COLUMNS, ORDER_LINE_KEY


class LeadTimeProvider(Protocol):
    """Interface for estimating the lead time, in days, for a given item and quantity."""

    def attach(self, df: DataFrame, quantity_col: str) -> DataFrame:
        """Add `lead_days` (non-null, at least 1) based on each row's item and `quantity_col`."""


@dataclass(frozen=True, eq=False)
class RuleBasedLeadTimes:
    """Estimates lead time as the item's median promised days plus one day per `units_per_day` units.

    `promises` has one row per `item_id`, with its `promised_median`.
    """

    promises: DataFrame
    units_per_day: int = 10
    max_days: int = 90

    def attach(self, df: DataFrame, quantity_col: str) -> DataFrame:
        promised_days = ceil(coalesce("promised_median", lit(0.0)))
        raw_days = promised_days + floor(col(quantity_col) / self.units_per_day)
        lead_days = least(greatest(raw_days, lit(1)), lit(self.max_days)).cast("int")
        medians = self.promises.select("item_id", "promised_median")
        joined = join_on(df, medians, "item_id", "left")
        return joined.select(*df.columns, lead_days.alias("lead_days"))


def forecast_open_line_eta(
    open_lines: DataFrame,
    lead_times: LeadTimeProvider,
    run_date: date,
    business_days: bool = False,
) -> DataFrame:
    """Forecast each open order line's arrival date, starting from `run_date` if it has no order date.

    Lead times are added as calendar days, or as Monday to Friday if `business_days` is set.
    """
    start_date = coalesce("order_date", lit(run_date))
    lead_days = col("lead_days")
    eta = (
        nth_business_day(start_date, lead_days)
        if business_days
        else date_add(start_date, lead_days)
    )
    return lead_times.attach(open_lines, "order_qty").select(
        *ORDER_LINE_KEY,
        *ITEM_COLUMNS,
        "order_qty",
        "delivered_qty",
        start_date.alias("start_date"),
        lead_days.alias("predicted_lead_days"),
        eta.alias("eta"),
    )


def predict_lead_times_by_quantity(
    lookup: DataFrame, lead_times: LeadTimeProvider, factors: Sequence[int]
) -> DataFrame:
    """Predict each item's lead time for its typical order quantity multiplied by each factor."""
    item_factors = lookup.select(
        *ITEM_COLUMNS, "typical_qty", explode(lit(list(factors))).alias("factor")
    )
    orders = item_factors.withColumn("order_qty", col("typical_qty") * col("factor"))
    return lead_times.attach(orders, "order_qty").selectExpr(
        "item_id", "factor", "order_qty", "lead_days AS predicted_lead_days"
    )
