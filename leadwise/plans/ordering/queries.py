"""Queries for replenishment planning and late-arrival risk.

Lead times come from `RuleBasedLeadTimes` unless a query's docstring mentions the model.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadwise.operators import delivery_risk, item_history, netting
from leadwise.operators.lead_times import RuleBasedLeadTimes
from leadwise.operators.netting import DEMAND_COLUMNS, REQUIREMENT_KEY
from leadwise.operators.purchasing import ITEM_COLUMNS
from leadwise.plans import datasets
from leadwise.plans.forecasting.queries import train_from_exports
from leadwise.plans.ordering import jobs
from leadwise.session import run_concurrently
from leadwise.settings import Boosting, ReviewCycle
from leadwise.sources.catalog import CatalogDatabase
from leadwise.sources.erp import ErpExport
from leadwise.sources.scratch import materialize
from leadwise.sources.store import Store

DEFAULT_REVIEW_CYCLE = ReviewCycle(datasets.DEFAULT_RUN_DATE)

_ORDER_COLUMNS = [
    "order_qty",
    "lead_days",
    "eta",
    "status",
    "red_qty",
    "yellow_qty",
    "grey_qty",
]


def _materialize_with_rule_leads(
    erp: ErpExport, build_requirements: Callable[[], DataFrame]
) -> tuple[DataFrame, RuleBasedLeadTimes]:
    """Compute the requirements and rule-based lead times concurrently, as they share no input."""
    requirements, lead_times = run_concurrently(
        erp.spark,
        [build_requirements, lambda: datasets.build_rule_based_lead_times(erp)],
    )
    return requirements, lead_times


def _load_demands_and_rule_leads(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, RuleBasedLeadTimes]:
    """Return the dated demands, including `item_id` and `columns`, and the rule-based lead times."""
    erp = ErpExport(spark, data_dir)
    requirements, lead_times = _materialize_with_rule_leads(
        erp, lambda: datasets.requirements(erp, *columns)
    )
    return (
        netting.get_dated_demands(requirements).select(
            *columns, "item_id", *DEMAND_COLUMNS
        ),
        lead_times,
    )


def stoppage_risk(
    spark: SparkSession, data_dir: str, cycle: ReviewCycle = DEFAULT_REVIEW_CYCLE
) -> DataFrame:
    """Return work orders whose missing material would arrive late even if ordered on the run date."""
    erp = ErpExport(spark, data_dir)
    requirements, lead_times = _materialize_with_rule_leads(
        erp, lambda: datasets.requirements(erp)
    )
    store = Store.temporary(spark)
    return jobs.report_stoppage_risk(requirements, store, cycle.run_date, lead_times)


def supply_aware_netting(
    spark: SparkSession, data_dir: str, cycle: ReviewCycle = DEFAULT_REVIEW_CYCLE
) -> DataFrame:
    """Net dated requirements against expected open order arrivals to find uncovered demand."""
    erp = ErpExport(spark, data_dir)
    requirements, lead_times = _materialize_with_rule_leads(
        erp, lambda: datasets.requirements(erp)
    )
    supplies = netting.forecast_supplies(
        datasets.load_open_lines(erp), lead_times, cycle.run_date
    )
    return netting.net_supplies(requirements, supplies)


def _build_pegging_store(
    spark: SparkSession, data_dir: str, cycle: ReviewCycle
) -> Store:
    erp = ErpExport(spark, data_dir)
    store = Store.temporary(spark)

    def write_shortages() -> DataFrame:
        return store.write(
            "material_shortages", datasets.requirements(erp).filter("is_short")
        )

    _, lead_times = _materialize_with_rule_leads(erp, write_shortages)
    jobs.peg_open_orders(datasets.load_open_lines(erp), store, cycle, lead_times)
    return store


def supply_pegging(
    spark: SparkSession, data_dir: str, cycle: ReviewCycle = DEFAULT_REVIEW_CYCLE
) -> DataFrame:
    """Peg open order lines to shortages, reporting quantities, lateness and uncovered demand."""
    return _build_pegging_store(spark, data_dir, cycle).read("supply_pegging")


def open_order_actions(
    spark: SparkSession, data_dir: str, cycle: ReviewCycle = DEFAULT_REVIEW_CYCLE
) -> DataFrame:
    """Return the open order lines to expedite, defer or keep, and those not pegged to a shortage."""
    return _build_pegging_store(spark, data_dir, cycle).read("open_order_actions")


def open_po_eta(
    spark: SparkSession,
    data_dir: str,
    cycle: ReviewCycle = DEFAULT_REVIEW_CYCLE,
    boosting: Boosting | None = None,
) -> DataFrame:
    """Return the model's ETA for each open order line."""
    erp = ErpExport(spark, data_dir)
    store = Store.temporary(spark)
    train_from_exports(erp, store, boosting)
    return jobs.forecast_open_orders(erp, store, cycle.run_date)


def _build_model_and_shortages_store(
    erp: ErpExport, boosting: Boosting | None
) -> Store:
    """Build a temporary store containing a trained model, the item lookup and the shortages."""
    store = Store.temporary(erp.spark)

    def write_shortages() -> None:
        requirements = datasets.requirements(
            erp, *datasets.REQUIREMENT_DESCRIPTION_COLUMNS
        )
        store.write("material_shortages", netting.shortages(requirements))

    run_concurrently(
        erp.spark, [lambda: train_from_exports(erp, store, boosting), write_shortages]
    )
    return store


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    cycle: ReviewCycle = DEFAULT_REVIEW_CYCLE,
    boosting: Boosting | None = None,
) -> DataFrame:
    """Return one purchase proposal per item with a shortage, sized using the model's lead times."""
    store = _build_model_and_shortages_store(ErpExport(spark, data_dir), boosting)
    return jobs.plan_replenishment(store, cycle).selectExpr(
        *ITEM_COLUMNS,
        "order_qty + grey_qty AS pool_qty",
        *_ORDER_COLUMNS,
        "earliest_required",
        "covered_until",
        "score",
    )


def model_order_trace(
    spark: SparkSession,
    data_dir: str,
    cycle: ReviewCycle = DEFAULT_REVIEW_CYCLE,
    boosting: Boosting | None = None,
) -> DataFrame:
    """Return each candidate quantity for the model's proposals, with its ETA and the decision."""
    store = _build_model_and_shortages_store(ErpExport(spark, data_dir), boosting)
    jobs.plan_replenishment(store, cycle)
    return jobs.trace_replenishment(store, cycle)


def model_purchase_batches(
    spark: SparkSession,
    data_dir: str,
    cycle: ReviewCycle = DEFAULT_REVIEW_CYCLE,
    boosting: Boosting | None = None,
) -> DataFrame:
    """Batch shortages net of open orders by `cycle.review_days`, using the model's lead times."""
    erp = ErpExport(spark, data_dir)
    store = _build_model_and_shortages_store(erp, boosting)
    return jobs.batch_purchases(
        datasets.load_open_lines(erp), store, cycle.run_date, cycle.review_days
    )


def model_stoppage_risk(
    spark: SparkSession,
    data_dir: str,
    cycle: ReviewCycle = DEFAULT_REVIEW_CYCLE,
    boosting: Boosting | None = None,
) -> DataFrame:
    """Return the work orders at risk of a stoppage, based on the model's lead times."""
    erp = ErpExport(spark, data_dir)
    store = Store.temporary(spark)
    _, requirements = run_concurrently(
        spark,
        [
            lambda: train_from_exports(erp, store, boosting),
            lambda: datasets.requirements(erp, "item_name", "spec"),
        ],
    )
    return jobs.report_stoppage_risk(requirements, store, cycle.run_date)
