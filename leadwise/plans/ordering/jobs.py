"""Jobs that build order proposals and planning reports from shortages and lead times."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from leadwise.errors import CheckFailed
from leadwise.operators import netting, pegging, replenishment, shortage_risk
from leadwise.operators.lead_times import LeadTimeProvider, forecast_open_line_eta
from leadwise.operators.purchasing import ITEM_COLUMNS
from leadwise.plans import datasets
from leadwise.plans.forecasting.jobs import load_saved_lead_times
from leadwise.session import run_concurrently, create_local_df
from leadwise.settings import CleaningRules, ReviewCycle
from leadwise.sources.csv_files import DASH_DATE_FORMAT
from leadwise.sources.erp import ErpExport
from leadwise.sources.sampling import is_large
from leadwise.sources.scratch import materialize
from leadwise.sources.store import Store, read_table, write_table

log = logging.getLogger(__name__)

# Maps each published report to its item column and the column summed as its control total.
PUBLISHED_REPORTS = {
    "master_report": ("item_id", "required_qty"),
    "order_proposals": ("item_id", "order_qty"),
    "item_delay_stats": ("item_name", "receipt_count"),
}


class ReportTarget(Protocol):
    """Destination for published reports: a `CatalogDatabase` or a JDBC `Database`."""

    spark: SparkSession

    def replace(self, table: str, df: DataFrame) -> None: ...

    def read(self, table: str) -> DataFrame: ...


def forecast_open_orders(
    erp: ErpExport,
    store: Store,
    run_date: date,
    rules: CleaningRules = CleaningRules(),
    business_days: bool = False,
) -> DataFrame:
    """Write the saved model's ETA for each open order line to `open_po_eta` and a CSV copy."""
    lead_times = load_saved_lead_times(store)
    forecast = forecast_open_line_eta(
        datasets.load_open_lines(erp, rules), lead_times, run_date, business_days
    )
    written = store.write("open_po_eta", forecast)
    store.write_csv("open_po_eta_csv", written, DASH_DATE_FORMAT)
    return written


def plan_replenishment(
    store: Store, cycle: ReviewCycle, lead_times: LeadTimeProvider | None = None
) -> DataFrame:
    """Write `labelled_shortages` and `order_proposals` (sorted by ETA) from the saved shortages.

    `lead_times` defaults to the saved model. The decision for each demand is persisted to
    `order_decisions` for use by `trace_replenishment`.
    """
    shortages = store.read("material_shortages")
    lead_times = lead_times or load_saved_lead_times(store)
    demands = netting.get_dated_demands(shortages).select(
        *netting.REQUIREMENT_KEY, "work_order", *ITEM_COLUMNS, *netting.DEMAND_COLUMNS
    )
    decisions = store.write(
        "order_decisions", replenishment.batch_orders(demands, lead_times, cycle)
    )

    def write_labels() -> None:
        with store.new_version("labelled_shortages") as version_dir:
            write_table(
                replenishment.label_shortages(shortages, decisions, cycle), version_dir
            )
            replenishment.check_colours(read_table(version_dir))

    proposals = replenishment.described_proposals(decisions).orderBy("eta", "item_id")
    write_tasks = [partial(store.write, "order_proposals", proposals), write_labels]
    return run_concurrently(store.spark, write_tasks)[0]


def trace_replenishment(store: Store, cycle: ReviewCycle) -> DataFrame:
    """Write the decisions behind this review cycle's saved proposals to `order_trace`."""
    store.require("material_shortages", "order_decisions")
    demands = netting.get_dated_demands(store.read("material_shortages")).select(
        *netting.REQUIREMENT_KEY, "work_order", "item_id", *netting.DEMAND_COLUMNS
    )
    numbered_demands = netting.with_demand_number(
        replenishment.within_horizon(demands, cycle)
    )
    demand_numbers = numbered_demands.select(*netting.REQUIREMENT_KEY, "demand_no")
    decisions = store.read("order_decisions").join(
        demand_numbers, netting.REQUIREMENT_KEY
    )
    return store.write(
        "order_trace", replenishment.order_trace(numbered_demands, decisions, cycle)
    )


def batch_purchases(
    open_lines: DataFrame,
    store: Store,
    run_date: date,
    batch_days: int = 30,
    lead_times: LeadTimeProvider | None = None,
) -> DataFrame:
    """Write `purchase_batches` for the saved shortages not covered by open order lines.

    `lead_times` defaults to the saved model.
    """
    demands = netting.get_dated_demands(store.read("material_shortages")).select(
        *ITEM_COLUMNS, *netting.DEMAND_COLUMNS
    )
    uncovered_demands = netting.net_open_orders(
        replenishment.under_first_description(demands), open_lines
    )
    lead_times = lead_times or load_saved_lead_times(store)
    batches = shortage_risk.purchase_batches(
        uncovered_demands, lead_times, run_date, batch_days
    )
    columns = dict.fromkeys(
        ["item_id", "batch_no", "item_name", "spec", *batches.columns]
    )
    return store.write("purchase_batches", batches.select(*columns))


def peg_open_orders(
    open_lines: DataFrame,
    store: Store,
    cycle: ReviewCycle,
    lead_times: LeadTimeProvider | None = None,
) -> DataFrame:
    """Write `supply_pegging` for the saved shortages, and the resulting `open_order_actions`.

    `lead_times` defaults to the saved model.
    """
    demands = netting.get_dated_demands(store.read("material_shortages"))
    lead_times = lead_times or load_saved_lead_times(store)
    supplies = netting.forecast_supplies(open_lines, lead_times, cycle.run_date)
    supplies = materialize(supplies, "supplies")
    pegs = store.write("supply_pegging", pegging.peg_supplies(demands, supplies))
    return store.write(
        "open_order_actions", pegging.recommend_order_actions(supplies, pegs, cycle)
    )


def reschedule_plan(
    master_report: DataFrame, store: Store, start_overrides: DataFrame | None = None
) -> DataFrame:
    """Write `rescheduled_requirements`, with work orders moved to feasible start dates.

    `master_report` must include each item's opening `stock`. Planners' `start_overrides`
    (`work_order`, `new_start`) replace the suggested dates; the latest date per work order is used.
    """
    readiness = shortage_risk.work_order_readiness(master_report)
    starts = readiness.selectExpr("work_order", "suggested_start AS new_start")
    if start_overrides is not None:
        latest_overrides = start_overrides.groupBy("work_order").agg(
            F.max("new_start").alias("chosen")
        )
        starts = starts.join(latest_overrides, "work_order", "left").selectExpr(
            "work_order", "coalesce(chosen, new_start) AS new_start"
        )
    rescheduled = netting.reschedule(master_report, materialize(starts, "starts"))
    return store.write("rescheduled_requirements", rescheduled)


def build_master_report(store: Store) -> DataFrame:
    """Join the saved labels to the saved requirements and write `master_report`."""
    store.require("material_requirements", "labelled_shortages")
    requirements = store.read("material_requirements")
    labels = store.read("labelled_shortages")
    label_count = store.row_count("labelled_shortages") if is_large(labels) else None
    merged = replenishment.master_report(requirements, labels, label_count)
    master_report = store.write("master_report", merged, count=True)
    input_count = store.row_count("material_requirements")
    output_count = store.row_count("master_report")
    log.info("%d requirements before the merge, %d after", input_count, output_count)
    if input_count != output_count:
        raise CheckFailed(
            f"labelling turned {input_count} requirements into {output_count}"
        )
    return master_report


def report_stoppage_risk(
    shortages: DataFrame,
    store: Store,
    run_date: date,
    lead_times: LeadTimeProvider | None = None,
) -> DataFrame:
    """Write `shortage_arrivals` for all dated shortages and `stoppage_risk` for at-risk work orders.

    `lead_times` defaults to the saved model.
    """
    demands = netting.get_dated_demands(shortages)
    lead_times = lead_times or load_saved_lead_times(store)
    arrivals = shortage_risk.shortage_arrivals(demands, lead_times, run_date)
    written = store.write("shortage_arrivals", arrivals)
    return store.write("stoppage_risk", shortage_risk.stoppage_risk(written))


def publish_reports(
    reports: Mapping[str, DataFrame], target: ReportTarget
) -> DataFrame:
    """Overwrite the target's `PUBLISHED_REPORTS` and return control totals read back from it.

    Each table is fully overwritten, so publishing is idempotent and safe to rerun if interrupted.
    """

    def publish(table: str) -> tuple:
        item_column, amount_column = PUBLISHED_REPORTS[table]
        target.replace(table, reports[table])
        aggregations = [
            count("*"),
            count_distinct(item_column),
            coalesce(F.sum(amount_column), lit(0)),
        ]
        row_count, item_count, control_total = (
            target.read(table).agg(*aggregations).first()
        )
        if row_count != (expected_count := reports[table].count()):
            raise CheckFailed(
                f"{table} has {expected_count} rows, but {row_count} were published"
            )
        return (table, row_count, item_count, int(control_total))

    return create_local_df(
        target.spark,
        run_concurrently(target.spark, [partial(publish, table) for table in reports]),
        "table_name string, row_count bigint, item_count bigint, control_total bigint",
    )
