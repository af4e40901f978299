"""Derived datasets shared by many queries, computed from a directory of exports.

Some are materialized to scratch storage, and Spark cannot prune columns across that boundary.
Their functions therefore take the names of the columns that the caller needs.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from leadwise.functions.values import loose_reader_for, parse_columns
from leadwise.functions.workdays import PlantCalendar
from leadwise.operators import bom, cleaning, item_history, netting, purchasing
from leadwise.operators.bloom import BloomFilter
from leadwise.operators.joins import has_hot_key, with_hot_values
from leadwise.operators.lead_times import RuleBasedLeadTimes
from leadwise.operators.versions import get_latest_per_key
from leadwise.session import counted, create_local_df
from leadwise.settings import CleaningRules
from leadwise.sources.erp import ErpExport
from leadwise.sources.sampling import is_large, estimate_bucket_count
from leadwise.sources.schemas import TABLES
from leadwise.sources.scratch import materialize

log = logging.getLogger(__name__)

# Default planning date for queries. Jobs always take the run date as an argument.
DEFAULT_RUN_DATE = date(2026, 3, 2)

RECEIPT_TABLES = ("receipt_headers", "receipt_lines", "po_headers", "po_lines")
BOM_TABLES = ("work_orders", "bom_lines", "item_master")
PLAN_TABLES = ("production_plan", *BOM_TABLES)
ERP_TABLES = (*RECEIPT_TABLES, *BOM_TABLES)

# Default line number used in reconciliation when a table has no `po_seq` column.
MISSING_SEQUENCE = "0000"

REQUIREMENT_DESCRIPTION_COLUMNS = ("product_name", "process_name", "item_name", "spec")


def purchased(erp: ErpExport, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Load the purchased items. Stock defaults to 0 if the item master has no stock column."""
    items = erp.current("item_master", optional=["on_hand"])
    return purchasing.purchased_items(items, rules.prefixes)


def order_lines(erp: ErpExport) -> DataFrame:
    """Load the current order lines that have a header, with the header's order date."""
    return purchasing.join_order_dates(erp.read("po_headers"), erp.current("po_lines"))


def load_open_lines(
    erp: ErpExport, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Load the undelivered order lines for purchased items."""
    return purchasing.filter_open_lines(
        prepare_orders_for_join(erp), purchased(erp, rules)
    )


def prefilter_purchased_lines(
    lines: DataFrame, erp: ErpExport, rules: CleaningRules = CleaningRules()
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines for purchased items, and those items for a later exact filter.

    If the item master is too large to broadcast, a Bloom filter on the purchased items drops
    nearly all non-matching lines at the scan, keeping them out of downstream shuffles.
    """
    items = purchased(erp, rules)
    if not is_large(erp.stored("item_master")):
        return lines, items
    items, get_count = counted(items)
    items = materialize(items, "purchased-items")
    return BloomFilter.of(items, "item_id", get_count()).thin_out(lines), items


def read_loosely(erp: ErpExport, name: str) -> DataFrame:
    """Read a table with lenient parsing. The table, its dates and its line numbers are optional."""
    table = TABLES[name]
    if not erp.has(name):
        log.warning("%s is absent; its columns stay empty", name)
        return parse_columns(
            create_local_df(erp.spark, [], table.ddl), loose_reader_for
        )
    optional_columns = [
        field.name for field in table.fields if field.name.endswith(("_date", "_seq"))
    ]
    raw = erp.raw(name, optional_columns)
    if "po_seq" in optional_columns and not erp.has_column(name, "po_seq"):
        raw = raw.withColumn("po_seq", lit(MISSING_SEQUENCE))
    return with_hot_values(parse_columns(raw, loose_reader_for), erp.hot_values(name))


def load_lenient_order_lines(erp: ErpExport) -> DataFrame:
    """Load the order lines like `order_lines`, but with lenient parsing."""
    latest_lines = get_latest_per_key(
        read_loosely(erp, "po_lines"), TABLES["po_lines"].key
    )
    return purchasing.join_order_dates(read_loosely(erp, "po_headers"), latest_lines)


def prepare_orders_for_join(
    erp: ErpExport, *lines: DataFrame, loosely: bool = False
) -> DataFrame:
    """Return `order_lines` or `load_lenient_order_lines`, ready to join to any receipt `lines`.

    Orders too large to broadcast are partitioned by order key, unless a hot key requires a salted
    join.
    """
    if erp.has("po_lines") and is_large(erp.stored("po_lines")):
        read_table = partial(read_loosely, erp) if loosely else erp.read
        line_versions = read_table("po_lines")
        if not any(
            has_hot_key(df, purchasing.ORDER_KEY) for df in (*lines, line_versions)
        ):
            num_partitions = estimate_bucket_count(line_versions, *lines)
            return purchasing.join_order_dates_copartitioned(
                read_table("po_headers"), line_versions, num_partitions
            )
    return load_lenient_order_lines(erp) if loosely else order_lines(erp)


def facts(erp: ErpExport, lines: DataFrame | None = None) -> DataFrame:
    """Build receipt facts for the `lines` that have a header. Defaults to all receipt lines."""
    if lines is None:
        erp.require(*RECEIPT_TABLES)
        lines = erp.read("receipt_lines")
    headers = erp.versions("receipt_headers")
    return purchasing.receipt_facts(lines, headers, prepare_orders_for_join(erp, lines))


def load_eligible_receipts(
    erp: ErpExport, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Load the receipt facts that pass the row-level cleaning stages."""
    erp.require(*RECEIPT_TABLES)
    lines, items = prefilter_purchased_lines(erp.read("receipt_lines"), erp, rules)
    return cleaning.filter_eligible_receipts(facts(erp, lines), items, rules)


def materialize_and_check_receipts(
    receipts: DataFrame, columns: Sequence[str], rules: CleaningRules
) -> DataFrame:
    """Materialize item name, delay and `columns`, then run `cleaning.apply_statistical_checks`."""
    projected = receipts.select(*dict.fromkeys([*columns, "item_name", "delay_days"]))
    return cleaning.apply_statistical_checks(materialize(projected, "receipts"), rules)


def load_checked_receipts(
    erp: ErpExport, *columns: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Load eligible receipts with item name, delay, `columns` and their last passed stage."""
    return materialize_and_check_receipts(
        load_eligible_receipts(erp, rules), columns, rules
    )


def load_checked_facts(
    erp: ErpExport, *columns: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Like `load_checked_receipts`, but include the facts that fail the row-level stages."""
    all_facts = cleaning.with_last_passed_stage(
        facts(erp), purchased(erp, rules), rules
    )
    return materialize_and_check_receipts(all_facts, (*columns, "last_stage"), rules)


def clean(
    erp: ErpExport, *columns: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Load the clean receipts with item name, delay and `columns`."""
    return cleaning.kept(load_checked_receipts(erp, *columns, rules=rules))


def history(erp: ErpExport, *columns: str) -> DataFrame:
    """Materialize the clean receipts for reuse. `columns` defaults to those the model needs."""
    selected_columns = columns or item_history.HISTORY_COLUMNS
    return materialize(
        clean(erp, *selected_columns).select(*selected_columns), "history"
    )


def build_rule_based_lead_times(erp: ErpExport) -> RuleBasedLeadTimes:
    """Build rule-based lead times from the median promised days of the clean receipts."""
    median_promised_days = item_history.compute_median_promised_days(
        clean(erp, "item_id", "promised_days")
    )
    return RuleBasedLeadTimes(materialize(median_promised_days, "promises"))


def load_calendar(erp: ErpExport) -> PlantCalendar:
    """Load the plant calendar. Without a holiday table, only weekends are non-working days."""
    if not erp.has("holidays"):
        return PlantCalendar()
    return PlantCalendar.from_table(erp.read("holidays"))


def pending_plan(erp: ErpExport) -> DataFrame:
    """Load the production plan rows that are neither produced nor started."""
    return bom.pending_plan(erp.read("production_plan"))


def load_work_order_lines(erp: ErpExport) -> DataFrame:
    """Load the BOM lines that have a matching work order."""
    return bom.work_order_lines(erp.read("bom_lines"), erp.current("work_orders"))


def load_purchased_lines(
    erp: ErpExport,
    rules: CleaningRules = CleaningRules(),
    lines: DataFrame | None = None,
) -> DataFrame:
    """Load the BOM lines (or the given `lines`) for purchased items.

    The item master must have a stock column.
    """
    erp.require("item_master")
    lines = erp.read("bom_lines") if lines is None else lines
    lines, items = prefilter_purchased_lines(lines, erp, rules)
    return bom.filter_purchased_lines(
        bom.work_order_lines(lines, erp.current("work_orders")), items
    )


def requirements(erp: ErpExport, *columns: str) -> DataFrame:
    """Compute the net material requirements.

    Of the `REQUIREMENT_DESCRIPTION_COLUMNS`, only those listed in `columns` are kept.
    """
    erp.require(*PLAN_TABLES)
    unused_columns = set(REQUIREMENT_DESCRIPTION_COLUMNS) - set(columns)
    pending = pending_plan(erp)
    lines = erp.read("bom_lines")
    if is_large(erp.stored("bom_lines")):
        # Most lines belong to finished work orders, so filter them out before the three joins.
        pending, get_count = counted(pending.drop(*unused_columns))
        pending = materialize(pending, "pending-plan")
        lines = bom.prefilter_lines_by_plan(lines, pending, get_count())
    gross_requirements = bom.compute_material_requirements(
        pending, load_purchased_lines(erp, lines=lines)
    )
    return netting.net_stock(gross_requirements.drop(*unused_columns))
