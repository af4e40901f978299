"""Queries about purchase orders, receipts and delivery risk."""

from pyspark.sql import DataFrame, SparkSession

from leadwise.operators import cleaning, delivery_risk, purchasing
from leadwise.plans import datasets
from leadwise.settings import CleaningRules
from leadwise.sources.csv_files import read_csv
from leadwise.sources.erp import ErpExport
from leadwise.sources.scratch import materialize
from leadwise.sources.store import Store

# The last full year before the run date.
REPORT_YEAR = datasets.DEFAULT_RUN_DATE.year - 1

RELOADED_COLUMNS = [
    "row_id",
    *purchasing.ORDER_LINE_KEY,
    *purchasing.ITEM_COLUMNS,
    "order_qty",
    "order_date",
    "due_date",
    "receipt_date",
    *purchasing.FACT_DAYS,
]


def purchase_order_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each purchase order line, with its header's date."""
    erp = ErpExport(spark, data_dir)
    return purchasing.build_order_sheet(
        erp.current("po_headers"), erp.current("po_lines")
    )


def purchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items in scope for all purchasing and shortage jobs, with their stock."""
    return datasets.purchased(ErpExport(spark, data_dir))


def open_po_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines for purchased items that have no deliveries yet."""
    return datasets.load_open_lines(ErpExport(spark, data_dir))


def facts_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the receipt facts through spreadsheet-compatible CSV files."""
    facts = datasets.facts(ErpExport(spark, data_dir))
    folder = Store.temporary(spark).write_csv("receipt_facts_csv", facts)
    return read_csv(spark, folder.path, facts.select(RELOADED_COLUMNS).schema)


def removed_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts removed by statistical cleaning, with the removal reason."""
    checked = datasets.load_checked_receipts(
        ErpExport(spark, data_dir), *cleaning.REMOVED_COLUMNS[:-1]
    )
    return cleaning.get_removed_receipts(checked).select(cleaning.REMOVED_COLUMNS)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts, items and item names remaining after each cleaning stage."""
    return cleaning.build_cleaning_funnel(
        datasets.load_checked_facts(ErpExport(spark, data_dir), "item_id")
    )


def risk_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of delay per item name after each cleaning stage."""
    return cleaning.risk_by_stage(
        datasets.load_checked_facts(ErpExport(spark, data_dir))
    )


def approx_delay_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay quartiles and outlier fences per item name in a single pass."""
    eligible = datasets.load_eligible_receipts(ErpExport(spark, data_dir))
    return cleaning.approximate_fences(eligible, CleaningRules())


def item_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay and lead-time statistics and risk scores per item name."""
    clean = datasets.clean(ErpExport(spark, data_dir), "order_qty", "lead_days")
    return delivery_risk.item_delay_stats(clean)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay distribution of the cleaned receipts."""
    return delivery_risk.delay_histogram(datasets.clean(ErpExport(spark, data_dir)))


def delivery_status_share(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute late, early and on-time delivery shares before and after cleaning, and for `year`."""
    checked = datasets.load_checked_receipts(
        ErpExport(spark, data_dir), "document_date"
    )
    clean = cleaning.kept(checked)
    removed = cleaning.get_removed_receipts(checked)
    return delivery_risk.delivery_status_share(clean, removed, year)


def item_delay_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for the top item names by late risk, early risk and volatility."""
    clean = datasets.clean(ErpExport(spark, data_dir), "order_qty", "lead_days")
    risk_lists = delivery_risk.risk_lists(delivery_risk.item_delay_stats(clean))
    return delivery_risk.item_delay_boxes(clean, materialize(risk_lists, "risk-lists"))
