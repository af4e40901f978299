"""Queries over the raw exports and uploaded files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from leadwise.operators.audit import audit_values, find_oversized_quantities
from leadwise.plans.datasets import PLAN_TABLES, RECEIPT_TABLES
from leadwise.session import run_concurrently
from leadwise.sources.erp import ErpExport
from leadwise.sources.store import Store

AUDITED_TABLES = (*RECEIPT_TABLES, *PLAN_TABLES, "process_log", "holidays")

# Maps each table to the quantity column that planning treats as an integer.
QUANTITY_COLUMNS = {
    "item_master": "on_hand",
    "bom_lines": "required_qty",
    "po_lines": "order_qty",
}


def value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export schemas and count missing and invalid values per column."""
    erp = ErpExport(spark, data_dir)
    erp.require(*AUDITED_TABLES)
    audits = [audit_values(erp.raw(table), table) for table in AUDITED_TABLES]
    return reduce(DataFrame.unionByName, audits)


def oversized_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stock, required and order quantities that overflow 64 bits, with their source rows.

    Planning fails on the first overflow it encounters. Rows it never uses are also listed.
    """
    erp = ErpExport(spark, data_dir)
    erp.require(*QUANTITY_COLUMNS)
    oversized_dfs = [
        find_oversized_quantities(erp.read(table), table, column)
        for table, column in QUANTITY_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, oversized_dfs)
