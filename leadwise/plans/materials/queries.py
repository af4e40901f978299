"""Queries for bills of materials (BOMs) and material shortages."""

from pyspark.sql import DataFrame, SparkSession

from leadwise.operators import bom, netting
from leadwise.operators.purchasing import ITEM_COLUMNS
from leadwise.plans import datasets
from leadwise.sources.erp import ErpExport
from leadwise.sources.store import Store


def approx_material_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct work order and material counts per warehouse from mergeable sketches."""
    return bom.estimate_warehouse_usage(
        bom.build_warehouse_sketches(ErpExport(spark, data_dir).read("bom_lines"))
    )


def pending_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan rows that still require material: those neither produced nor started."""
    return datasets.pending_plan(ErpExport(spark, data_dir))


def plan_bom_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the shortage check includes each pending plan row, and if not, why."""
    erp = ErpExport(spark, data_dir)
    erp.require(*datasets.PLAN_TABLES)
    pending = datasets.pending_plan(erp)
    bom_lines = datasets.load_work_order_lines(erp)
    return bom.check_plan_coverage(pending, bom_lines, datasets.purchased(erp))


def shortage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requirement not covered by stock, with its shortage quantity."""
    requirements = datasets.requirements(
        ErpExport(spark, data_dir), *datasets.REQUIREMENT_DESCRIPTION_COLUMNS
    )
    return netting.shortages(requirements)


def fractional_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with shortages when netting uses fractional quantities.

    Integer netting truncates a requirement of 0.9 to zero, which hides shortages of bulk goods.
    """
    erp = ErpExport(spark, data_dir)
    erp.require(*datasets.PLAN_TABLES)
    purchased_items = datasets.purchased(erp)
    bom_lines = bom.filter_purchased_lines(
        datasets.load_work_order_lines(erp), purchased_items, fractions=True
    )
    requirements = bom.compute_material_requirements(
        datasets.pending_plan(erp), bom_lines
    ).drop(*datasets.REQUIREMENT_DESCRIPTION_COLUMNS)
    shortages = netting.summarize_item_shortages(
        netting.net_stock(requirements)
    ).filter("short_count > 0")
    return shortages.withColumn(
        "shortage_qty", shortages["shortage_qty"].cast("double")
    )


def shortage_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated shortages, each with its demand quantity and per-item sequence number."""
    requirements = datasets.requirements(
        ErpExport(spark, data_dir), "item_name", "spec"
    )
    requirement_columns = [*netting.REQUIREMENT_KEY, "work_order", *ITEM_COLUMNS]
    demands = netting.get_dated_demands(requirements).select(
        *requirement_columns, *netting.DEMAND_COLUMNS
    )
    return netting.with_demand_number(demands).select(
        *requirement_columns, "demand_no", "need_date", "demand_qty"
    )


def item_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchased item's stock, requirements, open orders and net quantity to buy."""
    erp = ErpExport(spark, data_dir)
    requirements = datasets.requirements(erp)
    return netting.compute_stock_position(
        datasets.purchased(erp), requirements, datasets.load_open_lines(erp)
    )
