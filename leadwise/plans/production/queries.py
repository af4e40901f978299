"""Queries for production delays."""

from pyspark.sql import DataFrame, SparkSession

from leadwise.operators import production
from leadwise.plans import datasets
from leadwise.plans.production import jobs
from leadwise.sources.erp import ErpExport
from leadwise.sources.scratch import materialize
from leadwise.sources.store import Store


def process_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each started step as delayed by material, labour, both or neither."""
    return jobs.attribute_delays(ErpExport(spark, data_dir), Store.temporary(spark))


def material_delay_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdue deliveries that may explain each material-delayed start."""
    return jobs.trace_material_delays(
        ErpExport(spark, data_dir), Store.temporary(spark)
    )


def uploaded_progress_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay cause of each started step in the uploads, using its workbook's holidays."""
    files = ErpExport(spark, data_dir).raw("workbook_files")
    return jobs.attribute_uploaded_delays(files, Store.temporary(spark))


def process_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned and actual durations of all steps, including unstarted ones."""
    return jobs.measure_durations(ErpExport(spark, data_dir), Store.temporary(spark))


def computed_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the started steps by delay cause, as derived from their dates."""
    erp = ErpExport(spark, data_dir)
    return production.computed_delay_totals(
        jobs.load_dated_steps(erp), datasets.load_calendar(erp)
    )


def process_bottleneck_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processes with the highest mean material and labour delays."""
    return jobs.report_bottlenecks(ErpExport(spark, data_dir), Store.temporary(spark))


def delay_cause_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize steps by planner-assigned delay cause, before and after dropping unstarted steps."""
    return production.delay_cause_share(
        jobs.load_assessed_steps(ErpExport(spark, data_dir))
    )


def process_cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean material and labour delays before and after dropping unstarted steps."""
    return production.summarize_cleaning_effect(
        jobs.load_assessed_steps(ErpExport(spark, data_dir))
    )


def process_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and spread of material delay for each process."""
    return production.process_risk_stats(
        jobs.load_assessed_steps(ErpExport(spark, data_dir))
    )


def process_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most delayed, earliest and most punctual processes."""
    return production.risk_segments(process_risk_stats(spark, data_dir))


def volatile_process_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of material delay for the ten most volatile processes."""
    steps = jobs.load_assessed_steps(ErpExport(spark, data_dir))
    delays = steps.select("process_name", "process_status", "material_delay_days")
    return jobs.compute_volatile_box_plots(materialize(delays, "steps"))
