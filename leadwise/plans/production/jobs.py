"""Jobs that analyse the process log of production steps."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, size

from leadwise.functions.workdays import PlantCalendar, RowCalendar
from leadwise.operators import delay_trace, production
from leadwise.operators.joins import join_on
from leadwise.plans import datasets
from leadwise.plans.intake.jobs import load_progress_sheets
from leadwise.session import run_concurrently
from leadwise.settings import CleaningRules
from leadwise.sources.erp import ErpExport
from leadwise.sources.sampling import with_sampled_hot_values
from leadwise.sources.scratch import materialize
from leadwise.sources.store import Store

log = logging.getLogger(__name__)

MANUAL_ENTRY_COLUMNS = [
    "material_flag",
    "labour_flag",
    "material_delay_days",
    "labour_delay_days",
]


def load_dated_steps(erp: ErpExport) -> DataFrame:
    """Load the process log for date-based jobs, treating manually entered columns as optional."""
    return erp.read("process_log", optional=MANUAL_ENTRY_COLUMNS)


def load_assessed_steps(erp: ErpExport) -> DataFrame:
    """Load the process name, status and manually entered columns from the process log."""
    steps = erp.read("process_log", optional=production.STEP_DATES)
    return steps.select("process_name", "process_status", *MANUAL_ENTRY_COLUMNS)


def compute_volatile_box_plots(steps: DataFrame) -> DataFrame:
    """Compute box plot statistics for the most volatile processes. Scans `steps` several times."""
    volatile_processes = production.find_most_volatile_processes(
        production.process_risk_stats(steps)
    )
    return production.process_box_plot_stats(
        steps, materialize(volatile_processes, "volatile-processes")
    )


def attribute_delays(erp: ErpExport, store: Store) -> DataFrame:
    """Write the started steps and their computed delay flags to `process_delay_attribution`."""
    flagged_steps = production.attribute_delays(
        load_dated_steps(erp), datasets.load_calendar(erp)
    )
    written = store.write("process_delay_attribution", flagged_steps, count=True)
    log.info("kept %d started steps", store.row_count("process_delay_attribution"))
    return written


def trace_material_delays(
    erp: ErpExport, store: Store, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Write the overdue deliveries for each material-delayed start to `material_delay_trace`."""
    erp.require(*datasets.ERP_TABLES)
    # Holidays don't affect whether a start is late, so the default calendar is sufficient.
    steps = production.attribute_delays(load_dated_steps(erp), PlantCalendar())
    late_starts = materialize(delay_trace.late_starts(steps), "late-starts")
    late_starts = with_sampled_hot_values(late_starts, ["work_order"])
    purchased_lines = datasets.load_purchased_lines(erp, rules)
    facts = datasets.facts(erp)
    trace = delay_trace.trace_material_delays(late_starts, purchased_lines, facts)
    return store.write("material_delay_trace", trace)


def attribute_uploaded_delays(files: DataFrame, store: Store) -> DataFrame:
    """Write `uploaded_progress_delays` for started steps, using each uploaded file's holidays.

    For files without a holiday sheet, only weekends count as non-working days. These files are
    listed in `progress_without_calendar`.
    """
    steps = load_progress_sheets(files, store)
    calendars = store.read("progress_calendars")
    holidays = coalesce("holidays", array())
    steps_with_holidays = join_on(steps, calendars, "file_id", "left").withColumns(
        {"holidays": holidays, "holiday_count": size(holidays)}
    )
    columns = [*steps.columns, "holiday_count"]
    flagged_steps = production.attribute_delays(
        steps_with_holidays, RowCalendar("holidays"), columns
    )
    files_without_calendar = (
        steps.select("file_id").distinct().join(calendars, "file_id", "anti")
    )
    written = store.write_all(
        {
            "uploaded_progress_delays": flagged_steps,
            "progress_without_calendar": files.select("file_id", "file_name").join(
                files_without_calendar, "file_id"
            ),
        },
        count=True,
    )
    row_counts = map(store.row_count, written)
    log.info("kept %d started steps; %d files have no holiday sheet", *row_counts)
    return written["uploaded_progress_delays"]


def measure_durations(erp: ErpExport, store: Store) -> DataFrame:
    """Write `process_durations` for all steps and `started_process_durations` for started steps."""
    durations = production.step_durations(
        load_dated_steps(erp), datasets.load_calendar(erp)
    )
    written = store.write("process_durations", durations)
    store.write("started_process_durations", written.filter("is_started"))
    return written


def report_bottlenecks(erp: ErpExport, store: Store) -> DataFrame:
    """Write the production dashboard tables: bottlenecks, causes, risk segments and box plots."""
    steps = materialize(load_assessed_steps(erp), "steps")
    tables = {
        "process_bottleneck_report": production.find_bottlenecks(steps),
        "delay_cause_share": production.delay_cause_share(steps),
        "process_cleaning_effect": production.summarize_cleaning_effect(steps),
        "process_risk_segments": production.risk_segments(
            production.process_risk_stats(steps)
        ),
    }
    written, _ = run_concurrently(
        erp.spark,
        [
            lambda: store.write_all(tables),
            lambda: store.write(
                "volatile_process_boxes", compute_volatile_box_plots(steps)
            ),
        ],
    )
    return written["process_bottleneck_report"]
