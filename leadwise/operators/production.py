"""Attribute production step delays to material or labour.

Delays are classified in two ways. The computed category comes from the dates: a late start
indicates missing material, and more working days than planned indicate labour. Planners also
report a category and a delay in days manually; the bottleneck dashboard uses the reported values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from leadwise.functions.workdays import PlantCalendar
from leadwise.operators.delivery_risk import origin_distance
from leadwise.operators.quantiles import (
    QUARTILES,
    box_plot_stats,
    exact_quantiles,
    value_counts,
)
from leadwise.operators.summaries import (
    TopNSpec,
    round_for_comparison,
    build_top_n_lists,
    shares,
    aggregate_summaries,
)

# Chinese values used in the planners' spreadsheets: "not started", "done" and "yes".
NOT_STARTED = "未開始"
DONE = "已完成"
YES = "是"

STEP_DATES = ["planned_start", "planned_end", "actual_start", "actual_end"]
STEP_COLUMNS = ("work_order", "process_name", "process_status", *STEP_DATES)

CAUSES = ("material", "labour")
DELAY_CATEGORIES = ("both", "material_only", "labour_only", "none")

# Number of processes the dashboard lists for each cause.
BOTTLENECK_TOP_N = {"material": 10, "labour": 15}


def is_started() -> Column:
    """Return true if the step has a non-null status other than "not started". Never null."""
    return coalesce(col("process_status") != NOT_STARTED, lit(False))


def verdict(is_material_delay: Column, is_labour_delay: Column) -> Column:
    """Map the two delay flags to one of `DELAY_CATEGORIES`, treating null as false."""
    both, material_only, labour_only, none = DELAY_CATEGORIES
    return (
        when(is_material_delay & is_labour_delay, both)
        .when(is_material_delay, material_only)
        .when(is_labour_delay, labour_only)
        .otherwise(none)
    )


def _reported_delay_days(cause: str) -> Column:
    return coalesce(f"{cause}_delay_days", lit(0.0))


def with_step_metrics(steps: DataFrame, calendar: PlantCalendar) -> DataFrame:
    """Add durations and computed delay flags to every step. Supports streaming DataFrames."""
    durations = {"start_delay_days": datediff("actual_start", "planned_start")}
    for prefix in ("planned", "actual"):
        start = col(f"{prefix}_start")
        end = col(f"{prefix}_end")
        durations[f"{prefix}_days"] = datediff(end, start)
        durations[f"{prefix}_workdays"] = calendar.working_days(start, end)
    exceeds_plan = col("actual_workdays") > col("planned_workdays")
    return steps.withColumns(durations).withColumns(
        {
            "is_started": is_started(),
            "is_material_delay": coalesce(col("start_delay_days") > 0, lit(False)),
            "is_labour_delay": col("process_status").eqNullSafe(DONE) & exceeds_plan,
        }
    )


def attribute_delays(
    steps: DataFrame, calendar: PlantCalendar, columns: Sequence[str] = STEP_COLUMNS
) -> DataFrame:
    """Return `columns` for the started steps, with material and labour delay metrics and flags."""
    return with_step_metrics(steps.filter(is_started()), calendar).select(
        *columns,
        "start_delay_days",
        "is_material_delay",
        "planned_workdays",
        "actual_workdays",
        "is_labour_delay",
    )


def step_durations(steps: DataFrame, calendar: PlantCalendar) -> DataFrame:
    """Return the planned and actual durations of all steps, including unstarted ones."""
    return with_step_metrics(steps, calendar).select(
        "work_order",
        "process_name",
        "process_status",
        "planned_start",
        "actual_start",
        "planned_days",
        "actual_days",
        "actual_workdays",
        "is_started",
        "is_material_delay",
    )


def computed_delay_totals(steps: DataFrame, calendar: PlantCalendar) -> DataFrame:
    """Return a single row counting the started steps by their computed delay flags."""
    started, material, labour = map(
        col, ("is_started", "is_material_delay", "is_labour_delay")
    )
    return with_step_metrics(steps, calendar).agg(
        count("*").alias("log_count"),
        count_if(started).alias("started_count"),
        count_if(started & material).alias("material_count"),
        count_if(started & labour).alias("labour_count"),
        count_if(started & material & labour).alias("both_count"),
        count_if(started & ~material & ~labour).alias("none_count"),
    )


def delay_cause_share(steps: DataFrame) -> DataFrame:
    """Compute each reported delay category's share, before and after dropping unstarted steps."""
    cause = verdict(col("material_flag") == YES, col("labour_flag") == YES)
    populations = {"before": lit(True), "after": is_started()}
    return shares(steps.withColumn("cause", cause), populations, "cause", "step_count")


def _cause_summary(cause: str) -> dict[str, Column]:
    delay_days = _reported_delay_days(cause)
    return {
        "cause": lit(cause),
        "count_before": count("*"),
        "mean_before": avg(delay_days),
        "count_after": count_if(is_started()),
        "mean_after": avg(when(is_started(), delay_days)),
    }


def summarize_cleaning_effect(steps: DataFrame) -> DataFrame:
    """Compute the mean reported delay per cause, before and after dropping unstarted steps."""
    return aggregate_summaries(steps, map(_cause_summary, CAUSES))


def find_bottlenecks(steps: DataFrame) -> DataFrame:
    """Return the top processes per cause, ranked by the mean reported delay of started steps."""
    summaries = [
        struct(*[value.alias(name) for name, value in _cause_summary(cause).items()])
        for cause in CAUSES
    ]
    mean_delays = (
        steps.filter("process_name IS NOT NULL")
        .groupBy("process_name")
        .agg(array(*summaries).alias("summaries"))
        .select("process_name", inline("summaries"))
        .filter("count_after > 0")
    )
    specs = [
        TopNSpec(cause, "mean_after", top_n, col("cause") == cause)
        for cause, top_n in BOTTLENECK_TOP_N.items()
    ]
    return build_top_n_lists(mean_delays, specs, tie_break="process_name").selectExpr(
        "cause",
        "place",
        "process_name",
        "mean_after",
        "mean_before",
        "count_after AS started_count",
    )


def _material_delays(steps: DataFrame) -> DataFrame:
    started_steps = steps.filter(is_started() & col("process_name").isNotNull())
    return started_steps.select(
        "process_name", _reported_delay_days("material").alias("days")
    )


def process_risk_stats(steps: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of reported material delay per process.

    Processes with fewer than two started steps are excluded.
    """
    return (
        _material_delays(steps)
        .groupBy("process_name")
        .agg(
            count("*").alias("step_count"),
            avg("days").alias("delay_mean"),
            stddev_samp("days").alias("delay_std"),
        )
        .filter("step_count >= 2")
        .select("*", origin_distance())
    )


def risk_segments(stats: DataFrame) -> DataFrame:
    """Return the most delayed, earliest and most punctual processes on the risk map."""
    mean_delay = round_for_comparison("delay_mean")
    specs = [
        TopNSpec("delayed", "origin_dist", 10, mean_delay > 0),
        TopNSpec("early", "origin_dist", 10, mean_delay <= 0),
        TopNSpec("core", "origin_dist", 5, lowest_first=True),
    ]
    ranked = build_top_n_lists(stats, specs, tie_break="process_name")
    return ranked.selectExpr("list_name AS segment", "place", *stats.columns)


def find_most_volatile_processes(stats: DataFrame) -> DataFrame:
    """Return the ten processes with the highest standard deviation of material delay."""
    ranked = build_top_n_lists(
        stats, [TopNSpec("volatile", "delay_std", 10)], "process_name"
    )
    return ranked.select("place", "process_name", "delay_std")


def process_box_plot_stats(
    steps: DataFrame, volatile_processes: DataFrame
) -> DataFrame:
    """Compute material delay box plot statistics for the `find_most_volatile_processes` result."""
    ranking = broadcast(volatile_processes)
    delays = _material_delays(steps).join(ranking, "process_name", "semi")
    counts = value_counts(delays, "process_name", "days")
    box_stats = box_plot_stats(
        counts, exact_quantiles(counts, "process_name", QUARTILES), "process_name"
    )
    return box_stats.join(ranking, "process_name").select(
        *volatile_processes.columns, *box_stats.columns[1:]
    )
