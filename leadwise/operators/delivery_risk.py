"""Delivery delay and variability metrics for the purchasing dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    hypot,
    lit,
    stddev_samp,
    when,
)

from leadwise.operators.quantiles import (
    QUARTILES,
    box_plot_stats,
    day_quantiles,
    value_counts,
)
from leadwise.operators.summaries import (
    TopNSpec,
    round_for_comparison,
    build_top_n_lists,
    shares,
)

# An item is classified as late or early if its absolute mean delay exceeds this many days.
PUNCTUAL_TOLERANCE_DAYS = 1

STATUSES = ("late", "early", "on_time")
BOX_PLOT_LISTS = ("risk_late", "risk_early", "volatile")


def _day_stats(measure: str) -> list[Column]:
    """Return mean, sample standard deviation, min and max aggregates for `<measure>_days`."""
    days_col = f"{measure}_days"
    return [
        avg(days_col).alias(f"{measure}_mean"),
        stddev_samp(days_col).alias(f"{measure}_std"),
        F.min(days_col).alias(f"{measure}_min"),
        F.max(days_col).alias(f"{measure}_max"),
    ]


def origin_distance() -> Column:
    """Return the Euclidean distance of (`delay_mean`, `delay_std`) from (0, 0), always on time."""
    return hypot("delay_mean", "delay_std").alias("origin_dist")


def item_delay_stats(clean_receipts: DataFrame) -> DataFrame:
    """Compute delay statistics, lead-time statistics and risk scores per item name."""
    stats = clean_receipts.groupBy("item_name").agg(
        count("*").alias("receipt_count"),
        *_day_stats("delay"),
        expr("coalesce(sum(order_qty), 0) AS amount"),
        *_day_stats("lead"),
        F.sum("delay_days").alias("total_days"),
    )
    return stats.select(
        *[name for name in stats.columns if name != "total_days"],
        expr("coalesce(try_divide(lead_std, lead_mean), 0) AS lead_cv"),
        origin_distance(),
        expr("delay_mean + delay_std AS score"),
        "total_days",
    )


def risk_lists(stats: DataFrame) -> DataFrame:
    """Build top-N lists of item names by mean delay, risk, volatility and total delay."""
    mean_delay = round_for_comparison("delay_mean")
    specs = [
        TopNSpec("late_mean", "delay_mean", 15, mean_delay > 0),
        TopNSpec("highest_mean", "delay_mean", 15),
        TopNSpec("risk", "origin_dist", 15),
        TopNSpec("risk_late", "origin_dist", 10, mean_delay > PUNCTUAL_TOLERANCE_DAYS),
        TopNSpec(
            "risk_early", "origin_dist", 10, mean_delay < -PUNCTUAL_TOLERANCE_DAYS
        ),
        TopNSpec("volatile", "delay_std", 15),
        TopNSpec("late_total", "total_days", 15, mean_delay > 0),
        TopNSpec("early_total", "total_days", 15, mean_delay <= 0, lowest_first=True),
    ]
    ranked = build_top_n_lists(stats, specs, tie_break="item_name")
    return ranked.select("list_name", "place", "item_name", "metric", "receipt_count")


def delay_histogram(clean_receipts: DataFrame) -> DataFrame:
    """Count receipts for each distinct `delay_days` value."""
    return clean_receipts.groupBy("delay_days").agg(count("*").alias("receipt_count"))


def delivery_status() -> Column:
    """Map the sign of `delay_days` to one of `STATUSES`."""
    late, early, on_time = STATUSES
    delay = col("delay_days")
    return when(delay > 0, late).when(delay < 0, early).otherwise(on_time)


def delivery_status_share(
    clean_receipts: DataFrame, removed_receipts: DataFrame, year: int
) -> DataFrame:
    """Compute delivery status shares before statistical cleaning, after it, and in `year`."""
    receipts = clean_receipts.selectExpr(
        "delay_days", "document_date", "true AS is_clean"
    ).unionByName(
        removed_receipts.selectExpr("delay_days", "false AS is_clean"),
        allowMissingColumns=True,
    )
    populations = {
        "before": lit(True),
        "after": col("is_clean"),
        f"after_{year}": col("is_clean") & (F.year("document_date") == year),
    }
    classified = receipts.withColumn("delivery_status", delivery_status())
    return shares(classified, populations, "delivery_status", "receipt_count")


def item_delay_boxes(clean_receipts: DataFrame, top_n_lists: DataFrame) -> DataFrame:
    """Compute delay box-plot statistics for item names in the `BOX_PLOT_LISTS` of `risk_lists`."""
    # Safe to broadcast: the three lists total at most 35 rows.
    top_items = broadcast(
        top_n_lists.filter(col("list_name").isin(*BOX_PLOT_LISTS)).select(
            "list_name", "place", "item_name"
        )
    )
    counts = value_counts(
        clean_receipts.join(top_items, "item_name", "semi"), "item_name", "delay_days"
    )
    box_stats = box_plot_stats(
        counts, day_quantiles(counts, "item_name", QUARTILES), "item_name"
    )
    return box_stats.join(top_items, "item_name").select(
        "list_name", "place", *box_stats.columns
    )
