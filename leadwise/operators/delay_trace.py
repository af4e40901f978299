"""Tracing late production starts back to the overdue deliveries that may have caused them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_sub,
    explode,
    floor,
    isnotnull,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from leadwise.operators.joins import join_many_to_many, join_on
from leadwise.sources.scratch import materialize

START_KEY = ["work_order", "planned_start", "actual_start"]

# Bucket width for the range join between planned start dates and overdue intervals.
DATE_BUCKET_DAYS = 16


def late_starts(attributed_df: DataFrame) -> DataFrame:
    """Return the distinct work order starts attributed to material delays, with `step_count`."""
    material_delays = attributed_df.filter(
        "is_material_delay AND work_order IS NOT NULL"
    )
    return material_delays.groupBy(START_KEY).agg(count("*").alias("step_count"))


def _date_bucket(date_col: Column | str) -> Column:
    return floor(unix_date(date_col) / DATE_BUCKET_DAYS)


def find_overdue_receipts(item_dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Collect as `arrivals` the receipts overdue at each distinct (`item_id`, `planned_start`).

    This is a range join of dates to intervals. Receipts are pre-aggregated by item and interval,
    and `arrivals` has one count per `receipt_date`. The work per item is therefore bounded by the
    date range rather than the receipt count, and the date buckets spread it across tasks.
    """
    overdue_intervals = (
        facts.filter("receipt_date > due_date")
        .groupBy("item_id", "due_date", "receipt_date")
        .agg(count("*").alias("receipts"))
    )
    date_buckets = sequence(
        _date_bucket("due_date"), _date_bucket(date_sub("receipt_date", 1))
    )
    return (
        overdue_intervals.withColumn("stretch", explode(date_buckets))
        .join(
            item_dates.withColumn("stretch", _date_bucket("planned_start")),
            ["item_id", "stretch"],
        )
        .filter("due_date <= planned_start AND planned_start < receipt_date")
        .groupBy("item_id", "stretch", "planned_start", "receipt_date")
        .agg(F.sum("receipts").alias("receipts"))
        .groupBy("item_id", "stretch", "planned_start")
        .agg(collect_list(struct("receipt_date", "receipts")).alias("arrivals"))
        .drop("stretch")
    )


def trace_material_delays(
    starts: DataFrame, lines: DataFrame, facts: DataFrame
) -> DataFrame:
    """Summarize the material receipts that blocked each row of `late_starts`.

    A blocking receipt was due by the planned start and arrived after it, but by the actual start.
    `lines` maps each `work_order` to its `item_id`s. The last item to arrive is reported, with ties
    broken by the smallest item ID.
    """
    materials = lines.select("work_order", "item_id").distinct()
    requirements = materialize(
        join_many_to_many(materials, starts.select(START_KEY), "work_order"),
        "late-needs",
    )
    join_keys = ["item_id", "planned_start"]
    blocking_arrivals = F.filter(
        "arrivals", lambda arrival: arrival["receipt_date"] <= col("actual_start")
    )
    per_material = (
        join_on(
            requirements,
            find_overdue_receipts(requirements.select(join_keys).distinct(), facts),
            join_keys,
            "left",
        )
        .withColumn("awaited", blocking_arrivals)
        .selectExpr(
            *(*START_KEY, "item_id", "array_max(awaited.receipt_date) AS arrival"),
            "aggregate(awaited.receipts, 0L, (total, count) -> total + count) AS receipts",
        )
    )
    latest_first = when(isnotnull("arrival"), struct(-unix_date("arrival"), "item_id"))
    count_exprs = {
        "material_count": count("*"),
        "late_receipt_count": F.sum("receipts"),
        "late_item_count": count("arrival"),
    }
    per_start = per_material.groupBy(START_KEY).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("arrival").alias("last_arrival"),
        min_by("item_id", latest_first).alias("last_item_id"),
    )
    return starts.join(per_start, START_KEY, "left").fillna(0, list(count_exprs))
