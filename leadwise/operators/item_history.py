"""Lead-time prediction features derived from each item's receipt history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    log1p,
    min_by,
    row_number,
    struct,
    when,
)

from leadwise.functions.labels import clean_name, name_spec
from leadwise.operators.joins import join_on
from leadwise.operators.ordered import with_preceding_values
from leadwise.operators.purchasing import ITEM_COLUMNS
from leadwise.operators.quantiles import day_quantiles, exact_quantiles, value_counts

RECEIPT_ORDER = ["order_date", "row_id"]

# Clean receipt columns needed to build the lookup table and the model.
HISTORY_COLUMNS = [
    *RECEIPT_ORDER,
    *ITEM_COLUMNS,
    "order_qty",
    "lead_days",
    "promised_days",
]

# Window size, in receipts, of each lead-time moving average.
MOVING_AVERAGE_WINDOWS = {"ma3": 3, "ma5": 5}
MAX_WINDOW_SIZE = max(MOVING_AVERAGE_WINDOWS.values())

LEAD_HISTORY_COLUMNS = [
    "hist_mean",
    "hist_std",
    "hist_count",
    "hist_min",
    "hist_max",
    "hist_amount",
    "hist_cv",
]
LOOKUP_FEATURES = [*MOVING_AVERAGE_WINDOWS, "promised_log", *LEAD_HISTORY_COLUMNS]

NAME_HISTORY_COLUMNS = [
    "receipt_count",
    "delay_mean",
    "delay_std",
    "delay_min",
    "delay_max",
    "amount",
    "lead_mean",
    "lead_std",
    "lead_min",
    "lead_max",
    "lead_cv",
]


def log_days(days_col: str) -> Column:
    """Return ln(1 + days), treating negative and null values as 0."""
    return log1p(greatest(days_col, lit(0)))


def with_lagged_averages(clean_receipts: DataFrame) -> DataFrame:
    """Add `ma3` and `ma5`: mean lead time of the item's previous receipts, or 0 if it has none."""
    lagged = with_preceding_values(
        clean_receipts, "item_id", RECEIPT_ORDER, "lead_days", MAX_WINDOW_SIZE
    )

    def moving_average_sql(window_size: int) -> str:
        terms = [
            f"coalesce(try_element_at(preceding, -{offset + 1}), 0)"
            for offset in range(window_size)
        ]
        return f"coalesce(try_divide({' + '.join(terms)}, least(size(preceding), {window_size})), 0)"

    average_exprs = [
        f"{moving_average_sql(size)} AS {name}"
        for name, size in MOVING_AVERAGE_WINDOWS.items()
    ]
    return lagged.selectExpr(*clean_receipts.columns, *average_exprs)


def get_latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return each item's five latest receipts, ranked by `recency` (1 is the most recent).

    Each task keeps only its local top five per item before the shuffle.
    """
    recency_window = Window.partitionBy("item_id").orderBy(*map(desc, RECEIPT_ORDER))
    ranked = receipts.withColumn("recency", row_number().over(recency_window))
    return ranked.filter(col("recency") <= MAX_WINDOW_SIZE)


def latest_averages() -> list[Column]:
    """Return the `ma3` and `ma5` aggregates for the output of `get_latest_receipts`."""
    return [
        avg(when(col("recency") <= size, col("lead_days"))).alias(name)
        for name, size in MOVING_AVERAGE_WINDOWS.items()
    ]


def lead_history(clean_receipts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute lead-time and quantity statistics (`LEAD_HISTORY_COLUMNS`) and `extra_aggs` per item."""
    history = clean_receipts.groupBy("item_id").agg(
        count("*").alias("hist_count"),
        avg("lead_days").alias("hist_mean"),
        expr("coalesce(stddev_samp(lead_days), 0) AS hist_std"),
        F.min("lead_days").alias("hist_min"),
        F.max("lead_days").alias("hist_max"),
        expr("coalesce(sum(order_qty), 0) AS hist_amount"),
        *extra_aggs,
    )
    return history.selectExpr(
        "*", "coalesce(try_divide(hist_std, hist_mean), hist_std) AS hist_cv"
    )


def _first_non_null(name: str) -> Column:
    return min_by(name, when(col(name).isNotNull(), struct(*RECEIPT_ORDER))).alias(name)


def get_first_values(clean_receipts: DataFrame, *columns: str) -> DataFrame:
    """Return the first non-null value of each column per item, in receipt order."""
    return clean_receipts.groupBy("item_id").agg(*map(_first_non_null, columns))


def compute_median_promised_days(clean_receipts: DataFrame) -> DataFrame:
    """Compute the median supplier-promised lead time per item, in days."""
    counts = value_counts(clean_receipts, "item_id", "promised_days")
    return day_quantiles(counts, "item_id", {"promised_median": 0.5}).drop("row_count")


def build_scoring_features(clean_receipts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `LOOKUP_FEATURES`, `promised_median` and `extra_aggs` per item."""
    averages = (
        get_latest_receipts(clean_receipts).groupBy("item_id").agg(*latest_averages())
    )
    return (
        lead_history(clean_receipts, *extra_aggs)
        .join(averages, "item_id")
        .join(compute_median_promised_days(clean_receipts), "item_id")
        .withColumn("promised_log", log_days("promised_median"))
    )


def compute_item_lookup(clean_receipts: DataFrame) -> DataFrame:
    """Summarize delivery history in one row per item. Scans `clean_receipts` several times."""
    qty_counts = value_counts(
        clean_receipts.fillna({"order_qty": 0.0}), "item_id", "order_qty"
    )
    return (
        build_scoring_features(
            clean_receipts, _first_non_null("item_name"), _first_non_null("spec")
        )
        .join(exact_quantiles(qty_counts, "item_id", {"typical_qty": 0.5}), "item_id")
        .select(
            "item_id",
            "item_name",
            "spec",
            "hist_count",
            "hist_mean",
            "hist_std",
            "hist_min",
            "hist_max",
            "hist_cv",
            "hist_amount",
            "typical_qty",
            "promised_median",
            "promised_log",
            *MOVING_AVERAGE_WINDOWS,
            name_spec(col("item_name"), col("spec"), missing="nan").alias("name_spec"),
        )
    )


def with_lookup_features(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add all prediction features except quantity, defaulting to 0 for items without history.

    Uses the item's median promised lead time, since a future order has no promised date yet.
    """
    features = lookup.select(
        "item_id", lit(True).alias("has_history"), *LOOKUP_FEATURES
    )
    return (
        join_on(orders, features, "item_id", "left")
        .fillna({"has_history": False, **dict.fromkeys(LOOKUP_FEATURES, 0)})
        .withColumn("name_spec", name_spec(clean_name(col("item_name")), col("spec")))
    )


def with_name_history(clean_receipts: DataFrame, stats: DataFrame) -> DataFrame:
    """Add `promised_log` and join `NAME_HISTORY_COLUMNS` by item name, filling nulls with 0."""
    return (
        join_on(
            clean_receipts,
            stats.select("item_name", *NAME_HISTORY_COLUMNS),
            "item_name",
        )
        .fillna(0, ["order_qty", *NAME_HISTORY_COLUMNS])
        .withColumn("promised_log", log_days("promised_days"))
    )
