"""Exact per-group quantiles, interpolated at position p * (n - 1), without collecting a group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, floor, lit, percentile, when

from leadwise.operators.joins import join_on
from leadwise.operators.ordered import running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Count each non-null value per group, returning columns `key`, `value` and `frequency`."""
    grouped = df.groupBy(key, col(value_col).alias("value"))
    return grouped.agg(count("*").alias("frequency")).filter("value IS NOT NULL")


def day_quantiles(
    counts: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `row_count` and the named quantiles per key from the `value_counts` of day counts.

    Day counts have low cardinality, bounded by the date range, so a key's values fit in one task.
    """
    probabilities = array(*map(lit, quantiles.values()))
    summary = counts.groupBy(key).agg(
        F.sum("frequency").alias("row_count"),
        percentile("value", probabilities, col("frequency")).alias("quantiles"),
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary.select(key, "row_count", *quantile_cols)


def exact_quantiles(
    counts: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles like `day_quantiles`, for high-cardinality values such as quantities.

    Values are ranked with a distributed running count. An aggregation then selects the two values
    on either side of each quantile position and interpolates between them.
    """
    ranked = running_total(counts, key, ["value"], col("frequency"))
    group_sizes = ranked.groupBy(key).agg(F.sum("frequency").alias("row_count"))

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_total") > position, col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("row_count") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        weight = position - floor(position)
        return when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    quantile_cols = [
        interpolate_quantile(probability).alias(name)
        for name, probability in quantiles.items()
    ]
    return (
        join_on(ranked, group_sizes, key).groupBy(key, "row_count").agg(*quantile_cols)
    )


def tukey_fences(iqr_multiplier: float = 1.5) -> dict[str, Column]:
    """Return Tukey's outlier fences, `low_fence` and `high_fence`, from columns `q1` and `q3`."""
    margin = (col("q3") - col("q1")) * iqr_multiplier
    return {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}


def box_plot_stats(counts: DataFrame, quartiles: DataFrame, key: str) -> DataFrame:
    """Compute box plot statistics per key: quartiles, whiskers and outlier count.

    The whiskers are the minimum and maximum values within the Tukey fences.
    """
    is_inlier = col("value").between(col("low_fence"), col("high_fence"))
    inlier_value = when(is_inlier, col("value").cast("double"))
    return (
        join_on(counts, quartiles.withColumns(tukey_fences()), key)
        .groupBy(key, "row_count", *QUARTILES)
        .agg(
            F.min(inlier_value).alias("low_whisker"),
            F.max(inlier_value).alias("high_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )
