"""Evaluation metrics for lead-time forecasts from a model or a rule-based baseline."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, greatest, lit, when

from leadwise.operators.summaries import aggregate_summaries

OUTCOMES = ("late", "not_on_time", "on_time")

# Forecasts are short up to SHORT_DAYS, medium up to MEDIUM_DAYS, and long beyond that.
FORECAST_BANDS = ("short", "medium", "long")
SHORT_DAYS, MEDIUM_DAYS = 3, 10


def error_metrics(actual_col: str, forecast_col: str, *names: str) -> dict[str, Column]:
    """Return aggregate expressions for the named error metrics, or for all if none are named.

    The adjusted MAPE, in percent, treats actual values under one day as one day; `wape` and
    `smape` are fractions. A metric is null if there are no rows or its denominator is 0.
    """
    abs_error = f"abs(double({actual_col}) - {forecast_col})"
    abs_actual = f"abs(double({actual_col}))"
    metrics = {
        "rmse": f"sqrt(avg({abs_error} * {abs_error}))",
        "mae": f"avg({abs_error})",
        "r2": f"1 - try_divide(avg({abs_error} * {abs_error}), var_pop({actual_col}))",
        "adjusted_mape": f"100 * avg({abs_error} / greatest({abs_actual}, 1))",
        "wape": f"try_divide(sum({abs_error}), sum({abs_actual}))",
        "smape": f"avg(coalesce(try_divide({abs_error}, ({abs_actual} + abs({forecast_col})) / 2), 0))",
    }
    return {name: expr(metrics[name]) for name in names or metrics}


def recall_metrics(
    actual_col: str, forecast_col: str, outcome: str, grace_days: int
) -> dict[str, Column]:
    """Return aggregate expressions for an outcome's actual count, true positives and recall.

    A delivery is on time from `promised_days` through `promised_days + grace_days`, and late after
    that.
    """

    def has_outcome(days_col: str) -> str:
        deadline = f"promised_days + {grace_days}"
        on_time = f"{days_col} >= promised_days AND {days_col} <= {deadline}"
        conditions = {"late": f"{days_col} > {deadline}", "on_time": on_time}
        return {**conditions, "not_on_time": f"NOT ({on_time})"}[outcome]

    actual_positives = f"count_if({has_outcome(actual_col)})"
    true_positives = (
        f"count_if({has_outcome(actual_col)} AND {has_outcome(forecast_col)})"
    )
    return {
        "actual_count": expr(actual_positives),
        "hit_count": expr(true_positives),
        "recall": expr(f"try_divide({true_positives}, {actual_positives})"),
    }


def compare_forecasts(
    df: DataFrame, actual_col: str, forecast_cols: Mapping[str, str]
) -> DataFrame:
    """Return one row of `error_metrics` per predictor; `forecast_cols` maps predictor to column."""
    return aggregate_summaries(
        df,
        (
            {
                "predictor": name,
                "row_count": count("*"),
                **error_metrics(actual_col, forecast_col),
            }
            for name, forecast_col in forecast_cols.items()
        ),
    )


def delivery_recall(
    df: DataFrame, actual_col: str, forecast_col: str, grace_days: Iterable[int]
) -> DataFrame:
    """Return one row of `recall_metrics` and `row_count` per grace period and outcome."""
    return aggregate_summaries(
        df,
        (
            {
                "grace_days": grace_period,
                "outcome": outcome,
                "row_count": count("*"),
                **recall_metrics(actual_col, forecast_col, outcome, grace_period),
            }
            for grace_period in grace_days
            for outcome in OUTCOMES
        ),
    )


def build_scorecard(predictions_df: DataFrame, **tags: str) -> DataFrame:
    """Summarise a model's test predictions in one row, with `tags` as the leading columns.

    Errors are reported on the label scale and in days. Recall is computed with no grace period.
    """
    label_metrics = error_metrics("label", "prediction", "rmse", "mae", "r2")
    day_cols = ("lead_days", "predicted_days")
    summary = {
        **tags,
        "test_rows": count("*"),
        **{f"label_{name}": metric for name, metric in label_metrics.items()},
        **error_metrics(*day_cols, "rmse", "mae", "r2", "adjusted_mape"),
        **{
            f"{name}_recall": recall_metrics(*day_cols, name, 0)["recall"]
            for name in OUTCOMES
        },
    }
    return aggregate_summaries(predictions_df, [summary])


def compute_row_errors(df: DataFrame, actual_col: str, forecast_col: str) -> DataFrame:
    """Compute each row's forecast band and error, which is positive for an underestimate."""
    short, medium, long = FORECAST_BANDS
    predicted = col(forecast_col)
    error = col(actual_col) - predicted
    band = when(predicted <= SHORT_DAYS, short).when(predicted <= MEDIUM_DAYS, medium)
    return df.select(
        "row_id",
        col(actual_col).alias("actual_days"),
        predicted.alias("predicted_days"),
        band.otherwise(long).alias("band"),
        error.alias("error"),
        F.abs(error).alias("abs_error"),
        (100 * F.abs(error) / greatest(F.abs(actual_col), lit(1))).alias(
            "percent_error"
        ),
        when(error > 0, error).alias("underestimate"),
    )


def summarize_errors_by_band(errors_df: DataFrame) -> DataFrame:
    """Average the errors from `compute_row_errors` by band, including empty bands."""

    def band_mean(column: str, band: str) -> Column:
        return avg(when(col("band") == band, col(column)))

    return aggregate_summaries(
        errors_df,
        (
            {
                "band": band,
                "row_count": count_if(col("band") == band),
                "mae": band_mean("abs_error", band),
                "mape": band_mean("percent_error", band),
                "mean_underestimate": band_mean("underestimate", band),
            }
            for band in FORECAST_BANDS
        ),
    )
