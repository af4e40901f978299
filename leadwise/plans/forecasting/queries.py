"""Queries for the lead-time model's features, training and evaluation.

Each query reads only the ERP exports, so queries that need the model train it first, using
`Boosting.configured()` by default. Training is deterministic, so they all get the same model.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from leadwise.functions.labels import item_segments
from leadwise.model import clusters, features, metrics
from leadwise.model.training import LeadTimeModel
from leadwise.operators import delivery_risk, item_history
from leadwise.operators.purchasing import ORDER_LINE_KEY
from leadwise.plans import datasets
from leadwise.plans.forecasting import jobs
from leadwise.session import run_concurrently
from leadwise.settings import Boosting
from leadwise.sources.erp import ErpExport
from leadwise.sources.scratch import materialize
from leadwise.sources.store import Store

RETRAINING_CUTOFFS = (date(2025, 1, 1), date(2025, 7, 1), date(2026, 1, 1))

_LAG_COLUMNS = ["row_id", "item_id", "order_date", "lead_days"]


def _build_training_store(
    spark: SparkSession, data_dir: str, extras: bool = False
) -> Store:
    store = Store.temporary(spark)
    jobs.build_training_set(
        datasets.history(ErpExport(spark, data_dir)), store, extras=extras
    )
    return store


def train_from_exports(erp: ErpExport, store: Store, boosting: Boosting | None) -> None:
    """Train the model and save it to `store`, along with the item lookup required for scoring."""
    receipts = datasets.history(erp)

    def train() -> None:
        jobs.build_training_set(receipts, store, extras=False)
        jobs.train_model(store, boosting or Boosting.configured(), evaluate=False)

    run_concurrently(
        erp.spark, [train, lambda: jobs.build_item_lookup(receipts, erp, store)]
    )


def _load_lagged_averages(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    columns = [*_LAG_COLUMNS, *extra_columns]
    receipts = datasets.clean(ErpExport(spark, data_dir), *columns)
    return item_history.with_lagged_averages(receipts.select(columns))


def item_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring lookup table, with one row of delivery history features per item."""
    erp = ErpExport(spark, data_dir)
    return jobs.build_item_lookup(datasets.history(erp), erp, Store.temporary(spark))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled features of each open order line, zero-filled for unseen items."""
    erp = ErpExport(spark, data_dir)
    receipts = datasets.history(erp, *_LAG_COLUMNS, "order_qty", "promised_days")
    open_lines = datasets.load_open_lines(erp).fillna({"order_qty": 0.0})
    return item_history.with_lookup_features(
        open_lines, item_history.build_scoring_features(receipts)
    ).select(
        *ORDER_LINE_KEY,
        "item_id",
        "name_spec",
        "order_qty",
        "has_history",
        *item_history.LOOKUP_FEATURES,
    )


def receipt_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned receipt with the delay and lead-time statistics for its item name."""
    erp = ErpExport(spark, data_dir)
    receipts = datasets.clean(erp, "row_id", "order_qty", "lead_days", "promised_days")
    return item_history.with_name_history(
        receipts, delivery_risk.item_delay_stats(receipts)
    ).select(
        "row_id",
        "item_name",
        "order_qty",
        "promised_log",
        *item_history.NAME_HISTORY_COLUMNS,
    )


def lagged_lead_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned receipt with the mean of its item's previous 3 and 5 lead times."""
    return _load_lagged_averages(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the cleaned receipts to a reproducible random 80/20 train/test split."""
    receipts = datasets.clean(ErpExport(spark, data_dir), "row_id", "item_id")
    return features.with_split(receipts.select("row_id", "item_id"))


def item_code_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned receipt's item as prefix flags and hash buckets, without a vocabulary."""
    receipts = datasets.clean(ErpExport(spark, data_dir), "row_id", "item_id", "spec")
    return features.with_item_code_features(features.with_name_spec(receipts)).select(
        "row_id",
        "item_id",
        *features.PREFIX_FLAGS,
        array(*item_segments(col("item_id"))).alias("segments"),
        "name_spec",
        "id_bucket",
        array(*features.SEGMENT_BUCKETS).alias("segment_buckets"),
        "name_spec_bucket",
    )


def power_transform_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit power transforms to reduce the skewness of order quantity and lead time."""
    erp = ErpExport(spark, data_dir)
    receipts = datasets.clean(
        erp, "order_qty", "lead_days", "order_date", "receipt_date"
    )
    return jobs.fit_transforms(receipts, Store.temporary(spark))


def power_transform_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-transform quantity and lead time, and inverse-transform lead time back to days."""
    erp = ErpExport(spark, data_dir)
    store = Store.temporary(spark)
    receipts = datasets.clean(
        erp, "row_id", "order_qty", "lead_days", "order_date", "receipt_date"
    )
    jobs.fit_transforms(receipts, store)
    return jobs.apply_transforms(receipts, store)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the moving average, promised lead time and item name history features."""
    columns = [*_LAG_COLUMNS, "order_qty", "promised_days"]
    receipts = datasets.clean(ErpExport(spark, data_dir), *columns)
    lagged, delay_stats = run_concurrently(
        spark,
        [
            lambda: item_history.with_lagged_averages(receipts),
            lambda: materialize(
                delivery_risk.item_delay_stats(receipts), "name-history"
            ),
        ],
    )
    feature_columns = [
        *item_history.MOVING_AVERAGE_WINDOWS,
        "promised_log",
        *item_history.NAME_HISTORY_COLUMNS,
    ]
    unscaled = item_history.with_name_history(lagged, delay_stats)
    scaled = jobs.standardize(unscaled, feature_columns, Store.temporary(spark))
    return scaled.select("row_id", *[f"z_{name}" for name in feature_columns])


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lead-time model's train and test sets with sparse feature vectors."""
    receipts = datasets.history(ErpExport(spark, data_dir))
    training_set = jobs.build_training_set(receipts, Store.temporary(spark))
    return training_set.select(
        "row_id",
        "split",
        "lead_days",
        "promised_days",
        "label",
        *features.VECTOR_COLUMNS,
    )


def lead_time_model_train(
    spark: SparkSession, data_dir: str, boosting: Boosting | None = None
) -> DataFrame:
    """Train, evaluate and save the model, and return its prediction for each cleaned receipt."""
    store = _build_training_store(spark, data_dir)
    model = jobs.train_model(store, boosting or Boosting.configured())
    return store.read("model_predictions").select(
        "row_id",
        "item_id",
        "split",
        col("lead_days").alias("actual_days"),
        "promised_days",
        "predicted_days",
        lit(model.rounds).alias("rounds"),
    )


def saved_model_recall(
    spark: SparkSession, data_dir: str, boosting: Boosting | None = None
) -> DataFrame:
    """Measure the reloaded model's recall for late, off-schedule and on-time deliveries."""
    store = _build_training_store(spark, data_dir)
    jobs.train_model(store, boosting or Boosting.configured(), evaluate=False)
    return jobs.measure_recall(ErpExport(spark, data_dir), store)


def feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting | None = None
) -> DataFrame:
    """Rank the model's named features by their share of the total error reduction."""
    store = _build_training_store(spark, data_dir)
    model = jobs.train_model(store, boosting or Boosting.configured(), evaluate=False)
    return jobs.compute_feature_importance(model, store)


def model_error_map(
    spark: SparkSession, data_dir: str, boosting: Boosting | None = None
) -> DataFrame:
    """Summarize the model's test errors for short, medium and long predicted lead times."""
    train_df, test_df, feature_space = jobs.load_training_sets(
        _build_training_store(spark, data_dir)
    )
    predictions = LeadTimeModel.fit(
        train_df, feature_space, boosting or Boosting.configured()
    ).predict(test_df)
    return metrics.summarize_errors_by_band(
        metrics.compute_row_errors(predictions, "lead_days", "predicted_days")
    )


def quantity_what_if(
    spark: SparkSession,
    data_dir: str,
    factors: Sequence[int] = jobs.QUANTITY_FACTORS,
    boosting: Boosting | None = None,
) -> DataFrame:
    """Predict each item's lead time at multiples of its typical order quantity."""
    store = Store.temporary(spark)
    train_from_exports(ErpExport(spark, data_dir), store, boosting)
    return jobs.predict_by_quantity(store, factors)


def model_comparison(
    spark: SparkSession, data_dir: str, boosting: Boosting | None = None
) -> DataFrame:
    """Compare boosted trees with random forest, ridge and constant baselines on the test set."""
    return jobs.compare_models(
        _build_training_store(spark, data_dir), boosting or Boosting.configured()
    )


def repeated_kfold(
    spark: SparkSession, data_dir: str, boosting: Boosting | None = None
) -> DataFrame:
    """Return the model's per-fold error from five-fold cross-validation repeated three times."""
    return jobs.cross_validate(
        _build_training_store(spark, data_dir, extras=True),
        boosting or Boosting.configured(),
    )


def feature_group_ablation(
    spark: SparkSession, data_dir: str, boosting: Boosting | None = None
) -> DataFrame:
    """Measure each feature group's contribution by retraining the model without it."""
    return jobs.ablate_groups(
        _build_training_store(spark, data_dir), boosting or Boosting.configured()
    )


def delay_outlier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items by their delivery features and flag the outliers.

    Outlier receipts are not filtered out first, because they are what identifies an outlier item.
    """
    delivery_features = clusters.compute_delivery_features(
        datasets.load_eligible_receipts(ErpExport(spark, data_dir))
    )
    return clusters.cluster_items(materialize(delivery_features, "traits"))


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the baselines: promised lead time and two moving averages."""
    forecasts = {"promise": "promised_days", "ma3": "ma3", "ma5": "ma5"}
    lagged = _load_lagged_averages(spark, data_dir, "promised_days")
    return metrics.compare_forecasts(lagged, "lead_days", forecasts)


def baseline_delivery_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the moving average's delivery recall, with and without a one-day grace period."""
    lagged = _load_lagged_averages(spark, data_dir, "promised_days")
    return metrics.delivery_recall(lagged, "lead_days", "ma5", grace_days=(0, 1)).drop(
        "row_count"
    )


def baseline_error_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the moving average baseline's errors for short, medium and long forecasts."""
    return jobs.write_baseline_errors(
        _load_lagged_averages(spark, data_dir), Store.temporary(spark)
    )
