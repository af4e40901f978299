"""Jobs that prepare training data, train the lead-time model and evaluate it."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadwise.errors import TABLE_ERRORS
from leadwise.functions.labels import item_prefix
from leadwise.model import experiments, explain, features, metrics
from leadwise.model.features import FeatureSpace
from leadwise.model.power import (
    PowerTransform,
    describe_transforms,
    fit_power_transforms,
)
from leadwise.model.scaling import Scaler
from leadwise.model.training import LeadTimeModel, ModelLeadTimes
from leadwise.operators import item_history, purchasing
from leadwise.operators.lead_times import predict_lead_times_by_quantity
from leadwise.plans import datasets
from leadwise.session import run_concurrently
from leadwise.settings import Boosting, CleaningRules
from leadwise.sources.erp import ErpExport
from leadwise.sources.scratch import materialize
from leadwise.sources.store import Store

log = logging.getLogger(__name__)

MODEL_NAME = "lead_time_model"
LOOKUP_TABLE = "item_feature_lookup"
PREVIEW_ROWS = 100
QUANTITY_FACTORS = (1, 2, 5, 10)


def fit_transforms(clean_receipts: DataFrame, store: Store) -> DataFrame:
    """Fit the power transforms on the given clean receipts and save them as `power_transforms`."""
    transforms = fit_power_transforms(clean_receipts, features.power_variables())
    store.write_json(
        "power_transforms",
        {name: asdict(transform) for name, transform in transforms.items()},
    )
    return describe_transforms(store.spark, transforms)


def apply_transforms(clean_receipts: DataFrame, store: Store) -> DataFrame:
    """Apply the saved `power_transforms` to quantity and lead time, then invert the latter."""
    transforms = {
        name: PowerTransform(**params)
        for name, params in store.read_json("power_transforms").items()
    }
    lead_transform = transforms["lead_days"]
    transformed = clean_receipts.select(
        "row_id",
        features.power_variables()["order_qty"].alias("order_qty"),
        "lead_days",
        features.transformed_quantity(transforms).alias("qty_transformed"),
        lead_transform.apply(col("lead_days")).alias("lead_transformed"),
    )
    restored = F.round(lead_transform.invert(col("lead_transformed")), 4)
    return transformed.withColumn("lead_restored", restored)


def standardize(
    df: DataFrame,
    input_cols: Sequence[str],
    store: Store,
    fit_condition: Column | None = None,
) -> DataFrame:
    """Add `z_<input>` z-score columns, and save the means and standard deviations as `scaler`.

    The scaler is fitted on the rows matching `fit_condition`, or on all rows by default.
    """
    scaler = Scaler.fit(
        df if fit_condition is None else df.filter(fit_condition), input_cols
    )
    store.write_json("scaler", asdict(scaler))
    return df.withColumns({f"z_{name}": scaler.scale(name) for name in input_cols})


def build_training_set(
    clean_receipts: DataFrame,
    store: Store,
    feature_groups: Collection[str] = features.DEFAULT_GROUPS,
    extras: bool = True,
) -> DataFrame:
    """Write `training_set`, partitioned by split, and its fitted `feature_space`.

    With `extras`, also write `full_set`, scaled over all rows for cross-validation, and a
    `training_preview` of unscaled inputs for manual inspection.
    """
    feature_space, inputs = features.fit_feature_space(
        features.with_split(clean_receipts), feature_groups
    )
    write_tasks = [
        lambda: store.write(
            "training_set", feature_space.labelled(inputs), partition_by=["split"]
        )
    ]
    if extras:
        preview = inputs.filter("split = 'train'").orderBy("row_id").limit(PREVIEW_ROWS)
        write_tasks += [
            lambda: store.write(
                "full_set", feature_space.scaled_over(inputs).labelled(inputs)
            ),
            lambda: store.write_csv("training_preview", preview),
        ]
    training_set, *_ = run_concurrently(store.spark, write_tasks)
    store.write_json("feature_space", feature_space.to_dict())
    return training_set


def load_training_sets(store: Store) -> tuple[DataFrame, DataFrame, FeatureSpace]:
    """Load the train split, test split and feature space written by `build_training_set`."""
    store.require("training_set", "feature_space")
    training_set = store.read("training_set")
    feature_space = FeatureSpace.from_dict(store.read_json("feature_space"))
    return (
        training_set.filter("split = 'train'"),
        training_set.filter("split = 'test'"),
        feature_space,
    )


def train_model(
    store: Store, boosting: Boosting = Boosting(), evaluate: bool = True
) -> LeadTimeModel:
    """Train on the saved training set and save the model with its transformations.

    If the train split is empty, nothing is saved and any previous model version remains current.
    """
    train, _, feature_space = load_training_sets(store)
    model = LeadTimeModel.fit(train, feature_space, boosting)
    if model.rounds:
        with store.new_version(MODEL_NAME) as model_dir:
            model.save(model_dir)
    else:
        log.warning("there are no clean receipts to train on; no model is saved")
    if evaluate:
        evaluate_model(model, store)
    return model


def compute_feature_importance(model: LeadTimeModel, store: Store) -> DataFrame:
    """Compute feature importance for the model that was just saved."""
    train = store.read("training_set").filter("split = 'train'")
    return explain.feature_importance(
        model, next(store.versions(MODEL_NAME), None), train
    )


def evaluate_model(model: LeadTimeModel, store: Store) -> None:
    """Write the saved model's predictions, test errors, feature importance and learning curve."""
    train, test, _ = load_training_sets(store)

    def write_predictions_and_metrics() -> None:
        predictions = model.predict(store.read("training_set")).drop(
            *features.VECTOR_COLUMNS
        )
        test_predictions = store.write("model_predictions", predictions).filter(
            "split = 'test'"
        )
        row_errors = metrics.compute_row_errors(
            test_predictions, "lead_days", "predicted_days"
        )
        store.write_all(
            {
                "model_metrics": metrics.build_scorecard(test_predictions),
                "model_error_detail": row_errors,
                "model_error_bands": metrics.summarize_errors_by_band(row_errors),
            }
        )

    report_tasks = [
        write_predictions_and_metrics,
        lambda: store.write(
            "feature_importance", compute_feature_importance(model, store)
        ),
        lambda: store.write(
            "learning_curve", explain.learning_curve(model, train, test)
        ),
    ]
    run_concurrently(store.spark, report_tasks)


def _has_empty_training_set(store: Store) -> bool:
    return (
        not store.has(MODEL_NAME)
        and store.has("training_set")
        and load_training_sets(store)[0].isEmpty()
    )


def load_saved_model(store: Store) -> LeadTimeModel:
    """Load the latest fully saved model.

    If no model was saved and the train split is empty, return a model with no trees.
    """
    if _has_empty_training_set(store):
        train, _, feature_space = load_training_sets(store)
        return LeadTimeModel.fit(train, feature_space)
    return LeadTimeModel.load(store.current(MODEL_NAME))


def load_saved_lead_times(store: Store) -> ModelLeadTimes:
    """Build a lead-time predictor from the saved model and item lookup table."""
    if not _has_empty_training_set(store):
        store.require(MODEL_NAME, LOOKUP_TABLE)
    return ModelLeadTimes(load_saved_model(store), store.read(LOOKUP_TABLE))


def measure_recall(
    erp: ErpExport,
    store: Store,
    grace_days: int = 1,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Write `saved_model_recall`: the saved model's recall of delivery outcomes on the test split.

    Only purchased items are included. If the item master is unreadable, filter by item prefix.
    """
    model = load_saved_model(store)
    test = store.read("training_set").filter("split = 'test'")
    try:
        # Materialize to force a read, since file corruption only surfaces when rows are scanned.
        purchased = materialize(
            datasets.purchased(erp, rules).select("item_id"), "purchased"
        )
        test = purchasing.filter_purchased_items(test, purchased)
    except TABLE_ERRORS as exc:
        log.warning("going by item prefix, as the item master is unreadable: %s", exc)
        test = test.filter(item_prefix(col("item_id"), rules.prefixes).isNotNull())
    predictions = model.predict(test)
    recall = metrics.delivery_recall(
        predictions, "lead_days", "predicted_days", [grace_days]
    )
    return store.write(
        "saved_model_recall",
        recall.drop("grace_days").withColumnRenamed("row_count", "test_rows"),
    )


def build_item_lookup(
    clean_receipts: DataFrame,
    erp: ErpExport,
    store: Store,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Write the feature lookup table used by all predictions, for currently purchased items."""
    purchased = datasets.purchased(erp, rules)
    return store.write(
        LOOKUP_TABLE,
        purchasing.filter_purchased_items(
            item_history.compute_item_lookup(clean_receipts), purchased
        ),
    )


def predict_by_quantity(
    store: Store, factors: Sequence[int] = QUANTITY_FACTORS
) -> DataFrame:
    """Write `quantity_what_if`: lead times at multiples of each item's typical order quantity."""
    lead_times = load_saved_lead_times(store)
    return store.write(
        "quantity_what_if",
        predict_lead_times_by_quantity(lead_times.lookup, lead_times, factors),
    )


def compare_models(store: Store, boosting: Boosting = Boosting()) -> DataFrame:
    """Write each candidate model's test predictions, and `model_comparison` with a row for each."""
    candidates = experiments.fit_contenders(*load_training_sets(store), boosting)
    columns = [
        "row_id",
        "lead_days",
        "promised_days",
        "label",
        "prediction",
        "predicted_days",
    ]
    saved_predictions = store.write_all(
        {
            f"{candidate.name}_predictions": candidate.predicted.select(columns)
            for candidate in candidates
        }
    )
    scorecards = [
        metrics.build_scorecard(
            predictions, model_name=candidate.name, description=candidate.description
        )
        for candidate, predictions in zip(
            candidates, saved_predictions.values(), strict=True
        )
    ]
    return store.write("model_comparison", reduce(DataFrame.unionByName, scorecards))


def cross_validate(store: Store, boosting: Boosting = Boosting()) -> DataFrame:
    """Cross-validate on the saved `full_set`; write `repeated_kfold` and `repeated_kfold_summary`."""
    store.require("full_set", "feature_space")
    feature_space = FeatureSpace.from_dict(store.read_json("feature_space"))
    fold_metrics = experiments.cross_validate(
        store.read("full_set"), feature_space, boosting
    )
    summary = experiments.summarize_folds(fold_metrics)
    saved_tables = store.write_all(
        {"repeated_kfold": fold_metrics, "repeated_kfold_summary": summary}
    )
    return saved_tables["repeated_kfold"]


def ablate_groups(store: Store, boosting: Boosting = Boosting()) -> DataFrame:
    """Write `feature_group_ablation`: the test error with each saved feature group left out."""
    ablation_results = experiments.ablate_groups(*load_training_sets(store), boosting)
    return store.write("feature_group_ablation", ablation_results)


def search_settings(
    clean_receipts: DataFrame, store: Store, candidates: Sequence[Boosting]
) -> DataFrame:
    """Write `hyperparameter_search`: the candidates ranked using only the train split."""
    train = features.with_split(clean_receipts).filter("split = 'train'")
    return store.write(
        "hyperparameter_search", experiments.search_settings(train, candidates)
    )


def write_baseline_errors(lagged_receipts: DataFrame, store: Store) -> DataFrame:
    """Write the five-receipt moving average baseline's error per receipt and per forecast band."""
    row_errors = store.write(
        "baseline_error_detail",
        metrics.compute_row_errors(lagged_receipts, "lead_days", "ma5"),
    )
    return store.write(
        "baseline_error_map", metrics.summarize_errors_by_band(row_errors)
    )
