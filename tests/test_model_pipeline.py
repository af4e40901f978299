"""Tests for the model's `pyspark.ml` pipeline and its cross-fitted target encoding of buckets."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import lit

from leadwise.model import features
from leadwise.model.training import LeadTimeModel, build_lead_time_pipeline
from leadwise.model.vectors import (
    NUM_FOLDS,
    PRIOR_ROWS,
    BucketEncoder,
    double_array_sql,
)
from leadwise.plans import datasets
from leadwise.settings import Boosting
from leadwise.sources.erp import ErpExport
from leadwise.sources.scratch import materialize
from tests.support import collect_sorted_tuples


def test_loaded_pipeline_reproduces_predictions_from_unscaled_inputs(
    spark, store, small_dir
):
    receipts_df = features.with_split(datasets.history(ErpExport(spark, small_dir)))
    feature_space, inputs_df = features.fit_feature_space(receipts_df)
    inputs_df = materialize(inputs_df, "inputs")
    boosting = Boosting(rounds=2)
    train_df = inputs_df.filter("split = 'train'")
    orders_df = inputs_df.drop("split", "lead_days")
    model = LeadTimeModel.fit(feature_space.labelled(train_df), feature_space, boosting)
    expected = collect_sorted_tuples(
        model.predict(feature_space.encode(orders_df)), "row_id", "predicted_days"
    )
    assert len({days for _, days in expected}) > 10

    model.save(model_dir := store.root / "model")
    loaded_model = PipelineModel.load(model_dir.path)
    assert (
        collect_sorted_tuples(
            loaded_model.transform(orders_df), "row_id", "predicted_days"
        )
        == expected
    )

    build_lead_time_pipeline().save(unfitted_path := f"{store.root}/unfitted")
    pipeline = Pipeline.load(unfitted_path)
    refitted_model = pipeline.fit(train_df, {pipeline.getStages()[3].rounds: 2})
    assert (
        collect_sorted_tuples(
            refitted_model.transform(orders_df), "row_id", "predicted_days"
        )
        == expected
    )


def test_training_label_does_not_leak_into_own_feature(spark):
    def encode_bucket(first_label: float) -> tuple[np.ndarray, np.ndarray]:
        """Fit on 60 rows in one bucket and return their encodings as train and as test rows."""
        train_df = spark.range(60).selectExpr(
            *(
                "id AS row_id",
                "'train' AS split",
                f"IF(id = 0, {first_label}D, 1D) AS label",
            ),
            *("array(3) AS feature_indices", "array(1D) AS feature_values"),
        )
        encoder = BucketEncoder(groups=["id_hash"], used=["id_hash"]).fit(train_df)
        return tuple(
            np.array(
                [
                    row.features[0]
                    for row in encoder.transform(df).sort("row_id").collect()
                ]
            )
            for df in (train_df, train_df.withColumn("split", lit("test")))
        )

    (baseline, _), (perturbed, test_encodings) = encode_bucket(1.0), encode_bucket(41.0)
    assert perturbed[0] == baseline[0] and (
        perturbed > baseline
    ).mean() == pytest.approx(1 - 1 / NUM_FOLDS, abs=0.15)
    assert set(test_encodings) == {(41 + 59) / (60 + PRIOR_ROWS)}


def test_full_size_leaf_array_is_constant_folded(spark):
    leaf_values = np.random.default_rng(1).random(
        Boosting.rounds * 2**Boosting.max_depth
    )
    merge_sql = (
        f"(total, leaf) -> total + get({double_array_sql(leaf_values.tolist())}, leaf)"
    )
    df = spark.range(2).selectExpr(
        f"aggregate(array(int(id), 63999), 0D, {merge_sql}) AS credit"
    )
    assert "from_json" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert [row.credit for row in df.collect()] == (
        leaf_values[:2] + leaf_values[-1]
    ).tolist()
