"""Test that the histogram booster builds the same trees as MLlib with a much smaller cache."""

import re
from dataclasses import asdict

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array, col, expr

from leadwise.errors import InputError
from leadwise.model import boosting, training
from leadwise.settings import Boosting

SETTINGS = Boosting(rounds=3, max_depth=4)


def make_noisy_rows(spark, count: int):
    """Generate training data with constant, continuous, discrete, sparse and duplicate features."""
    noise = [f"pmod(xxhash64(id, {seed}), 100000) / 50000D - 1" for seed in range(3)]
    feature_exprs = [
        "1D",
        noise[0],
        "id % 7 - 3D",
        f"IF(id % 9 = 0, {noise[1]}, 0D)",
        noise[0],
    ]
    return spark.range(count).select(
        col("id").alias("row_id"),
        expr(
            f"sin(3 * ({noise[0]})) + id % 7 / 5 + {feature_exprs[3]} + {noise[2]} AS label"
        ),
        array_to_vector(array(*map(expr, feature_exprs))).alias("features"),
    )


def fit(train_df):
    return training.BoostedTrees(**asdict(SETTINGS)).fit(train_df)


def fit_with_mllib(train_df):
    estimator = GBTRegressor(
        maxIter=3,
        maxDepth=4,
        stepSize=0.05,
        seed=42,
        minInstancesPerNode=10,
        maxBins=128,
    )
    return training.fit_estimator(estimator, train_df)


def flatten_tree_params(model) -> list[float]:
    """Return every tree weight, feature index, threshold and prediction, in order."""
    tree_dump = model.toDebugString.partition("\n")[2]
    return list(map(float, re.findall(r"-?[0-9][0-9.]*(?:E-?[0-9]+)?", tree_dump)))


@pytest.mark.parametrize("count", [1, 60, 3000])
def test_trees_match_mllib_exactly(spark, count):
    train_df = make_noisy_rows(spark, count)
    assert flatten_tree_params(fit(train_df)) == flatten_tree_params(
        fit_with_mllib(train_df)
    )


def test_trees_match_mllib_with_sampled_thresholds_multiple_tasks_and_checkpoints(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "ROWS_WORTH_A_TASK", 15_000)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 15_000)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 1)
    train_df = make_noisy_rows(spark, 45_000)
    assert flatten_tree_params(fit(train_df)) == pytest.approx(
        flatten_tree_params(fit_with_mllib(train_df)), abs=1e-10
    )


def test_cached_row_uses_one_byte_per_feature_plus_two_numbers(spark, monkeypatch):
    def get_cached_rdd_sizes() -> dict[int, int]:
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() for info in storage_info}

    def grow_and_measure(*args):
        tree = original_grow(*args)
        sizes.extend(
            size
            for rdd_id, size in get_cached_rdd_sizes().items()
            if rdd_id not in cached_before
        )
        return tree

    original_grow = boosting._grow
    cached_before = get_cached_rdd_sizes()
    sizes = []
    monkeypatch.setattr(boosting, "_grow", grow_and_measure)
    fit(make_noisy_rows(spark, 10_000))
    assert 0 < max(sizes) < 10_000 * (5 + 16 + 1)


@pytest.mark.parametrize("fault", ["NULL", "double('nan')", "double('-inf')"])
def test_rejects_null_or_non_finite_label(spark, fault):
    train_df = make_noisy_rows(spark, 50).withColumn(
        "label", expr(f"IF(row_id = 3, {fault}, label)")
    )
    with pytest.raises(InputError, match="1 train rows"):
        fit(train_df)
