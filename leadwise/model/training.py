"""Training, persistence and inference for the gradient-boosted lead time model.

A model is a five-stage `pyspark.ml` pipeline that maps unscaled inputs to `predicted_days`.
"""

import math
from collections.abc import Collection
from dataclasses import asdict, dataclass, fields, replace

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, rint, struct

from leadwise.errors import InputError
from leadwise.functions import values
from leadwise.model.boosting import HistogramBooster
from leadwise.model.features import (
    DEFAULT_GROUPS,
    FeatureBlock,
    FeatureAssembler,
    FeatureSpace,
    PowerScaler,
    with_constant_split,
    to_days,
)
from leadwise.model.power import PowerTransform
from leadwise.model.stages import Stage, make_param
from leadwise.model.vectors import BucketEncoder, BucketEncoderModel
from leadwise.operators.item_history import with_lookup_features
from leadwise.operators.purchasing import ITEM_COLUMNS
from leadwise.session import trigger_shuffle_cleanup
from leadwise.settings import Boosting
from leadwise.sources.files import Location

# Training runs thousands of short passes with a fixed overhead per task, so the partition count
# scales with the square root of the row count until a partition's binned data would exceed memory.
SINGLE_TASK_MAX_ROWS = 4_000
MAX_ROWS_PER_TASK = 1_000_000

MAX_CONCURRENT_FITS = 8
# Per-row cache size (binned features and weights) of MLlib's trees, which use the most memory.
CACHED_BYTES_PER_ROW = 700


def estimate_cache_bytes(spark: SparkSession) -> int:
    """Return a slightly conservative estimate of the executors' total storage memory."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    # The list includes the driver, which only caches data when there are no other executors.
    return sum(sizes[:-1] or sizes)


def get_fit_parallelism(spark: SparkSession, count: int) -> int:
    """Return how many fits of `count` rows each can run concurrently without cache eviction.

    Small fits leave cores idle unless several run at once; a large fit saturates them on its own.
    """
    capacity = estimate_cache_bytes(spark) // (max(count, 1) * CACHED_BYTES_PER_ROW)
    return max(1, min(capacity, MAX_CONCURRENT_FITS))


def repartition_for_training(df: DataFrame, key: str, count: int) -> DataFrame:
    """Repartition and sort `count` rows by `key`, independently of the cluster size.

    MLlib samples rows by position, so a deterministic layout makes training reproducible, except
    that floating-point rounding may break ties between equally good choices.
    """
    num_partitions = math.ceil(
        max(math.sqrt(count / SINGLE_TASK_MAX_ROWS), count / MAX_ROWS_PER_TASK)
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def fit_estimator(estimator: Estimator, train_df: DataFrame) -> Model | None:
    """Fit an MLlib estimator on `features` and `label`. Return None if the input is empty."""
    if not (count := train_df.count()):
        return None
    df = repartition_for_training(
        train_df.select("row_id", "label", "features"), "row_id", count
    )
    try:
        # The estimator scans its input several times before caching its own copy. Persist to disk
        # to leave the memory for that copy.
        return estimator.fit(df.persist(StorageLevel.DISK_ONLY))
    finally:
        df.unpersist()
        if count > MAX_ROWS_PER_TASK:
            trigger_shuffle_cleanup(train_df.sparkSession)


class BoostedTrees(Stage, Estimator):
    """Gradient-boosted trees, fitted on the output of `repartition_for_training`. See `Boosting`."""

    rounds = make_param("rounds", "the number of trees")
    max_depth = make_param("max_depth", "the depth of a tree")
    learning_rate = make_param(
        "learning_rate", "the weight of each tree after the first"
    )
    seed = make_param("seed", "the seed for sampling split points")
    min_leaf_rows = make_param("min_leaf_rows", "the least number of rows in a leaf")

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel | None:
        boosting = Boosting(
            **{field.name: self[field.name] for field in fields(Boosting)}
        )
        return fit_estimator(HistogramBooster(boosting), dataset)


class DaysDecoderModel(Stage, Model):
    """Adds unrounded `predicted_days` by applying the inverse label transform to `prediction`."""

    target = make_param("target", "the transform that made the label")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        days = to_days(PowerTransform(**self["target"]), col("prediction"))
        return dataset.withColumn("predicted_days", days)


class DaysDecoder(Stage, Estimator):
    """Reads the label transform from the column metadata set by `PowerScalerModel`."""

    def _fit(self, dataset: DataFrame) -> DaysDecoderModel:
        return DaysDecoderModel(target=dataset.schema["label"].metadata)


def build_lead_time_pipeline(
    boosting: Boosting = Boosting(), groups: Collection[str] = DEFAULT_GROUPS
) -> Pipeline:
    """Build an unfitted pipeline for MLlib tuning or `features.build_receipt_features` train rows."""
    group_params = {"groups": list(groups)}
    return Pipeline(
        stages=[
            PowerScaler(**group_params),
            FeatureAssembler(**group_params),
            BucketEncoder(**group_params, used=list(groups)),
            BoostedTrees(**asdict(boosting)),
            DaysDecoder(),
        ]
    )


def predict_days(model: Model | None, df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Replace `features` with `prediction` (on the label scale) and unrounded `predicted_days`."""
    if model is not None:
        scored_df = model.transform(df)
    elif df.isEmpty():
        scored_df = df.withColumn("prediction", lit(None).cast("double"))
    else:
        raise InputError(
            "cannot predict lead times: there were no clean receipts to train on"
        )
    return DaysDecoderModel(target=asdict(space.target)).transform(
        scored_df.drop("features")
    )


@dataclass(frozen=True, eq=False)
class LeadTimeModel:
    """Gradient-boosted trees with their fitted preprocessing and the feature groups they use.

    `trees` is None if the training set was empty. Such a model is never saved and cannot score rows.
    """

    space: FeatureSpace
    encoder: BucketEncoderModel
    trees: GBTRegressionModel | None

    @classmethod
    def of(cls, pipeline: PipelineModel) -> "LeadTimeModel":
        power_scaler, assembler, encoder, trees, _ = pipeline.stages
        return cls(FeatureSpace.of(power_scaler, assembler), encoder, trees)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        space: FeatureSpace,
        boosting: Boosting = Boosting(),
        excluded_groups: Collection[str] = (),
    ) -> "LeadTimeModel":
        """Fit a model of `label` on rows encoded in `space`, ignoring `excluded_groups`."""
        train_df = with_constant_split(train_df, "train")
        used_groups = [group for group in space.groups if group not in excluded_groups]
        encoder = BucketEncoder(groups=space.groups, used=used_groups).fit(train_df)
        return cls(
            space,
            encoder,
            BoostedTrees(**asdict(boosting)).fit(encoder.transform(train_df)),
        )

    @property
    def pipeline(self) -> PipelineModel:
        decoder = DaysDecoderModel(target=asdict(self.space.target))
        return PipelineModel([*self.space.stages, self.encoder, self.trees, decoder])

    @property
    def blocks(self) -> list[FeatureBlock]:
        return self.encoder.blocks

    @property
    def rounds(self) -> int:
        return 0 if self.trees is None else self.trees.getNumTrees

    def cut_off(self, rounds: int) -> "LeadTimeModel":
        """Truncate the ensemble to `rounds` trees, equivalent to training for that many rounds."""
        if rounds >= self.rounds:
            return self
        jvm = SparkSession.active()._jvm
        java_model = self.trees._java_obj
        trees = java_model.trees()[:rounds]
        weights = java_model.treeWeights()[:rounds]
        truncated = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            java_model.uid(), trees, weights
        )
        return replace(self, trees=GBTRegressionModel(truncated))

    def tree_inputs(self, encoded_df: DataFrame) -> DataFrame:
        return self.encoder.transform(encoded_df)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add `prediction` (on the label scale) and unrounded `predicted_days`."""
        return predict_days(self.trees, self.tree_inputs(encoded_df), self.space)

    def save(self, location: Location) -> None:
        """Save the pipeline in MLlib format, so that `PipelineModel.load` can read it."""
        self.pipeline.save(location.path)

    @classmethod
    def load(cls, location: Location) -> "LeadTimeModel":
        return cls.of(PipelineModel.load(location.path))


@dataclass(frozen=True, eq=False)
class ModelLeadTimes:
    """Model-predicted lead times, rounded half to even with a minimum of one day.

    Input rows require `item_name` and `spec`. `lookup` holds each known item's history for scoring.
    """

    model: LeadTimeModel
    lookup: DataFrame

    def attach(self, df: DataFrame, quantity_col: str) -> DataFrame:
        order_qty = values.quantity(quantity_col).cast("double")
        orders = df.select(
            struct("*").alias("_row"), *ITEM_COLUMNS, order_qty.alias("order_qty")
        )
        encoded_df = self.model.space.encode(with_lookup_features(orders, self.lookup))
        lead_days = greatest(rint("predicted_days"), lit(1.0)).cast("int")
        return self.model.predict(encoded_df).select(
            "_row.*", lead_days.alias("lead_days")
        )
