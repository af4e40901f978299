"""Conversion of sparse features to the MLlib vector format suited to each type of estimator."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from leadwise.model.features import FeatureBlock, FeatureSpace, build_vector_layout
from leadwise.model.stages import Stage, make_param

# Smoothing weight: a bucket's mean label is shrunk as if it had this many extra average rows.
PRIOR_ROWS = 20
NUM_FOLDS = 5
_FOLD_SQL = f"int(pmod(xxhash64('bucket effects', row_id), {NUM_FOLDS}))"
# Labels are summed as fixed-point integers (thousandths), so the sum is order-independent.
_LABEL_STEPS = 1000


def double_array_sql(values: Sequence[float]) -> str:
    """Return SQL for a constant array. A single string literal keeps query analysis fast."""
    return f"from_json('{json.dumps(values, separators=(',', ':'))}', 'ARRAY<DOUBLE>')"


def feature_index_sql(blocks: Sequence[FeatureBlock], block: FeatureBlock) -> str:
    """Return SQL for a row's vector index in `block`: a constant, or its bucket's index if hashed."""
    if not block.is_hashed:
        return str(block.start)
    # Each hashed block has exactly one entry, and these entries come last in the vector.
    return f"element_at(feature_indices, {blocks.index(block) - len(blocks)})"


def _bucket_sql(blocks: Sequence[FeatureBlock], block: FeatureBlock) -> str:
    return f"{feature_index_sql(blocks, block)} - {block.start}"


def _dense_vector(
    unhashed_blocks: Sequence[FeatureBlock], extra_exprs: Sequence[str] = ()
) -> Column:
    """Build a dense vector from the values of `unhashed_blocks`, followed by `extra_exprs`."""
    # Use one expression per value, because Spark interprets lambdas instead of generating code.
    indices = [
        f"int(array_position(feature_indices, {block.start})) - 1"
        for block in unhashed_blocks
    ]
    values = [f"coalesce(get(feature_values, {index}), 0D)" for index in indices]
    # Referencing a value twice triggers subexpression elimination, which gives it its own generated
    # method. A single method for all values would exceed the JVM's 8 KB JIT compilation limit.
    split_exprs = [f"greatest({value}, {value})" for value in values]
    return array_to_vector(
        expr(f"array({', '.join([*split_exprs, *extra_exprs])})::ARRAY<DOUBLE>")
    )


class BucketEncoderModel(Stage, Model):
    """Adds MLlib `features` for the `used` groups, target-encoding each hashed block.

    MLlib's trees store features densely and scan all of them on each pass, so each block's one-hot
    columns are collapsed into a single feature, reducing 1,299 features to 25.
    Under squared error, the optimal binary split of the buckets is a threshold on their mean labels
    (Fisher, 1958), and a threshold is far cheaper to find and evaluate than a categorical split.

    Rows whose `split` is 'train' get out-of-fold encodings to prevent target leakage. Otherwise the
    trees would learn to recover a row's own label from the encoding of a rare bucket.
    """

    groups = make_param("groups", "the feature groups of the sparse vector")
    used = make_param("used", "the groups that the learner gets")
    effects = make_param(
        "effects", "per block, the buckets' effects without each fold, then with all"
    )

    @property
    def blocks(self) -> list[FeatureBlock]:
        return [
            block
            for block in build_vector_layout(self["groups"])
            if block.group in self["used"]
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fold = (
            f"IF(split = 'train', {_FOLD_SQL}, {NUM_FOLDS})"
            if "split" in dataset.columns
            else NUM_FOLDS
        )
        encoding_exprs = [
            f"get({double_array_sql(self['effects'][block.source])}, "
            f"{fold} * {block.width} + {_bucket_sql(build_vector_layout(self['groups']), block)})"
            for block in self.blocks
            if block.is_hashed
        ]
        unhashed_blocks = [block for block in self.blocks if not block.is_hashed]
        return dataset.withColumn(
            "features", _dense_vector(unhashed_blocks, encoding_exprs)
        )


class BucketEncoder(Stage, Estimator):
    """Fits a target encoding per hash bucket: its smoothed mean `label`, or 0 if it is empty."""

    groups = make_param("groups", "the feature groups of the sparse vector")
    used = make_param("used", "the groups that the learner gets")

    def _fit(self, dataset: DataFrame) -> BucketEncoderModel:
        blocks = build_vector_layout(self["groups"])
        hashed_blocks = [
            block for block in blocks if block.is_hashed and block.group in self["used"]
        ]
        positions_sql = ", ".join(
            feature_index_sql(blocks, block) for block in hashed_blocks
        )
        exploded_df = dataset.selectExpr(
            f"{_FOLD_SQL} AS fold",
            f"explode(array({positions_sql})::ARRAY<INT>) AS position",
            f"bigint(rint(label * {_LABEL_STEPS})) AS steps",
        )
        stats = (
            exploded_df.groupBy("fold", "position")
            .agg(F.sum("steps"), count("*"))
            .toArrow()
        )
        fold, position, *aggregates = (column.to_numpy() for column in stats.columns)
        # The extra fold stays empty, so holding it out yields the encodings for the full dataset.
        fold_totals = np.zeros(
            (2, NUM_FOLDS + 1, blocks[-1].start + blocks[-1].width), np.int64
        )
        fold_totals[:, fold, position] = aggregates
        label_sums, counts = fold_totals.sum(axis=1, keepdims=True) - fold_totals
        encodings = (label_sums / _LABEL_STEPS / (counts + PRIOR_ROWS)).round(5)
        block_encodings = {
            block.source: encodings[:, block.start : block.start + block.width]
            .ravel()
            .tolist()
            for block in hashed_blocks
        }
        return BucketEncoderModel(
            groups=self["groups"], used=self["used"], effects=block_encodings
        )


def with_sparse_features(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add the full sparse vector as the MLlib `features` column."""
    unhashed_blocks = [block for block in space.blocks if not block.is_hashed]
    hashed_blocks = {
        f"_{block.source}": block for block in space.blocks if block.is_hashed
    }
    features_df, input_cols = df, []
    if unhashed_blocks:
        features_df = df.withColumn("_plain", _dense_vector(unhashed_blocks))
        input_cols = ["_plain"]
    if hashed_blocks:
        # Declaring the bucket count in the metadata sets each block's width without a data scan.
        bucket_cols = [
            expr(f"double({_bucket_sql(space.blocks, block)})").alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": block.width}}
            )
            for name, block in hashed_blocks.items()
        ]
        one_hot_cols = [f"{name}_flags" for name in hashed_blocks]
        features_df = features_df.select("*", *bucket_cols)
        input_cols = input_cols + one_hot_cols
        encoder = OneHotEncoder(
            inputCols=list(hashed_blocks), outputCols=one_hot_cols, dropLast=False
        )
        features_df = encoder.fit(features_df).transform(features_df)
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return assembler.transform(features_df).select(*df.columns, "features")
