"""Build sparse feature vectors for the lead-time model from receipts and orders.

Each vector is stored as two plain arrays, `feature_indices` and `feature_values`, which hold its
non-zero entries in ascending index order. Any tool that reads Parquet can read them.
"""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from leadwise.errors import require_columns
from leadwise.functions.labels import hash_bucket, item_segments, name_spec
from leadwise.model.power import PowerTransform, fit_power_transforms
from leadwise.model.scaling import Scaler
from leadwise.model.stages import Stage, make_param
from leadwise.operators import item_history
from leadwise.operators.joins import join_on
from leadwise.session import run_concurrently
from leadwise.sources.scratch import materialize

SPLIT_SEED = 42
TEST_PERCENT = 20

# Upper bound on the number of days between two valid dates.
MAX_DAYS = 110_000.0

PREFIX_FLAGS = {"is_m0": "M0", "is_m2": "M2", "is_k": "K", "is_e": "E"}
SEGMENT_BUCKETS = (
    "segment1_bucket",
    "segment2_bucket",
    "segment3_bucket",
    "segment4_bucket",
)
HASH_WIDTHS = {
    "id_bucket": 256,
    **dict.fromkeys(SEGMENT_BUCKETS, 128),
    "name_spec_bucket": 512,
}

# Input columns of each selectable feature group, in vector order.
FEATURE_GROUPS = {
    "moving_average": ("ma3", "ma5"),
    "quantity": ("qty_transformed",),
    "promise": ("promised_log",),
    "history": (
        "hist_mean",
        "hist_std",
        "hist_count",
        "hist_min",
        "hist_max",
        "hist_amount",
    ),
    "actual_history": ("hist_mean", "hist_std", "hist_min", "hist_max", "hist_cv"),
    "calendar_lead": ("calendar_transformed",),
    "prefix": tuple(PREFIX_FLAGS),
    "id_hash": ("id_bucket",),
    "segment_hash": SEGMENT_BUCKETS,
    "name_spec_hash": ("name_spec_bucket",),
}
# The calendar-day lead time is only known after delivery, so it can't be used for forecasting.
DEFAULT_GROUPS = tuple(group for group in FEATURE_GROUPS if group != "calendar_lead")

VECTOR_COLUMNS = ["feature_indices", "feature_values"]
TRAINING_SET_COLUMNS = [
    "row_id",
    "item_id",
    "split",
    "lead_days",
    "promised_days",
    "label",
    *VECTOR_COLUMNS,
]


def power_variables() -> dict[str, Column]:
    """Return expressions for the skewed variables of cleaned receipts that get a power transform."""
    return {
        "order_qty": coalesce("order_qty", lit(0.0)),
        "lead_days": col("lead_days"),
        "calendar_days": datediff("receipt_date", "order_date"),
    }


def transformed_quantity(transforms: Mapping[str, PowerTransform]) -> Column:
    """Apply the fitted order quantity transform, falling back to ln(1 + x), or 0 if undefined."""
    quantity = power_variables()["order_qty"]
    if "order_qty" in transforms:
        return transforms["order_qty"].apply(quantity)
    return coalesce(log1p(quantity), lit(0.0))


def with_split(
    receipts: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Add a deterministic `split` column, 'train' or 'test', by hashing the seed and `row_id`."""
    is_test = hash_bucket(100, lit(seed), col("row_id")) < test_percent
    return receipts.withColumn("split", when(is_test, "test").otherwise("train"))


def with_constant_split(df: DataFrame, split: str) -> DataFrame:
    """Set `split` to 'train' or 'test' for all rows, overwriting any existing value."""
    return df.withColumn("split", lit(split))


def with_item_code_features(df: DataFrame) -> DataFrame:
    """Add the `PREFIX_FLAGS` and `HASH_WIDTHS` bucket columns from `item_id` and `name_spec`."""
    item_id = col("item_id")
    hash_inputs = [item_id, *item_segments(item_id), col("name_spec")]
    flags = {
        flag: when(item_id.rlike(f"(?i)^{prefix}"), 1).otherwise(0)
        for flag, prefix in PREFIX_FLAGS.items()
    }
    buckets = {
        name: hash_bucket(width, text)
        for (name, width), text in zip(HASH_WIDTHS.items(), hash_inputs, strict=True)
    }
    return df.withColumns({**flags, **buckets})


def with_name_spec(receipts: DataFrame) -> DataFrame:
    """Add `name_spec` to receipts whose item names have already been cleaned."""
    return receipts.withColumn("name_spec", name_spec(col("item_name"), col("spec")))


@dataclass(frozen=True)
class FeatureBlock:
    """The index range of one input in the feature vector: one slot, or one per hash bucket."""

    group: str
    source: str
    start: int

    @property
    def width(self) -> int:
        return HASH_WIDTHS.get(self.source, 1)

    @property
    def is_hashed(self) -> bool:
        return self.source in HASH_WIDTHS

    @property
    def feature_names(self) -> list[str]:
        if self.is_hashed:
            return [f"{self.source}_{bucket}" for bucket in range(self.width)]
        return [
            f"actual_{self.source}" if self.group == "actual_history" else self.source
        ]


def build_vector_layout(groups: Collection[str]) -> list[FeatureBlock]:
    """Return the blocks of the selected groups in vector order. Hashed blocks come last."""
    if not groups or not set(groups) <= set(FEATURE_GROUPS):
        raise ValueError(f"feature groups must be some of {', '.join(FEATURE_GROUPS)}")
    blocks, start = [], 0
    for group in filter(groups.__contains__, FEATURE_GROUPS):
        for source in FEATURE_GROUPS[group]:
            blocks.append(FeatureBlock(group, source, start))
            start += blocks[-1].width
    return blocks


class PowerScalerModel(Stage, Model):
    """Adds the power-transformed inputs, plus `label` if the input has `lead_days`.

    Also rounds the aggregates whose floating-point value depends on summation order.
    """

    transforms = make_param("transforms", "each variable's fitted transform")

    @property
    def fitted(self) -> dict[str, PowerTransform]:
        return {
            name: PowerTransform(**params)
            for name, params in self["transforms"].items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        derived_cols = {
            "qty_transformed": transformed_quantity(self.fitted),
            "hist_std": expr("rint(hist_std * 1e9) / 1e9"),
            "hist_cv": expr("rint(hist_cv * 1e9) / 1e9"),
            "hist_amount": expr("rint(hist_amount * 1e6) / 1e6"),
        }
        if calendar_transform := self.fitted.get("calendar_days"):
            require_columns(
                df, ["order_date", "receipt_date"], "input of calendar_lead"
            )
            derived_cols["calendar_transformed"] = calendar_transform.apply(
                power_variables()["calendar_days"]
            )
        if "lead_days" not in df.columns:
            return df.withColumns(derived_cols)
        derived_cols["label"] = self.fitted["lead_days"].apply(col("lead_days"))
        return df.withColumns(derived_cols).withMetadata(
            "label", self["transforms"]["lead_days"]
        )


class PowerScaler(Stage, Estimator):
    """Fits power transforms for the lead time and the skewed inputs of the given feature groups."""

    groups = make_param("groups", "the feature groups")

    def _fit(self, receipts: DataFrame) -> PowerScalerModel:
        variables = power_variables()
        if "calendar_lead" not in self["groups"]:
            del variables["calendar_days"]
        fitted = fit_power_transforms(receipts, variables)
        return PowerScalerModel(
            transforms={name: asdict(transform) for name, transform in fitted.items()}
        )


class FeatureAssemblerModel(Stage, Model):
    """Adds `VECTOR_COLUMNS` from the standardised numeric inputs, prefix flags and hash buckets."""

    groups = make_param("groups", "the feature groups")
    scaler = make_param("scaler", "the means and deviations of the numeric inputs")

    def _transform(self, df: DataFrame) -> DataFrame:
        blocks = build_vector_layout(self["groups"])
        scaler = Scaler(**self["scaler"])
        dense_cols = [
            (
                col(block.source)
                if block.source in PREFIX_FLAGS
                else scaler.scale(block.source)
            )
            for block in blocks
            if not block.is_hashed
        ]
        bucket_indices = [
            f"{block.start} + {block.source}" for block in blocks if block.is_hashed
        ]
        encoded_df = with_item_code_features(df)
        nonzero_indices = "array_remove(transform(_plain, (value, index) -> IF(value = 0, -1, index)), -1)"
        return encoded_df.withColumn(
            "_plain", array(*dense_cols).cast("array<double>")
        ).selectExpr(
            *df.columns,
            f"concat({nonzero_indices}, array({', '.join(bucket_indices)})) AS feature_indices",
            f"concat(array_remove(_plain, 0D), array_repeat(1D, {len(bucket_indices)})) AS feature_values",
        )


class FeatureAssembler(Stage, Estimator):
    """Fits a scaler to the given groups' numeric inputs. Must run after a `PowerScalerModel`."""

    groups = make_param("groups", "the feature groups")

    def _fit(self, df: DataFrame) -> FeatureAssemblerModel:
        blocks = build_vector_layout(self["groups"])
        sources = dict.fromkeys(block.source for block in blocks if not block.is_hashed)
        scaler = Scaler.fit(df, [name for name in sources if name not in PREFIX_FLAGS])
        groups = list(dict.fromkeys(block.group for block in blocks))
        return FeatureAssemblerModel(groups=groups, scaler=asdict(scaler))


def to_days(target_transform: PowerTransform, label: Column) -> Column:
    """Convert a label-scale value back to days, clipped to +/- `MAX_DAYS` to keep it finite."""
    return least(
        greatest(target_transform.invert(label), lit(-MAX_DAYS)), lit(MAX_DAYS)
    )


@dataclass(frozen=True)
class FeatureSpace:
    """The preprocessing state, fitted on training rows, that maps inputs to features and a label."""

    groups: tuple[str, ...]
    transforms: Mapping[str, PowerTransform]
    scaler: Scaler

    @classmethod
    def of(
        cls, power_model: PowerScalerModel, assembler: FeatureAssemblerModel
    ) -> "FeatureSpace":
        return cls(
            tuple(assembler["groups"]),
            power_model.fitted,
            Scaler(**assembler["scaler"]),
        )

    @property
    def stages(self) -> tuple[PowerScalerModel, FeatureAssemblerModel]:
        state = self.to_dict()
        return PowerScalerModel(
            transforms=state.pop("transforms")
        ), FeatureAssemblerModel(**state)

    @property
    def target(self) -> PowerTransform:
        return self.transforms["lead_days"]

    @property
    def blocks(self) -> list[FeatureBlock]:
        return build_vector_layout(self.groups)

    def scaled_over(self, df: DataFrame) -> "FeatureSpace":
        """Return a copy of this feature space with the scaler refitted on `df`."""
        return _fit_scaled_feature_space(self.stages[0], self.groups, df)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `VECTOR_COLUMNS` to the input rows.

        `df` comes from `build_receipt_features` or `item_history.with_lookup_features`.
        """
        return (
            PipelineModel(list(self.stages))
            .transform(df)
            .select(*df.columns, *VECTOR_COLUMNS)
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return `TRAINING_SET_COLUMNS` for rows from `build_receipt_features`."""
        return (
            PipelineModel(list(self.stages)).transform(df).select(TRAINING_SET_COLUMNS)
        )

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, state: Mapping) -> "FeatureSpace":
        transforms = {
            name: PowerTransform(**params)
            for name, params in state["transforms"].items()
        }
        return cls(tuple(state["groups"]), transforms, Scaler(**state["scaler"]))


def build_receipt_features(receipts: DataFrame) -> DataFrame:
    """Build the unscaled features for cleaned receipts that have a `split` column.

    Item history is computed from training rows only, so test lead times don't leak into it.
    """
    train_df = receipts.filter("split = 'train'")
    name_spec_df = with_name_spec(receipts).drop("item_name", "spec")
    lagged_df, history_df = run_concurrently(
        receipts.sparkSession,
        [
            lambda: item_history.with_lagged_averages(name_spec_df),
            lambda: materialize(item_history.lead_history(train_df), "lead-history"),
        ],
    )
    return (
        join_on(lagged_df, history_df, "item_id", "left")
        .fillna(0, item_history.LEAD_HISTORY_COLUMNS)
        .withColumn("promised_log", item_history.log_days("promised_days"))
    )


def fit_feature_space(
    receipts: DataFrame, groups: Collection[str] = DEFAULT_GROUPS
) -> tuple[FeatureSpace, DataFrame]:
    """Fit the feature space on the training rows and return it with all rows' unscaled features.

    `receipts` must be cleaned and have a `split` column. It is read several times.
    """
    groups = list(dict.fromkeys(block.group for block in build_vector_layout(groups)))
    features_df, power_model = run_concurrently(
        receipts.sparkSession,
        [
            lambda: build_receipt_features(receipts),
            lambda: PowerScaler(groups=groups).fit(receipts.filter("split = 'train'")),
        ],
    )
    return (
        _fit_scaled_feature_space(
            power_model, groups, features_df.filter("split = 'train'")
        ),
        features_df,
    )


def _fit_scaled_feature_space(
    power_model: PowerScalerModel, groups: Collection[str], df: DataFrame
) -> FeatureSpace:
    assembler = FeatureAssembler(groups=list(groups)).fit(power_model.transform(df))
    return FeatureSpace.of(power_model, assembler)
