"""Gradient-boosted regression trees, built level by level from histograms aggregated in Spark.

The algorithm matches `GBTRegressor` with squared error loss and returns an MLlib model with the
same trees, except that rounding may break ties between splits differently. MLlib caches several
objects per row and iterates over them on every pass. This implementation stores each row as one
byte per feature plus a label and a prediction, in columnar blocks.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, expr, spark_partition_id

from leadwise.errors import InputError
from leadwise.model import histograms
from leadwise.session import create_local_df
from leadwise.settings import Boosting
from leadwise.sources.files import Location
from leadwise.sources.scratch import (
    new_scratch_path,
    get_checkpoint_folder,
    short_lived_scratch,
)

# Pickle by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(histograms)

TREE_BINS = 128
BINNING_SAMPLE_ROWS = TREE_BINS**2

# Every pass has a fixed overhead per task, which outweighs the benefit below this many rows.
ROWS_WORTH_A_TASK = 200_000
MAX_ROWS_PER_TASK = 2_000_000
HISTOGRAMS_PER_TASK = 128
# Smaller nodes skip histogram subtraction: direct aggregation is cheap and has less rounding error.
ROWS_WORTH_DERIVING = 10_000
ROUNDS_PER_CHECKPOINT = 20

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


@dataclass
class _Node:
    """A node of a tree stored as a flat list. An internal node's right child is at `left + 1`."""

    moments: np.ndarray | None = None
    depth: int = 0
    gain: float = -1.0
    feature: int = 0
    last_bin: int = TREE_BINS
    left: int | None = None

    @property
    def mean(self) -> float:
        return self.moments[1] / self.moments[0]


def _compute_bin_thresholds(
    sample: np.ndarray, expected_rows: float, bins: int
) -> np.ndarray:
    """Return thresholds that split a feature's sample into `bins` roughly equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 100 * math.ulp(
        1.0
    ) * counts.sum():
        zero_idx = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(1.0 * counts, zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cum_counts = counts.cumsum().tolist()
    thresholds = []
    target = stride = expected_rows / bins
    for midpoint, below, above in zip(
        midpoints, cum_counts[:-1], cum_counts[1:], strict=True
    ):
        if abs(below - target) < abs(above - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


def _find_bin_thresholds(rows: DataFrame, count: int, seed: int) -> list[np.ndarray]:
    """Compute each feature's bin thresholds from the sample MLlib would draw with the same seed."""
    spark = rows.sparkSession
    fraction = min(BINNING_SAMPLE_ROWS / count, 1.0)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    sample = rows.select(vector_to_array(col("features"))).toArrow()[0].combine_chunks()
    columns = sample.flatten().to_numpy().reshape(len(sample), -1).T
    return [
        _compute_bin_thresholds(column, fraction * count, min(TREE_BINS, count))
        for column in columns
    ]


def _build_binned_blocks(
    rows: DataFrame, count: int, cuts: Sequence[np.ndarray]
) -> RDD:
    """Bin all rows into evenly partitioned blocks, capping the partitions to limit task overhead."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(count / MAX_ROWS_PER_TASK / cores)
    num_tasks = min(math.ceil(count / ROWS_WORTH_A_TASK), waves * cores)
    inputs = vector_to_array(col("features")).alias("inputs")
    chunks_df = rows.select(
        spark_partition_id().alias("part"), "label", inputs
    ).mapInArrow(
        partial(histograms.binned, cuts=cuts),
        "part int, piece_no long, bins binary, labels binary",
    )
    balanced_df = chunks_df.repartitionById(
        num_tasks, expr(f"int((part + piece_no) % {num_tasks})")
    )
    return balanced_df.sortWithinPartitions("part", "piece_no").rdd.mapPartitions(
        histograms.as_blocks
    )


def _build_routing_table(tree: Sequence[_Node]) -> histograms.RoutingTable:
    splits = [
        (node.feature, node.last_bin, node.left or idx) for idx, node in enumerate(tree)
    ]
    return tree[-1].depth, *np.array(splits).T.copy()


def _merge_histograms(partials_rdd: RDD, nodes: int) -> dict[int, np.ndarray]:
    """Sum per-partition histograms by node. Small inputs merge on the driver to avoid a shuffle."""
    num_tasks = partials_rdd.getNumPartitions()
    if num_tasks == 1 or num_tasks * nodes <= HISTOGRAMS_PER_TASK:
        return partials_rdd.reduceByKeyLocally(np.add)
    num_reducers = min(math.ceil(num_tasks * nodes / HISTOGRAMS_PER_TASK), nodes)
    return partials_rdd.reduceByKey(np.add, num_reducers).collectAsMap()


def _grow(blocks: RDD, scale: float, features: int, boosting: Boosting) -> list[_Node]:
    """Fit one tree to `scale` times the residuals, with one pass over all rows per level.

    A large node's histogram is derived by subtracting its smaller sibling's from its parent's, so
    most rows don't need to be aggregated again below the root.
    """
    tree = [_Node()]
    active_nodes = [0]
    derived_nodes = []
    aggregate = partial(histograms.per_node, scale=scale, shape=(features, TREE_BINS))
    while active_nodes:
        partials_rdd = blocks.mapPartitions(
            partial(aggregate, routes=_build_routing_table(tree), nodes=active_nodes)
        )
        node_hists = _merge_histograms(partials_rdd, len(active_nodes))
        for idx, sibling_idx, parent_hist in derived_nodes:
            node_hists[idx] = histograms.subtract_histogram(
                parent_hist, node_hists[sibling_idx]
            )
        active_nodes, derived_nodes = [], []
        for idx in sorted(node_hists):
            node = tree[idx]
            best_split = histograms.find_best_split(
                node_hists[idx], node.moments, boosting.min_leaf_rows
            )
            node.moments, gain, feature, last_bin, child_moments = best_split
            if gain <= 0 or node.depth == boosting.max_depth:
                continue
            node.gain, node.feature, node.last_bin, node.left = (
                gain,
                feature,
                last_bin,
                len(tree),
            )
            for moments in child_moments:
                is_impure = abs(histograms.variance(moments)) >= math.ulp(1.0)
                if is_impure and node.depth + 1 < boosting.max_depth:
                    active_nodes.append(len(tree))
                tree.append(_Node(moments, node.depth + 1))
            children = [node.left, node.left + 1]
            smaller, larger = sorted(children, key=lambda child: tree[child].moments[0])
            if (
                active_nodes[-2:] == children
                and tree[larger].moments[0] >= ROWS_WORTH_DERIVING
            ):
                active_nodes.remove(larger)
                derived_nodes.append((larger, smaller, node_hists[idx]))
    return tree


def _to_mllib_nodes(
    tree: Sequence[_Node], cuts: Sequence, at: int = 0, node_id: int = 0
) -> list[dict]:
    """Convert the subtree at index `at` to MLlib's format, merging equal-prediction sibling leaves."""
    node = tree[at]
    node_data = {
        "id": node_id,
        "prediction": node.mean,
        "impurity": histograms.variance(node.moments),
        "impurityStats": node.moments.tolist(),
        "rawCount": int(node.moments[0]),
        "gain": -1.0,
        "leftChild": -1,
        "rightChild": -1,
        "split": {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        },
    }
    if node.left is None:
        return [node_data]
    left = _to_mllib_nodes(tree, cuts, node.left, node_id + 1)
    right = _to_mllib_nodes(tree, cuts, node.left + 1, node_id + 1 + len(left))
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [node_data | {"prediction": left[0]["prediction"]}]
    threshold = cuts[node.feature][node.last_bin]
    node_data["split"] |= {
        "featureIndex": node.feature,
        "leftCategoriesOrThreshold": [threshold],
    }
    node_data |= {
        "gain": node.gain,
        "leftChild": left[0]["id"],
        "rightChild": right[0]["id"],
    }
    return [node_data, *left, *right]


class HistogramBooster(Estimator):
    """Fits boosted trees that predict `label` from `features`. The input must not be empty."""

    def __init__(self, boosting: Boosting):
        super().__init__()
        is_valid = (
            min(boosting.rounds, boosting.min_leaf_rows, boosting.max_depth + 1) > 0
        )
        if not (is_valid and 0 < boosting.learning_rate <= 1):
            raise ValueError(f"cannot grow trees under {boosting}")
        self.boosting = boosting
        self.weights = [1.0] + [float(boosting.learning_rate)] * (boosting.rounds - 1)

    def _fit(self, rows: DataFrame) -> GBTRegressionModel:
        # Checkpoints truncate the growing lineage and require the shared checkpoint directory.
        get_checkpoint_folder(rows.sparkSession)
        values = array_append(vector_to_array(col("features")), col("label"))
        is_finite = (
            "array_max(numbers) < double('inf') AND array_min(numbers) > double('-inf')"
        )
        count, valid_count = (
            rows.withColumn("numbers", values)
            .selectExpr("count(*)", f"count(label) FILTER (WHERE {is_finite})")
            .first()
        )
        if valid_count < count:
            raise InputError(
                f"{count - valid_count} train rows hold a missing or non-finite value"
            )
        cuts = _find_bin_thresholds(rows, count, self.boosting.seed)
        blocks = _build_binned_blocks(rows, count, cuts)
        cached_rdds = []
        trees = []
        try:
            for weight in self.weights:
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                if trees and len(trees) % ROUNDS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                # Later trees fit the negative gradient of the squared error, twice the residual.
                trees.append(
                    tree := _grow(
                        blocks, 2.0 if trees else 1.0, len(cuts), self.boosting
                    )
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                steps = np.array([node.mean * weight for node in tree])
                update_predictions = partial(
                    histograms.after_tree,
                    routes=_build_routing_table(tree),
                    steps=steps,
                )
                blocks = blocks.map(update_predictions)
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return self._as_model(rows.sparkSession, trees, cuts)

    def _as_model(
        self, spark: SparkSession, trees: Sequence, cuts: Sequence
    ) -> GBTRegressionModel:
        """Write the trees in MLlib's persistence format and load them back as a model."""
        tree_params = {
            "impurity": "variance",
            "maxDepth": self.boosting.max_depth,
            "maxBins": TREE_BINS,
            "minInstancesPerNode": self.boosting.min_leaf_rows,
            "seed": self.boosting.seed,
        }

        def build_metadata(model_type: str, **params: object) -> str:
            metadata = {
                "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": self.uid,
                "paramMap": tree_params | params,
                "defaultParamMap": {},
                "numFeatures": len(cuts),
                "numTrees": len(trees),
            }
            return json.dumps(metadata)

        nodes = [
            (idx, node)
            for idx, tree in enumerate(trees)
            for node in _to_mllib_nodes(tree, cuts)
        ]
        tree_metadata = [
            (idx, build_metadata("DecisionTree"), weight)
            for idx, weight in enumerate(self.weights)
        ]
        tables = {
            "data": create_local_df(spark, nodes, _NODE_SCHEMA),
            "treesMetadata": create_local_df(
                spark, tree_metadata, "_1 int, _2 string, _3 double"
            ),
        }
        model_metadata = build_metadata(
            "GBT", maxIter=len(trees), stepSize=float(self.boosting.learning_rate)
        )
        with short_lived_scratch(spark):
            model_dir = Location(spark, new_scratch_path(spark, "trees"))
            (model_dir / "metadata/part-00000").write_text(model_metadata)
            for name, table in tables.items():
                table.coalesce(1).write.parquet((model_dir / name).path)
            return GBTRegressionModel.load(model_dir.path)
