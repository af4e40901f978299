"""Cluster items by delivery behaviour and flag outliers."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    coalesce,
    col,
    lit,
    percentile,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from leadwise.model.scaling import Scaler
from leadwise.model.training import repartition_for_training
from leadwise.operators.joins import join_on
from leadwise.operators.quantiles import QUARTILES, tukey_fences

CLUSTER_FEATURES = ["delay_mean", "delay_std", "lead_mean", "late_share"]
_SCALED_FEATURES = [f"z_{name}" for name in CLUSTER_FEATURES]

# Features scale linearly up to about this many days, and logarithmically beyond.
DAMPING_THRESHOLD = 30


def compute_delivery_features(receipts: DataFrame) -> DataFrame:
    """Compute the receipt count and `CLUSTER_FEATURES` for each item."""
    return receipts.groupBy("item_id").agg(
        F.count("*").alias("receipt_count"),
        avg("delay_days").alias("delay_mean"),
        F.round(coalesce(stddev_samp("delay_days"), lit(0.0)), 9).alias("delay_std"),
        avg("lead_days").alias("lead_mean"),
        avg((col("delay_days") > 0).cast("int")).alias("late_share"),
    )


def _with_z_scores(features_df: DataFrame) -> DataFrame:
    """Add feature z-scores, damped with asinh so that outliers don't dominate the scale."""
    damped_df = features_df.withColumns(
        {f"z_{name}": asinh(col(name) / DAMPING_THRESHOLD) for name in CLUSTER_FEATURES}
    )
    scaler = Scaler.fit(damped_df, _SCALED_FEATURES)
    return damped_df.withColumns(
        {name: scaler.scale(name) for name in _SCALED_FEATURES}
    )


def _fit_centroids(scaled_df: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    """Fit k-means on all items and return the centroids in ascending order of mean delay.

    Items are down-weighted by their distance from the mean. Otherwise outliers would pull
    centroids towards themselves and go undetected.
    """
    point = array(_SCALED_FEATURES)
    count, min_point, max_point = scaled_df.select(
        F.count("*"), F.min(point), F.max(point)
    ).first()
    if min_point == max_point:
        # K-means needs at least two distinct points.
        return [min_point or [0.0] * len(CLUSTER_FEATURES)]
    vectors_df = VectorAssembler(
        inputCols=_SCALED_FEATURES, outputCol="features"
    ).transform(scaled_df)
    weighted_df = vectors_df.withColumn(
        "weight", (1 + sum(col(name) ** 2 for name in _SCALED_FEATURES)) ** -2
    )
    kmeans = KMeans(k=clusters, seed=seed, weightCol="weight", initMode="random")
    model = kmeans.fit(repartition_for_training(weighted_df, "item_id", count))
    return sorted(centroid.round(9).tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the `distance` to the nearest centroid and its `cluster_no`."""
    candidates = []
    for cluster_no, centroid in enumerate(centroids, start=1):
        squared_diffs = [
            (col(name) - coord) ** 2
            for name, coord in zip(_SCALED_FEATURES, centroid, strict=True)
        ]
        distance = sqrt(sum(squared_diffs))
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_no).alias("cluster_no"))
        )
    return array_min(array(*candidates))


def cluster_items(
    features_df: DataFrame,
    clusters: int = 5,
    rare_share: float = 0.02,
    fence_factor: float = 3.0,
    min_receipts: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Cluster items with k-means on the z-scores of their delivery features.

    `features_df` comes from `compute_delivery_features` and is read several times.

    An item is flagged as unusual if its distance to the nearest centroid is more than
    `fence_factor` interquartile ranges above the third quartile, or if its cluster holds less than
    `rare_share` of all items. Every item is used for fitting and assigned a cluster, but those with
    fewer than `min_receipts` receipts are never flagged; their `reason` is `too_few_receipts`.
    """
    scaled_df = _with_z_scores(features_df)
    nearest_df = scaled_df.withColumn(
        "nearest", _nearest_centroid(_fit_centroids(scaled_df, clusters, seed))
    )
    assigned_df = nearest_df.select(
        *features_df.columns, "nearest.cluster_no", "nearest.distance"
    )

    has_min_receipts = col("receipt_count") >= min_receipts
    # Rounding keeps the cardinality low, so exact quartiles can be computed in bounded memory.
    distance = when(has_min_receipts, F.round("distance", 2))
    quartiles = [
        percentile(distance, quantile).alias(name)
        for name, quantile in QUARTILES.items()
    ]
    item_count, high_fence = (
        assigned_df.agg(F.count("*").alias("item_count"), *quartiles)
        .select("item_count", tukey_fences(fence_factor)["high_fence"])
        .first()
    )
    sizes_df = assigned_df.groupBy("cluster_no").agg(F.count("*").alias("cluster_size"))
    reason = (
        when(~has_min_receipts, "too_few_receipts")
        .when(distance > lit(high_fence), "far_from_centre")
        .when(col("cluster_size") < rare_share * item_count, "rare_cluster")
    )
    return join_on(assigned_df, sizes_df, "cluster_no").withColumns(
        {"is_unusual": has_min_receipts & reason.isNotNull(), "reason": reason}
    )
