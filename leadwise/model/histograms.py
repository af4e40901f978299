"""Histogram operations for tree training: route rows to their nodes and aggregate them by bin.

A block stores a batch of rows as three arrays: bin indices (one row of bytes per feature), labels
and current predictions. *Moments* are a count, a sum and a sum of squares, in that order.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

# Small enough for a block's working arrays to fit in the CPU cache.
ROWS_PER_PIECE, PIECES_PER_BLOCK = 5_000, 6

BinnedBlock = tuple[np.ndarray, np.ndarray, np.ndarray]
# The tree depth, then per-node arrays of the split feature, the last bin routed left, and the left
# child index (the right child is at the next index). A leaf routes all bins to itself.
RoutingTable = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def binned(batches: Iterable[pa.RecordBatch], cuts: Sequence[np.ndarray]) -> Iterator:
    """Bin a partition's `inputs` and serialise them with their `label` into numbered chunks."""
    chunks = (
        batch.slice(start, ROWS_PER_PIECE)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_PIECE)
    )
    for chunk_idx, chunk in enumerate(chunks):
        columns = chunk["inputs"].flatten().to_numpy().reshape(len(chunk), -1).T
        bins = np.array(list(map(np.searchsorted, cuts, columns)), np.uint8)
        packed = {
            "bins": [bins.tobytes()],
            "labels": [chunk["label"].to_numpy().tobytes()],
        }
        yield pa.record_batch(
            {"part": chunk["part"][:1], "piece_no": [chunk_idx], **packed}
        )


def as_blocks(pieces: Iterator) -> Iterator[BinnedBlock]:
    while chunks := list(islice(pieces, PIECES_PER_BLOCK)):
        labels = [np.frombuffer(chunk.labels) for chunk in chunks]
        bins = [
            np.frombuffer(chunk.bins, np.uint8).reshape(-1, len(chunk_labels))
            for chunk, chunk_labels in zip(chunks, labels, strict=True)
        ]
        yield np.hstack(bins), np.hstack(labels), np.zeros(sum(map(len, labels)))


def _route_to_nodes(bins: np.ndarray, routes: RoutingTable) -> np.ndarray:
    depth, features, last_bins, left_children = routes
    row_indices = np.arange(bins.shape[1])
    feature_offsets = features * len(row_indices)
    nodes = np.zeros_like(row_indices)
    for _ in range(depth):
        goes_right = bins.take(
            feature_offsets.take(nodes) + row_indices
        ) > last_bins.take(nodes)
        nodes = left_children.take(nodes) + goes_right
    return nodes


def after_tree(
    block: BinnedBlock, routes: RoutingTable, steps: np.ndarray
) -> BinnedBlock:
    """Return the block with each row's prediction incremented by its leaf's value in `steps`."""
    bins, labels, predictions = block
    return bins, labels, predictions + steps.take(_route_to_nodes(bins, routes))


def per_node(
    blocks: Iterable[BinnedBlock],
    routes: RoutingTable,
    nodes: Sequence[int],
    scale: float,
    shape: tuple,
) -> Iterator[tuple[int, np.ndarray]]:
    """Build each node's histogram: the moments of `scale` times the residual, per feature and bin."""
    num_features, num_bins = shape
    node_offsets = np.full(len(routes[1]), -1)
    node_offsets[nodes] = np.arange(len(nodes)) * num_bins
    counts = np.zeros((num_features, len(nodes) * num_bins))
    # Store the sum and sum of squares as one complex number to accumulate both in a single step.
    sums = np.zeros(counts.shape, complex)
    for bins, labels, predictions in blocks:
        targets, offsets = scale * (labels - predictions), node_offsets.take(
            _route_to_nodes(bins, routes)
        )
        if len(active_rows := np.flatnonzero(offsets >= 0)) < len(offsets):
            bins, targets, offsets = (
                arr.take(active_rows, -1) for arr in (bins, targets, offsets)
            )
        terms = targets + 1j * (targets * targets)
        for feature, feature_bins in enumerate(bins):
            flat_indices = offsets + feature_bins
            counts[feature] += np.bincount(flat_indices, minlength=counts.shape[1])
            np.add.at(sums[feature], flat_indices, terms)
    moments = np.array([counts, sums.real, sums.imag]).reshape(
        3, num_features, -1, num_bins
    )
    return ((node, moments[:, :, idx].copy()) for idx, node in enumerate(nodes))


def subtract_histogram(total: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Return the histogram of the rows that are in `total` but not in `part`."""
    remainder = total - part
    # Zero out empty bins, where rounding error would break ties between equivalent thresholds.
    return np.where(remainder[0] > 0, remainder, 0.0)


def variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


def find_best_split(
    histogram: np.ndarray, moments: np.ndarray | None, min_leaf_rows: int
) -> tuple:
    """Return a node's moments and its best split's gain, feature, last left bin and child moments.

    `moments` is None for the root and is then computed from the histogram. Ties go to the first
    split.
    """
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    if moments is None:
        moments = (left + right)[:, np.argmax(right[0, :, 0] > 0), 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        weighted_impurities = [
            child[0] / moments[0] * variance(child) for child in (left, right)
        ]
    gains = variance(moments) - weighted_impurities[0] - weighted_impurities[1]
    gains[np.minimum(left[0], right[0]) < min_leaf_rows] = -np.inf
    feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    child_moments = (
        left[:, feature, last_bin].copy(),
        right[:, feature, last_bin].copy(),
    )
    return moments, float(gains[feature, last_bin]), feature, last_bin, child_moments
