"""Find near-duplicate embeddings with an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Pivots partition the
sphere into Voronoi cells, each vector is replicated to the cells that the triangle inequality
cannot rule out, and each cell is joined independently. No pair is missed, so the speedup depends
on the data: clustered vectors are replicated to few cells, while vectors spread uniformly over
many dimensions are replicated to nearly all.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from leadwise.llm.arrays import flatten_list_array, to_list_array, group_offsets
from leadwise.llm.components import connected_components, stars
from leadwise.llm.tables import (
    sample_by_hash,
    hash_partition_id,
    skew_safe_left_join,
    num_partitions,
)
from leadwise.sources.scratch import materialize, materialize_steps

MAX_PIVOTS = 2048
SLICE_ROWS = 256
# Tolerances well above the rounding error of a cosine and of a distance derived from one.
COSINE_SLACK, DISTANCE_SLACK = 1e-10, 1e-6


def cluster_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.9, cell_rows: int = 4096
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`) by linking pairs with cosine >= `min_cosine`.

    Cosine similarity is computed in double precision. For each row, returns `n_links`, the number
    of other rows directly linked to it; `component_id`, the smallest id in its connected
    component; and `kept`, whether that id is its own. Identical vectors are deduplicated before
    comparison, and cells that outgrow `cell_rows` are joined in tiles, so large groups of
    duplicates don't cause task skew. Tasks return counts and a spanning forest, never the pairs.

    A vector has no links if it is null, empty or zero, contains a null or non-finite component, or
    has a null id. Vectors of different dimensions are never linked. A duplicate row counts as a
    separate vector. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    is_valid = expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND "
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    vectors = embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )
    # Use a 128-bit hash as the final join key to keep the vectors themselves out of that join.
    digest = struct(
        xxhash64("vector").alias("a"), xxhash64(lit(1), "vector").alias("b")
    )

    def build_clusters() -> DataFrame:
        distinct_vectors = (
            vectors.filter("vector IS NOT NULL")
            .groupBy("vector")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        distinct_vectors = materialize(distinct_vectors, "distinct-vectors")
        tiles = _build_tiles(
            _assign_cells(distinct_vectors, min_cosine, cell_rows), cell_rows
        )
        tile_links = tiles.groupBy("cell", "low", "high").applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "node long, links long, root long",
        )
        tile_links = materialize(tile_links, "tile-links")
        cluster_lookup = (
            distinct_vectors.select(digest.alias("digest"), "node", "copies")
            .join(
                tile_links.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .filter("copies > 1 OR links > 0")
            .join(
                connected_components(tile_links.select("node", "root")), "node", "left"
            )
            .selectExpr(
                "digest",
                "coalesce(links, 0) + copies - 1 AS links",
                "coalesce(root, node) AS root",
            )
        )
        vector_digests = vectors.select("vec_id", digest.alias("digest"))
        return skew_safe_left_join(
            vector_digests, materialize(cluster_lookup, "classes"), "digest", "vec_id"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "coalesce(root = vec_id, true) AS kept",
        )

    return materialize_steps(embeddings.sparkSession, build_clusters, "embedding-links")


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and its vectors as a matrix.

    Rows are scaled by a power of two, which preserves cosines and prevents overflow when squaring.
    """
    values, lengths = flatten_list_array(vectors)
    starts = group_offsets(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows, None] + np.arange(length)].astype(np.float64)
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _sample_pivots(distinct_vectors: DataFrame, count: int) -> np.ndarray:
    """Sample pivots by hash, so dense regions get more cells, and zero-pad to one dimension."""
    sample = sample_by_hash(distinct_vectors, count, "node").select("vector").toArrow()
    groups = [
        _l2_normalize(matrix) for _, matrix in _group_by_dimension(sample["vector"])
    ] or [np.ones((1, 1))]
    max_dim = groups[-1].shape[1]
    return np.vstack(
        [np.pad(group, ((0, 0), (0, max_dim - group.shape[1]))) for group in groups]
    )


def find_candidate_cells(
    vectors: np.ndarray, pivots: np.ndarray, pivot_distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's nearest pivot and a mask of the other cells to replicate it to.

    If x in the cell of p has a neighbour within radius r in the cell of q, the triangle inequality
    gives d(x, q) <= d(x, p) + 2r. The segment to that neighbour also crosses the hyperplane
    bisecting p and q (whose distance is in `pivot_distances`), so x is within r of that hyperplane.
    For any two cells, vectors are replicated in one direction only.
    """
    common_dim = min(vectors.shape[1], pivots.shape[1])
    cosines = vectors[:, :common_dim] @ pivots[:, :common_dim].T
    primary_cell = cosines.argmax(axis=1)
    max_cosine = cosines.max(axis=1, keepdims=True)
    is_candidate = (
        _cosine_to_euclidean(cosines)
        <= _cosine_to_euclidean(max_cosine) + 2 * radius + DISTANCE_SLACK
    )
    is_candidate &= (
        max_cosine - cosines <= radius * pivot_distances[primary_cell] + DISTANCE_SLACK
    )
    cell_offset = np.arange(len(pivots)) - primary_cell[:, None]
    return primary_cell, is_candidate & np.where(
        cell_offset % 2 == 0, cell_offset > 0, cell_offset < 0
    )


def _assign_cells(
    distinct_vectors: DataFrame, min_cosine: float, cell_rows: int
) -> DataFrame:
    """Add a `cells` column with each vector's primary cell followed by its replica cells."""
    pivots = _sample_pivots(
        distinct_vectors,
        min(num_partitions(distinct_vectors.count(), cell_rows), MAX_PIVOTS),
    )
    radius = math.sqrt(2 - 2 * min_cosine)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_distances = _cosine_to_euclidean(pivots @ pivots.T)
        for batch in batches:
            for offset in range(0, len(batch), SLICE_ROWS):
                batch_slice = batch.slice(offset, SLICE_ROWS)
                for rows, matrix in _group_by_dimension(batch_slice["vector"]):
                    primary_cell, replica_mask = find_candidate_cells(
                        _l2_normalize(matrix), pivots, pivot_distances, radius
                    )
                    replica_counts = replica_mask.sum(axis=1)
                    cells = np.insert(
                        replica_mask.nonzero()[1],
                        group_offsets(replica_counts),
                        primary_cell,
                    )
                    yield batch_slice.take(rows).append_column(
                        "cells",
                        to_list_array(cells.astype(np.int32), replica_counts + 1),
                    )

    schema = StructType(distinct_vectors.schema.fields[:]).add(
        "cells", ArrayType(IntegerType())
    )
    return materialize(distinct_vectors.mapInArrow(assign, schema), "cells")


def _build_tiles(assigned: DataFrame, cell_rows: int) -> DataFrame:
    """Hash each cell's primary vectors, then its replicas, into numbered chunks of bounded size.

    The tile (`low`, `high`) joins a chunk of primary vectors with itself or with any later chunk.
    """
    members = assigned.select(
        "node", "copies", "vector", posexplode("cells").alias("nth", "cell")
    )
    is_primary = col("nth") == 0
    chunk_counts = members.groupBy("cell").agg(
        ceil(count_if(is_primary) / (2 * cell_rows)).cast("int").alias("own"),
        ceil(count_if(~is_primary) / (2 * cell_rows)).cast("int").alias("visiting"),
    )
    num_primary_chunks = col("own")
    num_replica_chunks = col("visiting")
    chunk_id = when(
        is_primary, hash_partition_id(num_primary_chunks, "node")
    ).otherwise(num_primary_chunks + hash_partition_id(num_replica_chunks, "node"))
    paired_chunks = sequence(
        lit(0),
        num_primary_chunks + when(is_primary, num_replica_chunks).otherwise(0) - 1,
    )
    # There is one row of chunk counts per pivot, so `MAX_PIVOTS` bounds the broadcast size.
    return (
        members.join(broadcast(chunk_counts.filter(num_primary_chunks > 0)), "cell")
        .select(
            "cell",
            "node",
            "copies",
            "vector",
            chunk_id.alias("chunk"),
            explode(paired_chunks),
        )
        .withColumns({"low": least("chunk", "col"), "high": greatest("chunk", "col")})
        .drop("col")
    )


def _find_similar_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs with cosine >= `min_cosine`, one slice of `left` at a time."""
    left_unit = _l2_normalize(left)
    right_unit = _l2_normalize(right)
    for offset in range(0, len(left), SLICE_ROWS):
        cosines = (left_unit[offset : offset + SLICE_ROWS] @ right_unit.T).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine - COSINE_SLACK)
        i = candidates // len(right) + offset
        j = candidates % len(right)
        # Matrix product rounding varies by tile, so recheck borderline pairs with the direct formula.
        is_match = cosines[candidates] >= min_cosine + COSINE_SLACK
        a, b = left[i[~is_match]], right[j[~is_match]]
        is_match[~is_match] = (a * b).sum(1) / np.sqrt(
            (a * a).sum(1) * (b * b).sum(1)
        ) >= min_cosine
        yield i[is_match], j[is_match]


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the linked row count and local component root of each linked vector in the tile."""
    nodes, copies, chunk_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "chunk")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    link_counts = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for rows, matrix in _group_by_dimension(tile["vector"]):
        left_mask = chunk_ids[rows] == low
        right_mask = chunk_ids[rows] == high
        for i, j in _find_similar_pairs(
            matrix[left_mask], matrix[right_mask], min_cosine
        ):
            i, j = rows[left_mask][i], rows[right_mask][j]
            if low == high:
                i, j = i[i < j], j[i < j]
            np.add.at(link_counts, i, copies[j])
            np.add.at(link_counts, j, copies[i])
            needs_merge = root[i] != root[j]
            old_roots, new_roots = stars(root[i[needs_merge]], root[j[needs_merge]])
            root[old_roots] = new_roots
            root = root[root]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": nodes[root][has_links],
        }
    )
