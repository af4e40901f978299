"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Candidate pairs are documents that share a prefix signature (see `prefixes`), and every edge is
verified against the shingle sets. Pairs already in the same connected component are skipped, so a
cluster of n near-duplicates costs about n verifications rather than n squared.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)

from leadwise.llm.components import materialize_components
from leadwise.llm.shingle_index import BLOCK_BYTES, profile_documents
from leadwise.llm.tables import (
    MaterializedTable,
    bytes_or_empty,
    hash_partition_id,
    skew_safe_left_join,
    materialize_with_metrics,
)
from leadwise.session import trigger_shuffle_cleanup
from leadwise.sources.scratch import materialize_steps

# Approximate maximum rows per tile when hash-partitioning the documents that share a signature.
TILE_ROWS = 256


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `n_shingles` and `component_id` for each document (`doc_id`, `text`).

    Two documents match when the Jaccard similarity of their `width`-word shingle sets is at least
    `percent` percent. Clusters are the connected components of the matches, and `component_id` is
    the smallest id in the cluster. Shingles are compared as 64-bit hashes. A text with fewer than
    `width` words is a single shingle. A null text or one without words has no shingles and never
    matches; a row with a null id never matches either. Rows with a duplicate id each get an output
    row but count as one cluster member. Texts are never truncated. Other columns are ignored, and
    empty input yields empty output.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    texts = documents.select(
        col("doc_id").cast("long"), bytes_or_empty("text").alias("text")
    )

    def build_clusters() -> DataFrame:
        profiled = profile_documents(texts, width, percent, block_bytes)
        profiles, _, _, [eligible_count] = materialize_with_metrics(
            profiled, "profiles", F.count("digest")
        )
        trigger_shuffle_cleanup(documents.sparkSession)
        eligible_df = profiles.filter("digest IS NOT NULL").withColumnRenamed(
            "doc_id", "node"
        )
        exact_duplicates = _find_exact_duplicates(eligible_df.select("node", "digest"))
        shingle_sets = eligible_df.join(
            exact_duplicates.for_join(), ["node", "digest"], "left_anti"
        )
        known_edges = exact_duplicates.rows.select("node", "partner")
        components = _compute_components(
            shingle_sets, eligible_count - exact_duplicates.count, known_edges, percent
        )
        return profiles.join(
            components.for_join().toDF("doc_id", "root"), "doc_id", "left"
        ).selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
        )

    return materialize_steps(documents.sparkSession, build_clusters, "near-duplicates")


def deduplicate_documents(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows share that id, only one is kept. Rows with a null id are all kept.
    """
    clusters = cluster_near_duplicates(documents, width, percent).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = (
        clusters.groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1")
        .selectExpr("doc_id", "doc_id = component_id AS stays")
    )
    materialized = materialize_with_metrics(
        duplicate_ids, "contested-ids", count_if("stays")
    )
    duplicate_ids, [repeated_id_count] = materialized.for_join(), materialized.figures
    deduplicated_df = documents.join(
        duplicate_ids.select("doc_id"), "doc_id", "left_anti"
    )
    if repeated_id_count:
        repeated_df = documents.join(
            duplicate_ids.filter("stays").select("doc_id"), "doc_id", "left_semi"
        )
        first_row = min_by(struct(repeated_df["*"]), to_json(struct(repeated_df["*"])))
        deduplicated_df = deduplicated_df.unionByName(
            repeated_df.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")
        )
    return deduplicated_df.select(documents["*"])


def _find_exact_duplicates(digests: DataFrame) -> MaterializedTable:
    """Return documents with the same shingle set as a smaller id; `partner` is the smallest one."""
    canonical_ids = (
        digests.groupBy("digest")
        .agg(F.min("node").alias("partner"), F.max("node").alias("last"))
        .filter("partner < last")
    )
    pairs = skew_safe_left_join(
        digests,
        materialize_with_metrics(canonical_ids.drop("last"), "firsts"),
        "digest",
        "node",
    )
    return materialize_with_metrics(pairs.filter("partner < node"), "exact-copies")


def _compute_components(
    shingle_sets: DataFrame, set_count: int, known_edges: DataFrame, percent: int
) -> MaterializedTable:
    """Return the connected components of the similarity graph as (`node`, `root`).

    Each iteration verifies only the best candidate for each document. Once the cross-component
    candidate pairs fit the budget or stop halving, all remaining pairs are verified.
    """
    pair_budget = 4 * set_count
    pending_pair_count = math.inf
    # Until a signature's postings are counted, use its rarest token's band as an upper bound.
    postings = _build_postings(shingle_sets, col("node")).withColumn(
        "holders", expr("shiftleft(1L, band)")
    )
    for iteration in count():
        edges = _verify_pairs(
            _find_best_candidate_pairs(postings, iteration), shingle_sets, percent
        )
        components = materialize_components(edges.union(known_edges))
        previous_pair_count = pending_pair_count
        known_edges = components.rows
        sets_with_roots = shingle_sets.join(components.for_join(), "node", "left")
        postings, pending_pair_count = _prune_postings(
            _build_postings(sets_with_roots, coalesce("root", "node"))
        )
        minority_postings = postings.filter("root != main_root")
        if pending_pair_count is None:
            return components
        if (
            pending_pair_count <= pair_budget
            or 2 * pending_pair_count > previous_pair_count
        ):
            edges = _verify_pairs(
                _find_remaining_pairs(minority_postings, postings),
                shingle_sets,
                percent,
            )
            return materialize_components(edges.union(known_edges))


def _build_postings(shingle_sets: DataFrame, root: Column) -> DataFrame:
    """Return one row per set and signature, with the `root` of the set's current component."""
    return shingle_sets.select("node", root.alias("root"), "size", inline("signatures"))


def _prune_postings(postings: DataFrame) -> tuple[DataFrame, int | None]:
    """Keep only the postings whose signature occurs in more than one component.

    Adds each signature's posting count (`holders`) and its most frequent component (`main_root`).
    Postings that fail the size filter against all others for their signature are dropped. Also
    returns an upper bound on the cross-component candidate pairs, or None if there are none.
    """
    size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    shared_signatures = (
        postings.groupBy("signature", "root")
        .agg(F.count("*").alias("holders"), *size_bounds)
        .groupBy("signature")
        .agg(
            F.count("*").alias("groups"),
            F.sum("holders").alias("holders"),
            F.max(struct("holders", "root"))["root"].alias("main_root"),
            *size_bounds,
        )
        .filter("groups > 1 AND size <= reach")
        .selectExpr(
            "signature", "holders", "main_root", "size AS smallest", "reach AS farthest"
        )
    )
    postings_with_stats = skew_safe_left_join(
        postings,
        materialize_with_metrics(shared_signatures, "contested"),
        "signature",
        "node",
    )
    filtered_postings = postings_with_stats.filter(
        "size <= farthest AND smallest <= reach"
    )
    pair_count_bound = expr("sum(if(root != main_root, holders, NULL))")
    materialized = materialize_with_metrics(
        filtered_postings.drop("smallest", "farthest"),
        "open-postings",
        pair_count_bound,
    )
    return materialized.rows, materialized.figures[0]


def _tile_count() -> Column:
    return ceil(col("holders") / TILE_ROWS).cast("int")


def _tile_id() -> Column:
    return hash_partition_id(_tile_count(), "node", "signature")


def _is_candidate_pair() -> Column:
    return expr("root != other.root AND size <= other.reach AND other.size <= reach")


def _find_best_candidate_pairs(postings: DataFrame, iteration: int) -> DataFrame:
    """Pick one candidate per set: the set that is most often the representative of its tiles.

    A tile's representative is the set with the highest `reach` relative to its size. It has the
    fewest rare tokens of its own, so it is the closest to what the other sets have in common.
    """
    tile_window = Window.partitionBy("signature", "tile").orderBy(
        col("size") / col("reach"), xxhash64("node", lit(iteration))
    )
    representative = first(struct("node", "root", "size", "reach")).over(tile_window)
    candidates = (
        postings.withColumn("tile", _tile_id())
        .withColumn("other", representative)
        .filter(_is_candidate_pair())
    )
    pair_counts = candidates.groupBy("node", col("other.node").alias("partner")).count()
    ranking_key = struct("count", xxhash64("partner", lit(iteration)))
    return pair_counts.groupBy("node").agg(
        max_by("partner", ranking_key).alias("partner")
    )


def _find_remaining_pairs(
    minority_postings: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return all cross-component candidate pairs. Each has a member outside `main_root`."""
    other = struct("node", "root", "size", "reach").alias("other")
    all_tiles = explode(sequence(lit(0), _tile_count() - 1)).alias("tile")
    return (
        postings.withColumn("tile", _tile_id())
        .join(
            minority_postings.select("signature", all_tiles, other),
            ["signature", "tile"],
        )
        .filter(_is_candidate_pair())
        .selectExpr(
            "greatest(node, other.node) AS node", "least(node, other.node) AS partner"
        )
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs that meet the Jaccard threshold. Skewed sets are replicated across tasks."""
    candidates = materialize_with_metrics(pairs, "candidates")
    pairs = candidates.rows
    for side, other_side in (("node", "partner"), ("partner", "node")):
        ids = candidates.rows.select(side).distinct().toDF("node")
        candidate_sets = shingle_sets.join(
            candidates.for_join(ids), "node", "left_semi"
        )
        side_sets = candidate_sets.select("node", struct("size", "shared")).toDF(
            side, f"{side}_set"
        )
        pairs = skew_safe_left_join(pairs, side_sets, side, other_side)
    intersection_size = size(
        array_intersect("node_set.shared", "partner_set.shared")
    ).cast("long")
    total_size = col("node_set.size") + col("partner_set.size")
    return pairs.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("node", "partner")
