"""Tests for the Jaccard join, embedding join and connected components against brute force."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import count, spark_partition_id

from leadwise.llm import (
    embedding_join,
    jaccard_join,
    plain_sql,
    queries,
    shingle_index,
    tables,
)
from leadwise.llm.components import connected_components
from leadwise.llm.prefixes import OrderedSets, signatures
from leadwise.llm.shingles import shingle_sets
from leadwise.session import create_local_df
from tests.llm.support import (
    documents,
    generate_words,
    physical_plan,
    run_sql,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def is_jaccard_similar(left: set, right: set, percent: int = 75) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def test_hashed_shingles_preserve_intersection_sizes():
    rng = random.Random(7)
    fragments = [
        "a",
        "A",
        "É",
        "é",
        "\0",
        "\u00a0",
        "eightbyt",
        " ",
        " ",
        " ",
        "\t",
        "\r\n",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(200)]
    hashed_sets = [
        set(hashes) for hashes in shingle_sets([text.encode() for text in texts], 5)
    ]
    exact_sets = list(map(shingles, texts))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]
    assert [len(hashes) for hashes in shingle_sets([b"", b" \n"], 5)] == [0, 0]


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
@pytest.mark.parametrize("bands", [(2, 7, 12), (7,), (12,), (7, 12)])
def test_similar_sets_share_a_signature_within_size_bounds(percent, bands):
    rng = random.Random(percent)
    sets = []
    for size in (*range(1, 20), 31, 33, 64, 70, 130, 600):
        base = [(rng.choice(bands), rng.getrandbits(64)) for _ in range(size)]
        sets += [
            set(rng.sample(base, rng.randint(size // 2 + 1, size))) for _ in range(10)
        ]
    singleton_counts = [rng.choice([0, 0, len(token_set) // 8]) for token_set in sets]
    ordered = [token for token_set in sets for token in sorted(token_set)]
    counts = np.array(list(map(len, sets)))
    tokens = np.array([token for _, token in ordered], np.uint64)
    signature_arrays = signatures(
        OrderedSets(
            counts + singleton_counts,
            counts,
            tokens,
            np.array([band for band, _ in ordered], np.int8),
        ),
        percent,
    )
    size_bounds = [{} for _ in sets]
    for set_idx, key, _, max_size in zip(*signature_arrays, strict=True):
        size_bounds[set_idx][key] = max_size
    full_sets = [
        token_set | {(i, n, None) for n in range(singleton_counts[i])}
        for i, token_set in enumerate(sets)
    ]
    for a, b in combinations(range(len(sets)), 2):
        if is_jaccard_similar(full_sets[a], full_sets[b], percent):
            shared_keys = size_bounds[a].keys() & size_bounds[b].keys()
            assert any(
                size_bounds[a][key] >= len(full_sets[b])
                and size_bounds[b][key] >= len(full_sets[a])
                for key in shared_keys
            )


def test_near_duplicate_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 32)
    rng = random.Random(8)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "a b c d e",
        "A B C D E",
        "a a a a a a a",
        "a a a a a",
    ]
    for size, num_copies, max_edits in (
        (12, 10, 1),
        (60, 150, 3),
        (40, 1100, 1),
        (30_000, 3, 700),
    ):
        base = generate_words(rng, size)
        for _ in range(num_copies):
            words = base[: size - rng.randint(0, 3)]
            for _ in range(rng.randint(0, max_edits)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y", "z"])
            texts.append(" ".join(words))
    chain = generate_words(rng, 400)
    texts += [" ".join(chain[start : start + 74]) for start in range(0, 300, 10)]
    rng.shuffle(texts)

    sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a]) < 2 * len(sets[b]) < 4 * len(sets[a])
        and is_jaccard_similar(sets[a], sets[b])
    ]
    roots = find_connected_components(range(len(sets)), edges)
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, enumerate(texts)), block_bytes=50_000
    )
    assert collect_sorted_tuples(clusters_df) == [
        (i, len(shingle_set), roots[i]) for i, shingle_set in enumerate(sets)
    ]


def test_shingle_counts_are_independent_of_relay_stage_count(spark, monkeypatch):
    rng = random.Random(7)
    words = generate_words(rng, 300)
    texts = [
        " ".join(words[start : start + 40]).encode()
        for start in rng.choices(range(99), k=80)
    ]
    docs_df = create_local_df(
        spark, enumerate([*texts, b""]), "doc_id long, text binary"
    )
    expected = collect_sorted_tuples(
        shingle_index.profile_documents(docs_df, 5, 75, block_bytes=1200)
    )
    monkeypatch.setattr(shingle_index, "FAN_OUT", 3)
    relayed_df = shingle_index.profile_documents(docs_df, 5, 75, block_bytes=1200)
    assert (
        physical_plan(relayed_df).count("FlatMapCoGroups") >= 3
        and collect_sorted_tuples(relayed_df) == expected
    )


@pytest.mark.parametrize("block_count", [33, 50])
def test_relay_token_count_is_bounded_by_block_size(spark, monkeypatch, block_count):
    rng = random.Random(12)
    original_forward = shingle_index._forward
    texts = [
        " ".join(generate_words(rng, 24)).encode() for _ in range(50 * block_count)
    ]
    block_bytes = math.ceil(sum(len(text) + 64 for text in texts) / block_count)
    block_tokens = 50 * 20

    def bounded_forward(requests, span):
        num_tokens = sum(map(len, requests["counts"].to_pylist())) // 4
        if num_tokens > 2 * block_tokens:
            raise MemoryError(f"a relay holds {num_tokens} tokens")
        return original_forward(requests, span)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(shingle_index, "FAN_OUT", 32)
    monkeypatch.setattr(shingle_index, "_forward", bounded_forward)
    docs_df = create_local_df(spark, enumerate(texts), "doc_id long, text binary")
    profiles_df = shingle_index.profile_documents(docs_df, 5, 75, block_bytes)
    assert physical_plan(profiles_df).count("FlatMapCoGroups") >= 2
    assert collect_sorted_tuples(profiles_df, "doc_id", "size") == [
        (doc_id, 20) for doc_id in range(len(texts))
    ]


def test_deduplication_keeps_one_document_per_cluster(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, "c"),
    ]
    deduplicated_df = jaccard_join.deduplicate_documents(
        docs_df := documents(spark, rows)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (2,),
        (4,),
        (5,),
        (6,),
        (None,),
    ]
    assert jaccard_join.deduplicate_documents(docs_df.limit(0)).isEmpty()


def test_connected_components_across_partitions(spark):
    rng = random.Random(9)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 160)),
        (7, 7),
        (99, 99),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_df(spark, [*edges, (1, None)], "a long, b long"), 30
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if root != node
    }


def test_hot_key_is_spread_across_partitions_without_broadcast(
    spark, monkeypatch, with_settings
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    skewed_df = spark.range(8000).selectExpr("id", "if(id % 4 > 0, 0, id) AS key")
    with with_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        joined_df = tables.skew_safe_left_join(
            skewed_df,
            spark.range(5).selectExpr("id AS key", "id AS found"),
            "key",
            "id",
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("found"))
            .collect()
        )
    assert (
        max(row[1] for row in partition_counts) < 3000
        and sum(row[2] for row in partition_counts) == 6002
    )


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, 0.995), (16, 0.9)])
def test_embedding_clusters_match_brute_force(spark, dimensions, min_cosine):
    rng = np.random.default_rng(10)
    centroids = rng.normal(size=(25, dimensions))
    vectors = centroids[rng.integers(0, 25, 500)] + rng.normal(
        0, 0.3, (500, dimensions)
    )
    vectors[:170] = centroids[0] + rng.normal(0, 1e-3, (170, dimensions))
    vectors[170:200] = vectors[200]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    roots = find_connected_components(range(500), np.argwhere(adjacency).tolist())
    embeddings_df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    assert collect_sorted_tuples(
        embedding_join.cluster_embeddings(embeddings_df, min_cosine, cell_rows=25)
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in range(500)
    ]


def test_clustered_vectors_probe_few_candidate_cells():
    vectors = np.random.default_rng(11).normal(size=(2000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroid_distances = np.linalg.norm(vectors[:50, None] - vectors[:50], axis=2)
    _, probes = embedding_join.find_candidate_cells(
        vectors, vectors[:50], centroid_distances, radius=0.05
    )
    assert 0 < probes.sum() < len(vectors)


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )
    assert collect_sorted_tuples(
        embedding_join.cluster_embeddings(embeddings_df, 1.0)
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid_rows),
        (None, 0, None, True),
    ]
    assert embedding_join.cluster_embeddings(embeddings_df.limit(0)).isEmpty()


def test_sample_results_match_plain_sql(spark, medium_dir):
    assert_same_rows(
        queries.near_duplicate_documents(spark, medium_dir),
        run_sql(plain_sql.NEAR_DUPLICATE_DOCUMENTS_SQL, medium_dir, "documents"),
    )
    assert_same_rows(
        queries.embedding_duplicates(spark, medium_dir),
        run_sql(plain_sql.EMBEDDING_DUPLICATES_SQL, medium_dir, "embeddings"),
    )
