"""Order each document's shingles by corpus frequency and compute its prefix signatures.

Documents are hash-partitioned into blocks. Each block requests the counts of its distinct tokens,
in one packed row per shard of the token space, and each shard responds with one byte per token.
This avoids skew: a shingle that occurs in a third of all documents costs one entry per block, and
no task ever sees all the documents that contain it.

There are as many shards as blocks, so one row per pair would grow quadratically with the corpus.
Instead, a block sends requests to at most `FAN_OUT` shard ranges. While a range spans several
shards, relays merge its requests, forward them to its subranges, and route the responses back. A
relay serves as many requesters as each requester has ranges, so it holds about as many tokens as
one block.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from leadwise.llm.arrays import blocks, to_list_array, find_runs, group_offsets
from leadwise.llm.prefixes import OrderedSets, min_overlap, signatures
from leadwise.llm.shingles import shingle_sets
from leadwise.llm.tables import hash_partition_id, num_partitions
from leadwise.llm.workers import release_memory_and_return

BLOCK_BYTES = 6 << 20
SLICE_BYTES = 1 << 18
FAN_OUT = 1024
REQUEST_SCHEMA = "route int, asker int, keys binary, counts binary"
RESPONSE_SCHEMA = "route int, asker int, bands binary"
PROFILE_SCHEMA = (
    "doc_id long, size long, digest binary, shared array<long>, "
    "signatures array<struct<signature: long, band: byte, reach: long>>"
)


def profile_documents(
    texts: DataFrame, width: int, threshold_percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the shingle set `size` and `signatures` per row of `texts` (`doc_id`, binary `text`).

    `shared` holds the tokens that may also occur in other documents, and `digest` is a hash of the
    whole set. If too few tokens are shared to reach the similarity threshold, the digest is null
    and both arrays are empty. This applies to most of a corpus, and to rows with a null id.
    Duplicates of an earlier row also get empty arrays.
    """
    total_bytes = texts.agg(F.sum(length("text") + 64)).first()[0]
    num_blocks = max(
        num_partitions(total_bytes, block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    by_block = texts.withColumn(
        "block", hash_partition_id(num_blocks, "doc_id", "text")
    ).groupBy("block")
    fan_out, span = _plan_routing(num_blocks)
    requests_df = by_block.applyInArrow(
        lambda block: release_memory_and_return(
            _build_block_requests(block, width, num_blocks, span)
        ),
        REQUEST_SCHEMA,
    )
    responses_df = _resolve_requests(requests_df, fan_out, span)
    return by_block.cogroup(responses_df.groupBy("asker")).applyInArrow(
        lambda block, replies: release_memory_and_return(
            _profile_block(block, replies, width, num_blocks, threshold_percent)
        ),
        PROFILE_SCHEMA,
    )


def _plan_routing(num_shards: int) -> tuple[int, int]:
    """Return the fan-out per hop and the number of shards spanned by each of a block's routes.

    Uses the smallest fan-out that needs no more hops than `FAN_OUT` would. A larger one would leave
    the first hop with few routes, concentrating much of the corpus on their relays.
    """
    num_hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_shards)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**num_hops >= num_shards)
    return fan_out, fan_out ** (num_hops - 1)


def _resolve_requests(questions: DataFrame, fan_out: int, span: int) -> DataFrame:
    """Return one response per request, where each request's `route` covers `span` shards."""
    if span == 1:
        return questions.groupBy("route").applyInArrow(
            _compute_frequency_bands, RESPONSE_SCHEMA
        )
    child_span = span // fan_out
    relayed_df = questions.selectExpr("*", f"int(asker DIV {fan_out}) AS relay")
    by_relay = relayed_df.groupBy("route", "relay")
    forwarded_df = by_relay.applyInArrow(
        lambda requests: _forward(requests, child_span), REQUEST_SCHEMA
    )
    child_responses_df = _resolve_requests(forwarded_df, fan_out, child_span)
    responses_df = child_responses_df.selectExpr(
        "*", f"int(route DIV {fan_out}) AS wider"
    )
    return by_relay.cogroup(responses_df.groupBy("wider", "asker")).applyInArrow(
        _relay_responses, RESPONSE_SCHEMA
    )


def _iter_shingle_sets(block: pa.Table, width: int) -> Iterator[np.ndarray]:
    for batch in blocks(block.to_batches(), "text", SLICE_BYTES):
        yield from shingle_sets(batch["text"].to_pylist(), width)


def _counter_keys(tokens: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each token's shard id and its low 32 bits into a 64-bit counter key.

    The few tokens whose keys collide are counted together. This only moves them later in the
    frequency order, and does so consistently for every document.
    """
    shift = np.uint64(32)
    return (
        (tokens >> shift) * np.uint64(num_shards)
    ) >> shift << shift | tokens.astype(np.uint32)


def _to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split `values` into consecutive chunks of lengths `counts` and serialize each to binary."""
    ends = np.cumsum(counts)
    return pa.array(
        [chunk.tobytes() for chunk in np.split(values, ends)[:-1]], pa.binary()
    )


def _joined(binary_column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(binary_column.to_pylist()), kind)


def _delta_encode_keys(keys: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Delta-encode each sorted run of keys, split into byte planes so the high bytes compress."""
    offsets = group_offsets(counts)
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[offsets] = keys[offsets]
    chunks = np.split(deltas.view(np.uint8).reshape(-1, keys.itemsize), offsets)[1:]
    return pa.array([chunk.T.tobytes() for chunk in chunks], pa.binary())


def _decode_request_keys(questions: pa.Table, kind: type) -> np.ndarray:
    """Reverse `_delta_encode_keys` for every request and concatenate the keys in request order."""
    keys = []
    for encoded in questions["keys"]:
        byte_planes = np.frombuffer(encoded.as_buffer(), np.uint8).reshape(
            np.dtype(kind).itemsize, -1
        )
        keys.append(np.stack(byte_planes, axis=1).view(kind).cumsum(dtype=kind))
    return np.concatenate(keys)


def _build_requests(
    keys: np.ndarray, counts: np.ndarray, asker: pa.Scalar, span: int
) -> pa.Table:
    """Pack sorted keys into one request per route. Single-shard routes omit the keys' shard id."""
    routes = (keys >> np.uint64(32)).astype(np.int32) // span
    offsets, keys_per_route = find_runs(routes)
    return pa.table(
        {
            "route": routes[offsets],
            "asker": pa.repeat(asker, len(keys_per_route)),
            "keys": _delta_encode_keys(
                keys if span > 1 else keys.astype(np.uint32), keys_per_route
            ),
            "counts": _to_binary_array(counts.astype(np.uint32), keys_per_route),
        }
    )


def _build_block_requests(
    block: pa.Table, width: int, num_shards: int, span: int
) -> pa.Table:
    keys = np.sort(
        _counter_keys(
            np.concatenate(list(_iter_shingle_sets(block, width))), num_shards
        )
    )
    offsets, counts = find_runs(keys)
    return _build_requests(keys[offsets], counts, block["block"][0], span)


def _forward(questions: pa.Table, span: int) -> pa.Table:
    keys, key_indices = np.unique(
        _decode_request_keys(questions, np.uint64), return_inverse=True
    )
    totals = np.bincount(key_indices, _joined(questions["counts"], np.uint32))
    # Capping is safe: counts only order the tokens, and every document sees the same count.
    return _build_requests(
        keys, np.minimum(totals, 2**32 - 1), questions["relay"][0], span
    )


def _build_responses(questions: pa.Table, bands: np.ndarray) -> pa.Table:
    keys_per_request = [
        len(encoded.as_buffer()) // 4 for encoded in questions["counts"]
    ]
    return questions.select(["route", "asker"]).append_column(
        "bands", _to_binary_array(bands, keys_per_request)
    )


def _compute_frequency_bands(questions: pa.Table) -> pa.Table:
    key_indices = np.unique(
        _decode_request_keys(questions, np.uint32), return_inverse=True
    )[1]
    totals = np.bincount(key_indices, _joined(questions["counts"], np.uint32))
    return _build_responses(questions, np.frexp(totals)[1].astype(np.int8)[key_indices])


def _relay_responses(questions: pa.Table, replies: pa.Table) -> pa.Table:
    key_indices = np.unique(
        _decode_request_keys(questions, np.uint64), return_inverse=True
    )[1]
    return _build_responses(
        questions, _joined(replies.sort_by("route")["bands"], np.int8)[key_indices]
    )


def _profile_block(
    block: pa.Table,
    replies: pa.Table,
    width: int,
    num_shards: int,
    threshold_percent: int,
) -> pa.Table:
    token_sets = list(_iter_shingle_sets(block, width))
    sizes = np.fromiter(map(len, token_sets), np.int64)
    key_indices = np.unique(
        _counter_keys(np.concatenate(token_sets), num_shards), return_inverse=True
    )[1]
    all_bands = _joined(replies.sort_by("route")["bands"], np.int8)[key_indices]

    digests, tokens, bands, seen = [], [], [], set()
    for doc_id, doc_tokens, offset in zip(
        block["doc_id"].to_pylist(), token_sets, group_offsets(sizes), strict=True
    ):
        doc_bands = all_bands[offset : offset + len(doc_tokens)]
        digest = None
        shared_indices = slice(0)
        num_shared = np.count_nonzero(doc_bands > 1)
        if (
            doc_id is not None
            and 0 < min_overlap(len(doc_tokens), threshold_percent) <= num_shared
        ):
            digest = xxhash.xxh3_128_digest(doc_tokens)
            if (doc_id, digest) not in seen:
                seen.add((doc_id, digest))
                shared_indices = np.argsort(doc_bands, kind="stable")[-num_shared:]
        digests.append(digest)
        tokens.append(doc_tokens[shared_indices])
        bands.append(doc_bands[shared_indices])

    shared_counts = np.fromiter(map(len, tokens), np.int64)
    ordered_sets = OrderedSets(
        sizes, shared_counts, np.concatenate(tokens), np.concatenate(bands)
    )
    prefix_signatures = signatures(ordered_sets, threshold_percent)
    signature_structs = pa.StructArray.from_arrays(
        [
            prefix_signatures.keys.view(np.int64),
            prefix_signatures.bands,
            prefix_signatures.reaches,
        ],
        ["signature", "band", "reach"],
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_list_array(ordered_sets.tokens.view(np.int64), shared_counts),
            "signatures": to_list_array(
                signature_structs,
                np.bincount(prefix_signatures.owners, minlength=len(token_sets)),
            ),
        }
    )
