"""Pack documents into training sequences with minimal padding and no unnecessary splits."""

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import NumericType, StructType

from leadwise.llm.arrays import blocks, group_offsets, expand_groups
from leadwise.llm.bin_completion import Bin, solve_bin_packing
from leadwise.llm.tables import hash_partition_id, num_partitions, text_or_empty
from leadwise.llm.vocabulary import Vocabulary
from leadwise.llm.workers import map_text_batches
from leadwise.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
BLOCK_BYTES = 1 << 20
POOL_MERGE_FACTOR = 16
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document (`doc_id`, `text`), append `end_id`, and split it if it is too long.

    A document longer than `capacity` is split into pieces of `capacity` tokens; only the first may
    be shorter. `start` is the piece's token offset in the document, and `ids` holds its token ids
    as little-endian uint32. Null or empty text yields only `end_id`. Rows are tokenized
    independently and are not deduplicated. Other columns are ignored, and empty input produces
    empty output.
    """
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            encoded = [vocabulary.encode(text) for text in block["text"].to_pylist()]
            sizes = np.fromiter(map(len, encoded), np.int64)
            ids = np.insert(np.concatenate(encoded), np.cumsum(sizes), end_id).astype(
                "<u4"
            )
            row_idx, piece_idx = expand_groups(sizes // capacity + 1)
            ends = sizes[row_idx] % capacity + 1 + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            byte_offsets = np.append(0, np.cumsum(lengths) * ids.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": pc.take(block["doc_id"], row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return map_text_batches(texts, tokenize_batches, PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = 16_384,
    steps_per_piece: int = 40,
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (`doc_id`, `piece`, `length`) by bin completion.

    Pieces are hash-partitioned into pools of about `pool_pieces`, so each pool has the corpus's
    length distribution and one task can pack it in bounded memory. `steps_per_piece` limits the
    search. Even if it stops early, every piece is assigned, and a pool uses no more sequences than
    best fit would.

    The least-filled sequences of every `POOL_MERGE_FACTOR` pools are then merged into a new pool,
    which is repacked if that reduces the sequence count. This repeats until one pool remains.

    Other columns are preserved, but an existing `sequence_id` or `offset` is replaced. Pools hold
    only numeric columns, so token ids do not add to a task's memory, regardless of their size.
    Pieces of equal length are assigned in (`doc_id`, `piece`) order, and duplicates are each
    assigned a slot. Raises `ValueError` if a length is null or not between 1 and `capacity`.
    """
    settings = capacity, pool_pieces, steps_per_piece
    pieces = pieces.drop("sequence_id", "offset")
    if all(isinstance(field.dataType, NumericType) for field in pieces.schema):
        return _pack_pieces(materialize(pieces, "pieces"), *settings)
    row_id_col = _unique_column_name(pieces, "_row")
    indexed = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    packed = _pack_pieces(
        indexed.select(row_id_col, "doc_id", "piece", "length"), *settings
    )
    # Build a shuffle hash join on the assignments to avoid sorting the rows that hold token ids.
    assignments = packed.select(row_id_col, "sequence_id", "offset").hint(
        "shuffle_hash"
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def _unique_column_name(df: DataFrame, prefix: str) -> str:
    return prefix.ljust(max(map(len, df.columns)) + 1, "_")


def _pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int, steps_per_piece: int
) -> DataFrame:
    """Pack a materialized DataFrame whose rows are narrow enough to shuffle with all columns."""
    total, num_valid = pieces.agg(
        F.count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < total:
        raise ValueError(
            f"{total - num_valid} pieces don't have a length from 1 to {capacity}"
        )
    num_pools = num_partitions(total, pool_pieces)
    pool_col = _unique_column_name(pieces, "_pool")
    schema = StructType(pieces.schema.fields[:])
    schema.add("sequence_id", "long").add("offset", "long").add(pool_col, "integer")

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool_id = key[0].as_py()
        counts = Counter(pool["length"].to_numpy().tolist())
        bins = solve_bin_packing(
            counts, capacity, steps_per_piece * max(len(pool), pool_pieces)
        )
        existing_ids = np.unique(pool["sequence_id"].drop_null().to_numpy())
        if not len(existing_ids):
            pool = _assign_slots(pool, bins, np.arange(len(bins)) * num_pools + pool_id)
        elif len(bins) < len(existing_ids):
            pool = _assign_slots(pool, bins, existing_ids)
        is_final = ~_select_underfilled_pieces(
            pool, capacity, pool_pieces // POOL_MERGE_FACTOR
        )
        next_pool = pa.array(
            np.full(len(pool), pool_id // POOL_MERGE_FACTOR, np.int32), mask=is_final
        )
        return pool.drop_columns(pool_col).append_column(pool_col, next_pool)

    def pack_pools(pooled: DataFrame, count: int) -> DataFrame:
        by_pool = pooled.repartitionById(count, pool_col).groupBy(pool_col)
        return materialize(by_pool.applyInArrow(pack_pool, schema), "placed")

    null_assignments = dict.fromkeys(["sequence_id", "offset"], lit(None).cast("long"))
    initial_pool = hash_partition_id(num_pools, "doc_id", "piece", "length")
    bucketed = pieces.withColumns({**null_assignments, pool_col: initial_pool})
    finalized = []
    current = pack_pools(bucketed, num_pools)
    num_active_pools = num_pools
    while num_active_pools > 1:
        num_active_pools = num_partitions(num_active_pools, POOL_MERGE_FACTOR)
        finalized.append(current.filter(isnull(pool_col)))
        current = pack_pools(current.filter(isnotnull(pool_col)), num_active_pools)
    return reduce(DataFrame.union, finalized, current).drop(pool_col)


def _assign_slots(
    pool: pa.Table, bins: list[Bin], sequence_ids: np.ndarray
) -> pa.Table:
    """Assign each piece to a slot of its length in `bins`. Bin i uses `sequence_ids[i]`."""
    slot_lengths = np.array([length for bin_lengths in bins for length in bin_lengths])
    bin_idx, slot_idx = expand_groups(np.fromiter(map(len, bins), np.int64))
    global_offsets = group_offsets(slot_lengths)
    offsets = global_offsets - global_offsets[np.arange(len(slot_lengths)) - slot_idx]
    by_length = np.argsort(slot_lengths, kind="stable")
    return (
        pool.sort_by([(name, "ascending") for name in ("length", "doc_id", "piece")])
        .drop_columns(["sequence_id", "offset"])
        .append_column("sequence_id", [sequence_ids[bin_idx[by_length]]])
        .append_column("offset", [offsets[by_length]])
    )


def _select_underfilled_pieces(pool: pa.Table, capacity: int, count: int) -> np.ndarray:
    """Return a mask of about `count` pieces, selecting the least-filled sequences in full."""
    _, sequence_idx = np.unique(pool["sequence_id"].to_numpy(), return_inverse=True)
    token_counts = np.bincount(sequence_idx, pool["length"].to_numpy())
    by_fill = np.argsort(token_counts, kind="stable")
    piece_offsets = group_offsets(np.bincount(sequence_idx)[by_fill])
    return np.isin(
        sequence_idx,
        by_fill[(piece_offsets <= count) & (token_counts[by_fill] < capacity)],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence.

    `doc_ids` and `offsets` give the document boundaries needed to build an attention mask.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
