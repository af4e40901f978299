"""Detect benchmark items in a corpus, including reformatted or slightly edited copies."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkConf
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_sort, col, collect_set, lit, struct, when

from leadwise.llm.arrays import blocks, to_list_array, find_runs, group_offsets
from leadwise.llm.qgram_filter import (
    BLANK,
    INDEX_BYTES_PER_CHAR,
    Matches,
    PassageIndex,
    fold,
    build_normalization_table,
)
from leadwise.llm.tables import (
    hash_partition_id,
    num_partitions,
    text_or_empty,
    exclude_doc_ids,
    materialize_with_metrics,
)
from leadwise.llm.workers import map_text_batches, get_overhead_bytes_per_core
from leadwise.sources.scratch import materialize

BLOCK_BYTES = 1 << 20
# At four bytes per character, the largest batch is a 32 MB broadcast.
LEAST_BATCH_CHARS = 1 << 19
MOST_BATCH_CHARS = 1 << 23
MATCHES_SCHEMA = "doc_id long, item_id long, passage_no int, start long, end long, edits int, is_short boolean"
# Scripts from this code point upward are treated as having no spaces between words.
CJK_START_CODE_POINT = 0x2E80


@dataclass(frozen=True)
class MatchRules:
    """Rules that determine whether a document contains a benchmark item.

    Both texts are lowercased, and each run of non-alphanumeric characters becomes one space. A
    document matches if it contains the whole item, or an excerpt of at least `excerpt_chars` from
    any offset, with up to `edit_percent` insertions, deletions and substitutions per 100
    characters.

    An item under `min_chars` is *short*, measured in UTF-8 bytes so that an ideograph counts as
    three. Short items require an exact, whole-word match. An answer such as "yes" can occur by
    chance, so these matches are reported separately and count as contamination only if
    `short_items_count` is set.

    An item longer than `passage_chars` is searched and reported as passages of that length. The
    passages overlap enough that splitting does not affect which documents match the item.
    """

    edit_percent: int = 10
    passage_chars: int = 200
    min_chars: int = 20
    excerpt_chars: int = 60
    short_items_count: bool = False

    def __post_init__(self):
        if not (
            0 <= self.edit_percent <= 50
            and 0 < self.min_chars <= self.passage_chars <= 1000
        ):
            raise ValueError(
                "need edit_percent <= 50 and 0 < min_chars <= passage_chars <= 1000"
            )
        if not 0 < 2 * self.excerpt_chars <= self.passage_chars:
            raise ValueError("need 0 < 2 * excerpt_chars <= passage_chars")


def max_batch_chars(conf: SparkConf) -> int:
    """Return how many passage characters a task can index in half of its worker's memory."""
    indexable_chars = get_overhead_bytes_per_core(conf) // (2 * INDEX_BYTES_PER_CHAR)
    return min(max(indexable_chars, LEAST_BATCH_CHARS), MOST_BATCH_CHARS)


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    batch_chars: int | None = None,
) -> DataFrame:
    """Find passages of `benchmark` (`item_id`, `text`) in `documents` (`doc_id`, `text`).

    Returns one row per document and matching passage. `start` and `end` are the code point offsets
    of the occurrence with the fewest `edits`, with ties going to the first. If only excerpts of
    the passage occur, the one furthest below its edit budget is returned. `is_short` flags matches
    of short items.

    The corpus is never shuffled. Passages are broadcast in batches of about `batch_chars`, which
    bounds the broadcast size, and the corpus is scanned once per batch. By default, batches are as
    large as executor memory allows (`max_batch_chars`). Batch size does not affect which passages
    match.

    Texts of any length are searched in full. Null texts and texts with no alphanumeric characters
    never match. Duplicate documents are each searched, duplicate items are deduplicated, and other
    columns are ignored. The result is empty if either input is empty.
    """
    spark = documents.sparkSession
    normalization_table = spark.sparkContext.broadcast(build_normalization_table())

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_passages(batch, rules, normalization_table.value)
            for batch in batches
        )

    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    schema = "item_id long, passage_no int, letters array<int>, is_short boolean"
    passages, passage_count, *_ = materialize_with_metrics(
        items.distinct().mapInArrow(split_items, schema), "passages"
    )
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )

    def scan_corpus(passage_batch: pa.Table) -> DataFrame:
        broadcast_passages = spark.sparkContext.broadcast(passage_batch)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if len(broadcast_passages.value):
                matcher = _PassageMatcher(broadcast_passages.value, rules)
                for block in blocks(batches, "text", BLOCK_BYTES):
                    yield from _search_block(block, matcher, normalization_table.value)

        try:
            return materialize(
                map_text_batches(texts, scan_partition, MATCHES_SCHEMA), "matches"
            )
        finally:
            broadcast_passages.destroy()

    batch_chars = batch_chars or max_batch_chars(spark.sparkContext.getConf())
    num_batches = num_partitions(passage_count * rules.passage_chars, batch_chars)
    batch_id = hash_partition_id(num_batches, "item_id", "passage_no", "letters")
    batch_matches = (
        scan_corpus(passages.filter(batch_id == i).toArrow())
        for i in range(num_batches)
    )
    return reduce(DataFrame.union, batch_matches)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document with its `contaminated` flag, `n_items` and `matches`.

    Short-item matches that don't count as contamination are listed in `short_matches`. Rows with
    the same id share their matches, and rows with a null id have none.
    """
    match = struct("start", "end", "item_id", "passage_no", "edits")
    match_filters = {
        "matches": _is_counted_match(rules),
        "short_matches": ~_is_counted_match(rules),
    }
    aggregations = [
        array_sort(collect_set(when(match_filters[name], match)))
        for name in match_filters
    ]
    matches_by_doc = (
        find_passages(documents, benchmark, rules)
        .groupBy("doc_id")
        .agg(*aggregations)
        .toDF("doc_id", *match_filters)
    )
    doc_ids = documents.select(col("doc_id").cast("long"))
    return doc_ids.join(matches_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(array_size(matches) > 0, false) AS contaminated",
        "coalesce(array_size(array_distinct(matches.item_id)), 0) AS n_items",
        *(f"coalesce({name}, array()) AS {name}" for name in match_filters),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    return exclude_doc_ids(
        documents,
        find_passages(documents, benchmark, rules).filter(_is_counted_match(rules)),
    )


def _is_counted_match(rules: MatchRules) -> Column:
    return lit(rules.short_items_count) | ~col("is_short")


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


class _PassageMatcher:
    """Matches a batch of `passages` using a q-gram index, or Aho-Corasick for the short ones."""

    def __init__(self, passages: pa.Table, rules: MatchRules):
        self.passages = passages.sort_by("is_short")
        self.percent = rules.edit_percent
        code_points = [
            scalar.values.to_numpy().view(np.uint32)
            for scalar in self.passages["letters"]
        ]
        self.lengths = np.fromiter(map(len, code_points), np.int64)
        long_passages = code_points[
            : self.passages["is_short"].to_pylist().count(False)
        ]
        self.index = (
            PassageIndex(long_passages, self.percent, rules.excerpt_chars)
            if long_passages
            else None
        )
        self.automaton = ahocorasick.Automaton()
        for passage_index, passage in enumerate(
            code_points[len(long_passages) :], len(long_passages)
        ):
            prefix, suffix = (
                " " if code_point < CJK_START_CODE_POINT else ""
                for code_point in (passage[0], passage[-1])
            )
            pattern = prefix + _decode_code_points(passage) + suffix
            self.automaton.add_word(
                pattern,
                [*self.automaton.get(pattern, []), (passage_index, len(suffix))],
            )
        self.automaton.make_automaton()

    def matches(
        self, text: np.ndarray, doc_boundaries: np.ndarray
    ) -> Iterator[Matches]:
        if self.index:
            yield from self.index.search(text, doc_boundaries)
        hits = (
            self.automaton.iter(" " + _decode_code_points(text))
            if len(self.automaton)
            else ()
        )
        if exact_matches := [
            (passage_index, end - suffix_len)
            for end, entries in hits
            for passage_index, suffix_len in entries
        ]:
            passage_indices, ends = np.array(exact_matches).T
            starts = ends - self.lengths[passage_indices]
            rows = np.searchsorted(doc_boundaries[1:], ends)
            yield Matches(
                rows, passage_indices, starts, ends, np.zeros_like(ends), ends - starts
            )


def _split_into_passages(
    items: pa.RecordBatch, rules: MatchRules, normalization_table: np.ndarray
) -> pa.RecordBatch:
    # If an excerpt matches, so does one of its halves, so only excerpts under twice the minimum
    # length need to fit within a single passage.
    stride = min(
        rules.passage_chars // 2, rules.passage_chars - 2 * rules.excerpt_chars + 2
    )
    rows, passage_numbers, passages = [], [], []
    for row, text in enumerate(items["text"].to_pylist()):
        code_points = fold(text + " ", normalization_table)[0][:-1]
        if len(code_points):
            last_start = max(len(code_points) - rules.passage_chars, 0)
            starts = np.linspace(0, last_start, -(-last_start // stride) + 1).astype(
                int
            )
            rows += [row] * len(starts)
            passage_numbers += range(len(starts))
            passages += [
                code_points[start : start + rules.passage_chars] for start in starts
            ]
    code_points = np.concatenate([np.empty(0, np.uint32), *passages]).view(np.int32)
    byte_lengths = [len(_decode_code_points(passage).encode()) for passage in passages]
    return pa.record_batch(
        {
            "item_id": items["item_id"].take(np.array(rows, np.int64)),
            "passage_no": np.array(passage_numbers, np.int32),
            "letters": to_list_array(
                code_points, np.fromiter(map(len, passages), np.int64)
            ),
            "is_short": np.array(byte_lengths, np.int64) < rules.min_chars,
        }
    )


def _search_block(
    block: pa.RecordBatch, matcher: _PassageMatcher, normalization_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    texts = block["text"].to_pylist()
    passages = matcher.passages
    normalized, keep_mask = fold(chr(BLANK).join([*texts, ""]), normalization_table)
    source_offsets = np.flatnonzero(keep_mask)
    doc_offsets = group_offsets(np.array([len(text) + 1 for text in texts] + [0]))
    if not (
        match_batches := list(
            matcher.matches(normalized, np.searchsorted(source_offsets, doc_offsets))
        )
    ):
        return
    all_matches = Matches(*map(np.concatenate, zip(*match_batches, strict=True)))
    pair_key = all_matches.rows * len(passages) + all_matches.passages
    is_excerpt = all_matches.letters < matcher.lengths[all_matches.passages]
    cost = 100 * all_matches.edits - matcher.percent * all_matches.letters
    order = np.lexsort(
        (
            all_matches.ends,
            all_matches.starts,
            -all_matches.letters,
            cost,
            is_excerpt,
            pair_key,
        )
    )
    best = all_matches.take(order[find_runs(pair_key[order])[0]])
    # An excerpt may start or end on a space, such as the separator between two documents.
    first_positions = best.starts + (normalized[best.starts] == BLANK)
    last_positions = best.ends - 1 - (normalized[best.ends - 1] == BLANK)
    yield pa.record_batch(
        {
            "doc_id": block["doc_id"].take(best.rows),
            "item_id": passages["item_id"].take(best.passages).combine_chunks(),
            "passage_no": passages["passage_no"].take(best.passages).combine_chunks(),
            "start": source_offsets[np.minimum(first_positions, last_positions)]
            - doc_offsets[best.rows],
            "end": source_offsets[last_positions] + 1 - doc_offsets[best.rows],
            "edits": best.edits.astype(np.int32),
            "is_short": passages["is_short"].take(best.passages).combine_chunks(),
        }
    )
