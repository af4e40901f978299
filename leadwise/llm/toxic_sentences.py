"""Find the toxic sentences in labelled texts and extract a training window from each.

Most sentences in a toxic document are harmless, as are most words in a toxic sentence. A *cue* is a
character n-gram, spaces included, that is far more frequent in toxic texts than in clean ones. The
sentences with a text's highest-scoring cues inherit its label, and the window around each cue
becomes a positive example.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, log, sqrt, xxhash64

from leadwise.llm.arrays import GOLDEN_GAMMA, blocks, find_runs, expand_groups
from leadwise.llm.letters import BLANK, FIRST_SHARED, NormalizedTexts, fold
from leadwise.llm.string_kernel import STRIDE, WINDOW
from leadwise.llm.workers import map_text_batches

BLOCK_BYTES = 1 << 19
SENTENCE_END_PATTERN = r"[.!?]\s+|[\n。！？]"
CUE_LENGTHS = (4, 5, 6, 7, 8, 11, 16)
# A cue's log-odds score must exceed `LEAST_EVIDENCE`, and a sentence's top score must reach
# `SHARE_OF_BEST` times the top score in its text.
LEAST_EVIDENCE, SHARE_OF_BEST = 1.0, 0.75

_COUNT_COLUMNS = ("toxic", "toxic_texts", "clean", "clean_texts")


class ToxicWindow(NamedTuple):
    """A window from a toxic sentence. `start` and `end` delimit the words of its cue."""

    window: bytes
    start: int
    end: int


def split_sentences(texts: pa.Array) -> tuple[NormalizedTexts, np.ndarray]:
    """Return the normalized sentences of `texts` and the index of each one's source text."""
    sentences = pc.split_pattern_regex(texts, SENTENCE_END_PATTERN)
    normalized = fold(sentences.flatten().to_pylist(), WINDOW, STRIDE)
    return normalized, pc.list_parent_indices(sentences).to_numpy()


def find_toxic_windows(
    sample_df: DataFrame,
    prior_odds: float,
    max_cues: int,
    max_per_text: int,
    limit: int,
) -> list[ToxicWindow]:
    """Return up to `limit` distinct toxic windows from rows (`text`, `toxic`), ordered by hash.

    `prior_odds` is the total length of the toxic texts divided by that of the clean texts.
    """
    cues = _select_top_cues(sample_df, prior_odds, max_cues)
    if not len(cues):
        return []
    cue_hashes = cues["cue"].to_numpy()
    cue_scores = cues["evidence"].to_numpy()

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            if windows := list(
                _extract_toxic_windows(
                    *split_sentences(block["text"]),
                    cue_hashes,
                    cue_scores,
                    max_per_text,
                )
            ):
                yield pa.RecordBatch.from_pylist(
                    [window._asdict() for window in windows]
                )

    windows_df = map_text_batches(
        sample_df.filter("toxic = 1"),
        extract_windows,
        "window binary, start long, end long",
    )
    selected_df = (
        windows_df.distinct().orderBy(xxhash64(*windows_df.columns)).limit(limit)
    )
    return [
        ToxicWindow(bytes(window), start, end)
        for window, start, end in selected_df.collect()
    ]


def _extract_cues(sentences: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate word starts and their n-gram hashes, one row for each of `CUE_LENGTHS`."""
    codes = sentences.codes
    is_non_latin = sentences.codes >= FIRST_SHARED
    is_word_start = (codes[:-2] == BLANK) & (codes[1:-1] > BLANK)
    # Some scripts don't separate words with spaces.
    positions = np.flatnonzero(
        is_word_start | is_non_latin[:-2] & is_non_latin[1:-1] & is_non_latin[2:]
    )
    prefix_hash = np.zeros(len(positions), np.uint64)
    hashes = []
    for length in range(1, CUE_LENGTHS[-1] + 1):
        prefix_hash = (
            prefix_hash + codes[positions + length - 1] + np.uint64(1)
        ) * GOLDEN_GAMMA
        if length in CUE_LENGTHS:
            hashes.append(prefix_hash)
    return positions, np.array(hashes).view(np.int64)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each cue's occurrences and texts by label, per block, with a bitmap of toxic contexts."""
    for block in blocks(batches, "text", BLOCK_BYTES):
        sentences, text_indices = split_sentences(block["text"])
        positions, hashes = _extract_cues(sentences)
        if not len(positions):
            continue
        context_hash = np.zeros(len(positions), np.uint64)
        for lookback in range(1, 9):
            context_hash = (
                context_hash + sentences.codes[positions - lookback]
            ) * GOLDEN_GAMMA
        order = np.argsort(hashes.ravel(), kind="stable")
        hashes = hashes.ravel()[order]
        position_idx = order % len(positions)
        rows = text_indices[np.searchsorted(sentences.starts, positions, "right") - 1][
            position_idx
        ]
        run_starts, is_toxic = (
            find_runs(hashes)[0],
            block["toxic"].to_numpy()[rows] == 1,
        )
        is_first_in_text = np.diff(rows, prepend=-1) != 0
        is_first_in_text[run_starts] = True
        masks = (
            is_toxic,
            is_toxic & is_first_in_text,
            ~is_toxic,
            ~is_toxic & is_first_in_text,
        )
        context_bits = (
            is_toxic.astype(np.uint64) << (context_hash >> np.uint64(58))[position_idx]
        )
        counts = [np.add.reduceat(mask, run_starts, dtype=np.int32) for mask in masks]
        context_bitmaps = np.bitwise_or.reduceat(context_bits, run_starts).view(
            np.int64
        )
        yield pa.record_batch(
            [hashes[run_starts], context_bitmaps, *counts],
            ["cue", "contexts", *_COUNT_COLUMNS],
        )


def _select_top_cues(sample_df: DataFrame, prior_odds: float, limit: int) -> pa.Table:
    """Return the top cues by support, sorted by hash, with a lower confidence bound on log odds.

    Repeats within a text are down-weighted. So are near-duplicate texts: a cue's support is capped
    at its number of distinct contexts, estimated by linear counting on its 64-bit bitmap.
    """
    schema = ", ".join(
        ["cue long", "contexts long", *(f"{name} int" for name in _COUNT_COLUMNS)]
    )
    distinct_contexts_sql = "-64 * ln(1 - bit_count(bit_or(contexts)) / 64)"
    counts_df = (
        map_text_batches(sample_df, _count_cues, schema)
        .groupBy("cue")
        .agg(
            expr(
                f"least(sqrt(sum(toxic) * sum(toxic_texts)), {distinct_contexts_sql}) AS support"
            ),
            expr("sqrt(sum(clean) * sum(clean_texts)) AS against"),
            F.sum("toxic_texts").alias("texts"),
        )
    )
    toxic_support = col("support") + prior_odds / (1 + prior_odds)
    clean_support = col("against") + 1 / (1 + prior_odds)
    scored_df = counts_df.withColumn(
        "evidence",
        log(toxic_support / clean_support / prior_odds) - 2 / sqrt(toxic_support),
    )
    significant_df = scored_df.filter(
        f"texts > 1 AND support > 2 AND evidence > {LEAST_EVIDENCE}"
    )
    top_df = significant_df.orderBy(desc("support"), "cue").limit(limit)
    return top_df.select("cue", "evidence").toArrow().sort_by("cue")


def _extract_toxic_windows(
    sentences: NormalizedTexts,
    text_indices: np.ndarray,
    cue_hashes: np.ndarray,
    cue_scores: np.ndarray,
    max_per_text: int,
) -> Iterator[ToxicWindow]:
    positions, hashes = _extract_cues(sentences)
    cue_idx = np.minimum(np.searchsorted(cue_hashes, hashes), len(cue_hashes) - 1)
    length_idx, position_idx = np.nonzero(cue_hashes[cue_idx] == hashes)
    scores = cue_scores[cue_idx[length_idx, position_idx]]
    lengths = np.array(CUE_LENGTHS)[length_idx]
    match_starts = positions[position_idx]
    sentence_idx = np.searchsorted(sentences.starts, match_starts, "right") - 1

    order = np.lexsort((match_starts, -lengths, -scores, sentence_idx))
    top_matches = order[find_runs(sentence_idx[order])[0]]
    top_matches = top_matches[
        np.lexsort((-scores[top_matches], text_indices[sentence_idx[top_matches]]))
    ]
    rank = expand_groups(find_runs(text_indices[sentence_idx[top_matches]])[1])[1]
    text_max_scores = scores[top_matches[np.arange(len(top_matches)) - rank]]
    for match_idx in top_matches[
        (rank < max_per_text) & (scores[top_matches] >= SHARE_OF_BEST * text_max_scores)
    ]:
        cue_start = int(match_starts[match_idx])
        cue_length = int(lengths[match_idx])
        cue_length = max(
            cue_length,
            sentences.codes[cue_start : cue_start + WINDOW]
            .tobytes()
            .find(BLANK, cue_length - 1)
            + 1,
        )
        window_start = max(
            int(sentences.starts[sentence_idx[match_idx]]),
            cue_start - (WINDOW - cue_length) // 2,
        )
        window = sentences.codes[window_start : window_start + WINDOW].tobytes()
        yield ToxicWindow(
            window, cue_start - window_start, cue_start - window_start + cue_length
        )
