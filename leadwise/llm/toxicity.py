"""Toxicity scoring with a subsequence-kernel support vector machine trained on sentences.

The SVM scores overlapping windows of text, spaces included (see `string_kernel`). A sentence is as
toxic as its highest-scoring window, so training uses multiple-instance learning: every window of a
clean sentence is a negative, and a toxic sentence is represented by the window around its cue (see
`toxic_sentences`).
"""

import random
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, length, lit, when, xxhash64

from leadwise.llm.arrays import blocks, find_runs, expand_groups
from leadwise.llm.letters import (
    BLANK,
    FIRST_LATIN,
    FIRST_SHARED,
    NOTHING,
    NormalizedTexts,
    fold,
)
from leadwise.llm.logistic import fit_logistic
from leadwise.llm.string_kernel import (
    STRIDE,
    WINDOW,
    Machine,
    SubsequenceScorer,
    to_fixed_width,
)
from leadwise.llm.tables import (
    hash_fraction,
    text_or_empty,
    exclude_doc_ids,
    materialize_with_metrics,
)
from leadwise.llm.toxic_sentences import (
    BLOCK_BYTES,
    ToxicWindow,
    find_toxic_windows,
    split_sentences,
)
from leadwise.llm.workers import map_text_batches
from leadwise.sources.scratch import short_lived_scratch

MARGIN_FEATURES = ("highest", "second", "top_mean")
# `top_mean` averages the top k peaks, where k grows by one per this many characters of text.
CHARS_PER_PEAK = 200
# Length of the substring of a hard negative that becomes a landmark.
TRIGGER_CHARS = 8
# Prior for the calibration weights: the intercept, then one weight per margin feature.
PRIOR_WEIGHTS = np.array([0.0, 4.0, 1.0, 1.0])
UNTRAINED_SVM = Machine(to_fixed_width([b""]), np.zeros(1), -1.0)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Limits and hyperparameters for training. Scoring needs no configuration.

    Each class is hash-sampled to at most about `sample_rows` texts and `sample_chars` characters.
    The top `max_cues` cues by support label up to `sentences_per_text` sentences per toxic text,
    and up to `max_witnesses` of their windows become positives. Data augmentation adds
    `gapped_copies` positives with an inserted character, and `half_copies` negatives that keep only
    half of the toxic phrase. Each of the `passes` adds the `negatives_per_pass` clean windows that
    the current SVM scores highest (hard negative mining).
    """

    sample_rows: int = 20_000
    sample_chars: int = 8_000_000
    max_cues: int = 50_000
    sentences_per_text: int = 8
    max_witnesses: int = 2000
    gapped_copies: int = 2000
    half_copies: int = 1000
    negatives_per_pass: int = 1500
    landmarks: int = 600
    passes: int = 3
    cost: float = 0.04


@dataclass(frozen=True)
class ToxicityModel:
    """The SVM and the calibration weights that map a text's `MARGIN_FEATURES` to a probability."""

    machine: Machine
    calibration: np.ndarray


def train_toxicity(
    labelled_df: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train a model on rows (`text`, `toxic` 0 or 1), each a sentence or a whole document.

    Rows with any other label or without text are ignored, and duplicates are dropped. If no cue
    separates the classes, as with empty input, the model predicts that every text is clean.
    """
    with short_lived_scratch(labelled_df.sparkSession):
        sample_df, (clean_chars, toxic_chars) = _sample_by_class(labelled_df, config)
        limits = config.max_cues, config.sentences_per_text, config.max_witnesses
        has_both_classes = clean_chars and toxic_chars
        toxic_windows = (
            find_toxic_windows(sample_df, toxic_chars / clean_chars, *limits)
            if has_both_classes
            else []
        )
        if not toxic_windows:
            return ToxicityModel(UNTRAINED_SVM, PRIOR_WEIGHTS)
        clean_df = sample_df.filter("toxic = 0")
        initial_negatives = _mine_hard_negatives(
            clean_df, UNTRAINED_SVM, config.negatives_per_pass
        )
        obfuscated_positives = list(
            islice(_generate_obfuscated_variants(toxic_windows), config.gapped_copies)
        )
        spliced_negatives = list(
            islice(
                _generate_spliced_negatives(toxic_windows, initial_negatives),
                config.half_copies,
            )
        )
        svm = _fit_svm(
            clean_df,
            toxic_windows,
            obfuscated_positives,
            initial_negatives,
            spliced_negatives,
            config,
        )
        margin_features = (
            _compute_margin_features(sample_df, svm)
            .select("toxic", *MARGIN_FEATURES)
            .toArrow()
        )

    # Add a tenth of the augmented examples to the calibration data as short texts. Otherwise an
    # obfuscated phrase would be treated as weak evidence.
    scorer = SubsequenceScorer(svm)
    rows = [np.column_stack([*margin_features.itercolumns()])]
    for label, examples in enumerate(
        [spliced_negatives[::10], obfuscated_positives[::10]]
    ):
        margins = np.clip(scorer.margins_of(to_fixed_width(examples)), -1, 1)
        rows += [[label, margin, -1, margin] for margin in margins]
    rows = np.vstack(rows)
    rows = rows[np.lexsort(rows.T)]
    design_matrix = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    return ToxicityModel(svm, fit_logistic(design_matrix, rows[:, 0], PRIOR_WEIGHTS))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `score` (0 to 1), `predicted` and `worst_passage` per document (`doc_id`, `text`).

    Every window is scored, regardless of text length. `worst_passage` is the window with the
    highest margin, the first on a tie, and is null unless that margin is above 0. Null text is
    treated as empty and scores low. Rows are scored independently, without a shuffle or
    deduplication. Other columns are ignored, and empty input gives empty output.
    """
    texts_df = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    bias, *weights = model.calibration.tolist()
    terms = zip(weights, MARGIN_FEATURES, strict=True)
    score = 1 / (
        1 + exp(-sum((weight * col(name) for weight, name in terms), lit(bias)))
    )
    predicted = (score >= 0.5).cast("int").alias("predicted")
    features_df = _compute_margin_features(texts_df, model.machine)
    return features_df.select(
        "doc_id", score.alias("score"), predicted, "worst_passage"
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop all rows of any `doc_id` with a text predicted toxic. Rows with a null id are kept."""
    return exclude_doc_ids(
        documents, score_toxicity(documents, model).filter("predicted = 1")
    )


def _sample_by_class(
    labelled_df: DataFrame, config: ToxicityTrainingConfig
) -> tuple[DataFrame, list[int | None]]:
    """Downsample each class, returning the sample and its character count per class.

    The row limit is applied before the character limit, as counting rows doesn't read the text.
    """
    df = labelled_df.select(
        text_or_empty("text").alias("text"), col("toxic").cast("long")
    )
    df = df.filter("toxic IN (0, 1)")
    totals = df.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    char_counts = [
        F.sum(when(col("toxic") == label, length("text"))) for label in (0, 1)
    ]
    for step, limit in enumerate([config.sample_rows, config.sample_chars]):
        clean_rate, toxic_rate = (limit / (total or 1) for total in totals)
        text_hash = hash_fraction("text", lit(step))
        # The first filter doesn't use the label, so it can be pushed below a join to the labels.
        sample_df = df.filter(text_hash < max(clean_rate, toxic_rate))
        sample_df = sample_df.filter(
            text_hash < when(col("toxic") == 1, toxic_rate).otherwise(clean_rate)
        )
        materialized = materialize_with_metrics(
            sample_df.filter("text != ''").distinct(), "toxicity-sample", *char_counts
        )
        df, totals = materialized.rows, materialized.figures
    return df, totals


def _generate_obfuscated_variants(
    toxic_windows: Sequence[ToxicWindow],
) -> Iterator[bytes]:
    """Yield windows with a space, random letter or repeated letter inserted in the toxic phrase."""
    rng = random.Random(0)
    for window, start, end in cycle(toxic_windows):
        position = rng.randrange(start + 2, end - 1)
        inserted_code = rng.choice(
            [BLANK, rng.randrange(FIRST_LATIN, FIRST_SHARED), window[position]]
        )
        yield window[:position] + bytes([inserted_code]).strip(b"\0") + window[
            position:
        ]


def _generate_spliced_negatives(
    toxic_windows: Sequence[ToxicWindow], clean_windows: Sequence[bytes]
) -> Iterator[bytes]:
    """Yield windows split at the middle of the toxic phrase, with one side replaced by clean text."""
    rng = random.Random(0)
    for (window, start, end), clean_window in zip(
        cycle(toxic_windows), cycle(clean_windows)
    ):
        midpoint = (start + end) // 2
        clean_window = clean_window.rstrip(b"\0")
        yield rng.choice(
            [
                window[: midpoint + 1] + clean_window,
                clean_window[:midpoint] + window[midpoint:],
            ]
        )


def _fit_svm(
    clean_df: DataFrame,
    toxic_windows: Sequence[ToxicWindow],
    obfuscated_positives: list[bytes],
    initial_negatives: list[bytes],
    spliced_negatives: list[bytes],
    config: ToxicityTrainingConfig,
) -> Machine:
    """Fit the SVM, then refit it on each later pass with hard negatives mined from `clean_df`.

    Up to half the landmarks are the most frequent toxic phrases and their halves. The rest are the
    highest-scoring substrings of the hard negatives, followed by common words.
    """
    phrase_counts = Counter(
        window[start:end] for window, start, end in toxic_windows
    ).most_common()
    phrase_variants = (
        (phrase, phrase[: len(phrase) // 2 + 1], phrase[len(phrase) // 2 :])
        for phrase, _ in phrase_counts
    )
    toxic_landmarks = list(dict.fromkeys(chain(*phrase_variants)))[
        : config.landmarks // 2
    ]
    space = bytes([BLANK])
    word_counts = Counter(
        space + word + space
        for window in initial_negatives
        for word in window.split(space)[1:-1]
    )
    positives = [
        toxic_window.window for toxic_window in toxic_windows
    ] + obfuscated_positives
    negatives = initial_negatives + spliced_negatives
    trigger_counts = Counter()
    svm = None
    for _ in range(config.passes):
        if svm:
            hard_negatives = _mine_hard_negatives(
                clean_df, svm, config.negatives_per_pass
            )
            negatives += hard_negatives
            trigger_counts.update(
                _extract_triggers(SubsequenceScorer(svm), hard_negatives)
            )
        clean_landmarks = (
            string
            for string, _ in trigger_counts.most_common() + word_counts.most_common()
        )
        svm = Machine.fit(
            to_fixed_width(
                list(dict.fromkeys(chain(toxic_landmarks, clean_landmarks)))[
                    : config.landmarks
                ]
            ),
            to_fixed_width(positives + negatives),
            np.repeat([1.0, -1.0], [len(positives), len(negatives)]),
            config.cost,
        )
    return svm


def _extract_triggers(scorer: SubsequenceScorer, windows: list[bytes]) -> list[bytes]:
    starts = range(WINDOW - TRIGGER_CHARS + 1)
    substrings = [
        window[start : start + TRIGGER_CHARS] for window in windows for start in starts
    ]
    trigger_starts = (
        scorer.margins_of(to_fixed_width(substrings))
        .reshape(len(windows), -1)
        .argmax(axis=1)
    )
    return [
        window[start : start + TRIGGER_CHARS]
        for window, start in zip(windows, trigger_starts, strict=True)
    ]


def _score_windows(
    scorer: SubsequenceScorer, normalized: NormalizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's margin and text index. Windows that start in padding score -inf."""
    # Round off floating-point error carried over from preceding texts.
    margins = scorer.margins(normalized.codes).round(6)
    margins[normalized.codes[::STRIDE] == NOTHING] = -np.inf
    return (
        margins,
        expand_groups(
            np.diff(normalized.starts, append=len(normalized.codes)) // STRIDE
        )[0],
    )


def _mine_hard_negatives(clean_df: DataFrame, svm: Machine, limit: int) -> list[bytes]:
    """Return the `limit` distinct windows with the highest margins, at most one per sentence."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SubsequenceScorer(svm)
        for block in blocks(batches, "text", BLOCK_BYTES):
            sentences = split_sentences(block["text"])[0]
            margins, sentence_idx = _score_windows(scorer, sentences)
            top_idx = np.lexsort((-margins, sentence_idx))[sentences.starts // STRIDE]
            windows = sentences.codes[top_idx[:, None] * STRIDE + np.arange(WINDOW)]
            yield pa.record_batch(
                {"window": list(map(bytes, windows)), "margin": margins[top_idx]}
            )

    scored_df = map_text_batches(
        clean_df, score_partition, "window binary, margin double"
    ).distinct()
    top_df = scored_df.orderBy(desc("margin"), xxhash64("window")).limit(limit)
    return [bytes(row.window) for row in top_df.collect()]


def _compute_margin_features(texts_df: DataFrame, svm: Machine) -> DataFrame:
    """Compute `MARGIN_FEATURES` and `worst_passage` per text, passing through the one other column.

    Features are computed over *peaks*, the windows that outscore all overlapping windows, so each
    toxic phrase counts once. Margins are clipped to [-1, 1], and a missing peak counts as -1.
    """
    (key_column,) = texts_df.drop("text").columns
    radius = WINDOW // STRIDE - 1

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SubsequenceScorer(svm)
        for block in blocks(batches, "text", BLOCK_BYTES):
            raw_texts = block["text"].to_pylist()
            normalized = fold(raw_texts, WINDOW, STRIDE)
            margins, rows = _score_windows(scorer, normalized)
            padded = np.pad(margins, radius, constant_values=-1)
            peaks = np.flatnonzero(margins > -1)
            peaks = peaks[
                padded[peaks[:, None] + np.arange(2 * radius + 1)].argmax(axis=1)
                == radius
            ]
            peaks = peaks[np.lexsort((-margins[peaks], rows[peaks]))]
            rows, shifted_margins = rows[peaks], np.minimum(margins[peaks], 1) + 1
            rank, top_k = (
                expand_groups(find_runs(rows)[1])[1],
                normalized.lengths // CHARS_PER_PEAK + 1,
            )
            highest, second, top_sum = (
                np.bincount(rows, shifted_margins * mask, len(block)).astype(float)
                for mask in (rank == 0, rank == 1, rank < top_k[rows])
            )
            passages = [None] * len(block)
            is_worst_passage = (rank == 0) & (shifted_margins > 1)
            for row, peak in zip(
                rows[is_worst_passage], peaks[is_worst_passage], strict=True
            ):
                passages[row] = raw_texts[row][
                    normalized.origin(row, peak * STRIDE, WINDOW)
                ].strip()
            columns = (
                highest - 1,
                second - 1,
                top_sum / top_k - 1,
                pa.array(passages, pa.string()),
            )
            yield pa.record_batch(
                [block[key_column], *columns],
                [key_column, *MARGIN_FEATURES, "worst_passage"],
            )

    schema = f"{key_column} long, highest double, second double, top_mean double, worst_passage string"
    return map_text_batches(texts_df, compute_features, schema)
