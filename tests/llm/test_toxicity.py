"""Tests for the subsequence kernel against brute force, and the classifier on held-out texts."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from leadwise.llm import queries, toxicity
from leadwise.llm.letters import code_of, fold
from leadwise.llm.string_kernel import (
    DECAY,
    MAX_GAPS,
    SUBSEQUENCE_LENGTHS,
    STRIDE,
    WINDOW,
    LandmarkIndex,
    to_fixed_width,
)
from leadwise.session import create_local_df
from tests.llm.support import documents, generate_words, sample_rows
from tests.support import collect_sorted_tuples

# The abusive sentences in this module are synthetic test data.
INSULTS = ["idiot", "stupid", "worthless", "pathetic", "moron", "waste of space"]
HARMLESS = [
    "idiom",
    "studio",
    "worth",
    "path",
    "less",
    "worth less",
    "waste of time",
    "of space",
]
LABELLED_SCHEMA = "text string, toxic int"


def codes(text: str) -> bytes:
    return bytes(map(code_of, text))


def subsequences(string: bytes) -> Counter:
    weights, string = Counter(), string.rstrip(b"\0")
    for length in SUBSEQUENCE_LENGTHS:
        for indices in combinations(range(len(string)), length):
            if (gaps := indices[-1] - indices[0] + 1 - length) <= MAX_GAPS:
                weights[tuple(string[i] for i in indices)] += DECAY**gaps
    return weights


def kernel(left: Counter, right: Counter) -> float:
    return sum(left[key] * weight for key, weight in right.items())


def test_kernel_and_landmark_approximation_match_brute_force():
    landmarks = list(
        map(codes, [" idiot ", " a ", "aaaaaa", " übel ", "a banana split"])
    )
    inputs = list(
        map(codes, [" idxiot ", "an id iot", "bananas", "zzz", "aa", "a" * WINDOW])
    )
    index = LandmarkIndex(to_fixed_width(landmarks))
    expected = np.array(
        [[kernel(*map(subsequences, (a, b))) for b in landmarks] for a in inputs]
    )
    assert index.kernel(to_fixed_width(inputs)) == pytest.approx(expected, rel=1e-6)
    whitening = index.whitening()
    left, right = (
        index.kernel(to_fixed_width(strings)) @ whitening
        for strings in (inputs, landmarks)
    )
    assert left @ right.T == pytest.approx(expected, rel=1e-5, abs=1e-4)


def test_normalizes_obfuscation_in_each_text_independently():
    cases = {
        "I.d.1.o.t! 42 --": " idiot ",
        "a b c": " a b c ",
        "so d e f g": " so defg ",
        "": " ",
        "Über$$$\n\t $ie\0": " über sie ",
    }
    normalized = fold(list(cases), gap=3, stride=4)
    assert not (normalized.starts % 4).any()
    assert [
        normalized.codes[start : start + length + 3].tobytes()
        for start, length in zip(normalized.starts, normalized.lengths, strict=True)
    ] == [codes(expected) + bytes(3) for expected in cases.values()]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(13)
    rows = [(None, 1), ("idiot", None), ("", 0), ("42", 1)]
    for i in range(900):
        words = generate_words(rng, 8) + rng.sample(HARMLESS, 1)
        if i % 4 == 0:
            words.insert(rng.randrange(9), rng.choice(INSULTS))
        rows.append((" ".join(words), int(i % 4 == 0)))
    return toxicity.train_toxicity(create_local_df(spark, rows, LABELLED_SCHEMA))


def test_scores_match_brute_force_kernel_classifier(spark, model):
    classifier = model.machine
    filler = " ".join(generate_words(random.Random(3), 40))
    landmarks = [subsequences(bytes(string)) for string in classifier.landmarks]

    def compute_reference_score(text: str) -> float:
        string = codes(f" {text} ")
        margins = []
        strides_per_window = WINDOW // STRIDE
        for start in range(0, len(string), STRIDE):
            window = subsequences(string[start : start + WINDOW])
            kernel_values = [kernel(window, landmark) for landmark in landmarks]
            margins.append(
                (
                    round(kernel_values @ classifier.coefficients + classifier.bias, 6),
                    -start,
                )
            )
        peaks = [
            min(max(margin[0], -1), 1)
            for i, margin in enumerate(margins)
            if margin
            == max(margins[max(i - strides_per_window + 1, 0) : i + strides_per_window])
        ]
        peaks = sorted(peaks, reverse=True) + [-1] * 2
        top_mean = np.mean(peaks[: len(string) // toxicity.CHARS_PER_PEAK + 1])
        return 1 / (1 + math.exp(-model.calibration @ [1, *peaks[:2], top_mean]))

    texts = ["you mo ron", "an idiom of space", "x", f"stu pid {filler} pathxetic"]
    # The first document is sized so that the second straddles a scanner chunk boundary.
    docs_df = documents(spark, enumerate(["ba " * 10_912, *texts])).coalesce(1)
    scores = [
        score
        for _, score in collect_sorted_tuples(
            toxicity.score_toxicity(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores[1:] == pytest.approx(
        list(map(compute_reference_score, texts)), abs=1e-4
    )


def test_worst_passage_breaks_ties_by_first_occurrence(spark, model):
    text = (
        "".join(f"{'ba ' * 10}{word} " for word in ("IDIOT", "idiot", "Idiot"))
        + "ba " * 10
    )
    scores_df = toxicity.score_toxicity(
        documents(spark, [(1, text), (2, "bade")]), model
    )
    [(_, passage), clean_row] = collect_sorted_tuples(
        scores_df, "doc_id", "worst_passage"
    )
    assert "IDIOT" in passage and passage in text and clean_row == (2, None)


def test_detects_obfuscated_insults(spark, model):
    toxic = [
        "idiot",
        "STUPID!",
        "i.d.i.o.t",
        "s t u p i d",
        "stuupid",
        "worthxless",
        "pathhetic",
        "1d10t",
        "mo ron",
        "waste of space",
    ]
    clean = ["idiom", "studio", "worth less", "path", "stapled", "x y z w"]
    clean += ["waste of time", "lots of space"]
    docs_df = documents(spark, enumerate(f"bade {word} gohu" for word in toxic + clean))
    assert collect_sorted_tuples(
        toxicity.score_toxicity(docs_df, model), "doc_id", "predicted"
    ) == list(enumerate([1] * len(toxic) + [0] * len(clean)))


def test_handles_edge_case_documents(spark, model):
    long_toxic_text = "bade gohu " * 200_000 + "you stupid idiot"
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?! 12"),
            (4, long_toxic_text),
            (5, "ba"),
            (5, "ba"),
            (None, "idiot"),
        ],
    )
    scores = collect_sorted_tuples(
        toxicity.score_toxicity(docs_df, model), "doc_id", "predicted", "score"
    )
    assert [row[:2] for row in scores] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 0),
        (5, 0),
        (None, 1),
    ]
    assert all(0 <= row[2] <= 1 for row in scores)
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 6
    assert toxicity.drop_toxic(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("you idiot", 1)], [("fine", 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    model = toxicity.train_toxicity(create_local_df(spark, rows, LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        toxicity.score_toxicity(documents(spark, [(1, "you idiot")]), model),
        "predicted",
    ) == [(0,)]


def test_recall_and_specificity_on_held_out_sample_documents(spark, medium_dir):
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows(medium_dir, "labels")}
    scores = queries.toxicity_scores(spark, medium_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] > 0
