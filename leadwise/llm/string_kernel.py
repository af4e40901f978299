"""A support vector machine on text windows, with a subsequence kernel and Nyström landmarks.

The kernel (Lodhi et al., JMLR 2002) counts the subsequences that two strings share, each multiplied
by `DECAY` for every character that it skips. Spaces are treated like other characters, so `mo ron`
stays close to `moron`, and features can span words. A window is represented by its kernel values
against a few landmark strings (Williams and Seeger, NIPS 2000), which makes the SVM linear.

The fitted weights are projected back onto the landmarks' subsequences. A window's margin is then a
sum over its subsequences, and cumulative sums give it for all overlapping windows of a text at once.
Strings are rows of `WINDOW` character codes from `letters`, padded with `NOTHING`.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from leadwise.llm.arrays import expand_groups
from leadwise.llm.letters import ALPHABET_SIZE, NOTHING

SUBSEQUENCE_LENGTHS = (3, 4, 5)
MAX_GAPS = 2
DECAY = 0.7
MAX_SPAN = SUBSEQUENCE_LENGTHS[-1] + MAX_GAPS
WINDOW, STRIDE = 24, 4
CHARS_PER_BATCH = 1 << 15
WINDOWS_PER_BATCH = 64


def to_fixed_width(rows: Iterable[bytes]) -> np.ndarray:
    """Return a matrix of character codes, with each row truncated or padded to `WINDOW`."""
    joined = b"".join(row[:WINDOW].ljust(WINDOW, bytes([NOTHING])) for row in rows)
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW)


def _take_unchecked(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Look up slots known to be in range. Skipping the bounds check halves the lookup time."""
    return table.take(slots, mode="wrap")


def _pad_and_flatten(strings: np.ndarray) -> np.ndarray:
    return np.pad(strings, ((0, 0), (0, MAX_SPAN))).ravel()


class LandmarkIndex:
    """An inverted index from subsequences to the landmark strings that contain them.

    Each landmark subsequence has a *slot* in a trie. All other subsequences map to unused slots.
    """

    def __init__(self, strings: np.ndarray):
        self.strings = strings
        self.slot_count = ALPHABET_SIZE ** SUBSEQUENCE_LENGTHS[0]
        self.children = np.zeros(0, np.intp)
        for length in SUBSEQUENCE_LENGTHS[:-1]:
            level_start = len(self.children)
            slots = np.unique(self._features(strings, length)[1])
            prefixes = slots[slots >= level_start]
            self.children = np.pad(self.children, (0, self.slot_count - level_start))
            self.children[prefixes] = self.slot_count + ALPHABET_SIZE * np.arange(
                len(prefixes)
            )
            self.slot_count += ALPHABET_SIZE * len(prefixes)
        landmark_ids, slots, values = self._features(strings)
        order = np.argsort(slots, kind="stable")
        self.owners = landmark_ids[order]
        self.slots = slots[order]
        self.values = values[order]

    def subsequences(
        self, codes: np.ndarray, max_length: int = SUBSEQUENCE_LENGTHS[-1]
    ) -> Iterator[tuple[int, float, np.ndarray]]:
        """Yield the span, decay factor and slot at each start position for every gap pattern."""
        padded = np.pad(codes, (0, MAX_SPAN)).astype(np.intp)

        def extend_prefixes(
            prefixes: np.ndarray, length: int, min_offset: int
        ) -> Iterator[tuple]:
            for offset in range(min_offset, length + MAX_GAPS):
                slots = prefixes + padded[offset : offset + len(codes)]
                if length >= SUBSEQUENCE_LENGTHS[0]:
                    yield offset + 1, DECAY ** (offset + 1 - length), slots
                if length < max_length:
                    next_prefixes = (
                        slots * ALPHABET_SIZE
                        if length < SUBSEQUENCE_LENGTHS[0]
                        else _take_unchecked(self.children, slots)
                    )
                    yield from extend_prefixes(next_prefixes, length + 1, offset + 1)

        return extend_prefixes(padded[: len(codes)] * ALPHABET_SIZE, 2, 1)

    def kernel(self, strings: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between `strings` (rows) and the landmarks (columns)."""
        matrix = np.zeros((len(strings), len(self.strings)), np.float32)
        slot_offsets = np.bincount(
            self.slots + 1, minlength=self.slot_count + 1
        ).cumsum()
        for start in range(0, len(strings), WINDOWS_PER_BATCH):
            block = matrix[start : start + WINDOWS_PER_BATCH]
            rows, slots, values = self._features(
                strings[start : start + WINDOWS_PER_BATCH]
            )
            feature_idx, match_idx = expand_groups(
                slot_offsets[slots + 1] - slot_offsets[slots]
            )
            entry_idx = slot_offsets[slots[feature_idx]] + match_idx
            flat_idx = rows[feature_idx] * len(self.strings) + self.owners[entry_idx]
            block.ravel()[:] = np.bincount(
                flat_idx, values[feature_idx] * self.values[entry_idx], block.size
            )
        return matrix

    def whitening(self) -> np.ndarray:
        """Return the projection from kernel values to Nyström features.

        Inner products of these features approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.strings).astype(float)
        )
        is_retained = eigenvalues > 1e-5 * eigenvalues[-1]
        return (
            eigenvectors[:, is_retained] / np.sqrt(eigenvalues[is_retained])
        ).astype(np.float32)

    def _features(
        self, strings: np.ndarray, max_length: int = SUBSEQUENCE_LENGTHS[-1]
    ) -> list[np.ndarray]:
        """Return the string index, slot and decay factor of every subsequence in `strings`."""
        codes, features = _pad_and_flatten(strings), []
        for span, decay, slots in self.subsequences(codes, max_length):
            positions = np.flatnonzero(
                (codes[: 1 - span] != NOTHING) & (codes[span - 1 :] != NOTHING)
            )
            rows = positions // (WINDOW + MAX_SPAN)
            features.append((rows, slots[positions], np.full(len(positions), decay)))
        return list(map(np.concatenate, zip(*features, strict=True)))


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise the squared hinge loss with Newton's method (Keerthi and DeCoste, JMLR 2005).

    Labels are -1 or 1. The last weight is the bias, which is almost unregularised.
    """
    penalty = np.append(np.ones(features.shape[1] - 1), 1e-4) / cost

    def hinge_loss(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights.astype(np.float32)), 0)

    def objective(weights: np.ndarray) -> float:
        return penalty @ weights**2 + (hinge_loss(weights) ** 2).sum()

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        support_idx = np.flatnonzero(hinge_loss(weights))
        hessian = np.diag(penalty)
        rhs = np.zeros(len(weights))
        for batch_idx in np.array_split(support_idx, len(support_idx) // 1024 + 1):
            block = features[batch_idx].astype(float)
            hessian += block.T @ block
            rhs += labels[batch_idx] @ block
        step = np.linalg.solve(hessian, rhs) - weights
        prev_objective = objective(weights)
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(weights) > prev_objective * (1 - 1e-5):
            break
    return weights


@dataclass(frozen=True, eq=False)
class Machine:
    """A fitted SVM, whose margin is `kernel(window, landmarks) @ coefficients + bias`."""

    landmarks: np.ndarray
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, landmarks: np.ndarray, windows: np.ndarray, labels: np.ndarray, cost: float
    ) -> "Machine":
        index = LandmarkIndex(landmarks)
        whitening = index.whitening()
        features = np.ones((len(windows), whitening.shape[1] + 1), np.float32)
        for batch_idx in np.array_split(
            np.arange(len(windows)), len(windows) // 2048 + 1
        ):
            features[batch_idx, :-1] = index.kernel(windows[batch_idx]) @ whitening
        weights = _fit_linear_svm(features, labels, cost)
        return cls(landmarks, whitening @ weights[:-1], float(weights[-1]))


class SubsequenceScorer:
    """Scores whole texts with an SVM expanded to one weight per subsequence."""

    def __init__(self, svm: Machine):
        self.landmarks = LandmarkIndex(svm.landmarks)
        self.bias = svm.bias
        self.weights = np.zeros(self.landmarks.slot_count, np.float32)
        contributions = self.landmarks.values * svm.coefficients[self.landmarks.owners]
        slots, inverse = np.unique(self.landmarks.slots, return_inverse=True)
        self.weights[slots] = np.bincount(inverse, contributions)

    def margins(self, codes: np.ndarray) -> np.ndarray:
        """Return the window margin at every `STRIDE`th position. Above 0 is the positive class."""
        sums = [
            self._sums(codes[start : start + CHARS_PER_BATCH + WINDOW])[
                : CHARS_PER_BATCH // STRIDE
            ]
            for start in range(0, len(codes), CHARS_PER_BATCH)
        ]
        return np.concatenate([np.empty(0), *sums]) + self.bias

    def margins_of(self, strings: np.ndarray) -> np.ndarray:
        return self.margins(strings.ravel())[:: WINDOW // STRIDE]

    def _sums(self, codes: np.ndarray) -> np.ndarray:
        """Sum the subsequence weights in each sliding window, using a difference array.

        A weight is added when the window reaches the subsequence's end, and subtracted once the
        window has passed its start.
        """
        weights_by_shape = defaultdict(float)
        for span, decay, slots in self.landmarks.subsequences(codes):
            weights_by_shape[span, decay] += _take_unchecked(self.weights, slots)
        deltas = np.zeros(len(codes) + WINDOW)
        for (span, decay), weights in weights_by_shape.items():
            decayed_weights = (weights * decay).astype(float)
            deltas[span - 1 : span - 1 + len(codes)] += decayed_weights
            deltas[WINDOW:] -= decayed_weights
        return np.cumsum(deltas)[WINDOW - 1 : -1 : STRIDE]
