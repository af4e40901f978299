"""Normalize text to a small alphabet so that matching is robust to common word obfuscations."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from leadwise.llm.arrays import code_points, find_runs, group_offsets

ALPHABET_SIZE = 64
NOTHING = 0
BLANK = 1
FIRST_LATIN = 2
FIRST_SHARED = 28
MIN_SPACED_LETTERS = 4
# Digits and symbols commonly substituted for the letters they resemble.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_LOOK_ALIKE = ALPHABET_SIZE
_SIGN = 2 * ALPHABET_SIZE


class NormalizedTexts(NamedTuple):
    """Normalized texts packed into a single `codes` array, indexed by `starts` and `lengths`.

    `origins` maps each code to its character offset in the original text.
    """

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    origins: np.ndarray

    def origin(self, row: int, start: int, count: int) -> slice:
        """Map up to `count` codes beginning at `start` to a slice of the original text `row`."""
        last = min(start + count, self.starts[row] + self.lengths[row]) - 1
        return slice(max(self.origins[start], 0), self.origins[last] + 1)


def code_of(character: str) -> int:
    """Encode a character. Letters a to z have unique codes; other letters share the remainder."""
    if character in LEETSPEAK_MAP:
        return code_of(LEETSPEAK_MAP[character]) | _LOOK_ALIKE
    if not character.isalpha():
        return BLANK if character.isspace() else _SIGN
    code_point = ord(character.lower()[0])
    if code_point < 128:
        return FIRST_LATIN + code_point - ord("a")
    return FIRST_SHARED + code_point % (ALPHABET_SIZE - FIRST_SHARED)


def fold(texts: Sequence[str], gap: int, stride: int = 1) -> NormalizedTexts:
    """Normalize texts to lowercase letters, with a single space between words and at each end.

    A leetspeak character counts as a letter if a letter follows it in the same word. Runs of
    `MIN_SPACED_LETTERS` or more single letters are merged into one word. Each text starts at a
    multiple of `stride` and is followed by at least `gap` padding codes (`NOTHING`).
    """
    raw_points = code_points("".join([f" {text}  " for text in texts]))
    distinct_points = np.flatnonzero(np.bincount(raw_points))
    lookup_table = np.zeros(distinct_points[-1] + 1, np.uint8)
    lookup_table[distinct_points] = [
        code_of(chr(code_point)) for code_point in distinct_points.tolist()
    ]
    codes = lookup_table.take(raw_points)
    sizes = np.fromiter(map(len, texts), np.int64) + 3
    codes[np.cumsum(sizes) - 1] = NOTHING

    origins = np.flatnonzero(codes != _SIGN)
    for find_indices_to_drop in (
        _find_trailing_leetspeak,
        _find_repeated_spaces,
        _find_spaces_between_single_letters,
    ):
        origins = np.delete(origins, find_indices_to_drop(codes.take(origins)))
    codes = codes.take(origins) & ALPHABET_SIZE - 1
    ends = np.flatnonzero(codes == NOTHING)
    lengths = np.diff(ends, prepend=-1) - 1
    padding = gap + -(lengths + gap) % stride
    origins -= np.repeat(group_offsets(sizes) + 1, lengths + 1)
    pad_indices = np.repeat(ends, padding - 1)
    codes, origins = (
        np.insert(values, pad_indices, NOTHING) for values in (codes, origins)
    )
    return NormalizedTexts(codes, group_offsets(lengths + padding), lengths, origins)


def _find_trailing_leetspeak(codes: np.ndarray) -> np.ndarray:
    leet_indices = np.flatnonzero(codes >= _LOOK_ALIKE)
    run_starts, run_lengths = find_runs(leet_indices - np.arange(len(leet_indices)))
    return leet_indices[
        np.repeat(codes[leet_indices[run_starts] + run_lengths] == BLANK, run_lengths)
    ]


def _find_repeated_spaces(codes: np.ndarray) -> np.ndarray:
    is_space = codes == BLANK
    return np.flatnonzero(is_space[:-1] & is_space[1:])


def _find_spaces_between_single_letters(codes: np.ndarray) -> np.ndarray:
    is_space = codes == BLANK
    preceding_spaces = np.flatnonzero(
        is_space[:-2] & (codes[1:-1] > BLANK) & is_space[2:]
    )
    run_starts, run_lengths = find_runs(
        preceding_spaces - 2 * np.arange(len(preceding_spaces))
    )
    is_inside_word = np.repeat(run_lengths >= MIN_SPACED_LETTERS, run_lengths)
    is_inside_word[run_starts] = False
    return preceding_spaces[is_inside_word]
