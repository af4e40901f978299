"""Approximate passage search using a q-gram filter on diagonal bands, then banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a passage of m characters that occurs with at most
k edits shares at least m + 1 - q(k + 1) q-grams with the matching substring. These lie on k + 1
adjacent diagonals (text position minus passage position). If bands overlap by more than k
diagonals, one band contains all of these q-grams, so the filter has no false negatives.

The lemma also holds for excerpts of a passage, so a band's hit threshold is the minimum over all
allowed excerpt lengths. If the full passage does not match, the search uses local alignment.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from leadwise.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    find_runs,
    group_offsets,
    expand_groups,
)

GRAM_SIZES = (8, 7, 6, 4, 2, 1)
HITS_AT_ONCE = 1 << 21
BANDS_PER_BATCH = 2048
BLANK, NO_CHARACTER = ord(" "), 0
EDIT_COST = 1 << 12
# Upper bound on the memory needed to build a `PassageIndex`, per passage character.
INDEX_BYTES_PER_CHAR = 256


def build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase, others to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    alnum_codes = np.flatnonzero(np.char.isalnum(characters))
    table = np.full(len(characters), BLANK, np.uint32)
    table[alnum_codes] = [ord(chr(code).lower()[0]) for code in alnum_codes.tolist()]
    return table


def fold(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text lowercased with one space between words, and a mask of kept characters."""
    normalized = table.take(code_points(text))
    keep_mask = normalized != BLANK
    keep_mask[1:] |= normalized[:-1] != BLANK
    return normalized[keep_mask], keep_mask


def _qgram_keys(characters: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position to a 64-bit key, using the low byte of each character."""
    low_bytes = characters.astype(np.uint8).tobytes() + bytes(8)
    windows = np.ndarray(
        max(len(characters) - q + 1, 0), "<u8", low_bytes, strides=(1,)
    )
    return windows * np.uint64(int(GOLDEN_GAMMA) << 8 * (8 - q) & (1 << 64) - 1)


class Matches(NamedTuple):
    """Passage matches in the normalized text. `letters` counts the passage characters matched."""

    rows: np.ndarray
    passages: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edits: np.ndarray
    letters: np.ndarray

    def take(self, selection: np.ndarray) -> "Matches":
        return Matches(*(values[selection] for values in self))


class _QGramTable:
    """Inverted index of q-gram positions in the passages, bucketed by the key's leading bits.

    The few q-grams that collide in a bucket are treated as equal, which only adds false positives.
    """

    def __init__(self, passages: Sequence[np.ndarray], passage_ids: np.ndarray, q: int):
        qgrams = [_qgram_keys(passages[passage_id], q) for passage_id in passage_ids]
        passage_idx, offsets = expand_groups(np.fromiter(map(len, qgrams), np.int64))
        order = np.argsort(keys := np.concatenate(qgrams))
        self.q, self.bits = q, len(keys).bit_length() + 4
        self.places = ((passage_ids[passage_idx] << 32) - offsets)[order]
        gaps = np.diff(self._slots(keys[order]), prepend=-1, append=1 << self.bits)
        self.edges = np.repeat(np.arange(len(gaps), dtype=np.int32), gaps)
        self.taken = self.edges[1:] > self.edges[:-1]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).view(np.int64)

    def hits(self, text: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
        """Yield q-gram hits, encoded as passage * 2^32 + diagonal, for overlapping text chunks."""
        slots = self._slots(_qgram_keys(text, self.q))
        positions = np.flatnonzero(self.taken.take(slots))
        slots = slots.take(positions)
        slot_starts = self.edges.take(slots)
        counts = self.edges[1:].take(slots) - slot_starts
        for begin, length in zip(
            *find_runs(group_offsets(counts) // HITS_AT_ONCE), strict=True
        ):
            chunk = slice(
                begin,
                np.searchsorted(positions, positions[begin + length - 1] + overlap),
            )
            entries = np.repeat(
                slot_starts[chunk] - group_offsets(counts[chunk]), counts[chunk]
            )
            entries += np.arange(len(entries))
            yield self.places.take(entries) + np.repeat(positions[chunk], counts[chunk])


class _Bands(NamedTuple):
    """Candidate bands, one per column, each pairing a passage's `letters` with a text `window`."""

    rows: np.ndarray
    passages: np.ndarray
    origins: np.ndarray
    letters: np.ndarray
    window: np.ndarray

    def take(self, indices: np.ndarray) -> "_Bands":
        return _Bands(*(values.take(indices, axis=-1) for values in self))


class PassageIndex:
    """Search index over normalized passages, allowing `edit_percent` edits per 100 characters.

    If `excerpt_chars` is set, any passage substring of at least that length also counts as a match.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        edit_percent: int,
        excerpt_chars: int | None = None,
    ):
        self.lengths = np.fromiter(map(len, passages), np.int64)
        self.budgets = self.lengths * edit_percent // 100
        self.longest, self.most_edits = int(self.lengths.max()), int(self.budgets.max())
        self.percent, self.shortest = edit_percent, min(
            excerpt_chars or self.longest, self.longest
        )
        self.letters = np.full((len(passages), self.longest), NO_CHARACTER, np.uint32)
        self.letters[expand_groups(self.lengths)] = np.concatenate(passages)
        # A band spans two strips of diagonals, so adjacent bands overlap by one strip.
        self.strip_bits = self.most_edits.bit_length()
        self.width = (2 << self.strip_bits) + 2 * self.most_edits

        # For each passage, use the largest q whose hit threshold is still selective at every
        # excerpt length.
        min_hits = self._lemma(
            np.arange(self.longest + 1)[:, None], np.array(GRAM_SIZES)
        )
        min_hits[self.shortest :] = np.minimum.accumulate(min_hits[self.shortest :])
        bounds = min_hits[self.lengths]
        min_lengths = np.minimum(self.lengths, self.shortest)
        q_indices = (10 * bounds >= np.minimum(min_lengths, 70)[:, None]).argmax(axis=1)
        self.bounds = bounds[np.arange(len(passages)), q_indices]
        self.tables = [
            _QGramTable(passages, np.flatnonzero(q_indices == q_idx), GRAM_SIZES[q_idx])
            for q_idx in np.unique(q_indices)
        ]

    def search(self, text: np.ndarray, row_offsets: np.ndarray) -> Iterator[Matches]:
        """Yield the best match per candidate band in normalized texts split at `row_offsets`."""
        for passages, diagonals in self._full_bands(text):
            band_ends = diagonals + (2 << self.strip_bits) + self.lengths[passages]
            first_rows = np.searchsorted(row_offsets[1:-1], diagonals, "right")
            band_idx, step = expand_groups(
                np.searchsorted(row_offsets[1:-1], band_ends, "right") - first_rows + 1
            )
            rows = first_rows[band_idx] + step
            for begin in range(0, len(band_idx), BANDS_PER_BATCH):
                batch = slice(begin, begin + BANDS_PER_BATCH)
                bands = self._cut_bands(
                    text,
                    row_offsets,
                    rows[batch],
                    passages[band_idx[batch]],
                    diagonals[band_idx[batch]],
                )
                for matches in self._verify(bands):
                    spans = [matches.starts, matches.ends]
                    starts, ends = np.clip(
                        spans, row_offsets[matches.rows], row_offsets[matches.rows + 1]
                    )
                    yield matches._replace(starts=starts, ends=ends)

    def _lemma(self, length: np.ndarray | int, q: np.ndarray | int) -> np.ndarray | int:
        """Return the q-gram lemma's lower bound on shared q-grams for a match of this length."""
        return length + 1 - q * (length * self.percent // 100 + 1)

    def _full_bands(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and lowest diagonal of each band that meets its hit threshold."""
        for table in self.tables:
            for hits in table.hits(text, self.longest + self.most_edits):
                strips = (hits + self.longest) >> self.strip_bits
                strips.sort()
                shifted = strips[self.bounds.min() - 1 :]
                candidates = np.unique(
                    strips[np.flatnonzero(shifted - strips[: len(shifted)] <= 1)]
                )
                counts = np.searchsorted(strips, candidates + 2) - np.searchsorted(
                    strips, candidates
                )
                passages, diagonals = np.divmod(candidates << self.strip_bits, 1 << 32)
                meets_threshold = counts >= self.bounds[passages]
                yield passages[meets_threshold], diagonals[
                    meets_threshold
                ] - self.longest

    def _cut_bands(
        self,
        text: np.ndarray,
        row_offsets: np.ndarray,
        rows: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> _Bands:
        """Extract each band's text window, extended by the edit budget on both sides."""
        origins = diagonals - self.most_edits
        positions = origins + np.arange(self.width + self.longest)[:, None]
        in_bounds = (positions >= row_offsets[rows]) & (
            positions < row_offsets[rows + 1]
        )
        window = np.where(in_bounds, text.take(positions, mode="clip"), NO_CHARACTER)
        return _Bands(rows, passages, origins, self.letters[passages].T, window)

    def _verify(self, bands: _Bands) -> Iterator[Matches]:
        """Match the full passage in each band, falling back to its best long-enough excerpt."""
        start_mask = self._excerpt_offsets(bands)
        is_short = self.lengths[bands.passages] <= self.shortest
        if not len(pending := np.flatnonzero(start_mask.any(axis=0) | is_short)):
            return
        full_alignments = self._align(bands.take(pending))
        is_match = full_alignments.edits <= self.budgets[full_alignments.passages]
        yield full_alignments.take(is_match)

        if not len(pending := pending[~is_match & ~is_short[pending]]):
            return
        best = self._align_locally(bands.take(pending), start_mask[:, pending], 0)
        is_match = best.letters >= self.shortest
        yield best.take(is_match)

        # A short exact match can outscore a long one with edits, so try each offset separately.
        pending = pending[~is_match]
        start_offsets, band_idx = np.nonzero(start_mask[:, pending])
        for begin in range(0, len(band_idx), BANDS_PER_BATCH):
            batch = slice(begin, begin + BANDS_PER_BATCH)
            single_start_mask = np.arange(self.longest)[:, None] == start_offsets[batch]
            retry_bands = bands.take(pending[band_idx[batch]])
            best = self._align_locally(
                retry_bands, single_start_mask, start_offsets[batch] + self.shortest
            )
            yield best.take(best.letters >= self.shortest)

    def _excerpt_offsets(self, bands: _Bands) -> np.ndarray:
        """Return a mask of the excerpt start offsets that satisfy the q-gram lemma for q = 4."""
        passage_chars = bands.letters.astype(np.uint8, "C")
        window = bands.window.astype(np.uint8)
        is_hit = np.zeros(passage_chars.shape, bool)
        for diagonal in range(self.width):
            char_matches = window[diagonal : diagonal + self.longest] == passage_chars
            bigram_matches = char_matches[:-1] & char_matches[1:]
            is_hit[:-3] |= bigram_matches[:-2] & bigram_matches[2:]
        prefix_sums = np.cumsum(is_hit, axis=0, dtype=np.int16) - is_hit

        # An excerpt still matches when truncated to the shortest length with the same edit budget.
        sizes = np.arange(self.shortest, self.longest + 1)
        remaining = (
            self.lengths[bands.passages] - np.arange(self.longest)[:, None]
        ).astype(np.int16)
        start_mask = np.zeros(passage_chars.shape, bool)
        for size in sizes[find_runs(sizes * self.percent // 100)[0]].tolist():
            num_starts = self.longest - size + 1
            num_qgrams = max(size - 3, 0)
            meets_threshold = prefix_sums[
                num_qgrams : num_qgrams + num_starts
            ] - prefix_sums[:num_starts] >= self._lemma(size, 4)
            start_mask[:num_starts] |= meets_threshold & (
                remaining[:num_starts] >= size
            )
        return start_mask

    def _align(self, bands: _Bands) -> Matches:
        """Compute the semi-global edit distance of full passages, vectorized across bands.

        A match can start and end anywhere in the text. Each cell stores its cost times `EDIT_COST`
        plus the starting diagonal of its alignment.
        """
        lengths = self.lengths[bands.passages]
        diagonals = np.arange(self.width, dtype=np.int32)[:, None]
        cells = np.repeat(diagonals, len(lengths), axis=1)
        final_cells = np.empty_like(cells)
        for position in range(lengths.max()):
            cells = _advance_alignment(cells, bands, position, np.int32(EDIT_COST))
            if (at_end := lengths == position + 1).any():
                final_cells[:, at_end] = cells[:, at_end]

        edits, start_diagonals = np.divmod(final_cells.min(axis=0), EDIT_COST)
        starts, ends = bands.origins + [
            start_diagonals,
            final_cells.argmin(axis=0) + lengths,
        ]
        return Matches(bands.rows, bands.passages, starts, ends, edits, lengths)

    def _align_locally(
        self, bands: _Bands, start_mask: np.ndarray, min_ends: np.ndarray | int
    ) -> Matches:
        """Find the excerpt furthest under its edit budget, or an empty match if none is within it.

        The excerpt starts at a passage offset in `start_mask` and ends at or after `min_ends`.
        Each edit adds 100 to the cost and each character subtracts `percent`. A cell encodes its
        cost, start offset and starting diagonal as three digits in base `EDIT_COST`.
        """
        lengths = self.lengths[bands.passages]
        diagonals = np.arange(self.width)[:, None]
        cells = np.full((self.width, len(lengths)), EDIT_COST**4)
        best_costs, starts, ends, match_lengths = np.zeros((4, len(lengths)), np.int64)
        for position in range(lengths.max()):
            start_cells = (
                self.percent * position * EDIT_COST + position
            ) * EDIT_COST + diagonals
            np.minimum(cells, start_cells, out=cells, where=start_mask[position])
            cells = _advance_alignment(
                cells, bands, position, np.int64(100 * EDIT_COST**2)
            )
            cost, origin = np.divmod(cells.min(axis=0), EDIT_COST**2)
            (start, diagonal), end = np.divmod(origin, EDIT_COST), position + 1
            cost -= self.percent * end
            is_better = (cost < best_costs) | (cost == best_costs) & (
                end - start > match_lengths
            )
            is_better &= (min_ends <= end) & (end <= lengths)
            best_costs[is_better], match_lengths[is_better] = (
                cost[is_better],
                end - start[is_better],
            )
            starts[is_better] = (start + diagonal)[is_better]
            ends[is_better] = end + cells[:, is_better].argmin(axis=0)
        starts, ends = bands.origins + [starts, ends]
        edits = (best_costs + self.percent * match_lengths) // 100
        return Matches(bands.rows, bands.passages, starts, ends, edits, match_lengths)


def _advance_alignment(
    cells: np.ndarray, bands: _Bands, place: int, edit: np.integer
) -> np.ndarray:
    """Return the minimum cost per diagonal after consuming the passage character at `place`."""
    next_cells = (
        cells
        + (bands.window[place : place + len(cells)] != bands.letters[place]) * edit
    )
    np.minimum(next_cells[:-1], cells[1:] + edit, out=next_cells[:-1])
    insertion_costs = np.arange(len(cells), dtype=cells.dtype)[:, None] * edit
    return np.minimum.accumulate(next_cells - insertion_costs) + insertion_costs
