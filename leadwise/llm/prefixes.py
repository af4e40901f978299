"""Prefix-filter signatures built from token combinations (based on Wang et al., SIGMOD 2016).

Tokens in every set follow one global order, rarest first. A rare token is a signature by itself.
More frequent token classes only form signatures in combinations of two or three, which are far more
selective. Each class is hashed into subgroups, and combinations stay within a subgroup, so their
number grows linearly rather than quadratically with the prefix length.

Two sets can share k - 1 tokens of a subgroup without sharing a combination, so only the subgroup's
later tokens count towards the prefix's *coverage*: the number of tokens that must be missing from
another set if the two share no signature so far. The prefix is extended until its coverage exceeds
the number of tokens that a similar set can be missing.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from leadwise.llm.arrays import (
    GOLDEN_GAMMA,
    find_runs,
    mix64,
    group_offsets,
    expand_groups,
)

# A token's band is the bit length of its document frequency. Pairs start at 32, triples at 1,024.
PAIR_BAND, TRIPLE_BAND = 6, 11
# Maximum overlap in one pair subgroup plus one triple subgroup that yields no shared signature.
UNNOTICED = 3


class OrderedSets(NamedTuple):
    """Token sets sorted by band and value, omitting tokens that occur in only one set."""

    sizes: np.ndarray
    shared_counts: np.ndarray
    tokens: np.ndarray
    bands: np.ndarray


class Signatures(NamedTuple):
    """Parallel arrays holding each signature's set index, hash, rarest token's band, and the
    maximum size of a similar set for which this is the first shared signature."""

    owners: np.ndarray
    keys: np.ndarray
    bands: np.ndarray
    reaches: np.ndarray


def min_overlap(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    return (sizes * threshold_pct + 99) // 100


def _subgroup_count(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the number of subgroups per class, given the size of the smaller set in a pair.

    Zero disables combinations. The count is constant between consecutive powers of two, and low
    enough that the overlap of similar sets always yields a shared signature.
    """
    overlap = min_overlap(np.int64(1) << np.frexp(sizes)[1] >> 1, threshold_pct)
    return np.maximum(overlap // (2 * UNNOTICED), overlap > UNNOTICED)


def signatures(sets: OrderedSets, threshold_pct: int) -> Signatures:
    """Generate prefix signatures, sorted by set.

    Any two sets with a Jaccard similarity of at least `threshold_pct` percent share a signature.
    Each pair is matched using the subgroup count of its smaller set.
    """
    min_candidate_sizes = min_overlap(sets.sizes, threshold_pct)
    subgroups = _subgroup_count(sets.sizes, threshold_pct)
    candidate_sizes = sets.sizes
    batches = _prefix_signatures(
        sets, subgroups, threshold_pct, np.ones(len(subgroups), bool)
    )
    while (candidate_sizes > min_candidate_sizes).any():
        candidate_sizes = np.maximum(candidate_sizes // 2, min_candidate_sizes)
        prev_subgroups = subgroups
        subgroups = _subgroup_count(candidate_sizes, threshold_pct)
        batches += _prefix_signatures(
            sets, subgroups, threshold_pct, subgroups != prev_subgroups
        )
    set_idx, keys, bands, max_sizes = map(np.concatenate, zip(*batches, strict=True))
    order = np.lexsort((-max_sizes, keys, set_idx))
    distinct = order[
        np.union1d(find_runs(set_idx[order])[0], find_runs(keys[order])[0])
    ]
    return Signatures(
        set_idx[distinct], keys[distinct], bands[distinct], max_sizes[distinct]
    )


def _prefix_signatures(
    sets: OrderedSets, subgroups: np.ndarray, threshold_pct: int, set_mask: np.ndarray
) -> list[Signatures]:
    max_missing = sets.sizes - min_overlap(sets.sizes, threshold_pct)
    unshared_counts = sets.sizes - sets.shared_counts
    max_prefix_lengths = max_missing - unshared_counts + 1 + UNNOTICED * subgroups
    set_idx, position = expand_groups(
        np.clip(max_prefix_lengths, 0, sets.shared_counts) * set_mask
    )
    token_idx = group_offsets(sets.shared_counts)[set_idx] + position
    tokens = sets.tokens[token_idx]
    bands = sets.bands[token_idx]
    subgroups = subgroups[set_idx]

    arity = np.where(subgroups > 0, 1 + np.digitize(bands, (PAIR_BAND, TRIPLE_BAND)), 1)
    subgroup = (tokens >> np.uint64(1)).astype(np.int64) % np.maximum(subgroups, 1)
    group_key = (set_idx << 32) + (subgroup << 2) + arity
    by_group = np.argsort(group_key, kind="stable")
    rank = expand_groups(find_runs(group_key[by_group])[1])[1]

    adds_coverage = np.empty(len(token_idx), np.int64)
    adds_coverage[by_group] = rank >= arity[by_group] - 1
    cumulative = group_offsets(adds_coverage)
    coverage = (
        unshared_counts[set_idx]
        + cumulative
        - cumulative[np.arange(len(token_idx)) - position]
    )
    sizes = sets.sizes[set_idx]
    max_sizes = (sizes - coverage) * (100 + threshold_pct) // threshold_pct - sizes

    batches = []
    for k in (1, 2, 3):
        end_slots = np.flatnonzero(
            ((arity == k) & (coverage <= max_missing[set_idx]))[by_group]
        )
        for lags in combinations(range(1, rank[end_slots].max(initial=0) + 1), k - 1):
            slots = end_slots[rank[end_slots] >= max(lags, default=0)]
            last = rarest = by_group[slots]
            keys = tokens[last]
            for lag in lags:
                rarest = by_group[slots - lag]
                keys = mix64(keys * GOLDEN_GAMMA + tokens[rarest])
            batches.append(
                Signatures(set_idx[last], keys, bands[rarest], max_sizes[last])
            )
    return batches
