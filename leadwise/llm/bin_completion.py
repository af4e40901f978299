"""Bin completion: branch and bound over whole bins (Korf, AAAI 2002 and IJCAI 2003).

Items of equal length are interchangeable, so the search tracks a count per length. Sets of
lengths and of subset sums are stored as integer bitmasks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

Bin = tuple[int, ...]


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Bin]:
    """Place each item, longest first, into the fullest bin that has space for it."""
    bins_by_space, space_mask = defaultdict(list), 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            items, free_space = [], capacity
            if fit_mask := space_mask >> length:
                free_space = length + (fit_mask & -fit_mask).bit_length() - 1
                items = bins_by_space[free_space].pop()
                if not bins_by_space[free_space]:
                    space_mask ^= 1 << free_space
            items.append(length)
            bins_by_space[free_space - length].append(items)
            space_mask |= 1 << (free_space - length)
    return [tuple(items) for bins in bins_by_space.values() for items in bins]


def bin_count_lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item volume plus unavoidable waste.

    Unavoidable waste is the space left by long items that the short items cannot fill.
    """
    volume = [length * counts.get(length, 0) for length in range(capacity + 1)]
    gaps = range((capacity + 1) // 2)
    waste = accumulate(
        gap * counts.get(capacity - gap, 0) - volume[gap] for gap in gaps
    )
    return -(-(sum(volume) + max(waste)) // capacity)


class _SearchState:
    """Tracks the unpacked items and the remaining budget of search steps."""

    def __init__(self, counts: Mapping[int, int], steps: int):
        self.counts = Counter(counts)
        self.lengths = sum(1 << length for length in +self.counts)
        self.steps = steps

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.lengths ^= 1 << length

    def put_back(self, length: int) -> None:
        self.counts[length] += 1
        self.lengths |= 1 << length

    def longest(self, limit: int) -> int:
        """Return the largest unpacked length that is at most `limit`, or -1 if there is none."""
        return (self.lengths & ((2 << limit) - 1)).bit_length() - 1

    def fillings(self, free_space: int) -> Iterator[tuple[list[int], int]]:
        """Yield the item sets that sum to `free_space`, trying longer items first.

        A set's items stay removed from the state while it is yielded. Each set is paired with a
        bitmask of the sums of its subsets of two or more items, and is pruned as soon as a single
        unpacked item could replace such a subset.
        """
        selected = []
        sums_stack = [(0, 0)]
        limit = free_space
        while self.steps > 0:
            self.steps -= 1
            single_sums, multi_sums = sums_stack[-1]
            replaceable = multi_sums & self.lengths
            if not free_space and not replaceable:
                yield selected, multi_sums
            length = -1 if replaceable else self.longest(min(limit, free_space))
            if length > 0:
                self.take(length)
                selected.append(length)
                sums_stack.append(
                    (
                        single_sums | 1 << length,
                        multi_sums | (single_sums | multi_sums) << length,
                    )
                )
                free_space, limit = free_space - length, length
            elif selected:
                self.put_back(length := selected.pop())
                sums_stack.pop()
                free_space += length
                shortest = (self.lengths & -self.lengths).bit_length() - 1
                limit = min(length - 1, free_space - shortest)
            else:
                return

    def dominated(self, items: Iterable[int], multi_sums: int, waste: int) -> bool:
        """Return whether adding an unpacked item, or swapping it for a subset, reduces waste."""
        subset_sums = multi_sums | sum(1 << length for length in set(items)) | 1
        return any(subset_sums << gain & self.lengths for gain in range(1, waste + 1))

    def completions(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the longest unpacked item, fullest first."""
        self.take(longest := self.longest(capacity))
        free_space = capacity - longest
        for waste in range(min(free_space, max_waste) + 1):
            if waste < free_space and self.longest(free_space - waste) < 0:
                continue
            for items, multi_sums in self.fillings(free_space - waste):
                if not self.dominated(items, multi_sums, waste):
                    yield (longest, *items)
        self.put_back(longest)


def solve_bin_packing(
    counts: Mapping[int, int], capacity: int, steps: int
) -> list[Bin]:
    """Pack items, given as counts per length, into the fewest bins found in `steps` search steps.

    The incumbent starts as the best-fit packing. Each time the search halves the number of bins
    left to fill, best fit completes the partial packing, which replaces the incumbent if it is
    better. A branch is pruned once its waste exceeds that of a packing with one bin fewer. The
    result is optimal if the step budget is not exhausted.
    """
    incumbent, lower_bound = best_fit_decreasing(
        counts, capacity
    ), bin_count_lower_bound(counts, capacity)
    volume = sum(length * count for length, count in counts.items())
    state = _SearchState(counts, steps)
    packed: list[Bin] = []
    total_waste, best_fit_depth = 0, lower_bound // 2

    def get_waste_budget() -> int:
        return (len(incumbent) - 1) * capacity - volume - total_waste

    branches = [state.completions(capacity, get_waste_budget())]
    while branches and len(incumbent) > lower_bound and state.steps > 0:
        if len(packed) == len(branches):
            total_waste -= capacity - sum(packed.pop())
        next_bin = next(branches[-1], None)
        if next_bin is None:
            branches.pop()
            continue
        packed.append(next_bin)
        total_waste += capacity - sum(next_bin)
        if len(packed) >= best_fit_depth or not state.lengths:
            incumbent = min(
                incumbent,
                packed + best_fit_decreasing(+state.counts, capacity),
                key=len,
            )
            best_fit_depth = (len(packed) + len(incumbent)) // 2 + 1
        if state.lengths and get_waste_budget() >= 0:
            branches.append(state.completions(capacity, get_waste_budget()))
    return incumbent
