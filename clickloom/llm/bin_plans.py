"""Bin packing over a length histogram, whose size is bounded by the bin capacity rather than the data volume."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice

# Maps each packing pattern (the item lengths in one bin) to the number of bins that use it.
PackingPlan = Counter[tuple[int, ...]]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[PackingPlan, Counter[int]]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining items.

    Implements the reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin
    packing problem", 1990). Removing items only removes alternatives, so a dominant pattern is reused
    until its items run out. Removal can also make other patterns dominant, so the loop runs to a fixed point.
    """
    remaining, fixed_bins = +Counter(histogram), PackingPlan()
    lengths = sorted(remaining)
    changed = True
    while changed:
        changed = False
        for length in reversed(lengths):
            while remaining[length] and (
                pattern := _find_dominant_bin(length, remaining, lengths, capacity)
            ):
                required = Counter(pattern)
                num_bins = min(
                    remaining[item] // count for item, count in required.items()
                )
                fixed_bins[pattern] += num_bins
                remaining -= Counter(
                    {item: count * num_bins for item, count in required.items()}
                )
                lengths, changed = sorted(remaining), True
    return fixed_bins, remaining


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Assign each item, longest first, to the fullest bin it fits in. Identical bins are updated as a group."""
    bin_groups = [(capacity, (), sum(histogram.values()))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            remaining -= num_filled * items_per_bin
            insort(
                bin_groups,
                (
                    free_space - items_per_bin * length,
                    pattern + (length,) * items_per_bin,
                    num_filled,
                ),
            )
            if num_filled < num_bins:
                insort(bin_groups, (free_space, pattern, num_bins - num_filled))
    plan = PackingPlan()
    for _, pattern, num_bins in bin_groups:
        plan[pattern] += num_bins
    del plan[()]
    return plan


def _find_dominant_bin(
    item: int, counts: Counter[int], lengths: list[int], capacity: int
) -> tuple[int, ...] | None:
    """Return a bin that dominates every other feasible bin containing ``item``, or None if none is found."""
    free_space = capacity - item

    def iter_other_items(ordered_lengths: Iterator[int]) -> Iterator[int]:
        """Yield the other items that fit, capped at four per length because more cannot change the result."""
        return (
            length
            for length in ordered_lengths
            for _ in range(min(counts[length] - (length == item), 4))
        )

    feasible_lengths = lengths[: bisect_right(lengths, free_space)]
    largest = next(iter_other_items(reversed(feasible_lengths)), None)
    if largest is None:
        return (item,)
    smallest = list(islice(iter_other_items(iter(feasible_lengths)), 3))
    if largest == free_space or len(smallest) < 2 or sum(smallest[:2]) > free_space:
        return item, largest
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None

    pairs = list(
        _best_fit_pairs(list(iter_other_items(iter(feasible_lengths))), free_space)
    )
    if all(longer + shorter <= largest for longer, shorter in pairs):
        return item, largest
    max_shorter = max(shorter for _, shorter in pairs)
    return (item, largest, max_shorter) if largest + max_shorter <= free_space else None


def _best_fit_pairs(
    sorted_lengths: list[int], free_space: int
) -> Iterator[tuple[int, int]]:
    """Pair each item with the longest preceding item that fits with it in ``free_space``."""
    for i, length in enumerate(sorted_lengths):
        if num_feasible := bisect_right(sorted_lengths, free_space - length, hi=i):
            yield length, sorted_lengths[num_feasible - 1]
