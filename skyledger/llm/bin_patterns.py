"""Bin packing on a histogram of lengths. Runtime and output size are bounded by the capacity, regardless of counts.

The reduction is that of Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``count`` identical bins, each holding items of the given ``lengths``."""

    lengths: tuple[int, ...]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack a histogram of item lengths into bins, using dominance reduction followed by best-fit decreasing."""
    fixed, remaining = reduce_by_dominance(histogram, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return bins that are guaranteed to be part of some optimal packing, and the remaining items.

    A dominant set stays dominant when other items are removed, so it is fixed as many times as the counts allow.
    """
    remaining, fixed = +Counter(histogram), []
    while True:
        n_fixed_before = len(fixed)
        for length in sorted(remaining, reverse=True):
            while (
                remaining[length]
                and (
                    dominant_set := _find_dominant_set(
                        remaining, length, capacity - length
                    )
                )
                is not None
            ):
                required = Counter((length, *dominant_set))
                count = min(
                    remaining[size] // per_bin for size, per_bin in required.items()
                )
                fixed.append(BinPattern((length, *dominant_set), count))
                remaining -= Counter(
                    {size: per_bin * count for size, per_bin in required.items()}
                )
        if len(fixed) == n_fixed_before:
            return fixed, remaining


def _find_dominant_set(
    remaining: Counter, length: int, free_space: int
) -> tuple[int, ...] | None:
    """Return up to two items that dominate every other set able to share a bin with an item of ``length``, or None."""
    candidates = [
        size
        for size in sorted(remaining)
        if size <= free_space
        for _ in range(min(3, remaining[size] - (size == length)))
    ]
    if not candidates:
        return ()
    largest = candidates[-1]
    if (
        largest == free_space
        or len(candidates) == 1
        or sum(candidates[:2]) > free_space
    ):
        return (largest,)
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest preceding one that still fits.
    partner_bounds = (
        (size, min(i, bisect_right(candidates, free_space - size)))
        for i, size in enumerate(candidates)
    )
    pairs = [(size, candidates[bound - 1]) for size, bound in partner_bounds if bound]
    if all(sum(pair) <= largest for pair in pairs):
        return (largest,)
    if pairs[-1] == (largest, max(smaller for _, smaller in pairs)):
        return pairs[-1]
    return None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin that fits it. Identical bins are processed as a group."""

    def free_space(pattern: BinPattern) -> int:
        return capacity - sum(pattern.lengths)

    bins = [BinPattern((), sum(histogram.values()))]
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            best_fit = bins.pop(bisect_left(bins, length, key=free_space))
            # Adding an item only reduces a bin's free space, so it remains the best fit until no more items fit.
            per_bin = min(free_space(best_fit) // length, n_remaining)
            n_filled = min(best_fit.count, n_remaining // per_bin)
            n_remaining -= per_bin * n_filled
            insort(
                bins,
                BinPattern(best_fit.lengths + (length,) * per_bin, n_filled),
                key=free_space,
            )
            if n_filled < best_fit.count:
                insort(
                    bins,
                    BinPattern(best_fit.lengths, best_fit.count - n_filled),
                    key=free_space,
                )
    return [pattern for pattern in bins if pattern.lengths]
