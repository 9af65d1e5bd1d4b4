"""Bin packing within one shard: best-fit decreasing, refined by local search.

A swap is accepted only if it increases the sum of squared bin loads. This concentrates free space
in the least-loaded bins until they are empty. The sum is a bounded integer, so the search
terminates.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bins = list[list[int]]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    bins: Bins = []
    bins_by_free_space: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        pos = bisect_left(bins_by_free_space, (lengths[item], 0))
        free_space, bin_idx = (
            bins_by_free_space.pop(pos)
            if pos < len(bins_by_free_space)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item)
        insort(bins_by_free_space, (free_space - lengths[item], bin_idx))
    return bins


def refine_bins(bins: Bins, lengths: Sequence[int], capacity: int) -> Bins:
    """Move and swap items between underfull bins until convergence, then drop empty bins."""
    bins = [list(items) for items in bins]
    underfull = bins
    while True:
        underfull = [
            items for items in underfull if 0 < _bin_load(items, lengths) < capacity
        ]
        if len(underfull) < 2 or not _run_swap_pass(underfull, lengths, capacity):
            return [items for items in bins if items]


def _bin_load(items: Sequence[int], lengths: Sequence[int]) -> int:
    return sum(lengths[item] for item in items)


def _swap_candidates(
    items: list[int], lengths: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Return the groups of zero, one or two items a bin can swap out, keyed by total length."""
    by_length = defaultdict(list)
    for item in items:
        by_length[lengths[item]].append(item)
    representatives = [
        item for same_length in by_length.values() for item in same_length[:2]
    ]
    groups = (*combinations(representatives, 2), *combinations(representatives, 1), ())
    return {_bin_load(group, lengths): group for group in groups}


def _run_swap_pass(bins: Bins, lengths: Sequence[int], capacity: int) -> bool:
    """Apply each bin's best swap, fullest bin first, and return whether any bin changed.

    Each bin takes part in at most one swap per pass.
    """
    loads = np.array([_bin_load(items, lengths) for items in bins])
    candidates = [_swap_candidates(items, lengths) for items in bins]
    size_index = sorted(
        (size, source) for source, groups in enumerate(candidates) for size in groups
    )
    sizes, sources = np.array(size_index).T.copy()
    unchanged = np.ones(len(bins), bool)

    for target in np.argsort(-loads, kind="stable").tolist():
        if not unchanged[target]:
            continue
        free_space, swaps = capacity - loads[target], []
        for size_out in candidates[target]:
            feasible = slice(
                *sizes.searchsorted((size_out, size_out + free_space), "right")
            )
            if feasible.start < feasible.stop:
                delta, source = sizes[feasible] - size_out, sources[feasible]
                gains = delta * (loads[target] + delta - loads[source])
                gains *= unchanged[source] & (source != target)
                best = gains.argmax()
                swaps.append(
                    (gains[best], source[best], size_out + delta[best], size_out)
                )
        gain, source, size_in, size_out = max(swaps, default=(0, 0, 0, 0))
        if gain > 0:
            _move_items(candidates[source][size_in], bins[source], bins[target])
            _move_items(candidates[target][size_out], bins[target], bins[source])
            unchanged[[target, source]] = False
    return not unchanged.all()


def _move_items(items: Sequence[int], source: list[int], target: list[int]) -> None:
    for item in items:
        source.remove(item)
        target.append(item)
