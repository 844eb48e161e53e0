"""Best-fit decreasing bin packing, with lower bounds for measuring its optimality gap."""

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, assigning items longest first to the fullest bin they fit in."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity)]
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual feasible function transforms lengths so that items that fit in one bin still do, so the transformed
    total also bounds the bin count. Two families are composed (Fekete and Schepers, "New classes of fast lower
    bounds for bin packing problems", 2001): one drops items below a threshold and assigns a full bin to items
    that could only share with those; the other rounds lengths down to a few discrete steps.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    dual_feasible_functions = [sizes] + [
        np.where(
            sizes * (k + 1) % capacity == 0,
            sizes * k,
            sizes * (k + 1) // capacity * capacity,
        )
        for k in _ROUNDING_STEPS
    ]
    thresholds = np.arange(capacity // 2 + 1)
    num_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    bound = 0
    for values in dual_feasible_functions:
        prefix_sums = np.concatenate([[0], np.cumsum(values * counts)])
        medium_volume = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        bound = max(
            bound, int((num_large_items - (-medium_volume // values[capacity])).max())
        )
    return bound
