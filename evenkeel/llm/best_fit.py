"""Best-fit-decreasing bin packing over a size histogram, so the cost does not scale with the item count."""

from __future__ import annotations

import random
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# The capacity search stops at a relative tolerance of 1 / _PRECISION.
_PRECISION = 8192


class BinAssignment(NamedTuple):
    """Assigns the items of one size with ranks in ``[first_rank, end_rank)`` to a bin."""

    size: int
    first_rank: int
    end_rank: int
    bin: int


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinAssignment]:
    """Assign items, largest first, to the open bin with the least sufficient free space, or to a new bin.

    ``histogram`` maps each positive size to its item count. The best-fit bin remains the best fit until it is
    full, so equal-sized items are assigned in bulk. An item larger than the capacity gets its own bin.
    """
    open_bins = _OpenBins()
    assignments = []
    n_bins = 0
    for size, count in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            best_bin = open_bins.take_tightest(size)
            if best_bin is None:
                best_bin = (max(capacity, size), n_bins)
                n_bins = n_bins + 1
            free_space, bin_id = best_bin
            n_items = min(count - n_assigned, free_space // size)
            assignments.append(
                BinAssignment(size, n_assigned, n_assigned + n_items, bin_id)
            )
            n_assigned += n_items
            if free_space > n_items * size:
                open_bins.add(free_space - n_items * size, bin_id)
    return assignments


def pack_into_bins(histogram: Mapping[int, int], n_bins: int) -> list[BinAssignment]:
    """Balance items across at most ``n_bins`` bins by running best-fit decreasing at a near-minimal capacity."""

    def try_pack(capacity: int) -> list[BinAssignment] | None:
        assignments = best_fit_decreasing(histogram, capacity)
        return (
            assignments
            if all(assignment.bin < n_bins for assignment in assignments)
            else None
        )

    lower_bound = _balanced_bin_load(histogram, n_bins) - 1
    step = tolerance = max(1, lower_bound // _PRECISION)
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, step * 2
    while step > tolerance:
        step //= 2
        if (assignments := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = assignments
    return best


def _balanced_bin_load(histogram: Mapping[int, int], n_bins: int) -> int:
    """Return the average load per bin, rounded up, excluding bins filled by a single oversized item."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * n_bins <= total:
            break
        total = total - size * count
        n_bins = n_bins - count
    return max(1, -(-total // n_bins))


@dataclass(slots=True)
class _TreapNode:
    key: tuple[int, int]
    priority: float
    left: _TreapNode | None = None
    right: _TreapNode | None = None


class _OpenBins:
    """Open bins keyed by (free_space, bin_id) in a treap, a binary search tree balanced by random priorities."""

    def __init__(self):
        self._root = None
        self._priorities = random.Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge(
            _merge(left, _TreapNode((free_space, bin_id), self._priorities.random())),
            right,
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest (free_space, bin_id) that fits ``size``, or None if no bin fits."""
        node, best_key = self._root, None
        while node:
            node, best_key = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_key)
            )
        if best_key:
            left, right = _split(self._root, best_key)
            self._root = _merge(left, _split(right, (best_key[0], best_key[1] + 1))[1])
        return best_key


def _split(
    node: _TreapNode | None, key: tuple[int, int]
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap into one with the keys less than ``key`` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _TreapNode | None, right: _TreapNode | None) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right
