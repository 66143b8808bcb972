"""Best-fit-decreasing bin packing over a histogram of item sizes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

# (remaining capacity, bin ID), which is also the sort order.
Bin = tuple[int, int]


class Placement(NamedTuple):
    """Assignment of `count` items of a histogram `entry`, starting at index `first`, to a bin."""

    entry: int
    first: int
    count: int
    bin: int


class _Node(NamedTuple):
    bin: Bin
    left: _Node | None
    right: _Node | None
    height: int


class BinTree:
    """AVL tree of open bins with O(log n) best-fit lookup."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, free_space: int, bin_id: int) -> None:
        self._root = _insert(self._root, (free_space, bin_id))

    def pop_tightest(self, size: int) -> Bin | None:
        """Remove and return the bin with the least free space that fits `size`, or None."""
        self._root, found = _pop_ceiling(self._root, size)
        return found


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> Iterator[Placement]:
    """Pack (size, count) entries sorted by descending size. An oversized item gets its own bin.

    The chosen bin remains the best fit for items of the same size until it runs out of space, so
    placing them in batches gives the same result as placing them one by one.
    """
    bins, n_bins = BinTree(), 0
    for entry_index, (size, count) in enumerate(histogram):
        n_placed = 0
        while n_placed < count:
            free_space, bin_id = bins.pop_tightest(size) or (
                max(capacity, size),
                n_bins,
            )
            n_bins = max(n_bins, bin_id + 1)
            batch_count = min(count - n_placed, free_space // size)
            yield Placement(entry_index, n_placed, batch_count, bin_id)
            bins.add(free_space - batch_count * size, bin_id)
            n_placed += batch_count


def capacity_for(histogram: Sequence[tuple[int, int]], max_bins: int) -> int:
    """Binary search for a tight capacity at which best fit uses at most `max_bins`, as in MULTIFIT.

    The lower bound gives items above the average load their own bins and splits the remaining
    size evenly across the other bins.
    """
    remaining_size = sum(size * count for size, count in histogram)
    shared_bins = max_bins
    for size, count in histogram:
        if size * shared_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        shared_bins = shared_bins - count

    def fits(capacity: int) -> bool:
        return all(p.bin < max_bins for p in best_fit_decreasing(histogram, capacity))

    lower_bound = max(-(-remaining_size // shared_bins), 1) - 1
    step = 1
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


def _insert(node: _Node | None, key: Bin) -> _Node:
    if node is None:
        return _link(key, None, None)
    if key < node.bin:
        return _balance(node.bin, _insert(node.left, key), node.right)
    return _balance(node.bin, node.left, _insert(node.right, key))


def _pop_ceiling(node: _Node | None, size: int) -> tuple[_Node | None, Bin | None]:
    if node is None:
        return None, None
    if node.bin[0] < size:
        right, found = _pop_ceiling(node.right, size)
        return _balance(node.bin, node.left, right), found
    left, found = _pop_ceiling(node.left, size)
    if found:
        return _balance(node.bin, left, node.right), found
    right, successor = _pop_ceiling(node.right, 0)
    return (_balance(successor, left, right) if successor else left), node.bin


def _balance(key: Bin, left: _Node | None, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _rotate_left(left)
        return _rotate_right(_link(key, left, right))
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _rotate_right(right)
        return _rotate_left(_link(key, left, right))
    return _link(key, left, right)


def _rotate_left(node: _Node) -> _Node:
    return _link(
        node.right.bin, _link(node.bin, node.left, node.right.left), node.right.right
    )


def _rotate_right(node: _Node) -> _Node:
    return _link(
        node.left.bin, node.left.left, _link(node.bin, node.left.right, node.right)
    )


def _link(key: Bin, left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
