"""Suffix sorting by mergesort, using polynomial prefix hashes for comparisons.

Precomputed prefix hashes allow any two substrings to be tested for equality in constant time. A
binary search over these tests finds the longest common prefix (LCP) of two suffixes, and the next
byte determines their order. Hashes can collide, so adjacent sorted suffixes are verified byte by
byte, and the sort falls back to exact comparisons if verification fails.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flowtally.llm.batches import lengths_to_offsets

LcpFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_HASH_BASE = 0x9E3779B97F4A7C15


def build_hashed_lcp(
    text: np.ndarray, depth: int, base: int = _HASH_BASE
) -> LcpFunction:
    """Build a function that computes LCP lengths, up to ``depth``, using hashes modulo 2**64."""
    powers = np.cumprod(np.full(len(text), base, np.uint64))
    prefix_hashes = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(text * powers, out=prefix_hashes[1:])

    def hashes_match(
        left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        left_hash, right_hash = (
            prefix_hashes[start + length] - prefix_hashes[start]
            for start in (left, right)
        )
        return left_hash * powers[right] == right_hash * powers[left]

    def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.full(len(left), depth)
        unequal = np.flatnonzero(~hashes_match(left, right, depth))
        left = left[unequal]
        right = right[unequal]
        matched_len = 0
        for bit in reversed(range(depth.bit_length())):
            probe_len = np.minimum(matched_len + (1 << bit), depth)
            matched_len = np.where(
                hashes_match(left, right, probe_len), probe_len, matched_len
            )
        lcp[unequal] = matched_len
        return lcp

    return compute_lcp


def build_exact_lcp(text: np.ndarray, depth: int) -> LcpFunction:
    """Build an LCP function like :func:`build_hashed_lcp`, but comparing bytes directly."""
    windows = sliding_window_view(text, depth)

    def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        first_diff = (windows[left] != windows[right]).argmax(axis=1)
        return np.where(
            text[left + first_diff] == text[right + first_diff], depth, first_diff
        )

    return compute_lcp


def _mergesort(
    suffixes: np.ndarray, sizes: np.ndarray, precedes: LcpFunction
) -> np.ndarray:
    """Return indices that stably sort each group. All merges of one width are vectorized."""
    order = np.arange(len(suffixes))
    positions = np.arange(len(suffixes))
    ranks = positions - np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    sizes = np.repeat(sizes, sizes)
    width = 1
    while len(unsorted := np.flatnonzero(sizes > width)):
        positions = positions[unsorted]
        ranks = ranks[unsorted]
        sizes = sizes[unsorted]
        in_right = (ranks & width) != 0
        right = np.flatnonzero(in_right)
        right_order = order[positions[right]]
        run_offsets = ranks[right] & (width - 1)
        # Binary search the left run, which is always full, for each right suffix's insertion point.
        insert_pos = positions[right] - run_offsets - width
        right_suffixes = suffixes[right_order]
        for stride in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            insert_pos += stride * precedes(
                suffixes[order[insert_pos + stride - 1]], right_suffixes
            )
        # The running maximum keeps the result a permutation even after a hash collision.
        targets = np.maximum.accumulate(insert_pos) + run_offsets
        is_free = np.ones(len(positions), bool)
        is_free[right + targets - positions[right]] = False
        order[positions[is_free]], order[targets] = (
            order[positions[~in_right]],
            right_order,
        )
        width *= 2
    return order


def sort_suffixes(
    text: np.ndarray,
    suffixes: np.ndarray,
    sizes: np.ndarray,
    depth: int,
    base: int = _HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort consecutive groups of suffixes, of the given ``sizes``, by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. Returns the sort order, as indices into
    ``suffixes``, and each suffix's exact LCP length with its predecessor (0 for a group's first).
    """
    exact_lcp = build_exact_lcp(text, depth)
    successors = np.delete(np.arange(len(suffixes)), lengths_to_offsets(sizes)[:-1])

    def is_ordered(left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        offset = np.minimum(lcp, depth - 1)
        return text[left + offset] <= text[right + offset]

    lcp = np.zeros(len(suffixes), np.int64)
    for compute_lcp in (build_hashed_lcp(text, depth, base), exact_lcp):
        order = _mergesort(
            suffixes, sizes, lambda a, b: is_ordered(a, b, compute_lcp(a, b))
        )
        left, right = suffixes[order[successors - 1]], suffixes[order[successors]]
        lcp[successors] = exact_lcp(left, right)
        if is_ordered(left, right, lcp[successors]).all():
            break
    return order, lcp
