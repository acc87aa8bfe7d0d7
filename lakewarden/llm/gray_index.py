"""A tree index over Gray-ordered fingerprints for Hamming-distance similarity search.

Adjacent fingerprints in Gray order differ in few bits, so a run of them shares a pattern: a bit
mask and the values of those bits. Runs are nested into a tree whose nodes store these patterns. A
search accumulates the Hamming distance level by level and prunes a pair of subtrees as soon as it
exceeds the threshold (Tang et al., "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce", 2015). Each tree covers one page of fingerprints within
a single task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_PAIRS_PER_BATCH = 16_384


class TreeLevel(NamedTuple):
    """One tree level: the bits shared by each node's fingerprints, and the node's group range."""

    mask: np.ndarray
    pattern: np.ndarray
    first_group: np.ndarray
    last_group: np.ndarray


def gray_encode(ranks: np.ndarray) -> np.ndarray:
    """Return the 64-bit reflected Gray code for each rank."""
    ranks = ranks.view(np.uint64)
    return ranks ^ (ranks >> np.uint64(1))


def build_tree_levels(codes: np.ndarray, groups: np.ndarray) -> list[TreeLevel]:
    """Build the tree bottom-up and return its levels, from the leaves (the codes) to the root."""
    levels = [TreeLevel(np.full(len(codes), ~np.uint64(0)), codes, groups, groups)]
    while len(levels[-1].mask) > 1:
        children = levels[-1]
        starts = np.arange(0, len(children.mask), _FAN_OUT)
        ones = np.bitwise_and.reduceat(children.pattern & children.mask, starts)
        zeros = np.bitwise_and.reduceat(~children.pattern & children.mask, starts)
        last_group = np.maximum.reduceat(children.last_group, starts)
        levels.append(
            TreeLevel(ones | zeros, ones, children.first_group[starts], last_group)
        )
    return levels


def find_connected_components(
    codes: np.ndarray, groups: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each code with the smallest index in its connected component.

    Two codes are connected if they share a group and differ in at most `max_distance` bits.
    `groups` must be non-decreasing. Components are merged as edges are found and already connected
    subtrees are skipped, so a dense cluster is never expanded into all of its pairs.
    """
    levels = build_tree_levels(codes, groups)
    roots = np.arange(len(codes))
    tree_root = np.zeros(1, np.int64)
    stack = (
        [(len(levels) - 1, tree_root, tree_root, tree_root)] if len(codes) > 1 else []
    )
    while stack:
        height, left, right, distance = stack.pop()
        if height == 0:
            roots = _union_sets(roots, left, right)
            continue
        starts = np.arange(0, len(codes), _FAN_OUT**height)
        min_root = np.minimum.reduceat(roots, starts)
        max_root = np.maximum.reduceat(roots, starts)
        unmerged = (min_root[left] != max_root[right]) | (
            max_root[left] != min_root[right]
        )
        left, right, distance = _expand_child_pairs(
            levels[height],
            levels[height - 1],
            left[unmerged],
            right[unmerged],
            distance[unmerged],
        )
        candidates = np.flatnonzero(distance <= max_distance)
        for offset in range(0, len(candidates), _PAIRS_PER_BATCH):
            batch = candidates[offset : offset + _PAIRS_PER_BATCH]
            stack.append((height - 1, left[batch], right[batch], distance[batch]))
    return roots


def _expand_child_pairs(
    parent_level: TreeLevel,
    child_level: TreeLevel,
    left: np.ndarray,
    right: np.ndarray,
    distance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the child pairs that share a group, adding the distance over newly shared bits."""
    counted_bits = parent_level.mask[left] & parent_level.mask[right]
    parent, child = np.divmod(np.arange(len(left) * _FAN_OUT**2), _FAN_OUT**2)
    left = left[parent] * _FAN_OUT + child // _FAN_OUT
    right = right[parent] * _FAN_OUT + child % _FAN_OUT
    is_valid = (left <= right) & (right < len(child_level.mask))
    parent = parent[is_valid]
    left = left[is_valid]
    right = right[is_valid]
    shares_group = child_level.last_group[left] >= child_level.first_group[right]
    parent = parent[shares_group]
    left = left[shares_group]
    right = right[shares_group]

    new_bits = child_level.mask[left] & child_level.mask[right] & ~counted_bits[parent]
    differences = np.bitwise_count(
        (child_level.pattern[left] ^ child_level.pattern[right]) & new_bits
    )
    return left, right, distance[parent] + differences


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every entry holds its set's smallest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
