"""A k-d tree over letter-count vectors, used to find candidates within one edit of a query.

A substitution decrements one count and increments another, and a deletion decrements one count. The search range is
therefore an L1 ball of radius two, restricted to at most one surplus letter and at most one missing letter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tarncast.llm.words import run_start_mask


class LetterTree:
    """A k-d tree over the letter counts of distinct bags (multisets) of letters, with up to `leaf_size` per leaf.

    Each node stores the minimum bounding box of its bags. With `unbounded`, it stores the whole region on its side of
    the splits instead. The leaves then cover every possible bag, so a tree built on a sample can partition all data.

    Attributes:
        alphabet: the sorted code points, one per column of the count vectors.
        leaves: the leaf node ID of each bag.
    """

    def __init__(
        self, bags: Sequence[str], leaf_size: int = 1, unbounded: bool = False
    ) -> None:
        self.alphabet = np.unique(extract_code_points(bags)[0])
        self._count_type = np.min_scalar_type(-2 - max(map(len, bags)))
        self.leaves = np.zeros(len(bags), np.int64)
        points = self.counts(bags)
        active_ids = np.arange(len(bags))
        n_nodes = 1
        region = np.zeros_like(points[:1]), np.full_like(
            points[:1], np.iinfo(self._count_type).max
        )
        levels = []
        while active_ids.size:
            nodes = np.cumsum(run_start_mask(self.leaves[active_ids])) - 1
            low, high, split_dim, threshold = _find_best_splits(
                points[active_ids], nodes
            )
            is_split = (np.bincount(nodes) > leaf_size) & (low < high).any(axis=1)
            left = np.where(is_split, n_nodes + 2 * (np.cumsum(is_split) - 1), 0)
            levels.append((*(region if unbounded else (low, high)), left))
            region = _split_boxes(
                *(bound[is_split] for bound in region),
                split_dim[is_split],
                threshold[is_split],
            )
            n_nodes += 2 * is_split.sum()
            active_ids = active_ids[is_split[nodes]]
            nodes = nodes[is_split[nodes]]
            self.leaves[active_ids] = left[nodes] + (
                points[active_ids, split_dim[nodes]] > threshold[nodes]
            )
            active_ids = active_ids[np.argsort(self.leaves[active_ids], kind="stable")]
        self._low, self._high, self._left = map(np.concatenate, zip(*levels))

    def counts(self, bags: Sequence[str]) -> np.ndarray:
        """Return the letter-count vector of each bag, ignoring letters outside the alphabet."""
        code_points, bag_ids = extract_code_points(bags)
        is_known = np.isin(code_points, self.alphabet)
        flat_indices = bag_ids[is_known] * len(self.alphabet) + np.searchsorted(
            self.alphabet, code_points[is_known]
        )
        counts = np.bincount(flat_indices, minlength=len(bags) * len(self.alphabet))
        return counts.reshape(len(bags), len(self.alphabet)).astype(self._count_type)

    def search(
        self, points: np.ndarray, max_surplus: np.ndarray | int, max_missing: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, leaf ID) pairs, as parallel arrays, for all leaves in range of each query point.

        A leaf is in range if its box can be reached by removing up to `max_surplus` letters and adding up to
        `max_missing`. All queries traverse the tree together, level by level, pruning subtrees that are out of range.
        """
        max_surplus = np.broadcast_to(max_surplus, len(points))
        query_ids = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        hits = [np.empty((2, 0), np.int64)]
        while query_ids.size:
            queries = points[query_ids]
            in_range = (queries - self._high[nodes]).clip(0).sum(
                axis=1, dtype=queries.dtype
            ) <= max_surplus[query_ids]
            in_range &= (self._low[nodes] - queries).clip(0).sum(
                axis=1, dtype=queries.dtype
            ) <= max_missing
            query_ids = query_ids[in_range]
            nodes = nodes[in_range]
            left = self._left[nodes]
            hits.append(np.stack([query_ids, nodes])[:, left == 0])
            query_ids = np.repeat(query_ids[left > 0], 2)
            nodes = (left[left > 0, None] + [0, 1]).ravel()
        return tuple(np.hstack(hits))


def extract_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts` and the index of the text each one came from."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    return code_points, np.repeat(
        np.arange(len(texts)), np.fromiter(map(len, texts), np.int64)
    )


def _find_best_splits(points: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each node's bounding box, its most balanced split dimension and the threshold (the floored mean)."""
    starts = np.flatnonzero(run_start_mask(nodes))
    sizes = np.bincount(nodes)[:, None]
    thresholds = (
        np.add.reduceat(points, starts, dtype=np.int32) // sizes.astype(np.int32)
    ).astype(points.dtype)
    n_above = np.add.reduceat(points > thresholds[nodes], starts, dtype=np.int32)
    split_dim = np.minimum(n_above, sizes.astype(np.int32) - n_above).argmax(axis=1)
    low = np.minimum.reduceat(points, starts)
    high = np.maximum.reduceat(points, starts)
    return low, high, split_dim, thresholds[np.arange(len(starts)), split_dim]


def _split_boxes(
    low: np.ndarray, high: np.ndarray, split_dim: np.ndarray, threshold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each box at its threshold and return the bounds of the left and right children."""
    low = np.repeat(low, 2, axis=0)
    high = np.repeat(high, 2, axis=0)
    left = 2 * np.arange(len(split_dim))
    high[left, split_dim], low[left + 1, split_dim] = threshold, threshold + 1
    return low, high
