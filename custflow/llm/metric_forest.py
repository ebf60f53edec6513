"""BK-trees over 64-bit fingerprints, many small trees at once.

The first fingerprint of a group is its root. Every other one descends from
node to node along the edge that carries its Hamming distance to the node, and
becomes a new child where that edge is free. All members within ``radius`` of a
query lie behind edges that differ from the query's own distance by at most
``radius``, so a search follows only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EDGES = 65  # distances 0 to 64
# Nodes that are visited at once.
_STEP = 1 << 18


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class MetricForest:
    """One tree per group. ``group`` is sorted; only members with ``in_tree`` become nodes, the first of a group always does."""

    def __init__(self, group: np.ndarray, values: np.ndarray, in_tree: np.ndarray):
        self.values = values
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        self.root = np.repeat(starts, np.diff(np.concatenate([starts, [len(group)]])))
        at = self.root.copy()
        waiting = np.flatnonzero(in_tree & (at != np.arange(len(at))))
        slots, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(waiting):
            slot = at[waiting] * _EDGES + distance(values[waiting], values[at[waiting]])
            taken, first, member = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken)
            children.append(waiting[first])
            at[waiting] = waiting[first][member]
            waiting = np.delete(waiting, first)
        slots, children = np.concatenate(slots), np.concatenate(children)
        order = np.argsort(slots)
        self.slots, self.children = slots[order], children[order]

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of pairs (query, node) of one group within ``radius``, the node being the earlier member."""
        stack = [(queries, self.root[queries])]
        while stack:
            query, node = stack.pop()
            if len(query) > _STEP:
                stack.append((query[_STEP:], node[_STEP:]))
                query, node = query[:_STEP], node[:_STEP]
            apart = distance(self.values[query], self.values[node])
            near = (apart <= radius) & (node < query)
            if near.any():
                yield query[near], node[near]
            first = np.searchsorted(self.slots, node * _EDGES + np.maximum(apart - radius, 0))
            last = np.searchsorted(self.slots, node * _EDGES + np.minimum(apart + radius, _EDGES - 1), side="right")
            count = last - first
            query = np.repeat(query, count)
            child = self.children[np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
            earlier = child < query  # members below a node come after it
            if earlier.any():
                stack.append((query[earlier], child[earlier]))


def merge_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the members joined by the pairs (a, b) one label each: the smallest member that they reach."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            following = label[label]
            if (following == label).all():
                break
            label[:] = following
