"""Signature trees: find the similar pairs among a bounded number of sets.

A set's signature is a bitmap with one bit for each hash value of its items.
The sets are laid out so that similar ones tend to be neighbours; groups of
neighbours form nodes, groups of nodes form higher nodes. A node holds the OR
of the bitmaps below it and the range of their set sizes. Two trees are
traversed together from their tops: a pair of nodes is left as soon as no set
below one can share enough items with a set below the other.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16


class SignatureTree:
    """Levels of nodes over ``sets`` (sorted arrays of distinct 64-bit hashes), level 0 being the sets."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        # Similar sets usually share their smallest hash, so they become neighbours.
        self.order = np.lexsort((sizes, np.array([s[0] for s in sets], dtype=np.uint64)))
        self.sets = [sets[i] for i in self.order]
        sizes = sizes[self.order]
        maps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        row = np.zeros(bits, dtype=np.uint8)
        for i, s in enumerate(self.sets):
            row[:] = 0
            row[s & np.uint64(bits - 1)] = 1
            maps[i] = np.packbits(row).view(np.uint64)
        # Items beyond one for each set bit: what a bitmap can't show of an overlap.
        hidden = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(maps) > 1:
            at = np.arange(0, len(maps), FANOUT)
            maps = np.bitwise_or.reduceat(maps, at, axis=0)
            _, low, high, hidden = self.levels[-1]
            self.levels.append((maps, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.maximum.reduceat(hidden, at)))


def _possible(x: tuple, y: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs (i, j) may hold two sets with a Jaccard similarity of ``percent`` / 100 or more."""
    (maps_x, low_x, high_x, hidden_x), (maps_y, low_y, high_y, hidden_y) = x, y
    keep = (100 * high_x[i] >= percent * low_y[j]) & (100 * high_y[j] >= percent * low_x[i])
    at = np.flatnonzero(keep)
    step = max(1, (1 << 21) // maps_x.shape[1])
    for k in range(0, len(at), step):
        a, b = i[at[k:k + step]], j[at[k:k + step]]
        shared = np.bitwise_count(maps_x[a] & maps_y[b]).sum(axis=1, dtype=np.int64)
        most = np.minimum(shared + np.minimum(hidden_x[a], hidden_y[b]), np.minimum(high_x[a], high_y[b]))
        # intersection / union >= p  <=>  (1 + p) * intersection >= p * (size + size)
        keep[at[k:k + step]] = (100 + percent) * most >= percent * (low_x[a] + low_y[b])
    return keep


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Exact intersection size of every set of ``a`` with every set of ``b``."""
    x, y = np.concatenate(a), np.concatenate(b)
    both = np.intersect1d(x, y)
    counts = np.zeros((len(a), len(b)))
    if not len(both):
        return counts

    def cells(flat, sets):
        at = np.searchsorted(both, flat)
        at[at == len(both)] = 0
        known = both[at] == flat
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known], at[known]

    (row_a, col_a), (row_b, col_b) = cells(x, a), cells(y, b)
    for low in range(0, len(both), 1 << 14):  # so many shared items at once
        width = min(1 << 14, len(both) - low)
        m, n = np.zeros((len(a), width), np.float32), np.zeros((len(b), width), np.float32)
        for matrix, row, col in ((m, row_a, col_a), (n, row_b, col_b)):
            here = (col >= low) & (col < low + width)
            matrix[row[here], col[here] - low] = 1
        counts += m @ n.T
    return counts


def linked_groups(sets: list[np.ndarray], side: np.ndarray | None, percent: int) -> np.ndarray:
    """For each set the index of a set that stands for its group.

    Groups are connected by pairs with a Jaccard similarity of ``percent`` /
    100 or more. With ``side`` (0 or 1 for each set) only pairs of different
    sides are compared. Pairs that are in one group already are skipped, which
    cannot change the groups.
    """
    group = np.arange(len(sets))
    most = max(len(s) for s in sets)
    bits = 1 << min(15, max(8, int(2 * most).bit_length()))
    parts = [np.arange(len(sets))] if side is None else [np.flatnonzero(side == 0), np.flatnonzero(side == 1)]
    if any(not len(p) for p in parts):
        return group
    trees = [SignatureTree([sets[i] for i in p], bits) for p in parts]
    x, y = trees[0], trees[-1]
    own = [p[t.order] for p, t in zip(parts, trees)]
    own_x, own_y = own[0], own[-1]
    depth = max(len(x.levels), len(y.levels)) - 1
    i, j = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(depth, 0, -1):
        at = [t.levels[min(level, len(t.levels) - 1)] for t in (x, y)]
        keep = _possible(*at, i, j, percent)
        i, j = i[keep], j[keep]
        if level == 1:
            break
        i, j = _children(i, j, x, y, level, side is None)
    for p, q in zip(i.tolist(), j.tolist()):
        rows = np.arange(p * FANOUT, min((p + 1) * FANOUT, len(own_x))) if len(x.levels) > 1 else np.zeros(1, np.int64)
        cols = np.arange(q * FANOUT, min((q + 1) * FANOUT, len(own_y))) if len(y.levels) > 1 else np.zeros(1, np.int64)
        a, b = np.repeat(rows, len(cols)), np.tile(cols, len(rows))
        new = group[own_x[a]] != group[own_y[b]]
        if side is None:
            new &= a < b
        a, b = a[new], b[new]
        keep = _possible(x.levels[0], y.levels[0], a, b, percent) if len(a) else a
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        rows, r = np.unique(a, return_inverse=True)
        cols, c = np.unique(b, return_inverse=True)
        shared = _overlaps([x.sets[k] for k in rows], [y.sets[k] for k in cols])[r, c].astype(np.int64)
        size = x.levels[0][1][a] + y.levels[0][1][b]
        linked = (100 + percent) * shared >= percent * size
        for m, n in zip(own_x[a[linked]].tolist(), own_y[b[linked]].tolist()):
            m, n = int(group[m]), int(group[n])
            if m != n:
                group[group == max(m, n)] = min(m, n)
    return group


def _children(i: np.ndarray, j: np.ndarray, x: SignatureTree, y: SignatureTree, level: int, same: bool):
    """All pairs of children of the node pairs (i, j), each unordered pair once if both trees are one."""
    def below(nodes, tree):
        if level >= len(tree.levels):  # this tree is lower: its top stays
            return nodes[:, None], np.ones((len(nodes), 1), dtype=bool)
        out = nodes[:, None] * FANOUT + np.arange(FANOUT)
        return out, out < len(tree.levels[level - 1][1])

    (a, real_a), (b, real_b) = below(i, x), below(j, y)
    a3, b3 = np.broadcast_arrays(a[:, :, None], b[:, None, :])
    keep = real_a[:, :, None] & real_b[:, None, :]
    if same:
        keep = keep & (a3 <= b3)
    return a3[keep], b3[keep]
