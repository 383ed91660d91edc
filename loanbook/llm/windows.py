"""Sorting of fixed-length text windows in one task, by the deep-shallow method
of suffix sorting.

Strings are read eight bytes at a time as one big letter. A multikey quicksort
orders them by their first letters. Strings that still agree then share a long
prefix; those groups are ordered by a blind trie, which keeps only the places
where strings of a group part and skips everything they have in common. All
groups grow their next trie level together."""

from __future__ import annotations

import numpy as np

#: Big letters that quicksort looks at before tries take over.
SHALLOW = 2
#: Runs of this size are sorted directly.
SMALL = 1 << 15


class Windows:
    """Windows of ``length`` bytes at the places ``starts`` of ``data``."""

    def __init__(self, data: bytes, starts: np.ndarray, length: int):
        padded = data + b"\0" * 8
        self.words = np.ndarray((len(padded) - 7,), ">u8", padded, 0, (1,))
        self.starts, self.length, self.letters = starts, length, -(-length // 8)
        self.last = np.uint64((1 << 64) - (1 << (8 * (8 * self.letters - length))))

    def letter(self, which: np.ndarray, k) -> np.ndarray:
        """The ``k``-th big letter of the chosen windows; ``k`` may differ."""
        found = self.words[self.starts[which] + 8 * k].astype(np.uint64)
        if np.isscalar(k):
            return found & self.last if k == self.letters - 1 else found
        return np.where(k == self.letters - 1, found & self.last, found)

    def _quicksort(self) -> tuple[np.ndarray, np.ndarray]:
        """Order by the first letters, and the starts of groups that agree in them."""
        order, groups, depth = [], [], min(SHALLOW, self.letters)
        stack, placed = [(np.arange(len(self.starts)), 0)], 0
        while stack:
            which, k = stack.pop()
            if not len(which):
                continue
            if k == depth or len(which) == 1:
                order.append(which)
                groups.append(np.array([placed]))
                placed += len(which)
                continue
            letters = self.letter(which, k)
            if len(which) <= SMALL:
                rest = [letters, *(self.letter(which, j) for j in range(k + 1, depth))]
                sort = np.lexsort(rest[::-1])
                new = np.any([np.diff(r[sort]) != 0 for r in rest], axis=0)
                order.append(which[sort])
                groups.append(placed + np.concatenate([[0], np.flatnonzero(new) + 1]))
                placed += len(which)
                continue
            sample = letters[::max(1, len(letters) // 255)]
            pivot = np.partition(sample, len(sample) // 2)[len(sample) // 2]
            stack += [(which[letters > pivot], k), (which[letters == pivot], k + 1), (which[letters < pivot], k)]
        if not order:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(order), np.concatenate(groups)

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """The windows in order, and where each group of equal windows starts."""
        order, groups = self._quicksort()
        bounds = np.zeros(len(order) + 1, bool)
        bounds[groups], bounds[-1] = True, True
        depth = min(SHALLOW, self.letters)
        open_first = groups[np.diff(groups, append=len(order)) > 1]
        while len(open_first):
            edges = np.flatnonzero(bounds)
            sizes = edges[np.searchsorted(edges, open_first) + 1] - open_first
            at = np.repeat(open_first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            group = np.repeat(np.arange(len(sizes)), sizes)
            members, heads = order[at], np.repeat(order[open_first], sizes)
            # Where each string leaves the group's first; the least of these is the next branching place.
            parts_at = np.full(len(members), self.letters)
            left = np.arange(len(members))
            for k in range(depth, self.letters):
                differ = self.letter(members[left], k) != self.letter(heads[left], k)
                parts_at[left[differ]] = k
                left = left[~differ]
            offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            branch = np.minimum.reduceat(parts_at, offsets)
            live = branch[group] < self.letters
            at, group, members = at[live], group[live], members[live]
            if not len(at):
                break
            letters = self.letter(members, branch[group])
            sort = np.lexsort((letters, group))
            order[at] = members[sort]
            new = np.flatnonzero((np.diff(group[sort]) != 0) | (np.diff(letters[sort]) != 0)) + 1
            bounds[at[new]] = True
            firsts = np.concatenate([[0], new])
            open_first = at[firsts[np.diff(firsts, append=len(at)) > 1]]
        return order, np.flatnonzero(bounds[:-1])
