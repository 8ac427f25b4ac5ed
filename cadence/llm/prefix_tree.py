"""A prefix tree over sets of numbers that finds all sets similar enough to a given one."""

from __future__ import annotations

import numpy as np


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class PrefixTree:
    """Sets stored by their members in ascending order; sets that begin alike share a path.

    Every node holds a run of members, so only real branches cost a step. Nodes are numbered so
    that the children of a node follow each other.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        """sets: sorted arrays of numbers below 2**31; sizes: of the whole sets, which may have further members that no query has."""
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        rows = [sets[i] for i in order]
        whole = sizes[order]
        shared = np.zeros(len(rows) + 1, np.int64)  # members that a set has in common with the one before it, from the start
        for i in range(1, len(rows)):
            n = min(len(rows[i - 1]), len(rows[i]))
            differ = rows[i - 1][:n] != rows[i][:n]
            shared[i] = differ.argmax() if differ.any() else n
        runs, self.depth, self.shortest, self.longest, self.ends_here, first_child, children = [], [], [], [], [], [], []
        # Filled below, one entry for each node: where its run ends, the smallest set and longest path below it, the set that ends in it.
        waiting = [(0, len(rows), 0)]  # sets from, sets to, members above
        for low, high, depth in waiting:
            end = int(shared[low + 1 : high].min()) if high - low > 1 else len(rows[low])
            runs.append(rows[low][depth:end])
            self.depth.append(end)
            self.shortest.append(whole[low:high].min())
            self.longest.append(max(map(len, rows[low:high])))
            ended = len(rows[low]) == end
            self.ends_here.append(order[low] if ended else -1)
            cuts = [low + ended, *(low + 1 + np.flatnonzero(shared[low + 1 : high] == end)).tolist(), high]
            cuts = sorted(set(cuts))
            first_child.append(len(waiting))
            children.append(len(cuts) - 1)
            waiting.extend((a, b, end) for a, b in zip(cuts, cuts[1:]))
        self.size = np.array([len(r) for r in runs])
        self.start = np.cumsum(self.size) - self.size
        self.members = np.concatenate(runs)
        self.last = np.array([r[-1] if len(r) else -1 for r in runs])
        self.depth, self.shortest, self.longest = map(np.array, (self.depth, self.shortest, self.longest))
        self.ends_here, self.first_child, self.children = map(np.array, (self.ends_here, first_child, children))
        self.own_size = sizes[self.ends_here]  # of no meaning where none ends

    def similar(self, query: np.ndarray, size: int, present: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets whose Jaccard similarity with the query is at least ``percent`` / 100.

        ``size`` is that of the whole query; ``present`` marks the members of the sorted query among
        all numbers in use.
        """
        nodes, above, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(nodes):
            run = self.size[nodes]
            counted = np.append(0, np.cumsum(present[self.members[spread(self.start[nodes], run)]], dtype=np.int64))
            ends = np.cumsum(run)
            overlap = above + counted[ends] - counted[ends - run]
            hit = (self.ends_here[nodes] >= 0) & ((100 + percent) * overlap >= percent * (size + self.own_size[nodes]))
            found.append(self.ends_here[nodes[hit]])
            # What the branch and the query still have must be able to make up the overlap of the shortest set.
            left = np.minimum(self.longest[nodes] - self.depth[nodes], len(query) - np.searchsorted(query, self.last[nodes], "right"))
            go_on = (100 + percent) * (overlap + left) >= percent * (size + self.shortest[nodes])
            nodes, overlap = nodes[go_on], overlap[go_on]
            above = np.repeat(overlap, self.children[nodes])
            nodes = spread(self.first_child[nodes], self.children[nodes])
        return np.concatenate(found)


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of set numbers that connect all similar sets, as a spanning forest.

    A set that was reached leaves the search, and the tree is built anew whenever half of its sets
    have left, so groups of near copies cost little more than one query for each member.
    """
    numbers, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(numbers), np.int64)
    rank[np.lexsort((numbers, -counts))] = np.arange(len(numbers))  # common members first: near copies share long paths
    sizes = np.array([len(s) for s in sets])
    # Members of a single set count in its size only.
    sets = [np.sort(rank[p[counts[p] > 1]]) for p in np.split(places, np.cumsum(sizes)[:-1])]
    present, links = np.zeros(len(numbers), bool), []
    waiting = np.array([100 * len(s) >= percent * n for s, n in zip(sets, sizes)])
    inside, tree = np.empty(0, np.int64), None
    for first in np.flatnonzero(waiting).tolist():
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            node = queue.pop()
            left = np.flatnonzero(waiting)
            if not len(left):
                return links
            if tree is None or 2 * len(left) < len(inside):
                inside, tree = left, PrefixTree([sets[i] for i in left], sizes[left])
            present[sets[node]] = True
            found = inside[tree.similar(sets[node], sizes[node], present, percent)]
            present[sets[node]] = False
            found = found[waiting[found]]
            waiting[found] = False
            links.extend((node, int(x)) for x in found)
            queue.extend(found.tolist())
    return links
