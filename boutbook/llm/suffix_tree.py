"""Longest common extension (LCE) queries on a sequence, backed by a suffix tree."""

from array import array

import numpy as np


def _ukkonen(symbols: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Build a suffix tree and return the children and string depth of each internal node.

    The last symbol must be unique. The root is node 0. Children are keyed by the first symbol of
    their edge, and the leaf for the suffix starting at ``i`` is ``~i``. A node's label is read from
    ``label_starts[node]``, the start of one of its suffixes.
    """
    children = [{}]
    depths = [0]
    label_starts = [0]
    suffix_links = [0]
    node = suffix = 0
    for end, symbol in enumerate(symbols):
        unlinked_node = 0
        while suffix <= end:
            edges, match_length = children[node], end - suffix
            edge_symbol = symbols[suffix + depths[node]]
            child, parent = edges.get(edge_symbol), node
            if child is None:
                edges[edge_symbol] = ~suffix
            elif child > 0 and depths[child] <= match_length:
                node = child
                continue
            elif (
                expected := symbols[
                    (label_starts[child] if child > 0 else ~child) + match_length
                ]
            ) == symbol:
                if unlinked_node:
                    suffix_links[unlinked_node] = node
                break
            else:
                edges[edge_symbol] = parent = len(depths)
                children.append({expected: child, symbol: ~suffix})
                depths.append(match_length)
                label_starts.append(suffix)
                suffix_links.append(0)
            if unlinked_node:
                suffix_links[unlinked_node] = parent
            unlinked_node = parent if parent != node else 0
            node, suffix = suffix_links[node], suffix + 1
    return children, depths


def _build_euler_tour(children: list[dict[int, int] | None]) -> np.ndarray:
    """Return the Euler tour in ascending symbol order, revisiting each node after every child.

    Clears the entries of ``children`` in place, since they account for most of the tree's memory.
    """
    tour, stack = array("i"), [0]
    while stack:
        node = stack.pop()
        tour.append(node)
        if node >= 0 and (edges := children[node]):
            children[node] = None
            for symbol in sorted(edges, reverse=True):
                stack += (node, edges[symbol])
    return np.asarray(tour)


class SuffixTree:
    """Suffix tree over non-negative symbols, terminated by a sentinel that sorts first.

    ``visits[i]`` is the lexicographic rank of the suffix starting at ``i``: the number of leaves
    before it in the Euler tour. The lowest common ancestor of two leaves is the shallowest node
    between them in the tour, and a range-minimum sparse table gives its depth in constant time.
    Only leaves are queried, so the table has one column per interval between consecutive leaves.
    """

    def __init__(self, symbols: np.ndarray):
        children, depths = _ukkonen([*symbols.tolist(), -1])
        tour = _build_euler_tour(children)
        depths = np.array(depths, np.int32)
        leaves = np.flatnonzero(tour < 0)
        self._size = len(symbols)
        self.visits = np.empty(len(leaves), np.int32)
        self.visits[~tour[leaves]] = np.arange(len(leaves))
        tour_depths = np.where(tour < 0, self._size, depths[tour.clip(0)])
        self._minima = np.empty((len(leaves).bit_length(), len(leaves)), np.int32)
        self._minima[0] = np.minimum.reduceat(tour_depths, leaves)
        for level, (prev_row, row) in enumerate(zip(self._minima, self._minima[1:])):
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of positions."""
        left_rank = self.visits[left]
        right_rank = self.visits[right]
        start = np.minimum(left_rank, right_rank)
        range_length = np.abs(left_rank - right_rank).clip(1)
        level = np.frexp(range_length)[1] - 1
        range_minima = (
            self._minima[level, column]
            for column in (start, start + range_length - (1 << level))
        )
        return np.where(
            left_rank == right_rank, self._size - left, np.minimum(*range_minima)
        )
