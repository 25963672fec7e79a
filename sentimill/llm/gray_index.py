"""A hierarchical index for Hamming-distance search over 64-bit codes.

In Gray order, neighbouring codes share most of their leading bits. The sorted codes are grouped
level by level, and the bits common to a group are factored out into its node. A search accumulates
the distance node by node and prunes a subtree as soon as it exceeds the threshold (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries", 2015).
"""

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_VISITS_PER_STEP = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


class GrayIndex:
    """A near-neighbour index over unsigned codes. Bits in the ``exact`` mask must match exactly."""

    def __init__(self, codes: np.ndarray, exact: int = 0) -> None:
        self._exact = np.uint64(exact)
        self.codes = codes[
            np.lexsort([gray_rank(codes & ~self._exact), gray_rank(codes & exact)])
        ]

        # Levels, root first: each node's bit pattern and a mask of the bits fixed at that node.
        self._levels = []
        ones, zeros = self.codes, ~self.codes
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _FANOUT)
            all_ones, all_zeros = (
                np.bitwise_and.reduceat(bits, starts) for bits in (ones, zeros)
            )
            parent_mask = np.repeat(all_ones | all_zeros, _FANOUT)[: len(ones)]
            self._levels.insert(0, (ones, (ones | zeros) & ~parent_mask))
            ones, zeros = all_ones, all_zeros

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all index pairs ``i < j`` in ``codes`` within ``max_distance``."""
        queries = np.arange(len(self.codes))
        root_state = (
            0,
            queries,
            np.zeros_like(queries),
            np.zeros(len(queries), np.uint8),
        )
        stack = [root_state] if self._levels else []
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _VISITS_PER_STEP:
                stack.append(
                    (depth, *(column[_VISITS_PER_STEP:] for column in frontier))
                )
            batch = [column[:_VISITS_PER_STEP] for column in frontier]
            queries, nodes, distances = self._descend(depth, *batch, max_distance)
            if depth + 1 < len(self._levels):
                stack.append((depth + 1, queries, nodes, distances))
            else:
                yield queries, nodes

    def components(self, max_distance: int) -> np.ndarray:
        """Label each code with the lowest index in its connected component of close pairs."""
        roots = np.arange(len(self.codes))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparents := roots[roots], roots):
                    roots = grandparents
        return roots

    def _descend(
        self,
        depth: int,
        queries: np.ndarray,
        nodes: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        patterns, masks = self._levels[depth]
        children = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
        queries = np.repeat(queries, _FANOUT)
        distances = np.repeat(distances, _FANOUT)

        diff_bits = self.codes[queries] ^ patterns.take(children, mode="clip")
        diff_bits &= masks.take(children, mode="clip")
        distances += np.bitwise_count(diff_bits)
        last_leaf_index = (children + 1) * _FANOUT ** (
            len(self._levels) - 1 - depth
        ) - 1
        is_candidate = (children < len(patterns)) & (last_leaf_index > queries)
        is_candidate &= (distances <= max_distance) & (diff_bits & self._exact == 0)
        return queries[is_candidate], children[is_candidate], distances[is_candidate]
