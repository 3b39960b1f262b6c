"""Hash-consed segment trees of term counts, with pairwise cost aggregation over their leaves.

Most terms are rare, so a group's counts contain long runs of zeros and ones that repeat within its
tree and across the trees of other groups. Each distinct subtree is stored once, and the cost of
each distinct pair of subtrees is computed once per traversal.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Vectorized cost function: returns one row of values per (context, left count, right count).
CostFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` and each key's code, using hash-based dictionary encoding."""
    encoded = pa.array(keys.ravel()).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return encoded.dictionary.to_numpy(), codes.reshape(keys.shape)


class CountForest:
    """One segment tree per row of ``counts`` (columns are term ids), sharing identical subtrees.

    ``roots`` holds each row's root node id. Ids are assigned per height: a leaf is keyed by its
    count and an internal node by its two children. Rows are zero-padded to ``width``, a power of two.
    """

    def __init__(self, counts: np.ndarray):
        self.width = 1 << (counts.shape[1] - 1).bit_length()
        self._counts, nodes = _factorize_keys(
            np.pad(counts, [(0, 0), (0, self.width - counts.shape[1])])
        )
        self._children: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            unique_keys, nodes = _factorize_keys(nodes[:, ::2] << 32 | nodes[:, 1::2])
            self._children.append(
                np.stack([unique_keys >> 32, unique_keys & 0xFFFFFFFF], axis=1)
            )
        self.roots = nodes[:, 0]

    @property
    def n_nodes(self) -> int:
        """Number of distinct subtrees across all trees."""
        return len(self._counts) + sum(map(len, self._children))

    def sum_pairs(
        self,
        contexts: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        cost_fn: CostFunction,
    ) -> np.ndarray:
        """Sum ``cost_fn(context, left count, right count)`` over the leaves of each pair of roots.

        Both trees are traversed together, one level at a time for all pairs. Each level
        deduplicates its (context, left node, right node) triples so they are evaluated only once.
        """
        return self._sums(len(self._children), contexts, left, right, cost_fn)

    def _sums(
        self,
        height: int,
        contexts: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        cost_fn: CostFunction,
    ) -> np.ndarray:
        nodes = self._children[height - 1] if height else self._counts
        shape = (contexts.max() + 1, len(nodes), len(nodes))
        unique_keys, inverse = _factorize_keys(
            np.ravel_multi_index((contexts, left, right), shape)
        )
        contexts, left, right = np.unravel_index(unique_keys, shape)
        left = nodes[left].ravel()
        right = nodes[right].ravel()
        if height:
            child_sums = self._sums(
                height - 1, contexts.repeat(2), left, right, cost_fn
            )
            return (child_sums[::2] + child_sums[1::2])[inverse]
        return cost_fn(contexts, left, right)[inverse]
