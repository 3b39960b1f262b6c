"""Apply byte-pair encoding (BPE) merges to a subword lattice.

Each chunk starts as single characters. Among adjacent symbol pairs that form a piece, the pair with
the lowest rank is merged (leftmost on ties). This repeats until no mergeable pairs remain.
"""

import heapq

import numpy as np

# Below this many chunks, a vectorized NumPy step is slower than a Python loop.
MIN_VECTORIZED_CHUNKS = 16

_NO_MERGE_CANDIDATE = np.iinfo(np.int64).max


class BpeMerger:
    """Apply BPE merges, tracking symbol boundaries as a doubly linked list of lattice nodes.

    ``cuts`` are the sorted nodes at character boundaries, including both ends of each chunk. Edge i
    runs from ``origins[i]`` to ``targets[i]`` with rank ``ranks[i]``; edges are sorted by target,
    then length. Each mergeable boundary has a candidate key in ``_offers`` that sorts by rank, then
    position.
    """

    def __init__(
        self,
        cuts: np.ndarray,
        origins: np.ndarray,
        targets: np.ndarray,
        ranks: np.ndarray,
    ):
        self._n_nodes = int(cuts[-1]) + 1
        self._origins, self._targets = origins, targets
        self._keys = np.append(targets * self._n_nodes - origins, _NO_MERGE_CANDIDATE)
        self._ranks = np.append(ranks * self._n_nodes, 0)
        self._before, self._after = np.zeros((2, self._n_nodes), np.int64)
        self._before[cuts[1:]], self._after[cuts[:-1]] = cuts[:-1], cuts[1:]
        self._before[0] = -1
        self._offers = np.full(self._n_nodes, _NO_MERGE_CANDIDATE)
        self._renew_offers(cuts)

    def _renew_offers(self, cuts: np.ndarray | int) -> None:
        edge_key = self._after[cuts] * self._n_nodes - self._before[cuts]
        edge = self._keys.searchsorted(edge_key)
        has_edge = self._keys[edge] == edge_key
        self._offers[cuts] = np.where(
            has_edge, self._ranks[edge] + cuts, _NO_MERGE_CANDIDATE
        )

    def _accept(self, candidates: np.ndarray | int) -> tuple:
        """Remove the boundaries of ``candidates`` and return their left and right neighbours."""
        cuts = candidates % self._n_nodes
        left = self._before[cuts]
        right = self._after[cuts]
        self._after[left], self._before[right] = right, left
        self._after[cuts], self._offers[cuts] = 0, _NO_MERGE_CANDIDATE
        self._renew_offers(left)
        self._renew_offers(right)
        return left, right

    def _finish_chunk(self, start: int, end: int) -> None:
        heap = np.sort(self._offers[start:end]).tolist()
        while (candidate := heapq.heappop(heap)) != _NO_MERGE_CANDIDATE:
            if self._offers[candidate % self._n_nodes] == candidate:
                for cut in self._accept(candidate):
                    heapq.heappush(heap, int(self._offers[cut]))

    def merged_edges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Run BPE on the chunks between ``starts`` and ``ends`` and return a mask of final edges.

        Merges are vectorized across chunks. The last few, which may be very long, use a heap.
        """
        chunks = np.column_stack([starts, ends])
        while len(chunks) >= MIN_VECTORIZED_CHUNKS:
            best_candidates = np.minimum.reduceat(self._offers, chunks.ravel())[::2]
            chunks = chunks[best_candidates != _NO_MERGE_CANDIDATE]
            self._accept(best_candidates[best_candidates != _NO_MERGE_CANDIDATE])
        for start, end in chunks:
            self._finish_chunk(start, end)
        return self._after[self._origins] == self._targets
