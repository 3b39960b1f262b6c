"""Subword lattice for a block of texts, with forward Viterbi and backward A* search.

Texts are split between any two bytes that are never adjacent within a piece. The resulting *chunks*
(roughly words) can be segmented independently, and are deduplicated within each block. Lattice
nodes are byte positions in the chunks, and edges are pieces.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rampline.llm.piece_merges import MIN_VECTORIZED_CHUNKS, BpeMerger

# Subtracted from the lowest piece score for out-of-vocabulary characters, as in SentencePiece.
FALLBACK_PENALTY = 10.0


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


class Vocabulary:
    """Subword pieces stored as UTF-8 bytes with additive scores.

    ``surfaces`` and ``scores`` are indexed by piece id. ``normal_ids`` are the ids that can match
    text, and ``byte_ids`` are the 256 byte-fallback ids used for out-of-vocabulary characters.

    BPE models also have ``merge_ranks``, indexed by piece id. The search does not use them.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Sequence[float],
        normal_ids: Sequence[int],
        byte_ids: Sequence[int],
        unknown_id: int,
        merge_ranks: np.ndarray | None = None,
    ):
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.array([len(surface) for surface in surfaces])
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown_id = unknown_id
        self.scores = np.array(scores, np.float64)
        fallback_score = self.scores[normal_ids].min() - FALLBACK_PENALTY
        self.scores[self.byte_ids] = np.where(
            _is_continuation_byte(np.arange(256)), 0, fallback_score
        )
        self.merge_ranks = merge_ranks

        self.is_character = np.zeros(len(surfaces), bool)
        self.joined = _is_continuation_byte(np.arange(256 * 256))
        transitions, piece_by_state = {}, {}
        for piece in normal_ids:
            surface, state = surfaces[piece], 0
            self.is_character[piece] = len(surface.decode()) == 1
            for left_byte, right_byte in zip(surface, surface[1:]):
                self.joined[left_byte << 8 | right_byte] = True
            for byte in surface:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece
        self._transitions = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[list(piece_by_state)] = list(piece_by_state.values())

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of each piece in ``data`` ending by ``limits[start]``."""
        starts, pieces = [], []
        start = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        length = 0
        while length == 0 or len(start):
            state = self._transitions.get_indexer(state << 8 | data[start + length]) + 1
            piece, length = self._piece_at[state], length + 1
            starts.append(start[piece >= 0])
            pieces.append(piece[piece >= 0])
            is_active = (state > 0) & (start + length < limits[start])
            start, state = start[is_active], state[is_active]
        start = np.concatenate(starts)
        piece = np.concatenate(pieces)

        char_index = np.cumsum(~_is_continuation_byte(data))
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[char_index[start[self.is_character[piece]]]] = True
        fallback_offsets = np.flatnonzero(~has_piece[char_index])
        return np.append(fallback_offsets, start), np.append(
            self.byte_ids[data[fallback_offsets]], piece
        )

    def spell(self, ids: pa.ListArray) -> list[bytes | None]:
        """Decode each list of ids to bytes. Null and out-of-range ids map to the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.scores)), flat_ids, self.unknown_id
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        parts = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(valid_ids), mask=ids.is_null()
        )
        return pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).to_pylist()


class Lattice:
    """Segmentation lattice for a block of texts, with the results of the forward pass.

    ``chunks`` holds the chunk ids of all texts in order, with text i starting at ``bounds[i]``.
    For each distinct chunk, ``ids`` is the best segmentation, ``scores`` its score, and ``gaps``
    its margin over the second best. ``model_ids`` is the model's own segmentation (Viterbi or BPE).
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[bytes]):
        unique_chunks = self._cut(vocabulary, texts)
        data = self._connect(vocabulary, unique_chunks)
        edge_scores = vocabulary.scores[self._pieces]
        best, second_best, last_edge = self._viterbi(edge_scores)
        self.scores, self.gaps = (
            best[self._ends],
            best[self._ends] - second_best[self._ends],
        )
        self.ids = self._trace_back(last_edge)
        self.model_ids = self._model_path(vocabulary, data)
        # The A* search reads individual elements, which is much faster through memoryviews.
        search_arrays = (
            self._starts,
            self._ends,
            self._first_edge,
            self._origins,
            self._pieces,
        )
        self._views = [
            memoryview(array) for array in (*search_arrays, edge_scores, best)
        ]

    def _cut(self, vocabulary: Vocabulary, texts: Sequence[bytes]) -> pa.Array:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        self.chunks, self.bounds = encoded.indices.to_numpy(), offsets.searchsorted(
            text_starts
        )
        return encoded.dictionary

    def _connect(self, vocabulary: Vocabulary, unique_chunks: pa.Array) -> np.ndarray:
        """Assign node ids, index the edges by target node, and return the chunk bytes."""
        sizes = pc.binary_length(unique_chunks).to_numpy()
        data = np.frombuffer(unique_chunks.buffers()[2] or b"", np.uint8, sizes.sum())
        chunk_ids = np.repeat(np.arange(len(sizes)), sizes)
        self._ends = np.cumsum(sizes + 1) - 1
        self._starts = self._ends - sizes
        positions, pieces = vocabulary.occurrences(data, np.cumsum(sizes)[chunk_ids])
        origins = positions + chunk_ids[positions]
        targets = origins + vocabulary.lengths[pieces]
        order = np.argsort(targets, kind="stable")
        self._origins, self._pieces = origins[order], pieces[order]
        in_degrees = np.bincount(targets, minlength=len(data) + len(sizes))
        self._first_edge = np.append(0, np.cumsum(in_degrees))
        return data

    def _model_path(self, vocabulary: Vocabulary, data: np.ndarray) -> pa.ListArray:
        """Return the Viterbi path (unigram models) or merged edges with byte fallback (BPE)."""
        if vocabulary.merge_ranks is None or not len(data):
            return self.ids
        next_bytes = np.insert(data, self._ends - np.arange(len(self._ends)), 0)
        targets = self._origins + vocabulary.lengths[self._pieces]
        merger = BpeMerger(
            cuts=np.flatnonzero(~_is_continuation_byte(next_bytes)),
            origins=self._origins,
            targets=targets,
            ranks=vocabulary.merge_ranks[self._pieces],
        )
        is_merged = merger.merged_edges(self._starts, self._ends)
        merged_targets = np.zeros(len(next_bytes), np.int64)
        merged_targets[self._origins[is_merged]] = targets[is_merged]
        is_uncovered = np.maximum.accumulate(merged_targets) <= np.arange(
            len(merged_targets)
        )
        on_path = is_merged | (
            is_uncovered[self._origins] & (targets - self._origins == 1)
        )
        offsets = np.append(0, targets[on_path].searchsorted(self._ends, side="right"))
        return pa.ListArray.from_arrays(offsets, self._pieces[on_path])

    def _viterbi(
        self, edge_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's top two scores from its chunk's start, and its backpointer edge."""
        best, second_best = np.full((2, len(self._first_edge) - 1), -np.inf)
        last_edge = np.zeros(len(best), np.int64)
        best[self._starts] = 0
        nodes, ends = self._starts + 1, self._ends
        while len(nodes) >= MIN_VECTORIZED_CHUNKS:
            node, edge = nodes, self._first_edge[nodes]
            while (has_edge := edge < self._first_edge[node + 1]).any():
                node, edge = node[has_edge], edge[has_edge]
                origin = self._origins[edge]
                score = edge_scores[edge]
                current = best[node]
                candidate = best[origin] + score
                runner_up = np.maximum(
                    np.minimum(current, candidate), second_best[origin] + score
                )
                second_best[node] = np.maximum(second_best[node], runner_up)
                best[node] = np.maximum(current, candidate)
                last_edge[node] = np.where(candidate >= current, edge, last_edge[node])
                edge += 1
            nodes, ends = nodes[nodes < ends] + 1, ends[nodes < ends]
        views = [
            memoryview(array) for array in (edge_scores, best, second_best, last_edge)
        ]
        for node, end in zip(nodes, ends):
            self._finish_chunk(range(node, end + 1), *views)
        return best, second_best, last_edge

    def _finish_chunk(self, nodes: range, *views: memoryview) -> None:
        """Run a scalar forward pass over the remaining nodes of one long chunk."""
        edge_scores, best, second_best, last_edge = views
        first_edge = memoryview(self._first_edge)
        origins = memoryview(self._origins)
        for node in nodes:
            for edge in range(first_edge[node], first_edge[node + 1]):
                origin = origins[edge]
                score = edge_scores[edge]
                current = best[node]
                candidate = best[origin] + score
                second_best[node] = max(
                    second_best[node],
                    min(current, candidate),
                    second_best[origin] + score,
                )
                if candidate >= current:
                    best[node], last_edge[node] = candidate, edge

    def _trace_back(self, last_edge: np.ndarray) -> pa.ListArray:
        on_path = np.zeros(len(last_edge), bool)
        nodes, starts = self._ends, self._starts
        while len(nodes):
            on_path[nodes] = True
            nodes = self._origins[last_edge[nodes]]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        offsets = np.append(0, np.cumsum(on_path)[self._ends])
        return pa.ListArray.from_arrays(offsets, self._pieces[last_edge[on_path]])

    def best_paths(
        self, chunks: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield (score loss, ids per chunk) for every path through the chunk sequence, best first.

        A* extends paths backward from the end. A node's forward score is an exact heuristic, so
        partial paths are ranked by their loss relative to the Viterbi path, and every path popped
        from the heap can be completed with no further loss.
        """
        starts, ends, first_edge, origins, pieces, scores, forward = self._views
        tiebreaker = count()
        heap = [(0.0, len(chunks) - 1, ends[chunks[-1]], next(tiebreaker), None)]
        while heap:
            loss, chunk_pos, node, _, path = heapq.heappop(heap)
            if node == starts[chunks[chunk_pos]]:
                if chunk_pos == 0:
                    ids: list[list[int]] = [[] for _ in chunks]
                    while path:
                        chunk_pos, piece, path = path
                        ids[chunk_pos].append(piece)
                    yield loss, ids
                    continue
                chunk_pos, node = chunk_pos - 1, ends[chunks[chunk_pos - 1]]
            for edge in range(first_edge[node], first_edge[node + 1]):
                origin, piece = origins[edge], pieces[edge]
                new_loss = loss + (forward[node] - (forward[origin] + scores[edge]))
                heapq.heappush(
                    heap,
                    (
                        new_loss,
                        chunk_pos,
                        origin,
                        next(tiebreaker),
                        (chunk_pos, piece, path),
                    ),
                )
