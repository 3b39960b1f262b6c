"""A Hamming-distance self-join of 64-bit words using anchor points (Afrati et al., 2012).

The anchors form a Hamming code: the words whose set-bit positions XOR to zero. That XOR is a word's
*syndrome*, and flipping the bit at that position gives its nearest anchor (the ``home`` column).
The code therefore has covering radius 1, and a word within distance d of another lies within 1 + d
of the other's home anchor. The build side of the join keys each word by its home anchor, which
gives at most 64 words per anchor for any input. The probe side looks up every anchor within 1 + d.

At d = 2 a word probes about 680 anchors. To keep the shuffle small, anchors with the same leading
bits form a *cell*. A word is shuffled once per cell and then replicated locally to its anchors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, expr, shiftrightunsigned

from rampline.llm.arrays import iter_run_slices, expand_ranges
from rampline.llm.components import EDGE_SCHEMA, contract_edges

COVERING_RADIUS = 1
MAX_DISTANCE = 3
MAX_WORDS_PER_CELL = 1_000_000

# Bit k of the syndrome is the parity of the word's bits at positions that have bit k set.
_PARITY_MASKS = np.array(
    [
        sum(1 << position for position in range(64) if position >> k & 1)
        for k in range(6)
    ],
    np.uint64,
)
_CELL_BITS = (10, 14, 18, 24, 32, 44, 58)
_PROBE_BATCH_SIZE = 512


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    parities = [np.bitwise_count(words & mask) & 1 for mask in _PARITY_MASKS]
    return sum(parity << k for k, parity in enumerate(parities)).astype(np.uint64)


def _syndrome_column(word: Column) -> Column:
    masks = _PARITY_MASKS.view(np.int64).tolist()
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**k for k, mask in enumerate(masks)
    )


class _AnchorFlipIndex:
    """XOR masks that map a word to the anchors within ``reach`` bits, indexed by cell.

    A mask yields an anchor if and only if it has the same syndrome as the word.
    """

    def __init__(self, reach: int, cell_shift: int):
        bit_masks = np.array([0, *(1 << position for position in range(64))], np.uint64)
        flips = bit_masks[:1]
        for _ in range(reach):
            flips = np.unique(flips[:, None] | bit_masks)
        keys = (flips >> cell_shift) << 6 | _compute_syndromes(flips)
        order = np.argsort(keys)
        self.cell_shift = cell_shift
        self.keys = keys[order]
        self.flips = flips[order]

    def to_cells(self) -> pa.Table:
        """Return the distinct XOR masks of the leading (cell) bits for each syndrome."""
        keys = np.unique(self.keys)
        return pa.table(
            {
                "syndrome": (keys & 63).astype(np.int32),
                "cell_flip": (keys >> 6).astype(np.int64),
            }
        )

    def to_anchors(self, words: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each word with every anchor of ``cell`` within ``reach``."""
        keys = (words >> self.cell_shift ^ cell) << 6 | _compute_syndromes(words)
        word_idx, flip_idx = _find_equal_pairs(keys, self.keys)
        return words[word_idx], words[word_idx] ^ self.flips[flip_idx]


def _find_equal_pairs(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs at which ``probe_keys`` and ``sorted_keys`` are equal."""
    return expand_ranges(
        sorted_keys.searchsorted(probe_keys),
        sorted_keys.searchsorted(probe_keys, "right"),
    )


def _compare_per_anchor(
    routes: _AnchorFlipIndex, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's build rows, which sort first, and stream its probe rows against them."""
    empty = np.empty(0, np.uint64)
    cell = None
    build_anchors = empty
    build_words = empty
    for batch in batches:
        cells = batch["cell"].to_numpy()
        is_build_row = batch["home"].is_valid().to_numpy(zero_copy_only=False)
        words = batch["word"].to_numpy().view(np.uint64)
        edges = [np.empty((2, 0), np.uint64)]
        for run in iter_run_slices(
            cells, is_build_row, np.arange(len(cells)) // _PROBE_BATCH_SIZE
        ):
            if cells[run.start] != cell:
                cell = int(cells[run.start])
                build_anchors = empty
                build_words = empty
            if is_build_row[run.start]:
                build_anchors = np.append(
                    build_anchors, batch["home"][run].to_numpy().view(np.uint64)
                )
                build_words = np.append(build_words, words[run])
            elif len(build_words):
                probe_words, probe_anchors = routes.to_anchors(words[run], cell)
                probe_idx, build_idx = _find_equal_pairs(probe_anchors, build_anchors)
                pairs = np.stack([probe_words[probe_idx], build_words[build_idx]])
                is_match = (pairs[0] > pairs[1]) & (
                    np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance
                )
                edges.append(pairs[:, is_match])
        yield contract_edges(*np.concatenate(edges, axis=1).astype(np.int64))


def _choose_cell_shift(anchored_words: DataFrame, max_words_per_cell: int) -> int:
    """Choose how many low anchor bits to drop so that no cell exceeds ``max_words_per_cell``."""
    for bits in _CELL_BITS[:-1]:
        cell_sizes = anchored_words.groupBy(
            shiftrightunsigned("home", 64 - bits)
        ).count()
        if cell_sizes.where(col("count") > max_words_per_cell).count() == 0:
            return 64 - bits
    return 64 - _CELL_BITS[-1]


def build_hamming_edges(
    words: DataFrame, max_distance: int, max_words_per_cell: int = MAX_WORDS_PER_CELL
) -> DataFrame:
    """Return (node, root) edges that transitively connect words within ``max_distance`` bits.

    ``words`` holds distinct longs in the column ``word``, and is read several times. A dense
    cluster yields a few edges per word instead of all pairs. Cells are split until none has more
    than ``max_words_per_cell`` build rows; this affects partitioning, not which words are compared.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    anchored_words = words.withColumn(
        "syndrome", _syndrome_column(col("word"))
    ).withColumn("home", expr("IF(syndrome = 0, word, word ^ shiftleft(1L, syndrome))"))
    shift = _choose_cell_shift(anchored_words, max_words_per_cell)
    routes = _AnchorFlipIndex(COVERING_RADIUS + max_distance, shift)

    build_side = anchored_words.select(
        shiftrightunsigned("home", shift).alias("cell"), "home", "word"
    )
    # Small enough to broadcast: at most one row per XOR mask, or 679,121 at the maximum distance.
    cell_flips = broadcast(words.sparkSession.createDataFrame(routes.to_cells()))
    probe_cell = shiftrightunsigned("word", shift).bitwiseXOR(col("cell_flip"))
    probe_side = anchored_words.join(cell_flips, "syndrome").select(
        probe_cell.alias("cell"), "word"
    )
    return (
        build_side.unionByName(probe_side, allowMissingColumns=True)
        .repartition("cell")
        .sortWithinPartitions("cell", col("home").asc_nulls_last())
        .mapInArrow(partial(_compare_per_anchor, routes, max_distance), EDGE_SCHEMA)
    )
