"""Remove passages duplicated from an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences take every value. For any
two positions, there is therefore an offset smaller than the period that puts both in the cover. An
*anchor* is the span of ``window - period + 1`` words at a cover position. Two identical windows
thus contain an identical anchor at the same offset, wherever they start in their documents.

1. Hash only the anchors (6 of every 31 positions by default) and find those shared by documents.
2. Extend each shared anchor left and right to the windows that contain it. Identical windows are
   grouped by hash, so a passage with a million copies needs no pairwise comparison.
3. Remove the windows that also occur in a document with a smaller id.

Exact duplicates of an earlier text skip the first two steps: all their windows are duplicates and
are already represented by the first occurrence. Texts are shuffled once, to join them with their
positions; the other shuffles carry hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sha2,
    struct,
    unhex,
)
from xxhash import xxh3_64_intdigest

from rampline.llm.arrays import iter_block_slices
from rampline.llm.corpus import sanitize_text
from rampline.operators.skew import lookup
from rampline.scratch import materialize_to_table

WINDOW_WORDS = 50
# Perfect difference sets, keyed by period. Each is a minimal cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_BLOCK_BYTES = 4 * 2**20
_DOC_KEYS = ["doc_id", "text_hash"]
_SPAN_HASH_SCHEMA = (
    "hash long, start int, check int, doc_id long, text_hash int, more_starts array<int>, "
    "shared boolean"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, removed array<array<long>>"
)


def _build_span_mask(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of ``size`` positions, true within the ``width``-long spans at ``starts``."""
    start_counts = np.bincount(starts.clip(0, size), minlength=size + 1)
    end_counts = np.bincount((starts + width).clip(0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


@dataclass(frozen=True)
class _Cover:
    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Cover":
        """Return the sparsest cover whose anchors span at least a third of the window.

        The minimum anchor length keeps chance matches rare.
        """
        return cls(
            window, max(p for p in DIFFERENCE_COVERS if 3 * (window - p + 1) >= window)
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchor_starts(self, n_words: int, _: np.ndarray | None) -> np.ndarray:
        starts = np.add.outer(
            np.arange(0, n_words, self.period), DIFFERENCE_COVERS[self.period]
        )
        return starts[starts <= n_words - self.anchor_words]

    def extension_starts(self, n_words: int, anchors: np.ndarray) -> np.ndarray:
        n_windows = n_words - self.window + 1
        return np.flatnonzero(
            _build_span_mask(n_windows, anchors - self.period + 1, self.period)
        )


def _unpack_starts(bitmaps: pa.ListScalar) -> np.ndarray:
    """Decode the bitmaps built by ``_pack_starts_per_document`` into start positions."""
    base_offsets, bits = (field.to_numpy() for field in bitmaps.values.flatten())
    set_bits = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    return base_offsets[set_bits // 64] + set_bits % 64


def _hash_spans(
    words: list[bytes], starts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute multilinear hashes of the word spans at ``starts``, one per column of ``weights``."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    spans = sliding_window_view(word_hashes, len(weights))
    chunks = [
        spans[starts[i : i + 8192]] @ weights for i in range(0, len(starts), 8192)
    ]
    return np.concatenate(chunks).view(np.int64)


def _combine_block_spans(
    docs: pa.RecordBatch,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Combine identical spans within a block before the shuffle (a map-side combine).

    Among identical spans, only those with the smallest doc_id keep their hash, merged into one row.
    This limits skew: a very common passage sends only one row per block to its task. The remaining
    spans are known duplicates, emitted as one row per document with a null ``check`` and the doc_id
    as the hash.
    """
    order = np.argsort(hashes[:, 0], kind="stable")
    doc_indices, starts, hashes = doc_indices[order], starts[order], hashes[order]
    doc_ids = docs["doc_id"].to_numpy()[doc_indices]
    is_group_start = np.append(True, (hashes[1:] != hashes[:-1]).any(axis=1))
    group_ids = np.cumsum(is_group_start) - 1
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
        group_ids
    ]
    max_doc_ids = np.maximum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
        group_ids
    ]
    is_duplicate = doc_ids > min_doc_ids

    row_keys = np.where(is_duplicate, -1, group_ids) * len(docs) + doc_indices
    order = np.argsort(row_keys, kind="stable")
    offsets = np.flatnonzero(np.append(True, np.diff(row_keys[order])))
    first_indices = order[offsets]
    check = (
        hashes[first_indices, 1] >> 32
        if hashes.shape[1] > 1
        else np.zeros(len(first_indices))
    )
    # Most rows have a single start, and a null uses fewer shuffle bytes than an empty list.
    more_offsets = np.append(offsets, len(order)) - np.arange(len(first_indices) + 1)
    more_starts = pa.ListArray.from_arrays(
        more_offsets,
        starts[np.delete(order, offsets)].astype(np.int32),
        mask=pa.array(np.diff(more_offsets) == 0),
    )
    return pa.record_batch(
        {
            "hash": np.where(is_duplicate, doc_ids, hashes[:, 0])[first_indices],
            "start": starts[first_indices].astype(np.int32),
            "check": pa.array(check.astype(np.int32), mask=is_duplicate[first_indices]),
            **{name: docs[name].take(doc_indices[first_indices]) for name in _DOC_KEYS},
            "more_starts": more_starts,
            "shared": (min_doc_ids < max_doc_ids)[first_indices],
        }
    )


def _emit_span_hashes(
    choose_starts: Callable[[int, np.ndarray | None], np.ndarray],
    weights: np.ndarray,
    min_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash the spans selected by ``choose_starts``, given any starts from the previous pass."""
    for batch in batches:
        has_starts = "starts" in batch.schema.names
        for rows in iter_block_slices(batch["text"], _BLOCK_BYTES):
            block = batch[rows].filter(batch["is_copy"][rows].is_null())
            block = block.drop_columns("is_copy").drop_null()
            doc_indices = []
            starts = []
            hashes = []
            for row, text in enumerate(block["text"]):
                words = text.as_py().split()
                if len(words) >= min_words:
                    anchor_starts = (
                        _unpack_starts(block["starts"][row]) if has_starts else None
                    )
                    starts.append(choose_starts(len(words), anchor_starts))
                    hashes.append(_hash_spans(words, starts[-1], weights))
                    doc_indices.append(np.full(len(starts[-1]), row))
            if doc_indices:
                yield _combine_block_spans(
                    block, *map(np.concatenate, (doc_indices, starts, hashes))
                )


def _cut(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_block_slices(batch["text"], _BLOCK_BYTES):
            block = batch[rows]
            n_words = []
            n_removed = []
            texts = []
            removed_ranges = []
            for text, is_copy, starts in zip(
                block["text"], block["is_copy"], block["starts"]
            ):
                words = retained_words = text.as_py().split()
                ranges = []
                if is_copy.is_valid and len(words) >= window:
                    retained_words, ranges = [], [[0, len(words)]]
                elif starts.is_valid:
                    removal_mask = _build_span_mask(
                        len(words), _unpack_starts(starts), window
                    )
                    retained_words = list(compress(words, (~removal_mask).tolist()))
                    boundaries = np.flatnonzero(
                        np.diff(removal_mask, prepend=False, append=False)
                    )
                    ranges = boundaries.reshape(-1, 2).tolist()
                n_words.append(len(words))
                n_removed.append(len(words) - len(retained_words))
                texts.append(b" ".join(retained_words))
                removed_ranges.append(ranges)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": n_words,
                    "n_removed": n_removed,
                    "text": pa.array(texts, pa.string()),
                    "removed": pa.array(removed_ranges, pa.list_(pa.list_(pa.int64()))),
                }
            )


def _pack_starts_per_document(span_hashes: DataFrame, condition: Column) -> DataFrame:
    """Pack the ``starts`` of spans matching ``condition`` into 64-bit bitmaps per document."""
    starts = array_append(coalesce("more_starts", array()), col("start"))
    return (
        span_hashes.withColumn("wanted", condition)
        .where("wanted")
        .select(*_DOC_KEYS, explode(starts).alias("start"))
        .groupBy(*_DOC_KEYS, expr("start - start % 64").alias("first"))
        .agg(expr("bit_or(shiftleft(1L, start % 64))").alias("bits"))
        .groupBy(*_DOC_KEYS)
        .agg(collect_list(struct("first", "bits")).alias("starts"))
    )


def _flag_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Add ``is_copy``: true if a smaller doc_id has identical text, otherwise null."""
    digests = materialize_to_table(
        texts.select(*_DOC_KEYS, unhex(sha2("text", 256)).alias("digest"))
    )
    min_doc_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    duplicates = lookup(digests, min_doc_ids, ["digest"], spread_by="doc_id").where(
        "doc_id > first"
    )
    return texts.join(
        duplicates.groupBy(*_DOC_KEYS).agg(lit(True).alias("is_copy")),
        _DOC_KEYS,
        "left",
    )


def _generate_hash_weights(n_words: int, n_hashes: int) -> np.ndarray:
    return (
        np.random.default_rng(n_words).integers(
            2**64, size=(n_words, n_hashes), dtype=np.uint64
        )
        | 1
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller doc_id.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed, text (the remaining words
    joined by single spaces) and removed (the [start, end) word ranges). Words are split on ASCII
    whitespace and are not normalized. Windows are taken from the original input and compared by
    96-bit hashes.

    Null text is treated as empty. Rows that share a doc_id are not deduplicated against each other,
    so duplicate rows get identical results. A row with a null doc_id neither loses words nor causes
    removals from other rows. Empty input produces empty output.
    Each text is processed by a single task, which holds all its words in memory regardless of size.
    """
    if window < 1:
        raise ValueError("window must be positive")
    cover = _Cover.for_window(window)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_hash"),
        sanitize_text().cast("binary").alias("text"),
    ).transform(_flag_exact_duplicates)
    is_known_duplicate = col("check").isNull()
    hash_window = Window.partitionBy("hash", "check")
    min_doc_id = F.min("doc_id").over(hash_window)
    max_doc_id = F.max("doc_id").over(hash_window)

    hash_anchors = partial(
        _emit_span_hashes,
        cover.anchor_starts,
        _generate_hash_weights(cover.anchor_words, 1),
        window,
    )
    anchors = texts.mapInArrow(hash_anchors, _SPAN_HASH_SCHEMA)
    shared_anchors = _pack_starts_per_document(
        anchors, col("shared") | (min_doc_id < max_doc_id)
    )

    hash_extensions = partial(
        _emit_span_hashes,
        cover.extension_starts,
        _generate_hash_weights(window, 2),
        window,
    )
    extensions = texts.join(shared_anchors, _DOC_KEYS, "left").mapInArrow(
        hash_extensions, _SPAN_HASH_SCHEMA
    )
    duplicate_starts = _pack_starts_per_document(
        extensions, is_known_duplicate | (min_doc_id < col("doc_id"))
    )

    return texts.join(duplicate_starts, _DOC_KEYS, "left").mapInArrow(
        partial(_cut, window), _RESULT_SCHEMA
    )
