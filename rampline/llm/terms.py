"""Tokenize blocks of texts within a task, without allocating a Python object per term.

A term is a maximal run of non-separator bytes, with A-Z lowercased. Separators are ASCII, so
multibyte characters are never split. A block needs about fifteen times its size in memory and
contains at least one complete text.
"""

from collections.abc import Iterable, Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rampline.llm.arrays import iter_run_slices

WHITE_SPACE = b" \t\n\v\f\r"
NOT_LETTERS = bytes(code for code in range(128) if chr(code) not in ascii_letters)
NOT_LETTERS_OR_DIGITS = bytes(code for code in NOT_LETTERS if chr(code) not in digits)

BLOCK_BYTES = 16 * 2**20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64

_LOWER_CASE = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded terms for a sequence of texts.

    ``codes`` are indices into ``vocabulary``, and ``lengths`` holds the term count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into blocks whose ``text`` size exceeds ``block_bytes`` by less than one row.

    The ``text`` column must not contain nulls.
    """
    buffered, current_block_id, total_bytes = [], 0, 0
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        block_ids = (total_bytes + np.cumsum(row_sizes) - row_sizes) // block_bytes
        total_bytes += row_sizes.sum()
        for rows in iter_run_slices(block_ids):
            if block_ids[rows.start] != current_block_id:
                yield pa.Table.from_batches(buffered)
                buffered = []
                current_block_id = block_ids[rows.start]
            buffered.append(batch[rows])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _scan_terms(
    texts: pa.ChunkedArray, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated texts, the byte length of each term, and the term count per text."""
    delimiter = separators[:1]
    joined = delimiter.join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
    is_term_byte = bytes(code not in separators for code in range(256))
    term_mask = np.frombuffer(joined.translate(is_term_byte), np.bool_)
    boundaries = np.flatnonzero(term_mask[1:] != term_mask[:-1])
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    term_counts = np.diff(np.searchsorted(boundaries, text_ends) // 2, prepend=0)
    return joined, boundaries[1::2] - boundaries[::2], term_counts


def count_terms(texts: pa.ChunkedArray, separators: bytes) -> np.ndarray:
    """Count the terms in each text, including duplicates. ``texts`` must not contain nulls."""
    return _scan_terms(texts, separators)[2]


def split_terms(texts: pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Split each text into dictionary-encoded terms. ``texts`` must not contain nulls."""
    joined, term_sizes, term_counts = _scan_terms(texts, separators)
    offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(term_sizes)]))
    data = pa.py_buffer(joined.translate(_LOWER_CASE, separators))
    encoded = pa.LargeStringArray.from_buffers(
        len(term_sizes), offsets, data
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), term_counts
    )
