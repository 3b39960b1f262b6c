"""N-best SentencePiece encoding of whole texts, and decoding of token ids.

A segmentation's score is the sum of its pieces' log-probabilities. Unigram models provide these, so
the result matches SentencePiece. BPE models provide only merge ranks, from which log-probabilities
are estimated using Zipf's law. The most likely segmentation often differs from the standard BPE
output that language models were trained on, so both are returned. All segmentations are lossless.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
)
from sentencepiece import SentencePieceProcessor

from rampline.llm.arrays import iter_block_slices
from rampline.llm.corpus import sanitize_text
from rampline.llm.piece_lattice import Lattice, Vocabulary

N_BEST = 4
SPACE_MARK = "▁"

# A lattice uses about 50x the memory of its input text, in each Python worker.
_BLOCK_BYTES = 2**20
_ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, ids array<int>, score double, round_trip boolean, alternatives "
    "array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>, "
    "model_ids array<int>"
)
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)


def _zipf_scores(n_pieces: int) -> np.ndarray:
    """Return Zipf (1 / rank) log-probabilities, rounded so that their sums are exact."""
    weights = 1 / np.arange(1, n_pieces + 1)
    return np.round(np.log(weights / weights.sum()) * 2**20) / 2**20


def load_vocabulary(model_file: str | Path) -> Vocabulary:
    """Load the vocabulary of a lossless SentencePiece model.

    The model must have byte fallback and apply no normalisation other than prefixing a space.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    probe = " ﬁ\tA  é "
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
    if not preserves_text or not all(model.is_byte(byte_ids)):
        raise ValueError(f"{model_file} normalises text or has no byte fallback")

    ids = list(range(model.get_piece_size()))
    type_flags = zip(model.is_byte(ids), model.is_control(ids), model.is_unused(ids))
    normal_ids = [
        i for i, flags in zip(ids, type_flags) if not any(flags) and i != model.unk_id()
    ]
    surfaces = [b""] * len(ids)
    surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
    for piece_id, piece in zip(normal_ids, model.id_to_piece(normal_ids)):
        surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    scores = np.array(model.get_score(ids))
    are_merge_ranks = (scores == scores.round()).all()
    ranks = np.unique_inverse(-scores)[1] if are_merge_ranks else None
    if are_merge_ranks:
        scores[normal_ids] = _zipf_scores(len(normal_ids))
    return Vocabulary(surfaces, scores, normal_ids, byte_ids, model.unk_id(), ranks)


def _find_alternative_segmentations(
    lattice: Lattice,
    chunks: np.ndarray,
    token_starts: np.ndarray,
    best_score: float,
    limit: int,
) -> list[dict]:
    """Return up to ``limit`` next-best segmentations of a text, as edits to the best one.

    Only the ``limit`` chunks with the smallest score gaps can differ, because changing each of them
    individually already yields ``limit`` paths. The search therefore skips all other chunks.
    """
    if not limit or not len(chunks):
        return []
    candidates = np.argpartition(lattice.gaps[chunks], min(limit, len(chunks)) - 1)[
        :limit
    ]
    chunk_indices = np.sort(candidates).tolist()
    paths = lattice.best_paths(chunks[chunk_indices].tolist())
    _, best_path = next(paths)
    return [
        {
            "score": best_score - loss,
            "edits": [
                {
                    "start": token_starts[index],
                    "end": token_starts[index + 1],
                    "ids": ids,
                }
                for index, ids, best_ids in zip(chunk_indices, path, best_path)
                if ids != best_ids
            ],
        }
        for loss, path in islice(paths, limit)
    ]


def _encode_block(
    vocabulary: Vocabulary, n_best: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    texts = [text and b" " + text for text in block["text"].to_pylist()]
    lattice = Lattice(vocabulary, texts)
    best_tokens = lattice.ids.take(lattice.chunks)
    token_starts = best_tokens.offsets.to_numpy()
    ids = pa.ListArray.from_arrays(token_starts[lattice.bounds], best_tokens.values)
    model_tokens = lattice.model_ids.take(lattice.chunks)
    model_ids = pa.ListArray.from_arrays(
        model_tokens.offsets.take(lattice.bounds), model_tokens.values
    )
    scores, alternatives = [], []
    for start, stop in pairwise(lattice.bounds.tolist()):
        chunks = lattice.chunks[start:stop]
        offsets = token_starts[start : stop + 1] - token_starts[start]
        scores.append(lattice.scores[chunks].sum())
        alternatives.append(
            _find_alternative_segmentations(
                lattice, chunks, offsets, scores[-1], n_best - 1
            )
        )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids": ids,
            "score": scores,
            "round_trip": [
                decoded == text for decoded, text in zip(vocabulary.spell(ids), texts)
            ],
            "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
            "model_ids": model_ids,
        }
    )


def _encode_batches(
    vocabulary: Vocabulary, n_best: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], _BLOCK_BYTES):
            yield _encode_block(vocabulary, n_best, batch[block_slice])


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST
) -> DataFrame:
    """Encode each document into its ``n_best`` highest-scoring segmentations.

    Returns doc_id, n_tokens, ids, score, round_trip, alternatives and model_ids for each input row.
    ``ids`` is the best segmentation, ``n_tokens`` is its length, and ``round_trip`` is whether it
    decodes to the input text. ``model_ids`` is the standard SentencePiece output, which equals
    ``ids`` for a unigram model. ``alternatives`` holds up to ``n_best - 1`` further segmentations,
    best first, each stored as edits to [start, end) ranges of ``ids``; see ``list_segmentations``.
    Ties for the best path are broken in favour of the longer last piece.

    Strings such as ``<s>`` are treated as plain text, and a literal ``▁`` is encoded as bytes so
    that it does not decode to a space. Null or empty texts have no ids. Duplicate rows are
    preserved, and empty input produces empty output.
    Each text's full lattice is held in memory, using about 50x the size of the text.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        partial(_encode_batches, vocabulary, n_best), _ENCODED_SCHEMA
    )


def list_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode_texts`` output to a row per segmentation: doc_id, 1-based rank, score, ids."""
    best_path = struct("score", array().alias("edits"))
    ranked = encoded.select(
        "doc_id",
        "ids",
        posexplode(concat(array(best_path), "alternatives")).alias("i", "path"),
    )
    edits = col("path.edits")

    def ids_after(edit, stop):
        start = coalesce(edit["end"], lit(0))
        return F.slice("ids", start + 1, stop - start)

    parts = transform(
        edits,
        lambda edit, i: concat(
            ids_after(get(edits, i - 1), edit["start"]), edit["ids"]
        ),
    )
    ids = concat(flatten(parts), ids_after(try_element_at(edits, lit(-1)), size("ids")))
    return ranked.select(
        "doc_id", (col("i") + 1).alias("rank"), "path.score", ids.alias("ids")
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column of ``df`` into a ``text`` column.

    Control ids are skipped, null and out-of-vocabulary ids decode to the unknown piece, and invalid
    UTF-8 is replaced with U+FFFD. A null array produces a null text.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = [
            None if text is None else text.removeprefix(b" ").decode(errors="replace")
            for text in vocabulary.spell(ids)
        ]
        return pa.array(texts, pa.string())

    return df.withColumn("text", decode("ids"))
