"""Score texts with an n-gram language model stored in log-frequency Bloom filters.

Every training n-gram is counted and inserted, so the model grows with the corpus. It is sharded by
hash. Each shard stores its most frequent n-grams in a *head* filter, and the head filters are
broadcast, subject to a total size limit. A model within that limit is broadcast in full. Otherwise,
rarer n-grams go into *tail* filters, which stay in a table, and lookups that miss the head filter
are shuffled to their shard, deduplicated per block of texts.

The shards also store exact word counts, which provide a unigram baseline score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod

from rampline.llm.corpus import sanitize_text
from rampline.llm.count_filter import (
    build_filter,
    compute_filter_bytes,
    probe_levels,
    quantise,
)
from rampline.llm.ngrams import NgramBlock
from rampline.llm.terms import ROW_BYTES, rebatch_by_size
from rampline.scratch import resolve_output_folder

ORDER = 2
PSEUDO_COUNT = 0.5
PRIOR = 200.0
BROADCAST_BYTES = 32 * 2**20
TEXT_BYTES_PER_BLOCK = 8 * 2**20

# Broadcast overhead per head filter, in addition to its bit array.
_HEAD_OVERHEAD_BYTES = 64

_COUNT_SCHEMA = (
    "shard int, words binary, word_counts binary, ngrams binary, ngram_counts binary"
)
_SHARD_SCHEMA = """
    shard int, n_tokens long, n_words long, words binary, word_counts binary,
    head_level int, head binary, tail binary"""
_LOOKUP_REQUEST_SCHEMA = (
    "block int, shard int, words binary, levels binary, open binary"
)
_LOOKUP_RESPONSE_SCHEMA = "block int, shard int, counts binary, levels binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class _HeadFilter(NamedTuple):
    """Bloom filter of a shard's n-grams at or above ``level``. At level 1 the tail is empty."""

    level: int = 64
    bits: bytes = b""


@dataclass(frozen=True)
class NgramModel:
    """A persisted model trained on ``n_tokens`` tokens, of which ``n_words`` are distinct."""

    shards: DataFrame
    order: int
    n_shards: int
    n_tokens: int
    n_words: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load the model that ``fit_ngram_model`` wrote to ``path``."""
        shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        return cls(shards_df, **spark.read.parquet(f"{path}/totals").first().asDict())

    def heads(self) -> dict[int, _HeadFilter]:
        """Collect the head filters by shard. Their total size is within the broadcast limit."""
        heads_df = self.shards.where("length(head) > 0").select(
            "shard", "head_level", "head"
        )
        return {
            shard: _HeadFilter(level, bytes(bits))
            for shard, level, bits in heads_df.collect()
        }


def _choose_partition_count(texts_df: DataFrame, partition_bytes: int) -> int:
    """Return the partition count for the target size, no lower than the default parallelism."""
    total_bytes = texts_df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    return max(
        total_bytes // partition_bytes + 1,
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )


def _sum_counts_by_key(
    table: pa.Table, key_col: str, count_col: str, key_dtype: str
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys of a packed binary column and the total count for each."""
    keys = np.frombuffer(b"".join(table[key_col].to_pylist()), key_dtype)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(unique_keys), "<i8")
    np.add.at(
        sums,
        inverse,
        np.frombuffer(b"".join(table[count_col].to_pylist()), "<u4").astype(int),
    )
    return unique_keys, sums


def _build_shard(partial_counts: pa.Table, max_head_bytes: int) -> pa.Table:
    words, word_counts = _sum_counts_by_key(
        partial_counts, "words", "word_counts", "<u8"
    )
    ngrams, ngram_counts = _sum_counts_by_key(
        partial_counts, "ngrams", "ngram_counts", "<u4"
    )
    levels = quantise(ngram_counts)
    entries_by_min_level = np.cumsum(
        (np.bincount(levels, minlength=65) * np.arange(65))[::-1]
    )[::-1]
    head_level = 1 + np.count_nonzero(
        compute_filter_bytes(entries_by_min_level[1:]) > max_head_bytes
    )
    in_head = levels >= head_level
    shard = {
        "shard": partial_counts["shard"][0],
        "n_tokens": word_counts.sum(),
        "n_words": len(words),
        "words": words.tobytes(),
        "word_counts": word_counts.tobytes(),
        "head_level": np.int32(head_level),
        "head": build_filter(ngrams[in_head], levels[in_head]),
        "tail": build_filter(ngrams[~in_head], levels[~in_head]),
    }
    return pa.Table.from_pylist([shard])


def fit_ngram_model(
    docs_df: DataFrame,
    path: str | None = None,
    order: int = ORDER,
    broadcast_bytes: int = BROADCAST_BYTES,
    block_bytes: int = TEXT_BYTES_PER_BLOCK,
) -> NgramModel:
    """Count n-grams up to ``order`` in ``text`` and write the model to the new folder ``path``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. Null
    text is treated as empty, and duplicate rows are all counted. Other columns are ignored. Empty
    input produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs_df.sparkSession
    path = resolve_output_folder(spark, path)
    texts_df = docs_df.select(sanitize_text().alias("text"))
    n_shards = _choose_partition_count(texts_df, 4 * block_bytes // order)
    max_head_bytes = max(broadcast_bytes // n_shards - _HEAD_OVERHEAD_BYTES, 0)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_size(batches, block_bytes):
            block = NgramBlock(rows["text"], order, n_shards)
            ngrams, word_counts = block.ngrams, np.bincount(block.tokens)
            shard_counts = [
                {
                    "shard": np.int32(shard),
                    "words": block.words[word_slice].tobytes(),
                    "word_counts": word_counts[word_slice].astype("<u4").tobytes(),
                    "ngrams": ngrams[ngram_slice].tobytes(),
                    "ngram_counts": block.ngram_counts[ngram_slice]
                    .astype("<u4")
                    .tobytes(),
                }
                for shard, word_slice, ngram_slice in block.by_shard()
            ]
            yield pa.RecordBatch.from_pylist(shard_counts)

    counts_df = texts_df.mapInArrow(count_ngrams, _COUNT_SCHEMA).repartitionById(
        n_shards, "shard"
    )
    shards_df = counts_df.groupBy("shard").applyInArrow(
        lambda t: _build_shard(t, max_head_bytes), _SHARD_SCHEMA
    )
    shards_df.write.parquet(f"{path}/shards")
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_tokens", "n_words")
    ]
    totals_df = (
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").agg(*sum_exprs)
    )
    settings = {"order": lit(order), "n_shards": lit(n_shards)}
    totals_df.withColumns(settings).write.parquet(f"{path}/totals")
    return NgramModel.load(spark, path)


def _lookup_in_shard(questions: pa.Table, stored: pa.Table) -> pa.Table:
    """Look up word counts and unresolved n-gram levels for each block's request to a shard."""
    words, word_counts, tail = (
        b"".join(stored[name].to_pylist()) for name in ("words", "word_counts", "tail")
    )
    words, word_counts = np.frombuffer(words, "<u8"), np.frombuffer(word_counts, "<i8")

    def lookup_counts(packed_hashes: bytes) -> bytes:
        hashes = np.frombuffer(packed_hashes, "<u8")
        start, end = (
            np.searchsorted(words, hashes, side) for side in ("left", "right")
        )
        counts = np.zeros(len(hashes), "<i8")
        counts[start < end] = word_counts[start[start < end]]
        return counts.tobytes()

    def resolve_levels(head_levels: bytes, unresolved_keys: bytes) -> bytes:
        levels = np.frombuffer(head_levels, np.uint8).copy()
        if unresolved_keys:
            levels[levels == 0] = probe_levels(
                tail, np.frombuffer(unresolved_keys, "<u4")
            )
        return levels.tobytes()

    requests = questions.to_pydict()
    responses = {
        "block": questions["block"],
        "shard": questions["shard"],
        "counts": pa.array(map(lookup_counts, requests["words"]), pa.binary()),
        "levels": pa.array(
            map(resolve_levels, requests["levels"], requests["open"]), pa.binary()
        ),
    }
    return pa.table(responses)


def score_texts(
    docs_df: DataFrame,
    model: NgramModel,
    prior: float = PRIOR,
    block_bytes: int = TEXT_BYTES_PER_BLOCK,
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for each row of ``docs_df``.

    ``score`` is the log10 probability of the whole text, estimated from the Bloom filters. A word
    with count c has unigram probability (c + 0.5) / (N + 0.5 (V + 1)). Given a context h, its
    probability is (c(h w) + prior P) / (c(h) + prior), where P is the next lower-order estimate.
    ``base_score`` is the unigram score from exact counts, and ``n_known`` is the number of tokens
    that were seen in training.

    A null or empty text is scored as one end token. Every row is scored, even with a null or
    duplicate id, and identical texts get identical scores. Other columns are ignored, and empty
    input returns no rows. Each text is scored in one task, using about 20 times its size in memory.
    """
    if prior <= 0:
        raise ValueError("prior must be positive")
    order, n_shards = model.order, model.n_shards
    unigram_mass = model.n_tokens + PSEUDO_COUNT * (model.n_words + 1)
    broadcast_heads = docs_df.sparkSession.sparkContext.broadcast(
        {shard: tuple(head) for shard, head in model.heads().items()}
    )

    def build_requests(rows: pa.Table) -> pa.Table:
        block = NgramBlock(rows["text"], order, n_shards)
        requests = []
        ngrams = block.ngrams
        for shard, word_slice, ngram_slice in block.by_shard():
            head = _HeadFilter(*broadcast_heads.value.get(shard, ()))
            keys = ngrams[ngram_slice]
            levels = probe_levels(head.bits, keys)
            levels[levels < head.level] = 0
            request = {
                "block": rows["block"][0],
                "shard": np.int32(shard),
                "words": block.words[word_slice].tobytes(),
                "levels": levels.tobytes(),
                "open": keys[levels == 0].tobytes() if head.level > 1 else b"",
            }
            requests.append(request)
        return pa.Table.from_pylist(requests)

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = NgramBlock(rows["text"], order, n_shards)
        responses = responses.sort_by("shard")
        counts = np.frombuffer(b"".join(responses["counts"].to_pylist()), "<i8")
        levels = np.frombuffer(b"".join(responses["levels"].to_pylist()), np.uint8)
        probabilities = block.probabilities(levels, unigram_mass, PSEUDO_COUNT, prior)
        unigram_log_probs = np.log10((counts + PSEUDO_COUNT) / unigram_mass)
        scores = {
            "doc_id": rows["doc_id"],
            "n_tokens": block.lengths,
            "n_known": block.sum_per_text(np.sign(counts)[block.tokens]),
            "base_score": block.sum_per_text(unigram_log_probs[block.tokens]),
            "score": block.sum_per_text(np.log10(probabilities)),
        }
        return pa.table(scores)

    # Assign blocks by content hash so requests and responses still match after a task retry.
    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    n_blocks = _choose_partition_count(texts_df, block_bytes)
    blocks = texts_df.withColumn("block", pmod(F.hash("doc_id", "text"), lit(n_blocks)))
    blocks = blocks.repartitionById(n_blocks, "block").groupBy("block")

    def group_by_shard(df: DataFrame):
        return df.repartitionById(n_shards, "shard").groupBy("shard")

    responses_df = (
        group_by_shard(blocks.applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA))
        .cogroup(
            group_by_shard(model.shards.select("shard", "words", "word_counts", "tail"))
        )
        .applyInArrow(_lookup_in_shard, _LOOKUP_RESPONSE_SCHEMA)
        .repartitionById(n_blocks, "block")
    )
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        score_block, _SCORE_SCHEMA
    )
