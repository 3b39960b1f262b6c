"""Ranked lexical search with BM25 over a length-stratified index.

The index is sharded by document within each input partition, so no text is shuffled and frequent
terms or lengths are distributed across all shards. See ``strata`` for the shard layout. A search
joins the postings to the query terms, scores each shard against a block of queries, and merges the
top hits from all shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    struct,
    translate,
)

from rampline.llm.arrays import to_list_array
from rampline.llm.corpus import sanitize_text
from rampline.llm.spreading import join_skewed, realias_columns, get_top_n_per_group
from rampline.llm.strata import Bm25, ShardSearch, build_stratified_postings
from rampline.llm.terms import (
    BLOCK_BYTES,
    NOT_LETTERS_OR_DIGITS,
    count_terms,
    rebatch_by_size,
    split_terms,
)
from rampline.scratch import resolve_output_folder, materialize_to_table

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
QUERY_TERMS_PER_BLOCK = 16_384

# A shard has one row with its doc_ids, and one row per term with its postings.
_SHARD_SCHEMA = """
    shard long, doc_ids array<long>,
    postings struct<term: string, df: long, run_m: array<long>, run_tf: array<int>,
                    run_size: array<int>, docs: array<int>>"""
_HIT_COLUMNS = ["query", "doc_id", "score", "shard"]


@dataclass(frozen=True)
class SearchIndex:
    """A persisted index of ``n_docs`` documents with ``n_terms`` total term occurrences."""

    shards: DataFrame
    n_docs: int
    n_terms: int
    scoring: Bm25

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Load the index that ``build_index`` wrote to ``path``."""
        n_docs, n_terms, *bm25_params = spark.read.parquet(f"{path}/totals").first()
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        return cls(shards, n_docs, n_terms, Bm25(*bm25_params))

    @property
    def postings(self) -> DataFrame:
        """Posting lists, one row per shard and term; see ``strata.build_stratified_postings``."""
        return self.shards.select("shard", "postings.*").where("term IS NOT NULL")

    @property
    def members(self) -> DataFrame:
        """Each shard's ``doc_ids`` in ascending order. Postings store indices into this list."""
        return self.shards.select("shard", "doc_ids").where("doc_ids IS NOT NULL")


def _compute_corpus_size(texts: DataFrame) -> tuple[int, int]:
    def count_docs_and_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, BLOCK_BYTES):
            lengths = count_terms(block["text"], NOT_LETTERS_OR_DIGITS)
            yield pa.record_batch(
                {"docs": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}
            )

    totals = (
        texts.select("text")
        .mapInArrow(count_docs_and_terms, "docs long, terms long")
        .groupBy()
        .sum()
        .first()
    )
    return totals[0] or 0, totals[1] or 0


def build_index(
    docs: DataFrame,
    path: str | None = None,
    scoring: Bm25 = Bm25(),
    shard_bytes: int = BLOCK_BYTES,
) -> SearchIndex:
    """Index the full ``text`` of every row in ``docs``, writing to a new directory at ``path``.

    Terms are matches of ``TERM_PATTERN`` with A-Z lowercased. Texts with no terms, including null
    texts, are excluded from corpus statistics and search results. Each row is a separate document,
    even if its doc_id is null or duplicated. A text longer than ``shard_bytes`` closes its shard.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    path = resolve_output_folder(spark, path)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    n_docs, n_terms = _compute_corpus_size(texts)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, block in enumerate(
            rebatch_by_size(batches, shard_bytes), first_shard_id
        ):
            block = block.sort_by("doc_id")
            terms = split_terms(block["text"], NOT_LETTERS_OR_DIGITS)
            if not len(terms.codes):
                continue
            postings = build_stratified_postings(
                terms, scoring.normalisers(terms.lengths, n_docs, n_terms)
            )
            tables = [
                pa.table(
                    {"doc_ids": to_list_array([0], block["doc_id"].combine_chunks())}
                ),
                pa.table({"postings": pa.record_batch(postings).to_struct_array()}),
            ]
            shard = pa.concat_tables(tables, promote_options="default")
            yield from shard.add_column(
                0, "shard", pa.repeat(shard_id, len(shard))
            ).to_batches()

    texts.mapInArrow(index_partition, _SHARD_SCHEMA).write.parquet(f"{path}/shards")
    totals = pa.Table.from_pylist(
        [{"n_docs": n_docs, "n_terms": n_terms, **scoring._asdict()}]
    )
    spark.createDataFrame(totals).write.parquet(f"{path}/totals")
    return SearchIndex.load(spark, path)


def _weight_query_terms(
    index: SearchIndex, query_terms: DataFrame, n_blocks: int
) -> DataFrame:
    """Return the ``queries`` containing each term and its ``weights`` in them, per query block."""
    distinct_terms = materialize_to_table(query_terms.select("term").distinct())
    doc_freqs = join_skewed(
        index.postings.select("shard", "term", "df"), distinct_terms, ["term"], "shard"
    )
    idf_ratio = lit(2.0 * index.n_docs + 2) / (2 * F.sum("df") + 1)
    weights = doc_freqs.groupBy("term").agg(
        floor(1000 * log(idf_ratio)).alias("weight")
    )
    return (
        query_terms.groupBy(pmod(F.hash("query"), lit(n_blocks)).alias("block"), "term")
        .agg(collect_list(struct("query", "count")).alias("uses"))
        .join(weights, "term")
        .selectExpr(
            "block",
            "term",
            "uses.query AS queries",
            "transform(uses.count, repeats -> repeats * weight) AS weights",
        )
    )


def search(
    index: SearchIndex,
    items: DataFrame,
    limit: int = 20,
    terms_per_block: int = QUERY_TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the exact top ``limit`` documents for each query in ``items`` (item_id, text).

    The output columns are item_id, rank, doc_id and score. A term with document frequency df has
    weight floor(1000 ln((2 n_docs + 2) / (2 df + 1))), and the score is the sum of weight times
    impact over all term occurrences in the query. Only positive scores are returned, so a query
    with no terms produces no rows. Ties are broken by ascending doc_id, nulls last. Duplicate rows
    in ``items`` are treated as one query; different texts with the same id are ranked separately.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    queries = items.select("item_id", sanitize_text().alias("text")).distinct()
    queries = materialize_to_table(
        queries.withColumn("query", monotonically_increasing_id())
    )
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    term = explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term")
    query_terms = materialize_to_table(
        queries.select("query", term).groupBy("query", "term").count()
    )
    n_blocks = query_terms.count() // terms_per_block + 1
    scoring = index.scoring

    def search_shard(postings: pa.Table, shard_docs: pa.Table) -> pa.Table:
        if not len(postings):
            return pa.table(dict.fromkeys(_HIT_COLUMNS, np.empty(0, np.int64)))
        hits = ShardSearch(postings, scoring).best(limit)
        doc_ids = shard_docs["doc_ids"][0].values.take(hits.doc)
        shard_ids = pa.repeat(shard_docs["shard"][0], len(doc_ids))
        return pa.table([hits.query, doc_ids, hits.score, shard_ids], _HIT_COLUMNS)

    weighted_terms = materialize_to_table(
        _weight_query_terms(index, query_terms, n_blocks)
    )
    shard_docs = index.members.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    hits = (
        join_skewed(index.postings, weighted_terms, ["term"], "shard")
        .drop("term", "df")
        .groupBy("shard", "block")
        .cogroup(realias_columns(shard_docs).groupBy("shard", "block"))
        .applyInArrow(search_shard, ", ".join(f"{name} long" for name in _HIT_COLUMNS))
    )
    order_by = [desc("score"), asc_nulls_last("doc_id")]
    return (
        get_top_n_per_group(hits, ["query"], order_by, limit, spread_by="shard")
        .join(queries.select("query", "item_id"), "query")
        .select("item_id", "rank", "doc_id", "score")
    )
