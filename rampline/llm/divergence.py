"""Audit the vocabulary divergence between sources in the same language.

A group is a (lang, source). Its smoothed, scaled probability for a term is
p = 1 + floor(10^9 (count + 1) / (N + V)), where V is the number of terms retained for the language
and N is their total count in the group. Against another probability q, the term's cost is
floor((p - q)^2 / q): chi-squared divergence in exact integer arithmetic.

A language's term ids are partitioned into segments, and its sources into tiles. Each task builds
the ``count_trees`` of one segment for two tiles, so its size is bounded regardless of the number of
terms and sources. Spark then sums the partial results across segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from rampline.llm.arrays import iter_run_slices, find_run_starts
from rampline.llm.corpus import sanitize_text
from rampline.llm.count_trees import CountForest
from rampline.llm.spreading import join_skewed, realias_columns, get_top_n_per_group
from rampline.llm.terms import BLOCK_BYTES, NOT_LETTERS, rebatch_by_size, split_terms
from rampline.scratch import materialize_to_table

SCALE = 10**9
TERMS_PER_SEGMENT = 15_000
SOURCES_PER_TILE = 32

_GROUP_KEYS = ["lang", "source"]
_TERM_COUNT_SCHEMA = "lang string, source string, term string, count long, docs long"
_LEAF_BATCH_SIZE = 2**20


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies per group and term for each block of texts."""
    for block in rebatch_by_size(batches, BLOCK_BYTES):
        block = block.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        key_columns = [block[name].combine_chunks() for name in _GROUP_KEYS]
        group_starts = find_run_starts(
            *[column.dictionary_encode().indices.to_numpy() for column in key_columns]
        )
        group_ids = np.repeat(group_starts, np.diff(group_starts, append=len(block)))
        terms = split_terms(block["text"], NOT_LETTERS)
        term_doc_keys = terms.codes.astype(np.int64) * len(block) + terms.text_numbers()
        term_doc_keys, occurrences = np.unique(term_doc_keys, return_counts=True)
        term_idx, doc_idx = np.divmod(term_doc_keys, len(block))
        run_starts = find_run_starts(term_idx, group_ids[doc_idx])
        columns = {
            **{
                name: values.take(doc_idx[run_starts])
                for name, values in zip(_GROUP_KEYS, key_columns)
            },
            "term": terms.vocabulary.take(term_idx[run_starts]),
            "count": np.add.reduceat(occurrences, run_starts),
            "docs": np.diff(run_starts, append=len(doc_idx)),
        }
        yield from pa.table(columns).to_batches(max_chunksize=2**16)


def _count_frequent_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """Count terms that meet ``min_docs``, per group (``count``) and per language (``lang_count``)."""
    term_lang_window = Window.partitionBy("term", "lang")
    return (
        texts.mapInArrow(_count_terms, _TERM_COUNT_SCHEMA)
        .repartition("term", "lang")
        .groupBy("term", *_GROUP_KEYS)
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .select(
            *_GROUP_KEYS,
            "term",
            "count",
            F.sum("count").over(term_lang_window).alias("lang_count"),
            (col("source") == F.min("source").over(term_lang_window)).alias("is_first"),
            (F.sum("docs").over(term_lang_window) >= min_docs).alias("is_kept"),
        )
        .where("is_kept")
        .drop("is_kept")
    )


def _compute_group_stats(
    texts: DataFrame, counts: DataFrame, terms_per_segment: int
) -> DataFrame:
    """Return each group's index (``number``), denominator N + V (``mass``) and language totals."""
    zero_counts = texts.selectExpr(*_GROUP_KEYS, "0L AS count", "false AS is_first")
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("terms").over(lang_window)
    return (
        zero_counts.unionByName(counts.select(zero_counts.columns))
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("total"), count_if("is_first").alias("terms"))
        .select(
            *_GROUP_KEYS,
            (row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
            greatest(col("total") + vocab_size, lit(1)).alias("mass"),
            (F.sum("total").over(lang_window) + vocab_size).alias("lang_mass"),
            vocab_size.alias("n_terms"),
            F.count("*").over(lang_window).alias("n_sources"),
            (floor(vocab_size / terms_per_segment) + 1).alias("n_segments"),
        )
    )


def _build_count_forest(counts: pa.Table, group_ids: np.ndarray) -> CountForest:
    # Assign term ids by frequency so that the similar counts of rare terms are adjacent.
    counts = counts.sort_by("lang_count")
    terms = counts["term"].combine_chunks().dictionary_encode()
    matrix = np.zeros((len(group_ids), max(len(terms.dictionary), 1)), np.int64)
    rows = np.searchsorted(group_ids, counts["number"].to_numpy())
    matrix[rows, terms.indices.to_numpy()] = counts["count"].to_numpy()
    return CountForest(matrix)


def _compute_segment_costs(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Compute one segment's partial ``value`` for each group pair of two tiles, in both directions.

    A task never sees terms that are missing from both tiles. The first segment therefore includes
    a zero-count baseline cost for the whole vocabulary, and each term adds its difference from it.
    """
    groups = groups.sort_by("number")
    tiles = groups["tile"].to_numpy()
    forest = _build_count_forest(counts, groups["number"].to_numpy())
    left, right = np.triu_indices(len(groups), 1)
    if tiles[0] != tiles[-1]:
        left, right = (side[tiles[left] != tiles[right]] for side in (left, right))
    denominators, denominator_codes = np.unique(
        groups["mass"].to_numpy(), return_inverse=True
    )
    contexts = denominator_codes[left] * len(denominators) + denominator_codes[right]

    def compute_cost(contexts: np.ndarray, *leaf_counts: np.ndarray) -> np.ndarray:
        p, q = (
            (1 + SCALE * (count.astype(object) + 1) // denominators[code]).astype(
                np.int64
            )
            for count, code in zip(leaf_counts, np.divmod(contexts, len(denominators)))
        )
        return np.stack([(p - q) ** 2 // q, (p - q) ** 2 // p], axis=1)

    n_baseline_terms = (
        0 if groups["segment"][0].as_py() else groups["n_terms"][0].as_py()
    )
    costs = (n_baseline_terms - forest.width) * compute_cost(
        contexts, *np.zeros((2, len(left)), np.int64)
    )
    for batch in iter_run_slices(
        np.arange(len(left)) * forest.width // _LEAF_BATCH_SIZE
    ):
        roots = forest.roots[left[batch]], forest.roots[right[batch]]
        costs[batch] += forest.sum_pairs(contexts[batch], *roots, compute_cost)

    pairs = groups.select(_GROUP_KEYS).take(np.concatenate([left, right]))
    other_sources = groups["source"].take(np.concatenate([right, left]))
    return pairs.append_column("item", other_sources).append_column(
        "value", [costs.T.ravel()]
    )


def _compute_pair_divergences(
    counts: DataFrame, groups: DataFrame, sources_per_tile: int
) -> DataFrame:
    def group_by_tile_pair(df: DataFrame, *columns: str):
        """Replicate each row to all its tile pairs, then group by language, segment and tile pair."""
        last_tile = f"(n_sources - 1) div {sources_per_tile:d}"
        replicated = df.selectExpr(
            "*",
            f"number div {sources_per_tile:d} AS tile",
            f"explode(sequence(0, {last_tile})) AS other",
        )
        tile_pair_key = expr(
            "shiftleft(least(tile, other), 32) + greatest(tile, other) AS tiles"
        )
        keyed = replicated.select("lang", "segment", tile_pair_key, "number", *columns)
        return realias_columns(keyed).groupBy("lang", "segment", "tiles")

    segment = pmod(xxhash64("term"), "n_segments")
    group_segments = groups.selectExpr(
        "*", "explode(sequence(0, n_segments - 1)) AS segment"
    )
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return (
        group_by_tile_pair(
            counts.withColumn("segment", segment), "term", "count", "lang_count"
        )
        .cogroup(
            group_by_tile_pair(group_segments, "source", "tile", "mass", "n_terms")
        )
        .applyInArrow(
            _compute_segment_costs,
            "lang string, source string, item string, value long",
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", rank)
    )


def _term_probability(count_col: str, denominator_col: str) -> Column:
    """Return the scaled probability p, using decimal arithmetic only where a long would overflow."""
    fits_in_long = f"{count_col} < {2**63 // SCALE - 1}"
    long_expr, decimal_expr = (
        f"({n} + 1) * {SCALE} div {denominator_col}"
        for n in (count_col, f"{count_col}::decimal(20)")
    )
    return expr(f"1 + if({fits_in_long}, {long_expr}, {decimal_expr})")


def _find_distinctive_terms(counts: DataFrame, limit: int) -> DataFrame:
    probabilities = {
        "p": _term_probability("count", "mass"),
        "q": _term_probability("lang_count", "lang_mass"),
    }
    overrepresented = (
        counts.withColumns(probabilities)
        .where("p > q")
        .selectExpr(
            *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) div q AS value", "file"
        )
    )
    return get_top_n_per_group(
        overrepresented,
        _GROUP_KEYS,
        [desc("value"), asc("item")],
        limit,
        spread_by="file",
    )


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    terms_per_segment: int = TERMS_PER_SEGMENT,
    sources_per_tile: int = SOURCES_PER_TILE,
) -> DataFrame:
    """Return a divergence report per group of ``docs``: lang, source, part, item, value and rank.

    For part ``pair``, item is another source in the language, and value is the divergence from it
    over all retained terms. For part ``term``, the items are the ``top_terms`` highest-cost terms
    that occur in the group and are overrepresented relative to its language. Rows are ranked by
    value descending, then by item.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A term is retained
    if it occurs in at least ``min_docs`` rows of its language, including duplicate rows. A null
    text, lang or source is treated as ''. A group without terms still gets pair rows, all 0 if its
    language retains no terms. Each text is counted in a single task, however long it is. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        *[sanitize_text(name).alias(name) for name in (*_GROUP_KEYS, "text")]
    )
    counts = materialize_to_table(
        _count_frequent_terms(texts, min_docs).withColumn("file", spark_partition_id())
    )
    groups = materialize_to_table(
        _compute_group_stats(texts, counts, terms_per_segment)
    )
    counts = join_skewed(counts, groups, _GROUP_KEYS, spread_by="term")
    parts = {
        "pair": _compute_pair_divergences(counts, groups, sources_per_tile),
        "term": _find_distinctive_terms(counts, top_terms),
    }
    pairs, terms = (
        df.select(*_GROUP_KEYS, lit(part).alias("part"), "item", "value", "rank")
        for part, df in parts.items()
    )
    return pairs.union(terms)
