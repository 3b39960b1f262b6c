"""Near-duplicate detection with 64-bit SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, coalesce, col, min_by, row_number, struct
from xxhash import xxh64_intdigest

from rampline.llm.components import connected_components
from rampline.llm.corpus import doc_key, join_findings, sanitize_text
from rampline.llm.covering import build_hamming_edges
from rampline.operators.skew import lookup
from rampline.scratch import materialize_to_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of ``text`` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. A-Z are
    lowercased, and every occurrence of a shingle counts. A text with too few words forms a single
    shingle, and one with no words has fingerprint 0. ``text`` must not be null.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _assign_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, fingerprint (``word``) and group representative (``leader``)."""
    fingerprints = materialize_to_table(
        docs.select(
            doc_key(), fingerprint(sanitize_text(), shingle_words).alias("word")
        )
    )
    min_doc = min_by("doc", struct(col("doc.doc_id").isNull(), "doc"))
    # Deduplicate fingerprints first so that exact duplicates add no work to the neighbor search.
    deduplicated = materialize_to_table(
        fingerprints.groupBy("word").agg(min_doc.alias("doc"))
    )
    components = connected_components(
        build_hamming_edges(deduplicated.select("word"), max_distance)
    )
    grouped = deduplicated.join(
        components.withColumnRenamed("node", "word"), "word", "left"
    )
    grouped = materialize_to_table(grouped.withColumn("root", coalesce("root", "word")))
    representatives = grouped.groupBy("root").agg(min_doc.alias("leader"))
    assignments = lookup(grouped, representatives, ["root"], spread_by="word").select(
        "word", "leader"
    )
    return lookup(fingerprints, assignments, ["word"], spread_by="doc")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (long) and component_id for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked via the anchors of a covering
    code. component_id is the smallest doc_id in the connected component, or null if all its ids
    are null. Null and blank texts have fingerprint 0, which is matched like any other.
    Duplicate rows are preserved, and empty input produces empty output.
    Each text is hashed in a single task, however long it is. Other columns are ignored.
    """
    return _assign_group_representatives(docs, shingle_words, max_distance).select(
        "doc.doc_id",
        col("word").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest doc_id is kept, nulls last. Ties are broken by text, then by the
    remaining columns.
    """
    assignments = _assign_group_representatives(docs, shingle_words, max_distance)
    representatives = assignments.where(col("doc") == col("leader")).select("doc")
    dedup_window = Window.partitionBy("doc").orderBy(
        col("row").dropFields("text").cast("string")
    )
    ranked = join_findings(docs, representatives, "left_semi").withColumn(
        "n", row_number().over(dedup_window)
    )
    return ranked.where(col("n") == 1).select("row.*")
