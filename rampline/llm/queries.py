"""Queries that run each operator on a full corpus table with its default parameters."""

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from rampline.llm.corpus import read_corpus_table
from rampline.llm.decontamination import find_contamination, unchecked_items
from rampline.llm.divergence import audit_sources
from rampline.llm.language import fit_language_model, identify_languages
from rampline.llm.ngram_model import fit_ngram_model, score_texts
from rampline.llm.pieces import encode_texts, load_vocabulary
from rampline.llm.pii import replace_personal_data
from rampline.llm.quality import evaluate_quality
from rampline.llm.search import build_index, search
from rampline.llm.secret_scan import DETECTORS, scan_secrets
from rampline.llm.simhash import find_near_duplicate_groups
from rampline.llm.substrings import remove_repeated_passages
from rampline.llm.warc import index_pages, read_warc, write_warc
from rampline.scratch import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
SURROGATE_KEY_SETTING = "spark.rampline.surrogates.secret"
DEMO_SURROGATE_KEY = "for trials only"


def get_default_piece_model_path() -> Path:
    """Return the SentencePiece model path based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}")
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(1)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and list the benchmark items in each document, verbatim or as template variants.

    ``unchecked_items`` is the number of items that are too short to check.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    )
    return contamination.withColumns(
        {
            "item_ids": array_join(col("item_ids").cast("array<string>"), ","),
            "unchecked_items": lit(unchecked_items(benchmark).count()).cast("long"),
        }
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's top four SentencePiece segmentations, round-trip checking the best."""
    vocabulary = load_vocabulary(model_file or get_default_piece_model_path())
    return encode_texts(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back a per-page index."""
    archive_dir = f"{resolve_output_folder(spark, out_dir)}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return index_pages(read_warc(spark, archive_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document.

    Returns each document's total and removed word counts and a hash of the remaining text.
    """
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and spans of each document's secrets, treating its source as their owner.

    ``spans`` lists the full matches of the base detectors as kind:start:end, plus a ``live`` span
    for each value from any detector that looks real and is not widely duplicated.
    """
    base_kinds = [detector.kind for detector in DETECTORS if detector.base]

    def filter_findings(field: str, value: object) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: struct(
                finding["start"],
                array_position(lit([*base_kinds, "live"]), finding["kind"]).alias(
                    "rank"
                ),
                finding["end"],
                concat_ws(":", finding["kind"], finding["start"], finding["end"]).alias(
                    "span"
                ),
            ),
        )
        return array_join(array_distinct(sort_array(spans)["span"]), ",")

    base_findings = transform(
        filter_findings("base", True), lambda x: x.withField("start", x["match_start"])
    )
    live_findings = transform(
        filter_findings("verdict", "live"), lambda x: x.withField("kind", lit("live"))
    )
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(concat(base_findings, live_findings)).alias("spans"),
        *[
            size(array_distinct(filter_findings("verdict", verdict)["value_sha256"]))
            .cast("long")
            .alias(f"n_{verdict}_values")
            for verdict in ("live", "example")
        ],
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the replaced spans.

    The key is read from the session config ``spark.rampline.surrogates.secret``. If it is unset, a
    publicly known demo key is used with a warning, as anyone could then brute-force the originals.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    if key == DEMO_SURROGATE_KEY:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set; using a public key", stacklevel=2
        )
    return replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), key.encode()
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes for its language and source."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.withColumn("outliers", array_join("outliers", ","))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3)
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = build_index(read_corpus_table(spark, data_dir, "documents"))
    return search(index, read_corpus_table(spark, data_dir, "benchmark"))


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an n-gram model, holding out a fifth of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=5)
    model = fit_ngram_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences and each source's most distinctive terms, per language."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))
