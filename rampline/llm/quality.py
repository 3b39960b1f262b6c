"""Quality filters with adaptive thresholds per language and source. No Python runs on executors.

Signal distributions vary by group: German has long words, and source code has many symbols. Each
signal therefore gets a quantile sketch per language and source, and a document is rejected if it
falls far outside its group's interquartile range (IQR). Unlike a fixed percentile cutoff, this
drops nothing from a clean group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from rampline.llm.corpus import WORD_PATTERN, doc_key, let, safe_ratio, sanitize_text
from rampline.llm.sketches import build_sketches, estimate_quantiles
from rampline.operators.skew import lookup
from rampline.scratch import materialize_to_table

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``measure_texts`` counts, flagged when too high or, optionally, too low.

    ``min_spread`` is a lower bound on the IQR. Without it, a group in which most documents have no
    symbols would reject every document that contains one.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    low_is_bad: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.5, low_is_bad=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", min_spread=0.04),
    QualitySignal("non_letters", "n_non_letters", "word_chars", min_spread=0.07),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.12),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", min_spread=0.08),
)


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows in a sorted array of (words, start) structs."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["words"].isin(
            get(windows, i - 1)["words"], get(windows, i + 1)["words"]
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return let(
        sort_array(F.filter(windows, is_duplicate)["start"]), count_covered_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash pre-check skips the sort for most texts."""
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_windows)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        ),
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(sort_array(windows), _count_words_in_duplicate_windows))
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return doc, group (lang and source), the signals' input counts and base_failed per row."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    group = struct(
        *[col(name).cast("string").alias(name) for name in ("lang", "source")]
    )
    tokenized = docs.select(
        doc_key(), group.alias("group"), sanitize_text().alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_non_letters": length(regexp_replace(text, r"[a-z\s\p{L}\p{M}]+", "")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics = tokenized.select(
        "doc",
        "group",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _signal_value(signal: QualitySignal) -> Column:
    return safe_ratio(col(signal.part), col(signal.whole))


def build_signal_sketches(
    metrics: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per group and signal from the documents that pass the base rules."""
    values = metrics.where(~col("base_failed")).unpivot(
        "group",
        [_signal_value(signal).alias(signal.name) for signal in signals],
        "signal",
        "value",
    )
    return build_sketches(values, ["group", "signal"], "value")


def compute_group_quartiles(sketches: DataFrame, min_group_size: int) -> DataFrame:
    """Compute ``quartiles``, a map from signal name to q1 and q3, for each group.

    Groups with fewer than ``min_group_size`` documents fall back to their language's merged
    sketches, and then to the whole corpus if the language is also too small.
    """
    rollup_keys = array(
        col("group"),
        col("group").withField("source", lit("")),
        col("group").withField("source", lit("")).withField("lang", lit("")),
    )
    pooled = sketches.select("*", posexplode(rollup_keys).alias("level", "pool"))
    quartiles = struct("signal", struct("q1", "q3"))
    pool_quartiles = (
        estimate_quantiles(pooled, ["level", "pool", "signal"], q1=0.25, q3=0.75)
        .where((col("n") >= min_group_size) | (col("level") == 2))
        .groupBy("level", "pool")
        .agg(map_from_entries(collect_list(quartiles)).alias("quartiles"))
    )
    candidate_pools = pooled.select("group", "level", "pool").distinct()
    return (
        lookup(candidate_pools, pool_quartiles, ["level", "pool"], spread_by="group")
        .where(col("quartiles").isNotNull())
        .groupBy("group")
        .agg(min_by("quartiles", "level").alias("quartiles"))
    )


def _is_outlier(signal: QualitySignal, iqr_multiplier: float) -> Column:
    q1, q3 = (
        try_element_at("quartiles", lit(signal.name))[name] for name in ("q1", "q3")
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.min_spread))
    too_high = _signal_value(signal) > q3 + margin
    return (
        too_high | (_signal_value(signal) < q1 - margin)
        if signal.low_is_bad
        else too_high
    )


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 100,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Apply the base rules and per-group outlier checks to each document.

    Returns doc_id, the ``COUNT_COLUMNS``, base_failed, kept and outliers for each input row.
    The base rules reject texts with fewer than 20 words, including null and empty ones, and texts
    with over 30% of their words in repeated 8-word windows. ``outliers`` lists the signals more
    than ``iqr_multiplier`` IQRs outside their group's quartiles. A document is kept if it passes
    the base rules and has no outliers. A null lang or source is treated as a regular value,
    duplicate rows are counted separately, and empty input produces empty output.

    ``earlier_sketches`` is the stored ``build_signal_sketches`` output of other batches. It is
    merged in so that a new batch is evaluated against the whole corpus.
    Each text, however long, is processed by a single task that holds all of its words in memory.
    """
    metrics = materialize_to_table(measure_texts(docs))
    sketches = build_signal_sketches(metrics, signals)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    thresholds = compute_group_quartiles(materialize_to_table(sketches), min_group_size)
    outliers = array_compact(
        array(
            *[
                when(_is_outlier(signal, iqr_multiplier), signal.name)
                for signal in signals
            ]
        )
    )
    return lookup(metrics, thresholds, ["group"], spread_by="doc").select(
        "doc.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & (size(outliers) == 0)).alias("kept"),
        outliers.alias("outliers"),
    )
