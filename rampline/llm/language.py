"""Language identification: train on a corpus's own labels, then classify each text in full."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rampline.llm import gru
from rampline.llm.arrays import iter_block_slices
from rampline.llm.corpus import sanitize_text

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
SEGMENTS_PER_LANGUAGE = 4000
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its languages in class order. With no languages, ``network`` is None."""

    languages: tuple[str, ...]
    network: gru.ByteGru | None

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return lang_pred and score for UTF-8 texts. Empty texts are undetermined with score 0."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for rows in iter_block_slices(texts, _BLOCK_BYTES):
            block = {
                idx: text
                for idx, text in enumerate(texts[rows].to_pylist(), rows.start)
                if text
            }
            if block and self.network:
                probabilities = self.network.label_texts(list(block.values()))
                predictions[list(block)] = [
                    self.languages[class_idx]
                    for class_idx in probabilities.argmax(axis=1)
                ]
                scores[list(block)] = probabilities.max(axis=1).round(4)
        columns = [pa.array(predictions, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _sample_segments(
    docs: DataFrame, docs_per_language: int, n_segments: int, max_languages: int
) -> dict[str, list[bytes]]:
    """Sample about ``n_segments`` per language at random offsets in up to ``docs_per_language`` texts."""
    labelled_docs = docs.where(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string").alias("lang"),
        sanitize_text().cast("binary").alias("text"),
        pmod(xxhash64("doc_id", "text"), lit(2**53)).alias("draw"),
    )
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} different values; raise max_languages"
        )
    if not doc_counts:
        return {}
    doc_count = map_from_arrays(lit(list(doc_counts)), lit(list(doc_counts.values())))[
        col("lang")
    ]
    n_starts = greatest(length("text") - gru.SEGMENT_BYTES + 1, lit(1))

    def extract_segment(segment_id: Column) -> Column:
        start = pmod(xxhash64("draw", segment_id), n_starts).cast("int") + 1
        return substring("text", start, gru.SEGMENT_BYTES)

    segment_ids = sequence(
        lit(1), ceil(n_segments / least(doc_count, lit(docs_per_language)))
    )
    sample = (
        # Downsample to twice the sample size first so a large language cannot overload one task.
        labelled_docs.where(col("draw") < 2**53 * 2.0 * docs_per_language / doc_count)
        .withColumn("segments", transform(segment_ids, extract_segment))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("rank") <= docs_per_language)
        .select("lang", explode("segments"))
    )
    segments: dict[str, list[bytes]] = {}
    for lang, text in sorted({(lang, bytes(text)) for lang, text in sample.collect()}):
        segments.setdefault(lang, []).append(text)
    return segments


def fit_language_model(
    docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    segments_per_language: int = SEGMENTS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
    **train_kwargs,
) -> LanguageModel:
    """Train on the text and lang columns of ``docs``, passing ``train_kwargs`` to ``gru.train``.

    The sample is bounded: about ``segments_per_language`` training segments are drawn from the full
    texts of at most ``sample_per_language`` documents. Exceeding ``max_languages`` raises ValueError.
    Rows with a null lang or no letters are excluded, and segments are deduplicated. If no rows
    remain, the model has no languages. The default model size suits a handful of languages; for
    more, increase ``units`` and ``steps``.
    """
    segments = _sample_segments(
        docs, sample_per_language, segments_per_language, max_languages
    )
    network = gru.train(list(segments.values()), **train_kwargs) if segments else None
    return LanguageModel(tuple(segments), network)


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return model.identify(texts)

    # Mark the UDF nondeterministic so Spark does not rerun inference for a filter on its result.
    identify_udf = identify.asNondeterministic()
    return identify_udf(
        when(_has_letter(), sanitize_text()).otherwise("").cast("binary")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score for each row of ``docs``, based only on its full text.

    The score is the predicted language's probability averaged over all bytes; ties go to the first
    language in code-point order. A text that is null or has no letters is ``und`` with score 0, as
    is every text if the model has no languages. Duplicate rows are preserved, and empty input
    returns no rows. Each text is processed segment by segment in a single task, however long it is.
    Other columns are ignored.
    """
    return docs.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_identified_docs(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, filling a null lang with the prediction.

    Other columns are unchanged. A model with no languages cannot score texts, so it drops only
    those without letters.
    """
    if not model.languages:
        return docs.where(_has_letter())
    scored_docs = docs.select(
        struct("*").alias("row"), _predict_language(model).alias("found")
    )
    identified_docs = scored_docs.where(
        (col("found.score") > 0) & (col("found.score") >= min_score)
    )
    row_with_lang = col("row").withField(
        "lang", coalesce("row.lang", "found.lang_pred")
    )
    return identified_docs.select(row_with_lang.alias("row")).select("row.*")
