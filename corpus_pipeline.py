"""Five-stage pipeline from raw documents to token ids; each stage reads the previous one's output.

A stage takes (spark, docs, sf_dir), where sf_dir is the directory of corpus tables. All stages
except the last preserve their input columns. Empty input produces empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rampline.llm.corpus import read_corpus_table
from rampline.llm.decontamination import drop_contaminated
from rampline.llm.language import fit_language_model, filter_identified_docs
from rampline.llm.pieces import encode_texts, load_vocabulary
from rampline.llm.queries import get_default_piece_model_path
from rampline.llm.secret_scan import redact_secrets
from rampline.llm.simhash import drop_near_duplicates
from rampline.llm.stages import run_stages


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one corpus language.

    The model is fitted on the ``lang`` column, and null ``lang`` values are imputed. Duplicate
    rows are either all kept or all dropped.
    """
    return filter_identified_docs(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest doc_id per cluster.

    Null and blank texts form a single cluster. Identical rows also share a cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and blank texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials, leaving code, hashes and widely copied examples intact.

    No rows are dropped, null and blank texts are unchanged, and ``n_chars`` is updated to match.
    """
    return redact_secrets(docs, only_live=True)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the best segmentations and the model's token ids for each row, including duplicates.

    Null or empty text yields no ids. Encoding a long text uses about 50 times its size in memory.
    """
    return encode_texts(docs, load_vocabulary(get_default_piece_model_path()))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, writing each stage's table under ``out_dir``.

    Rerunning with the same directories resumes after the last completed stage.
    """
    # Fail fast if the model is missing, since it is not loaded until the last stage.
    get_default_piece_model_path().stat()
    return run_stages(spark, STAGES, sf_dir, out_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and encode a corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for one table per stage")
    options = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), options.tables, options.output)
