"""Run the stages of a corpus pipeline, checkpointing each stage's output to a table."""

import hashlib
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rampline.llm.corpus import read_corpus_table
from rampline.scratch import hadoop_path, resolve_output_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "benchmark")


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def _get_table_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Return a fingerprint that changes when a table's files are added, removed or rewritten."""
    if not _path_exists(spark, path):
        return ()
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_hash_expr = "xxhash64(path, length, modificationTime)"
    return tuple(files.selectExpr("count(*)", f"bit_xor({file_hash_expr})").first())


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Run ``stages`` on the documents in ``data_dir`` and return the final stage's output.

    Each result is written to ``<out_dir>/<number>_<name>.parquet`` and read back for the next
    stage, so losing an executor only recomputes work within one stage. An interrupted run resumes
    by skipping stages that completed on the same input files. Tables are never overwritten: if the
    existing one is incomplete or was built from different input, the stage writes
    ``<number>_<name>.2.parquet`` alongside it.
    """
    input_paths = (
        [f"{data_dir}/{name}.parquet" for name in _INPUT_TABLES] if out_dir else []
    )
    lineage = [_get_table_fingerprint(spark, path) for path in input_paths]
    out_dir = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(stages, start=1):
        marker = f"_finished_{hashlib.sha256(repr(lineage).encode()).hexdigest()}"
        paths = (
            f"{out_dir}/{number}_{name}{f'.{n}' * (n > 1)}.parquet" for n in count(1)
        )
        path = next(
            p
            for p in paths
            if _path_exists(spark, f"{p}/{marker}") or not _path_exists(spark, p)
        )
        if not _path_exists(spark, path):
            stage(spark, docs, data_dir).write.parquet(path)
            fs, marker_path = hadoop_path(spark, f"{path}/{marker}")
            fs.createNewFile(marker_path)
        docs = spark.read.parquet(path)
        lineage = [*lineage, path]
    return docs
