"""Small synthetic corpora and shared helpers for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "_salt branch doc edits end found group hash ids item kind leader n names node page payload "
    "position reading row size start template tokens value word words"
).split()


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a three-partition DataFrame with ``CONFLICTING_COLUMNS``; omitted values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct tuple of the selected columns."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: object, n_words: int, syllables: str = "ka lo mi nu pe ra si tö vu zé"
) -> str:
    """Generate random text, lowercase by default. Different seeds share no long passages."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "en", "a"),
        (9002, "", None, None),
        (9003, " \t\r\n\x0b\x0c ", "en", None),
        (9004, "one", None, "a"),
        (9005, prose("long", 60_000), "en", "a"),
        (9006, "z" * 30_000, "en", "a"),
        (9007, "😀 ÀB ç d \x00 \x1f 中文 ▁x﻿", "en", "a"),
        *[(9008, prose("repeated", 70), "en", "a")] * 2,
        (9009, prose("reused", 70), "en", "a"),
        (9009, prose("id", 70), "en", "b"),
        (None, prose("nameless", 70), "en", "a"),
        (None, None, None, None),
    ]
