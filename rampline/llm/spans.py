"""Compute regex match offsets and apply offset-based edits using only built-in Spark functions.

Spark's regex functions return the matched text but not its offsets. Splitting on the same pattern
gives the gaps between matches, and a running sum of gap and match lengths gives the offsets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from rampline.llm.corpus import join_findings, let, sanitize_text


def find_matches(text: Column, pattern: Column, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as an array of structs.

    Each struct holds ``value`` and the fields required by ``add_match_offsets``. The value is the
    given capture group, which must extend to the end of the match.
    """

    def build_match_struct(value: Column, stride: Column) -> Column:
        return struct(
            value.alias("value"),
            length(value).alias("chars"),
            octet_length(value).alias("bytes"),
            length(stride).alias("stride_chars"),
            octet_length(stride).alias("stride_bytes"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(gaps, matches, lambda gap, match: concat(gap, match))
        values = regexp_extract_all(text, pattern, group) if group else matches
        match_structs = zip_with(values, strides, build_match_struct)
        indexed_matches = transform(
            match_structs,
            lambda match, i: match.withField("number", i).withField(
                "match_chars", length(matches[i])
            ),
        )
        return when(size(matches) > 0, indexed_matches).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), build_match_array)


def add_match_offsets(matches: DataFrame, *partition_cols: str) -> DataFrame:
    """Add code point and byte offsets to exploded ``find_matches`` results.

    start and end (code points) and byte_start and byte_end delimit the value; the full match
    begins at ``match_start``. End offsets are exclusive. ``partition_cols`` must identify a single
    search of a single text.
    """
    running_window = Window.partitionBy(*partition_cols).orderBy("number")
    return (
        matches.withColumn("end", F.sum("stride_chars").over(running_window))
        .withColumn("byte_end", F.sum("stride_bytes").over(running_window))
        .withColumn("start", col("end") - col("chars"))
        .withColumn("match_start", col("end") - col("match_chars"))
        .withColumn("byte_start", col("byte_end") - col("bytes"))
        .drop("number", "bytes", "match_chars", "stride_chars", "stride_bytes")
    )


def splice(text: Column, edits: Column) -> Column:
    """Apply sorted, disjoint (byte_start, byte_end, replacement) text edits in linear time."""

    def splice_bytes(data: Column) -> Column:
        def slice_after(edit: Column, stop: Column) -> Column:
            start = coalesce(edit["byte_end"], lit(0))
            return substring(data, start + 1, stop - start).cast("string")

        segments = transform(
            edits,
            lambda edit, i: concat(
                slice_after(get(edits, i - 1), edit["byte_start"]), edit["replacement"]
            ),
        )
        return concat_ws(
            "", segments, slice_after(try_element_at(edits, lit(-1)), length(data))
        )

    return let(text.cast("binary"), splice_bytes)


def apply_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct with edited text, plus its sorted ``edits``.

    ``edits`` has one row per edit: doc, byte_start, byte_end, replacement and any pass-through
    columns. Rows without edits are unchanged, even if their text is null. For edited rows,
    ``n_chars`` is recomputed if the column exists.
    """
    fields = [
        "byte_start",
        "byte_end",
        *edits.drop("doc", "byte_start", "byte_end").columns,
    ]
    sorted_edits = sort_array(collect_list(struct(*fields)))
    edits_by_doc = edits.groupBy("doc").agg(sorted_edits.alias("edits"))
    edited_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        edited_row = edited_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    has_edits = col("edits").isNotNull()
    return (
        join_findings(docs, edits_by_doc, "left")
        .withColumn(
            "text", when(has_edits, splice(sanitize_text("row.text"), col("edits")))
        )
        .select(
            when(has_edits, edited_row).otherwise(col("row")).alias("row"),
            coalesce("edits", array()).alias("edits"),
        )
    )
