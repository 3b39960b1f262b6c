"""Detect benchmark items in documents, verbatim or with different numbers, names and units.

Documents and items are converted to templates, whose token windows are joined on their hashes.
Windows that match at the same offset form an *alignment*, and alignments that continue the item
across insertions or deletions form a *chain*. A chain counts if its slots are consistent:
a value that the item repeats is replaced by the same value each time, and different names or units
stay different. So "Ann gives Bob 3 pens, then Ann" matches "Eva gives Joe 8 pens, then Eva", but
not "..., then Joe", which asks something else. Verbatim windows always count.

Case changes can cause names to be missed or falsely detected, so every text is also matched in
lowercase, without placeholders. No Python runs on executors.

Documents are tokenized once, regardless of benchmark size. Equal windows also share all their
*seeds* (token 4-grams). Probing a bounded-size bitmap with one seed for several windows therefore
prunes most of a document's windows with no false negatives. The remaining windows are joined to the
benchmark with a broadcast join if its measured size allows, and with a salted join otherwise.

A preamble shared by many items would join every document containing it to all of those items. To
limit this fan-out, an item's most common windows are flagged (the ``follows`` column), as long as
together they stay below the coverage threshold. Flagged windows are matched only against documents
that already match one of the item's other windows.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rampline.llm.corpus import doc_key, join_findings, sanitize_text
from rampline.llm.templates import (
    NUMBER,
    PLACEHOLDERS,
    normalize_slot_value,
    build_template,
    tokenize,
)
from rampline.operators.skew import lookup
from rampline.scratch import materialize_to_table

_ROW_BYTES = 512
_SEED_TOKENS = 4
# The seed bitmap has at most 2^20 64-bit words.
_WORD_BITS = 20


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``enough_tokens`` of the item's tokens, or the
    fraction ``enough_share`` of them. An item shorter than ``window`` is a single window, and one
    shorter than ``min_fixed_tokens`` is skipped. A window with fewer fixed tokens than that, such as
    a row of numbers, is too generic as a template and must match verbatim. The benchmark's windows
    are broadcast only if they fit in ``broadcast_bytes``.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.7
    min_fixed_tokens: int = 4
    broadcast_bytes: int = 128 * 2**20


def _tokenize_case_variants(texts: DataFrame, key: str) -> DataFrame:
    """Return key, reading, tokens and template for each text's original and lowercase variants."""
    tokens = col("tokens")
    case_variants = array(tokens, split(lower(concat_ws(" ", tokens)), " "))
    template = when(col("reading") == 0, build_template(tokens)).otherwise(tokens)
    return (
        texts.select(key, tokenize(col("text")).alias("tokens"))
        .select(key, posexplode(case_variants).alias("reading", "tokens"))
        .withColumn("template", template)
    )


def _seed_stride() -> Column:
    """Return the number of seeds in a window of ``width`` tokens, which is also the probe stride."""
    return greatest(col("width") - _SEED_TOKENS + 1, lit(1))


def _hash_seed_at(start: Column) -> Column:
    seed = F.slice("template", start, least("width", lit(_SEED_TOKENS)))
    return xxhash64("reading", "width", seed)


def _extract_windows(window_positions: DataFrame, key: str) -> DataFrame:
    """Extract the window given by each row's ``start`` and ``width``, and hash its template."""
    return window_positions.select(
        key,
        "reading",
        "start",
        "width",
        size("tokens").alias("n_tokens"),
        F.slice("tokens", "start", "width").alias("tokens"),
        F.slice("template", "start", "width").alias("template"),
        xxhash64("reading", F.slice("template", "start", "width")).alias("hash"),
    )


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    item = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    items = benchmark.select(item, sanitize_text().alias("text")).distinct()
    n_tokens = size("tokens")
    window_positions = (
        _tokenize_case_variants(items, "item")
        .where(n_tokens >= rules.min_fixed_tokens)
        .withColumn("width", least(n_tokens, lit(rules.window)))
        .withColumn("start", explode(sequence(lit(1), n_tokens - col("width") + 1)))
    )
    fixed_tokens = F.filter("template", lambda token: ~token.isin(*PLACEHOLDERS))
    return _extract_windows(window_positions, "item").select(
        "hash",
        "item",
        "template",
        transform(sequence(lit(1), _seed_stride()), _hash_seed_at).alias("seeds"),
        col("reading").alias("item_reading"),
        col("n_tokens").alias("item_size"),
        col("start").alias("item_start"),
        col("tokens").alias("item_tokens"),
        (size(fixed_tokens) >= rules.min_fixed_tokens).alias("distinctive"),
    )


def _covered_positions() -> Column:
    """Return the item token positions covered by a window."""
    return sequence("item_start", col("item_start") + size("template") - 1)


def _coverage_threshold(rules: MatchRules) -> Column:
    return least(lit(rules.enough_tokens), rules.enough_share * col("item_size"))


def _flag_common_windows(index: DataFrame, rules: MatchRules) -> DataFrame:
    """Add ``follows``, flagging the most common windows until coverage would reach the threshold."""
    shared_hashes = (
        index.groupBy("hash").agg(count("*").alias("sharers")).where("sharers > 1")
    )
    # More than enough_tokens windows always meet the threshold, so the frame can be bounded there.
    frequency_window = (
        Window.partitionBy("item", "item_reading")
        .orderBy(desc_nulls_last("sharers"), "item_start")
        .rowsBetween(-rules.enough_tokens, 0)
    )
    coverage = size(
        array_distinct(
            flatten(collect_list(_covered_positions()).over(frequency_window))
        )
    )
    is_common = col("sharers").isNotNull() & (coverage < _coverage_threshold(rules))
    return (
        lookup(index, shared_hashes, ["hash"], "item")
        .withColumn("follows", is_common)
        .drop("sharers")
    )


def _seed_word_index() -> Column:
    return shiftrightunsigned("seed", 64 - _WORD_BITS)


def _seed_bit_mask() -> Column:
    return expr("shiftleft(1L, int(seed & 63))")


def _find_candidate_windows(
    docs: DataFrame, index: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each document window that could match a window in ``index`` exactly once.

    Documents are probed every ``_seed_stride`` tokens, so each window contains exactly one probe.
    """
    bitmap = (
        index.select(explode("seeds").alias("seed"))
        .groupBy(_seed_word_index().alias("word"))
        .agg(bit_or(_seed_bit_mask()).alias("bits"))
    )
    is_set = (_seed_word_index() == col("word")) & (
        col("bits").bitwiseAND(_seed_bit_mask()) != 0
    )
    n_tokens = size("tokens")
    probe = col("probe")
    stride = _seed_stride()
    last_start = n_tokens - col("width") + 1
    probes = when(last_start >= 1, sequence(stride, last_start + stride - 1, stride))
    window_positions = (
        _tokenize_case_variants(
            docs.select(doc_key(), sanitize_text().alias("text")), "doc"
        )
        .withColumn("width", explode(lit(widths)))
        .withColumn("probe", explode(probes))
        .withColumn("seed", _hash_seed_at(probe))
        .join(broadcast(bitmap), is_set, "left_semi")
        .withColumn(
            "start", explode(sequence(probe - stride + 1, least(probe, last_start)))
        )
    )
    return _extract_windows(window_positions, "doc").select(
        "hash", "doc", "reading", "start", "tokens"
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return matching windows, excluding (doc, item) pairs that match only on common windows."""
    index = materialize_to_table(
        _flag_common_windows(
            materialize_to_table(_build_item_windows(benchmark, rules)), rules
        )
    )
    index_bytes, widths, has_common_windows = index.agg(
        F.sum(_ROW_BYTES + 2 * octet_length(concat_ws("", "item_tokens"))),
        collect_set(size("template")),
        bool_or("follows"),
    ).first()
    windows = materialize_to_table(
        _find_candidate_windows(docs, index, sorted(widths) or [rules.window])
    )
    is_verbatim = lower(concat_ws(" ", "tokens")) == lower(
        concat_ws(" ", "item_tokens")
    )

    def join_index(df: DataFrame, join_key: str, is_common: bool) -> DataFrame:
        index_subset = index.where(col("follows") == is_common).drop(
            "seeds", "follows", "item_reading"
        )
        if (index_bytes or 0) <= rules.broadcast_bytes:
            return df.join(broadcast(index_subset), join_key)
        return lookup(df, index_subset, [join_key], spread_by="doc").where(
            "item_start IS NOT NULL"
        )

    def filter_valid_matches(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("verbatim", is_verbatim).where(
            "distinctive OR verbatim"
        )

    primary_matches = filter_valid_matches(join_index(windows, "hash", is_common=False))
    if not has_common_windows:
        return primary_matches
    common_windows = join_index(
        materialize_to_table(primary_matches.select("doc", "item").distinct()),
        "item",
        is_common=True,
    )
    return primary_matches.unionByName(
        filter_valid_matches(common_windows.join(windows.distinct(), ["doc", "hash"]))
    )


def _extract_slots() -> Column:
    """Return a matched window's slots: kind, item value (``old``) and document value (``new``)."""
    slots = F.filter(
        arrays_zip("template", "item_tokens", "tokens"),
        lambda token: token["template"].isin(*PLACEHOLDERS),
    )
    return transform(
        slots,
        lambda slot: struct(
            slot["template"].alias("kind"),
            normalize_slot_value(slot["item_tokens"], slot["template"]).alias("old"),
            normalize_slot_value(slot["tokens"], slot["template"]).alias("new"),
        ),
    )


def _are_slots_consistent(slots: Column) -> Column:
    """Check that distinct slots map old to new values one-to-one; numbers may map many-to-one."""

    def is_unique_by(field: str, slot_array: Column) -> Column:
        values = transform(slot_array, lambda slot: concat(slot["kind"], slot[field]))
        return size(array_distinct(values)) == size(slot_array)

    non_numeric_slots = F.filter(slots, lambda slot: slot["kind"] != NUMBER)
    return is_unique_by("old", slots) & is_unique_by("new", non_numeric_slots)


def _merged(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _chain_alignments(alignments: DataFrame) -> DataFrame:
    """Merge each alignment with the previous one if it advances in both the document and the item."""
    group_keys = ["doc", "item", "reading", "item_size"]
    array_cols = ("slots", "covered", "verbatim")
    first = array_min("covered")
    last = array_max("covered")
    offset = col("offset")
    doc_order = Window.partitionBy(*group_keys).orderBy(first + offset, offset)
    is_increasing = [
        position > lag(position).over(doc_order)
        for position in (first, last, last + offset)
    ]
    return (
        alignments.withColumn("begins", ~reduce(and_, is_increasing).eqNullSafe(True))
        .withColumn("chain", count_if("begins").over(doc_order))
        .groupBy(*group_keys, "chain")
        .agg(*[_merged(col(name)).alias(name) for name in array_cols])
    )


def _find_matched_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the ``matched`` token count and slot substitution flag (``refilled``) per (doc, item).

    The case variant with more matched tokens is used; ties go to the one without placeholders.
    """
    covered = _covered_positions()
    # An alignment has no more distinct windows than its item, regardless of duplicate rows.
    alignments = (
        _find_matching_windows(docs, benchmark, rules)
        .withColumn("offset", col("start") - col("item_start"))
        .groupBy("doc", "item", "reading", "item_size", "offset")
        .agg(
            _merged(_extract_slots()).alias("slots"),
            _merged(covered).alias("covered"),
            _merged(when(col("verbatim"), covered)).alias("verbatim"),
        )
    )
    is_consistent = _are_slots_consistent(col("slots"))
    has_substitutions = is_consistent & exists(
        "slots", lambda slot: slot["old"] != slot["new"]
    )
    matched_positions = when(is_consistent, col("covered")).otherwise(col("verbatim"))
    return (
        _chain_alignments(alignments)
        .groupBy("doc", "item", "reading", "item_size")
        .agg(
            size(_merged(matched_positions)).alias("matched"),
            bool_or(has_substitutions).alias("refilled"),
        )
        .where(col("matched") >= _coverage_threshold(rules))
        .groupBy("doc", "item")
        .agg(F.max(struct("matched", "reading", "refilled")).alias("best"))
        .select("doc", "item", "best.*")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return doc_id, contaminated, item_ids, matched_tokens and reparameterised per row of ``docs``.

    ``benchmark`` has item_id and text. matched_tokens is the highest matched token count of any one
    item, and reparameterised indicates whether an item matched with different slot values. Null and
    empty texts never match on either side. An item with a null id counts as contamination but is not
    listed. Duplicate items count once, duplicate documents are preserved, and empty input returns no
    rows. Each text is tokenized in a single task, however long it is. Other columns are ignored.
    """
    doc_matches = (
        _find_matched_items(docs, benchmark, rules)
        .groupBy("doc")
        .agg(
            sort_array(collect_set("item.item_id")).alias("item_ids"),
            F.max("matched").cast("long").alias("matched"),
            bool_or("refilled").alias("refilled"),
        )
    )
    return (
        docs.select(doc_key())
        .join(doc_matches, "doc", "left")
        .select(
            "doc.doc_id",
            col("matched").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("matched", lit(0)).alias("matched_tokens"),
            coalesce("refilled", lit(False)).alias("reparameterised"),
        )
    )


def unchecked_items(
    benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows of ``benchmark`` that are too short to check and therefore never match."""
    return benchmark.where(size(tokenize(sanitize_text())) < rules.min_fixed_tokens)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, preserving all columns."""
    contaminated = materialize_to_table(
        _find_matched_items(docs, benchmark, rules).select("doc").distinct()
    )
    return join_findings(docs, contaminated, "left_anti").select("row.*")
