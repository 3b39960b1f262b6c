"""Replace PII with realistic surrogates. No Python runs on executors.

Addresses and numbers are detected by regex, and names by the ``people`` module. Each word of a name
is replaced throughout its document, so "Mary Jones" and a later "Jones" stay consistent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    initcap,
    inline,
    length,
    lit,
    lower,
    mode,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from rampline.llm.corpus import doc_key, sanitize_text
from rampline.llm.names import STYLES, NameStyle
from rampline.llm.people import (
    CAPITALISED_PATTERN,
    NAME_WORD_PATTERN,
    extract_name_candidates,
    extract_name_words,
    with_word_boundaries,
)
from rampline.llm.spans import apply_edits, find_matches, add_match_offsets
from rampline.llm.surrogates import STREET_TYPES, assign_surrogates
from rampline.operators.skew import lookup
from rampline.scratch import materialize_to_table

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}"
# The first matching pattern determines the kind. Check digits are not validated, because a
# mistyped number can still identify its owner.
PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{M}\p{N}._%+-]++@(?:[\p{L}\p{M}\p{N}-]++\.){1,8}\p{L}{2,}+",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}|(?:{_HEXTET_PATTERN}:){{2,6}}(?::{_HEXTET_PATTERN}){{1,5}}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|0[1-9]\d{1,3}[ -]\d{3,4}[ -]\d{4}"
    r"|\+[1-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){7,12}(?!\.\d)",
    "street": rf"\d{{1,5}} (?:{CAPITALISED_PATTERN} ){{1,3}}(?:{'|'.join(STREET_TYPES)})",
}

_SEPARATOR_PATTERN = r"[^\dA-Z]"
_COUNTRY_CODE_PATTERN = r"^(?:0|\+[17]|1(?=(?:\D*\d){10}$)|\+\d{2,3}(?=\D)|\+\d{2})"
_NUMERIC_KINDS = ("iban", "card", "ssn", "phone")


def _find_mentions(
    docs: DataFrame, styles: Sequence[NameStyle]
) -> tuple[DataFrame, DataFrame]:
    """Return PII mentions (offsets, kind, canonical value) and name attributes (role, gender)."""
    texts = docs.select(doc_key(), sanitize_text().alias("text"))
    pii_pattern = "|".join(PATTERNS.values())
    without_names, with_names = (
        find_matches(col("text"), lit(with_word_boundaries(pattern)))
        for pattern in (pii_pattern, f"{pii_pattern}|{NAME_WORD_PATTERN}")
    )
    matches = when(size("runs") > 0, with_names).otherwise(without_names)
    with_candidates = texts.withColumn(
        "runs", extract_name_candidates(col("text"), styles)
    )
    scanned = materialize_to_table(
        with_candidates.select("doc", "runs", matches.alias("mentions"))
    )
    names = materialize_to_table(
        extract_name_words(
            scanned.select("doc", explode("runs").alias("run")), texts, styles
        )
    )
    mention = col("mention")
    kinds = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PATTERNS.items()
    ]
    number = when(
        col("kind") == "phone", regexp_replace(mention, _COUNTRY_CODE_PATTERN, "")
    )
    canonical_number = regexp_replace(number.otherwise(mention), _SEPARATOR_PATTERN, "")
    doc_names = names.selectExpr("doc", "value", "true AS is_name").distinct()
    mentions = (
        add_match_offsets(scanned.select("doc", inline("mentions")).distinct(), "doc")
        .withColumnRenamed("value", "mention")
        .withColumn("kind", coalesce(*kinds, lit("name")))
        .withColumn(
            "value",
            when(col("kind").isin(*_NUMERIC_KINDS), canonical_number).otherwise(
                lower(mention)
            ),
        )
        .join(doc_names, ["doc", "value"], "left")
        .where("kind != 'name' OR is_name")
    )
    return materialize_to_table(mentions), names.selectExpr(
        "'name' AS kind", "value", "role", "gender"
    )


def _preserve_format(mention: Column, surrogate: Column) -> Column:
    """Replace the mention's trailing digits and letters with the surrogate, keeping separators."""

    def replace_char(char: Column, i: Column) -> Column:
        suffix = substring(mention, i + 1, length(mention))
        offset_from_end = length(regexp_replace(suffix, _SEPARATOR_PATTERN, ""))
        keep_original = char.rlike(_SEPARATOR_PATTERN) | (
            offset_from_end > length(surrogate)
        )
        return when(keep_original, char).otherwise(
            substring(surrogate, -offset_from_end, 1)
        )

    return concat_ws("", transform(split(mention, ""), replace_char))


def _preserve_case(mention: Column, surrogate: Column) -> Column:
    def match_case(original: Column, char: Column) -> Column:
        return when(original != lower(original), upper(char)).otherwise(char)

    return concat_ws("", zip_with(split(mention, ""), split(surrogate, ""), match_case))


def _build_replacement() -> Column:
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")
    return (
        when(surrogate.startswith("["), surrogate)
        .when(kind.isin(*_NUMERIC_KINDS), _preserve_format(mention, surrogate))
        .when(kind != "name", _preserve_case(mention, surrogate))
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(initcap(surrogate))
    )


def replace_personal_data(
    docs: DataFrame, key: bytes, styles: Sequence[NameStyle] = STYLES
) -> DataFrame:
    """Replace the PII in each document with surrogates.

    Returns doc_id, the updated text, n_replaced, n_tagged and replaced for each input row.
    ``replaced`` lists each mention's kind, start, end and surrogate. Offsets are code points in the
    original text, end exclusive. Values map one-to-one to surrogates across the corpus, and each
    mention keeps its own case and formatting. No surrogate collides with a value detected in the
    corpus. Names keep their script and their most frequent gender and role, with ties broken
    alphabetically. ``n_tagged`` counts mentions that fell back to a keyed tag in brackets because
    their format had no unused values left.

    Texts without mentions, including null and empty ones, are unchanged. Runtime is linear in text
    length. Duplicate rows get identical results, and empty input produces empty output.
    """
    mentions, names = _find_mentions(docs, styles)
    entities = (
        mentions.select("kind", "value")
        .unionByName(names, allowMissingColumns=True)
        .groupBy("kind", "value")
        .agg(
            *[mode(name, deterministic=True).alias(name) for name in ("role", "gender")]
        )
    )
    surrogates = assign_surrogates(entities, key, styles)
    edits = lookup(mentions, surrogates, ["kind", "value"], spread_by="doc").select(
        "doc",
        "byte_start",
        "byte_end",
        "kind",
        "start",
        "end",
        _build_replacement().alias("replacement"),
    )
    replaced = transform(
        "edits",
        lambda edit: struct(
            *[edit[name].alias(name) for name in ("kind", "start", "end")],
            edit["replacement"].alias("surrogate"),
        ),
    )
    tagged = F.filter("edits", lambda edit: edit["replacement"].startswith("["))
    return apply_edits(docs.select("doc_id", "text"), edits).select(
        "row.*",
        size("edits").cast("long").alias("n_replaced"),
        size(tagged).cast("long").alias("n_tagged"),
        replaced.alias("replaced"),
    )
