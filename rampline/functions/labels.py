"""Helpers for label maps and names derived from them. Empty labels are treated as missing."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

_PLACEHOLDER_PATTERN = re.compile(r"\{\{\s*\.?(\w+)\s*\}\}")


def or_empty(text: Column | str) -> Column:
    """Return ``text``, or '' if it is null."""
    return coalesce(text, lit(""))


def fill_null_keys(*names: str) -> list[Column]:
    """Replace nulls with '' in the named columns so they can be used as join or grouping keys."""
    return [expr(f"coalesce(`{name}`, '') AS `{name}`") for name in names]


def label(name: str, labels: str = "labels") -> Column:
    """Return a label's value from the map column ``labels``, or '' if it is missing."""
    return or_empty(col(labels)[name])


def drop_empty_labels(labels: Column | str) -> Column:
    """Drop labels whose value is null or empty."""
    return map_filter(labels, lambda _, value: value != "")


def label_entries(labels: Column | str) -> Column:
    """Return non-empty labels as a sorted array, which unlike a map can be compared and joined."""
    return sort_array(map_entries(drop_empty_labels(labels)))


def label_set(labels: str) -> Column:
    """Serialize non-empty labels as ``name=value,...``, sorted by name, to identify a series."""
    format_pair_sql = (
        "pair -> if(pair.value != '', pair.key || '=' || pair.value, NULL)"
    )
    return expr(
        f"array_join(transform(sort_array(map_entries({labels})), {format_pair_sql}), ',')"
    )


def drop_labels(labels: Column | str, names: Iterable[str]) -> Column:
    """Drop the labels listed in ``names``."""
    return map_filter(labels, lambda name, _: ~name.isin(*names))


def merge_labels(base: Column | str, overrides: Column | str) -> Column:
    """Merge two label maps, with ``overrides`` taking precedence on duplicate keys."""
    base_only = map_filter(
        base, lambda name, _: ~array_contains(map_keys(overrides), name)
    )
    return map_concat(base_only, overrides)


def labels_from_pairs(pairs: Column) -> Column:
    """Build a map from an array of (key, value) structs, keeping the last value for each key."""
    reversed_keys = reverse(pairs.key)
    deduplicated_pairs = F.filter(
        pairs,
        lambda pair, i: array_position(reversed_keys, pair.key) == size(pairs) - i,
    )
    has_unique_keys = size(array_distinct(pairs.key)) == size(pairs)
    return map_from_entries(when(has_unique_keys, pairs).otherwise(deduplicated_pairs))


def label_join(
    labels: str, target: str, separator: str, sources: Iterable[str]
) -> Column:
    """Set label ``target`` to the joined values of ``sources``; an empty result removes it."""
    joined = concat_ws(separator, *[label(source, labels) for source in sources])
    return drop_empty_labels(merge_labels(labels, create_map(lit(target), joined)))


def sanitize_name(name: Column) -> Column:
    """Replace each character that is invalid in a label name with '_'."""
    return regexp_replace(name, "[^A-Za-z0-9_]", "_")


def sanitize_label_names(attributes: Column | str) -> Column:
    """Convert attributes to labels. If names collide, keep the last in code-point order."""
    pairs = transform(
        sort_array(map_entries(attributes)),
        lambda pair: struct(
            sanitize_name(pair.key).alias("key"), pair.value.alias("value")
        ),
    )
    return transform(array(pairs), labels_from_pairs)[0]


def fill_template(template: str, lookup: Callable[[str], Column] = label) -> Column:
    """Substitute ``{{name}}`` or ``{{ .name }}`` placeholders, as in legends and line formats."""
    parts = _PLACEHOLDER_PATTERN.split(template)
    return concat(
        *[
            or_empty(lookup(part)) if i % 2 else lit(part)
            for i, part in enumerate(parts)
        ]
    )


def _escape_part(part: Column | str) -> Column:
    return replace(replace(part, lit("\\"), lit("\\\\")), lit("|"), lit("\\|"))


def build_series_name(*parts: Column | str) -> Column:
    """Join ``parts`` with ' | ', escaping each part to prevent name collisions."""
    return concat_ws(" | ", *map(_escape_part, parts))


def build_series_name_from_array(parts: Column) -> Column:
    """Build a name like ``build_series_name`` from an array column; null input returns null."""
    return array_join(transform(parts, _escape_part), " | ")


def extract_deployment_name(pod: Column | str) -> Column:
    """Strip a pod name's two generated suffixes; return '' if it has fewer than two dashes."""
    return regexp_extract(pod, r"(?s)\A(.*)-[^-]*-[^-]*\z", 1)


def extract_label_value(name: str, label_set_col: str = "label_set") -> Column:
    """Extract a label's value, up to its first comma, from a ``label_set``; '' if missing."""
    return regexp_extract(label_set_col, f"(?:^|,){re.escape(name)}=([^,]*)", 1)
