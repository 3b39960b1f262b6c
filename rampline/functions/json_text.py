"""Strict, type-aware JSON parsing built on ``from_json``.

On its own, ``from_json`` accepts trailing text, normalizes numbers (1.50 becomes 1.5) and cannot
distinguish the string "7" from the number 7. ``parse_json`` therefore first encodes each scalar as
a type-tagged string: "abc" becomes ":abc" and 1.50 becomes "1.50:". Each leaf of the result is a
*node*: a tagged scalar, or the JSON text of a nested object or array. Decode nodes with
``string_of`` and the ``as_*`` functions.

Spark's parser enforces limits to guard against malicious input. A document nested about 1,000
levels deep, or with a key over 50,000 characters, is treated as malformed even if it is valid JSON.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

OBJECT_SCHEMA = "map<string,string>"
ARRAY_SCHEMA = "array<string>"

# Atomic groups and possessive quantifiers never backtrack, so long input cannot overflow the stack.
_STRING_BODY_PATTERN = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_LITERAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false"
_BETWEEN_SCALARS_PATTERN = rf'(?:[\s{{}}\[\],]++|null|"{_STRING_BODY_PATTERN}"\s*+:)*+'
_NEXT_SCALAR_PATTERN = rf'\G({_BETWEEN_SCALARS_PATTERN})(?:"({_STRING_BODY_PATTERN})"|({_LITERAL_PATTERN})(?!\s*:))'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json(text: Column | str, schema: str = OBJECT_SCHEMA) -> Column:
    """Parse ``text`` as ``schema``, whose leaves must be strings; return null on any mismatch."""
    # The sentinel is parsed as the second of two keys only if exactly one JSON value precedes it.
    sentinel = xxhash64(text).cast("string")
    tagged_json = regexp_replace(text, _NEXT_SCALAR_PATTERN, '$1"$3:$2"')
    envelope = concat(
        lit('{"sealed":{"doc":'), tagged_json, lit(',"'), sentinel, lit('":null}}')
    )
    parsed = from_json(
        envelope, f"sealed map<string,{schema}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def unwrap_envelope(result: Column) -> Column:
        has_expected_keys = map_keys(result.sealed) == array(lit("doc"), sentinel)
        return when(result.corrupt.isNull() & has_expected_keys, result.sealed["doc"])

    return transform(array(parsed), unwrap_envelope)[0]


def is_scalar(node: Column) -> Column:
    """Return whether a node is a string, number or boolean."""
    return node.startswith(":") | node.endswith(":")


def string_of(node: Column) -> Column:
    """Return the decoded value of a string node, or null for any other node."""
    return when(node.startswith(":"), substr(node, lit(2)))


def as_literal(node: Column) -> Column:
    """Return the original text of a number or boolean node, or null for any other node."""
    return when(
        node.endswith(":") & ~node.startswith(":"), substring_index(node, ":", 1)
    )


def as_scalar(node: Column) -> Column:
    """Return a string, number or boolean node as text, or null for nulls, objects and arrays."""
    return string_of(node).when(node.endswith(":"), substring_index(node, ":", 1))


def as_object(node: Column) -> Column:
    """Parse an object node into a map of nodes; return null for any other node."""
    return when(node.startswith("{"), from_json(node, OBJECT_SCHEMA))


def as_array(node: Column, element_type: str = "string") -> Column:
    """Parse a node as an array of ``element_type`` with nodes as leaves; null if not an array."""
    return when(node.startswith("["), from_json(node, f"array<{element_type}>"))


def to_json_text(node: Column) -> Column:
    """Convert a node back to plain JSON text for display; a top-level string is left unquoted."""
    tagged_pattern = (
        rf'\G({_BETWEEN_SCALARS_PATTERN})(?:("):({_STRING_BODY_PATTERN}")|"([^":]++):")'
    )
    return coalesce(
        as_scalar(node), regexp_replace(node, tagged_pattern, "$1$2$3$4"), lit("null")
    )
