"""Build text templates: lowercase tokens with placeholders for numbers, names and units.

Punctuation is dropped. A name is up to three consecutive capitalized words that are not common
sentence starters. Each Han or kana character is a separate token.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
).split()
# Regular units are pluralized by appending "s"; the others list every form explicitly.
_REGULAR_UNITS = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre "
    "milligram gram kilogram ton tonne ounce pound lb milliliter liter millilitre litre cup pint "
    "quart gallon second minute hour day week month year cent dollar euro rupee degree watt volt "
    "joule newton calorie byte"
).split()
_OTHER_UNITS = (
    "mm cm m km inch inches foot feet ft mg g kg oz ml l ms sec min h hr mph kph kw kwh kb mb gb "
    "yen usd eur gbp percent celsius fahrenheit kelvin"
).split()
UNIT_WORDS = (*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS)
# Words that are capitalized only because they start a sentence.
SENTENCE_STARTERS = (
    "After All An And As At Before But By Calculate Can Compute Determine Did Do Does During Each "
    "Every Find For From Given He Her His How If In Is It Its Let Now Of On She Since So Solve "
    "Suppose That The Their Then There These They This To We What When Where Which While Who Why "
    "With You"
).split()

_UNIT_SIGN = r"[\p{Sc}%°]"
_REST_OF_WORD = r"[a-z\p{L}\p{M}]*+"
_NON_NAME_WORDS = "|".join(
    [*SENTENCE_STARTERS, *(word.title() for word in NUMBER_WORDS)]
)
_NAME_WORD = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{_NON_NAME_WORDS})(?!\p{{L}})).{_REST_OF_WORD}"
)
_TOKEN = "|".join(
    [
        rf"[a-z]{_REST_OF_WORD}",
        rf"{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}",
        r"\p{Nd}++(?:[.,:/]\p{Nd}++){0,4}",
        _UNIT_SIGN,
        rf"(?=\p{{L}})(?:[\p{{IsHan}}\p{{IsHiragana}}\p{{IsKatakana}}]|.{_REST_OF_WORD})",
    ]
)


def tokenize(text: Column) -> Column:
    """Extract words, names, numbers and unit symbols from ``text`` without normalizing them."""
    # Consuming the leading space avoids a failed regex match before every word.
    return regexp_extract_all(text, lit(f" ?+({_TOKEN})"), 1)


def _normalize_token(token: Column) -> Column:
    lowercased = lower(token)
    # Fast path: most tokens match the first condition, which needs no regex.
    is_plain_word = token.between("a", "{") & ~token.isin(*NUMBER_WORDS, *UNIT_WORDS)
    return (
        when(is_plain_word, lowercased)
        .when(token.rlike(rf"^{_NAME_WORD}"), NAME)
        .when(token.rlike(r"^\p{Nd}") | lowercased.isin(*NUMBER_WORDS), NUMBER)
        .when(token.rlike(f"^{_UNIT_SIGN}") | lowercased.isin(*UNIT_WORDS), UNIT)
        .otherwise(lowercased)
    )


def build_template(tokens: Column) -> Column:
    """Lowercase each token from ``tokenize`` or replace it with its placeholder."""
    return transform(tokens, _normalize_token)


def normalize_slot_value(token: Column, placeholder: Column) -> Column:
    """Lowercase a slot value and strip the plural "s" from units."""
    lowercased = lower(token)
    return when(
        placeholder == UNIT, regexp_replace(lowercased, "(?<=..)s$", "")
    ).otherwise(lowercased)
