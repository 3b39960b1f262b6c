"""Generate keyed, type- and format-preserving surrogates for PII, one-to-one across a corpus.

An entity consists of a kind and a canonical value: lowercase for names and addresses, and without
separators for numbers. Candidates are derived from the entity's HMAC, so a surrogate cannot be
linked to its original value without the key. Candidates are tried in rounds until every entity has
a unique surrogate.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from rampline.llm.corpus import let
from rampline.llm.names import FEMALE, MALE, NameStyle
from rampline.scratch import materialize_to_table

MAX_ROUNDS = 12
CANDIDATES_PER_RETRY = 4
# Street address suffixes.
STREET_TYPES = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street", "Terrace")

# Replacement alphabets by character class. The first matching class is used.
_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    r"\p{IsCyrillic}": "абвгдезиклмнопрстуф",
    r"\p{IsGreek}": "αβγδεηικλμνοπρτφχω",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסערשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजटडतदनपबमयरलवसह",
    r"\p{IsHangul}": "가나다라마바사아자하민서준지현우",
    r"\p{IsHiragana}": "あいかきさしたちなのはまみやゆり",
    r"\p{IsKatakana}": "アイカキサシタチナノハマミヤユリ",
    r"\p{IsHan}": "安白成东方高和金林明平山文新雨中",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_HEX_ALPHABETS = {r"\d": "0123456789", "[a-f]": "abcdef"}


def keyed_hash(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``message``.

    The padded key appears as a literal in the query plan, so treat plans as secret too.
    """
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def _build_case_when(cases: Sequence[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def _seeded_random_int(
    seed: Column, salt: Column | int, n_choices: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(salt)), lit(n_choices)).cast("int")


def _seeded_choice(seed: Column, salt: Column | int, options: Sequence[str]) -> Column:
    return get(
        split(lit(" ".join(options)), " "), _seeded_random_int(seed, salt, len(options))
    )


def _randomize_characters(
    value: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Replace digits and letters with random ones of the same class, preserving punctuation."""

    def replace_char(char: Column, i: Column) -> Column:
        cases = [
            (char.rlike(pattern), _seeded_choice(seed, i, alphabet))
            for pattern, alphabet in alphabets.items()
        ]
        return _build_case_when(cases).otherwise(char)

    return concat_ws("", transform(split(value, ""), replace_char))


def _fake_identifier(value: Column, seed: Column) -> Column:
    return _randomize_characters(value, seed, _HEX_ALPHABETS)


def _fake_email(value: Column, seed: Column) -> Column:
    """Generate an email address with the same top-level domain."""
    without_tld = regexp_replace(value, r"[^.]+$", "")
    return concat(
        _randomize_characters(without_tld, seed), substring_index(value, ".", -1)
    )


def _fake_street_address(value: Column, seed: Column) -> Column:
    """Generate an address with the same street type and no leading zero in the house number."""
    middle = regexp_replace(value, r"^\d|\S+$", "")
    first_digit = _seeded_choice(seed, -1, "123456789")
    return concat(
        first_digit,
        _randomize_characters(middle, seed),
        substring_index(value, " ", -1),
    )


def _fake_ipv4(value: Column, seed: Column) -> Column:
    """Generate an IPv4 address with the same number of digits in each octet."""

    def replace_octet(octet: Column, i: Column) -> Column:
        low, n_choices = (
            get(lit(by_width), length(octet) - 1) for by_width in octet_ranges
        )
        return (low + _seeded_random_int(seed, i, n_choices)).cast("string")

    octet_ranges = ([0, 10, 100], [10, 90, 156])
    return concat_ws(".", transform(split(value, r"\."), replace_octet))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term)


def _fake_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same leading network digit and the same Luhn validity."""

    def append_check_digit(body: Column) -> Column:
        checksum_diff = _luhn_sum(value) - _luhn_sum(concat(body, lit("0")))
        return concat(body, pmod(checksum_diff, lit(10)).cast("string"))

    middle = substring(value, 2, length(value) - 2)
    return let(
        concat(left(value, lit(1)), _fake_identifier(middle, seed)), append_check_digit
    )


def _fake_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(value, lit(2))

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        chars = split(concat(account, country, lit("00")), "")
        check_digits = 98 - aggregate(chars, lit(0), update_mod97)
        return concat(country, format_string("%02d", check_digits), account)

    account = lower(substring(value, 5, length(value)))
    return let(upper(_randomize_characters(account, seed)), build_iban)


def _make_name_generator(
    styles: Sequence[NameStyle],
) -> Callable[[Column, Column], Column]:
    """Build a generator that tries predefined names first, then increasingly long synthetic ones."""
    is_given_name = col("role") == "given"
    attempt = col("attempt")

    def generate_for_style(style: NameStyle, seed: Column) -> Column:
        def choose_by_role(given: str, family: str) -> Column:
            choices = (
                _seeded_choice(seed, 0, options.split()) for options in (given, family)
            )
            return when(is_given_name, next(choices)).otherwise(next(choices))

        syllables = transform(
            sequence(lit(1), (attempt / CANDIDATES_PER_RETRY).cast("int") + 1),
            lambda i: concat(
                _seeded_choice(seed, i, style.consonants),
                _seeded_choice(seed, -i, style.vowels),
            ),
        )
        synthetic_name = concat_ws(
            "", syllables, choose_by_role(style.given_endings, style.family_endings)
        )
        return when(
            attempt < 3, lower(choose_by_role(style.given, style.family))
        ).otherwise(synthetic_name)

    def generate(value: Column, seed: Column) -> Column:
        gender = coalesce("gender", _seeded_choice(seed, 1000, [FEMALE, MALE]))
        cases = [
            (
                value.rlike(rf"^\p{{Is{style.script}}}") & (gender == style.gender),
                generate_for_style(style, seed),
            )
            for style in styles
        ]
        return _build_case_when(cases).otherwise(_randomize_characters(value, seed))

    return generate


def _generate_candidate(styles: Sequence[NameStyle]) -> Column:
    generators = {
        "name": _make_name_generator(styles),
        "email": _fake_email,
        "street": _fake_street_address,
        "ipv4": _fake_ipv4,
        "card": _fake_card_number,
        "iban": _fake_iban,
    }
    value, seed = col("value"), col("seed")
    cases = [
        (col("kind") == kind, generate(value, seed))
        for kind, generate in generators.items()
    ]
    return _build_case_when(cases).otherwise(_fake_identifier(value, seed))


def assign_surrogates(
    entities: DataFrame,
    key: bytes,
    styles: Sequence[NameStyle],
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Map distinct entities (kind, value, role, gender) to (kind, value, surrogate) rows.

    A candidate is rejected if it collides with a real value in the corpus, or is assigned to
    another entity in the same or an earlier round. An entity with no available candidate in its
    format after ``max_rounds`` falls back to a keyed tag in brackets. The result is deterministic
    for the same entities and key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    candidate = _generate_candidate(styles)
    seed = keyed_hash(key, concat_ws("\n", "kind", "attempt", "value"))
    pending = entities = materialize_to_table(entities)
    # Reserve real values so they are never used as surrogates.
    reserved = entities.select("kind", col("value").alias("surrogate"))
    assignments: list[DataFrame] = []
    attempts = range(1)
    while len(assignments) < max_rounds and not pending.isEmpty():
        candidates = (
            pending.withColumn("attempt", explode(lit(list(attempts))))
            .withColumn("seed", seed)
            .withColumn("surrogate", candidate)
        )
        # Resolve collisions before joining, so a common candidate does not become a hot key.
        round_assignments = materialize_to_table(
            candidates.groupBy("kind", "surrogate")
            .agg(F.min(struct("attempt", "seed", "value")).alias("winner"))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", col("winner.value").alias("value"))
            .agg(min_by("surrogate", "winner.attempt").alias("surrogate"))
        )
        assignments.append(round_assignments)
        reserved = reserved.unionByName(round_assignments.drop("value"))
        pending = materialize_to_table(
            pending.join(round_assignments, ["kind", "value"], "left_anti")
        )
        attempts = range(attempts.stop, attempts.stop + CANDIDATES_PER_RETRY)
    tag = format_string("[%s:%s]", "kind", left(seed, lit(32)))
    unassigned = pending.withColumn("attempt", lit(-1))
    fallback_assignments = unassigned.select("kind", "value", tag.alias("surrogate"))
    return reduce(DataFrame.unionByName, assignments, fallback_assignments)
