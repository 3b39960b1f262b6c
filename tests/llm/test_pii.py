"""Every person, address and number here is made up for the test."""

import hmac
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit

from rampline.llm.names import FEMALE, MALE, STYLES
from rampline.llm.pii import replace_personal_data
from rampline.llm.surrogates import assign_surrogates, keyed_hash
from tests.llm.support import documents, edge_case_rows, prose, table

KEY = b"made up for the test"
TEXTS = {
    1: "😀 Write to Jo.Núñez7@mail.example.com or JO.NÚÑEZ7@MAIL.EXAMPLE.COM, иван@пример.рф.",
    2: "Call +1 (913) 555-0142 192.0.2.18, 913.555.0142 or +49 30 5550 1234; ssn 078-05-1120.",
    3: "Cards 4111 1111 1111 1111, 4111111111111111 and 9914969043960559 at 2001:db8::8a2e:7334",
    4: "Pay DE89 3704 0044 0532 0130 00 today.",
    5: "Mary Jones met Mr. Okafor and John Jones. Later JONES told Mary about Okafor.",
    6: "Анна Петрова и Иван Петров. Ελένη Δούκα.",
    7: "Dr. Mary Jones, jo.núñez7@mail.example.com",
    8: "Version 2.0.1, 1.2.3.4.5, 999.1.1.1 in 1999. Jones is a name. "
    "The Public License: 12:30:45.",
    10: "السيدة فاطمة الكيلاني و محمد النجار . قال النجار",
    11: "श्रीमती सुनीता चौहान और मोहन शर्मा। मोहनी ने राधामोहन और मोहन को देखा। רחל כהן",
    12: "ذهب محمد إلى السوق",
    13: "She left 4217 Old Mill Road for 9 Elm Street, and 4217 Old Mill Road is empty.",
}


@pytest.fixture(scope="module")
def rows(spark):
    docs = documents(
        spark,
        [*TEXTS.items(), (2, TEXTS[2]), (9, "é a@b.org " * 5000), *edge_case_rows()],
    )
    return replace_personal_data(docs, KEY).collect()


@pytest.fixture(scope="module")
def swaps(rows) -> dict[int, list[tuple[str, str, str]]]:
    """Map each doc_id to the (kind, original, surrogate) of its PII mentions."""
    return {
        row.doc_id: [
            (kind, TEXTS[row.doc_id][start:end], new)
            for kind, start, end, new in row.replaced
        ]
        for row in rows
        if row.doc_id in TEXTS
    }


def shape(value: str) -> str:
    char_classes = {
        r"\d": "9",
        r"\p{Cyrillic}": "я",
        r"\p{Lu}": "A",
        r"[\p{Ll}&&\p{Latin}]": "a",
    }
    for pattern, placeholder in char_classes.items():
        value = regex.sub(f"(?V1){pattern}", placeholder, value)
    return value


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_valid_name(name: str, script: str, gender: str, role: str) -> bool:
    style = next(
        style for style in STYLES if (style.script, style.gender) == (script, gender)
    )
    endings = tuple(getattr(style, f"{role}_endings").split())
    return name in getattr(style, role).split() or name.endswith(endings)


def test_replaces_pii_mentions_and_preserves_other_text(rows, swaps):
    assert {
        doc_id: [kind for kind, *_ in mentions] for doc_id, mentions in swaps.items()
    } == {
        1: ["email"] * 3,
        2: ["phone", "ipv4", "phone", "phone", "ssn"],
        3: ["card", "card", "card", "ipv6"],
        4: ["iban"],
        5: ["name"] * 8,
        6: ["name"] * 6,
        7: ["name", "name", "email"],
        8: [],
        10: ["name"] * 5,
        11: ["name"] * 7,
        12: [],
        13: ["street"] * 3,
    }
    for row in (row for row in rows if row.doc_id in TEXTS):
        text = TEXTS[row.doc_id]
        for mention in reversed(row.replaced):
            text = text[: mention.start] + mention.surrogate + text[mention.end :]
        assert row.text == text


def test_edge_case_rows_are_unchanged_and_duplicates_are_consistent(rows):
    edge_cases = Counter(
        (row.doc_id, row.text) for row in rows if row.doc_id not in (*TEXTS, 9)
    )
    assert edge_cases == Counter(row[:2] for row in edge_case_rows())
    first, second = (row for row in rows if row.doc_id == 2)
    assert first == second
    long_doc = next(row for row in rows if row.doc_id == 9)
    assert long_doc.text == f"é {long_doc.replaced[0].surrogate} " * 5000


def test_surrogates_preserve_format_script_and_checksum_validity(swaps):
    for kind, original, surrogate in (
        mention for n in (1, 2, 3, 4, 13) for mention in swaps[n]
    ):
        assert surrogate != original and shape(surrogate) == shape(original)
        if kind == "card":
            assert (
                passes_luhn(surrogate) == passes_luhn(original)
                and surrogate[0] == original[0]
            )
        if kind == "street":
            assert surrogate.split()[-1] == original.split()[-1] and surrogate[0] != "0"
        if kind == "ipv4":
            assert max(map(int, surrogate.split("."))) <= 255
    assert swaps[2][0][2].startswith("+1 (") and swaps[2][3][2].startswith("+49 ")
    iban = swaps[4][0][2].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_and_script(swaps):
    names = {
        original: surrogate
        for n in (5, 6, 10, 11)
        for _, original, surrogate in swaps[n]
    }
    assert is_valid_name(names["Mary"], "Latin", FEMALE, "given")
    assert is_valid_name(names["John"], "Latin", MALE, "given")
    assert is_valid_name(names["Okafor"], "Latin", MALE, "family")
    assert is_valid_name(names["Петрова"], "Cyrillic", FEMALE, "family")
    assert is_valid_name(names["Петров"], "Cyrillic", MALE, "family")
    assert is_valid_name(names["Ελένη"], "Greek", FEMALE, "given")
    assert is_valid_name(names["فاطمة"], "Arabic", FEMALE, "given")
    assert is_valid_name(names["الكيلاني"], "Arabic", FEMALE, "family")
    assert is_valid_name(names["मोहन"], "Devanagari", MALE, "given")
    assert is_valid_name(names["רחל"], "Hebrew", FEMALE, "given")
    assert names["JONES"] == names["Jones"].upper()


def test_surrogates_are_consistent_across_formats_and_documents(swaps):
    def normalize(value: str) -> str:
        return re.sub(r"^\+1|\W", "", value.lower())

    pairs = {
        (normalize(old), normalize(new))
        for mentions in swaps.values()
        for _, old, new in mentions
    }
    originals, surrogates = map(set, zip(*pairs))
    assert len(pairs) == len(originals) == len(surrogates)
    assert not originals & surrogates


def replaced_words(spark, texts: list[str]) -> list[list[str]]:
    results = sorted(
        replace_personal_data(documents(spark, list(enumerate(texts))), KEY).collect()
    )
    assert not any(row.n_tagged for row in results)
    return [
        [texts[row.doc_id][span.start : span.end] for span in row.replaced]
        for row in results
    ]


def test_detects_unlisted_names_and_ignores_common_words(spark):
    cases = {
        "Kevin Smith, Aisha Okafor and Wei Zhang": "Kevin Smith Aisha Okafor Wei Zhang",
        "Yesterday Nancy Brown met John F. Kessler.": "Nancy Brown John Kessler",
        "Mary O'Brien's friend Emma Smith-Watson": "Mary O'Brien Emma Smith Watson",
        "Mary Ann Jones, said J. R. Tolk to Piet van Dyk": "Mary Ann Jones Tolk Piet Dyk",
        "Thanks Peter The meeting is over. The end.": "Peter",
        "Quarterly Sales Report for Stanford University, under the Apache Way": "",
        "the brown quarterly sales report came yesterday, from kevin_smith": "",
    }
    *names, phone = replaced_words(spark, [*cases, "on 020 7946 0958"])
    assert dict(zip(cases, map(" ".join, names))) == cases
    assert phone == ["020 7946 0958"]


def test_replaces_exactly_the_injected_names_in_short_and_long_texts(spark):
    rng = random.Random(3)
    vocabulary = prose("vocabulary", 40).split()

    def make_text_with_names(n_people: int) -> tuple[str, list[str]]:
        sentences, injected_names = [], []
        for _ in range(n_people):
            name = prose(rng.random(), 2, "bra dor fen gil hak jun wes yor")
            given, family = name.title().split()
            first, *rest = rng.choices(vocabulary, k=9)
            mentions = rng.choice(
                [[given, family], [given, family, rng.choice(rest), family]]
            )
            pos = rng.randrange(8)
            sentences.append(
                " ".join([first.title(), *rest[:pos], *mentions, *rest[pos:]])
            )
            injected_names += [word for word in mentions if word.istitle()]
        return ". ".join(sentences), injected_names

    texts, injected_names = zip(*map(make_text_with_names, [*[3] * 100, 4000]))
    assert replaced_words(spark, texts) == list(injected_names)


def test_surrogates_are_unique_and_key_dependent_in_small_value_spaces(spark):
    values = [("ipv4", ".".join(f"{n:04d}")) for n in range(3000)]
    values += [("name", f"name{'x' * n}", "family") for n in range(200)]
    values += [("ssn", str(n)) for n in range(10)]
    schema = "kind string, value string, role string, gender string"
    entities = table(spark, schema, values).select("kind", "value", "role", "gender")

    def build_surrogate_map(key: bytes, n_partitions: int) -> dict:
        result_df = assign_surrogates(
            entities.repartition(n_partitions), key, STYLES, max_rounds=3
        )
        return {row.value: row.surrogate for row in result_df.collect()}

    surrogates = build_surrogate_map(KEY, 2)
    assert len({*surrogates, *surrogates.values()}) == 2 * len(values)
    assert all(surrogates[str(n)].startswith("[ssn:") for n in range(10))
    assert sum(surrogate.startswith("[") for surrogate in surrogates.values()) < 200
    assert build_surrogate_map(KEY, 5) == surrogates
    assert len(build_surrogate_map(b"another", 2).items() & surrogates.items()) < 20


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_keyed_hash_matches_hmac_sha256(spark, key):
    actual = spark.range(1).select(keyed_hash(key, lit("é"))).first()[0]
    assert actual == hmac.new(key, "é".encode(), "sha256").hexdigest()


def test_empty_input(spark):
    assert replace_personal_data(documents(spark, []), KEY).count() == 0
