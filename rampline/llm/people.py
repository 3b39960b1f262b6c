"""Distinguish person names from other capitalised words using corpus-wide statistics.

Any run of capitalised words, including initials and particles, is a candidate. A word is *common*
if its lowercase document frequency is at least half its document frequency in candidates. A
candidate is a person name if it starts with a title or greeting, or if, after any leading common
words, it has two or more words of which the first is not common and at most one other is.
Candidates that follow an article, contain a word such as "University", or merely repeat a word are
rejected.

Caseless scripts provide no such signal. In those, any word is accepted after a title, but only a
known family name is accepted after a given name. No Python runs on executors.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from rampline.llm.names import FEMALE, MALE, TITLES, NameStyle
from rampline.llm.templates import SENTENCE_STARTERS
from rampline.operators.frames import alias_columns
from rampline.operators.skew import lookup
from rampline.scratch import materialize_to_table

CAPITALISED_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
CASELESS_PATTERN = r"\p{Lo}[\p{Lo}\p{M}]++"
# Matches one word of a name, including all-caps words.
NAME_WORD_PATTERN = rf"(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{L}}\p{{M}}]++|{CASELESS_PATTERN}"

GREETINGS = "Dear Hello Hi Thanks".split()
ARTICLES = (
    "a an the das dem den der die ein eine el la las le les los un una une".split()
)
# Lower-case words within a name.
PARTICLES = "bin da de del der di van von".split()
# Words that mark a candidate as an organisation, location, creative work or weekday.
NON_PERSON_WORDS = (
    "Agency Airport Association Avenue Bank Boulevard Center Centre City College Committee Commons "
    "Company Corporation Council County Department Foundation Group Hospital Hotel Inc Institute "
    "Island Kingdom Licence License Ltd Museum Republic River Road School Society Software States "
    "Street University Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
).split()

# Each token gets a one-letter tag: Title, Greeting, Article, Initial, Particle, Name-like, Ordinary
# (common word), or X for a non-person word. The capture group matches the person name.
_PERSON_TAG_PATTERN = r"^(?:[TG]|O*)((?<=T).+|(?<=G)N$|(?=.*N)[IN][IPN]*(?:N|O[IPN]*))$"

# Number of hash buckets for candidate words, which bounds the size of the broadcast.
_HASH_CELLS = 2**20


def with_word_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that a match cannot start or end inside a word or number."""
    # Indic vowel signs are Unicode marks, but must be treated as part of the word.
    left_boundary = r"(?<![\p{L}\p{N}])(?!(?=\p{Lo})(?<=\p{M}))"
    return rf"{left_boundary}(?:{pattern})(?![\p{{L}}\p{{N}}]|[\p{{M}}&&\P{{IsInherited}}])"


def _build_alternation(words: Iterable[str], cased: bool = True) -> str:
    matching_words = {word for word in words if (word.lower() != word.upper()) == cased}
    return f"(?:{'|'.join(map(re.escape, sorted(matching_words))) or '(?!)'})"


def _get_name_genders(styles: Sequence[NameStyle], role: str) -> dict[str, str]:
    return {
        name: style.gender for style in styles for name in getattr(style, role).split()
    }


def extract_name_candidates(text: Column, styles: Sequence[NameStyle]) -> Column:
    """Extract distinct name candidates, each with any leading title, greeting or article."""
    articles = [*ARTICLES, *map(str.title, ARTICLES)]
    stop_words = _build_alternation(
        [*SENTENCE_STARTERS, *GREETINGS, *TITLES, *articles]
    )
    part = rf"(?:\p{{Lu}}['’])?{CAPITALISED_PATTERN}"
    word = rf"(?!{stop_words}(?!\p{{L}})){part}(?:-{part}){{0,2}}"
    initials = r"(?:\p{Lu}\. ){1,3}"
    particles = rf"(?:{_build_alternation(PARTICLES)} ){{1,2}}"
    next_word = rf"(?: (?:{initials}|{particles})?{word})"
    salutation = rf"(?:{_build_alternation(TITLES)}\.?|{_build_alternation(GREETINGS)}) (?:{initials})?"
    mid_sentence_initials = rf"(?<=\p{{Ll}} ){initials}"
    # The lookaheads reject most words before the long alternations are evaluated.
    cased_pattern = (
        rf"(?=\p{{Lu}}|\p{{Ll}}{{1,4}} \p{{Lu}})"
        rf"(?:(?:{salutation}|{mid_sentence_initials}){word}{next_word}{{0,7}}"
        rf"|(?:{_build_alternation(articles)} )?{word}{next_word}{{1,7}})"
    )
    given, family = (
        _build_alternation(_get_name_genders(styles, role), cased=False)
        for role in ("given", "family")
    )
    caseless_pattern = (
        rf"(?=\p{{Lo}})(?:{_build_alternation(TITLES, cased=False)} (?:{given} )?{CASELESS_PATTERN}"
        rf"|(?:{given} ){{1,2}}{family})"
    )
    pattern = with_word_boundaries(f"{cased_pattern}|{caseless_pattern}")
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))


def _find_common_words(words_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return (word, is_ordinary) for common words, given candidate document counts in ``docs``."""
    bucket = pmod(xxhash64("word"), lit(_HASH_CELLS)).alias("cell")
    lowercase_words = regexp_extract_all(
        "text", lit(r"(?<!\S)\p{Ll}++(?=[,.;:!?]?(?!\S))"), 0
    )
    lowercase_df = (
        texts_df.select(explode(array_distinct(lowercase_words)).alias("word"))
        .select("word", bucket, lit(1).alias("lower_docs"))
        .join(broadcast(words_df.select(bucket).distinct()), "cell", "left_semi")
    )
    return (
        lowercase_df.unionByName(
            words_df.select("word", "docs"), allowMissingColumns=True
        )
        .groupBy("word")
        .agg((2 * count("lower_docs") >= F.sum("docs")).alias("is_ordinary"))
        .where("is_ordinary")
    )


def _tag_token(styles: Sequence[NameStyle]) -> Column:
    token, is_first = col("token"), col("at") == 0
    known_names = [
        *_get_name_genders(styles, "given"),
        *_get_name_genders(styles, "family"),
    ]
    return (
        when(is_first & token.isin(*TITLES), "T")
        .when(is_first & token.isin(*GREETINGS), "G")
        .when(is_first & col("word").isin(*ARTICLES) & ~col("run").rlike(r"^.\."), "A")
        .when(token.isin(*PARTICLES), "P")
        .when(length(token) == 1, "I")
        .when(token.isin(*NON_PERSON_WORDS), "X")
        .when(col("is_ordinary") & ~token.isin(*known_names), "O")
        .otherwise("N")
    )


def _parse_person_names(
    candidates_df: DataFrame, texts_df: DataFrame, styles: Sequence[NameStyle]
) -> DataFrame:
    """Return the name ``parts`` and any implied gender for each candidate that is a person name."""
    words_df = materialize_to_table(
        candidates_df.groupBy("run")
        .agg(count("*").alias("docs"))
        .select("*", posexplode(split("run", r"\.? ")).alias("at", "token"))
        .withColumn("word", lower("token"))
    )
    has_no_repeat = (
        "size(array_distinct(tokens.token)) = size(tokens) OR run RLIKE '[.]'"
    )
    tagged_df = (
        lookup(
            words_df, _find_common_words(words_df, texts_df), ["word"], spread_by="run"
        )
        .withColumn("letter", _tag_token(styles))
        .groupBy("run")
        .agg(sort_array(collect_list(struct("at", "token", "letter"))).alias("tokens"))
        .withColumn(
            "n",
            length(
                regexp_extract(concat_ws("", "tokens.letter"), _PERSON_TAG_PATTERN, 1)
            ),
        )
        .where(f"n > 0 AND (tokens[0].letter = 'T' OR {has_no_repeat})")
    )

    def implies_gender(gender: str) -> Column:
        indicators = [
            word
            for word, implied in (TITLES | _get_name_genders(styles, "given")).items()
            if implied == gender
        ]
        return arrays_overlap("tokens.token", split(lit(" ".join(indicators)), " "))

    role_expr = "if(one.at = size(tokens) - 1 AND (n > 1 OR tokens[0].letter = 'T'), 'family', 'given')"
    name_tokens_expr = (
        "filter(slice(tokens, -n, n), one -> one.letter NOT IN ('I', 'P'))"
    )
    return tagged_df.select(
        "run",
        expr(
            f"transform({name_tokens_expr}, one -> struct(one.token AS token, {role_expr} AS role)) AS parts"
        ),
        *alias_columns(
            gender=when(implies_gender(FEMALE), FEMALE).when(implies_gender(MALE), MALE)
        ),
    )


def extract_name_words(
    candidates_df: DataFrame, texts_df: DataFrame, styles: Sequence[NameStyle]
) -> DataFrame:
    """Return (doc, value, role, gender) for each lowercased word of each detected person name.

    ``candidates_df`` is a materialized table of (doc, run), and ``texts_df`` is the full corpus.
    Initials and particles are excluded, and hyphenated names are split into separate words.
    """
    people_df = lookup(
        candidates_df,
        _parse_person_names(candidates_df, texts_df, styles),
        ["run"],
        spread_by="doc",
    )
    parts_df = people_df.select("doc", "gender", inline("parts"))
    value = explode(split(lower("token"), "-")).alias("value")
    return parts_df.select("doc", value, "role", "gender")
