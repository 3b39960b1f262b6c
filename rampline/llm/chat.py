r"""Format conversations as training text with a loss mask, and parse them back into turns.

The chat template is ``<s>[SYS]...[/SYS][INST]...[/INST][ANS]...</s>`` for system, user and
assistant turns; other roles use ``[ROLE]name[TEXT]...[/ROLE]``. Control strings in message text are
escaped with a backslash after the first character, so ``</s>`` becomes ``<\/s>``; already escaped
ones get an extra backslash. This prevents message text from ending or injecting a turn. All other
text is unchanged.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from rampline.llm.corpus import let
from rampline.llm.reply_trees import select_branches_by_size

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"
TRAINED_ROLE = "assistant"

_OPENING_DELIMITERS = [opening for opening, _ in ROLE_DELIMITERS.values()]
_CLOSING_DELIMITERS = [*(closing for _, closing in ROLE_DELIMITERS.values()), OTHER_END]
CONTROL_STRINGS = (
    BOS_TOKEN,
    *_OPENING_DELIMITERS,
    OTHER_ROLE,
    OTHER_TEXT,
    *_CLOSING_DELIMITERS,
)


def _build_alternation(strings) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


# Match the first character of a control string, escaped or not. The bracket lookahead avoids
# evaluating the alternation at non-bracket characters.
_BRACKET_LOOKAHEAD = r"(?=[<\[])"
_CONTROL_START_PATTERN = _BRACKET_LOOKAHEAD + "(?:{})".format(
    "|".join(
        rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )
)
_TURN_PATTERN = (
    rf"(?s)({_build_alternation(_OPENING_DELIMITERS)}|{re.escape(OTHER_ROLE)}.*?{re.escape(OTHER_TEXT)})"
    rf"([^<\[]*+.*?){_BRACKET_LOOKAHEAD}{_build_alternation(_CLOSING_DELIMITERS)}"
)


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    escaped = regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")
    return when(text.contains("<") | text.contains("["), escaped).otherwise(text)


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text exactly."""
    unescaped = regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")
    return when(text.contains("\\"), unescaped).otherwise(text)


def _lookup_or_default(key: Column, mapping: dict[str, str], default: Column) -> Column:
    map_col = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(map_col, key), default)


def _format_branches(messages: DataFrame) -> DataFrame:
    role = col("role")
    other_opening = concat(lit(OTHER_ROLE), escape(role), lit(OTHER_TEXT))
    opening = _lookup_or_default(
        role,
        {name: delims[0] for name, delims in ROLE_DELIMITERS.items()},
        other_opening,
    )
    closing = _lookup_or_default(
        role,
        {name: delims[1] for name, delims in ROLE_DELIMITERS.items()},
        lit(OTHER_END),
    )
    running_window = Window.partitionBy("conv_id", "branch").orderBy("position")
    end = (
        len(BOS_TOKEN)
        + F.sum(F.length("turn")).over(running_window)
        - F.length(closing)
    )
    span = struct((end - F.length("text")).alias("start"), end.alias("end"))
    turns = (
        messages.withColumn("text", escape(col("text")))
        .withColumn("turn", concat(opening, "text", closing))
        .withColumn("span", when(role == TRAINED_ROLE, span))
    )
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return turns.groupBy("conv_id", "branch", "score").agg(
        count("*").alias("n_turns"),
        concat_ws("", lit(BOS_TOKEN), sorted_turns["turn"]).alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def format_conversations(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Apply the chat template, returning one row per selected conversation branch.

    Output columns are conv_id, branch, score, n_turns, formatted and loss_spans. loss_spans holds
    the start and end offsets (code points, end exclusive) of each assistant text in ``formatted``,
    excluding delimiters. Empty texts still count as turns. Extra input columns are ignored.

    See ``select_best_branches`` for branch selection and the handling of nulls, ties, duplicate
    rows and malformed trees. Each branch becomes a single row, so all of its text must fit in one
    task's memory.
    """
    return reduce(
        DataFrame.union,
        map(_format_branches, select_branches_by_size(messages, branches)),
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows like ``format_conversations``.

    Turns are linked as in ``chain_turns``.
    """
    branch_dfs = select_branches_by_size(turns, branches=1, linear=True)
    return reduce(DataFrame.union, map(_format_branches, branch_dfs))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of (role, text) structs."""

    def parse_turn(opening: Column, text: Column) -> Column:
        escaped_role = substring(
            opening, len(OTHER_ROLE) + 1, F.length(opening) - delimiters_length
        )
        role = _lookup_or_default(
            opening,
            {delims[0]: name for name, delims in ROLE_DELIMITERS.items()},
            unescape(escaped_role),
        )
        return struct(role.alias("role"), unescape(text).alias("text"))

    delimiters_length = len(OTHER_ROLE + OTHER_TEXT)
    openings, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(openings, texts, parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span."""

    # UTF-32 uses four bytes per code point, so spans can be sliced without scanning from the start.
    def extract_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"].cast("int")
            length = (span["end"] - span["start"]).cast("int")
            bytes_with_bom = concat(
                lit(b"\0\0\xfe\xff"), substring(utf32_bytes, 4 * start + 1, 4 * length)
            )
            return unescape(decode(bytes_with_bom, "UTF-32"))

        return transform(loss_spans, extract_span)

    return let(encode(formatted, "UTF-32"), extract_spans)
