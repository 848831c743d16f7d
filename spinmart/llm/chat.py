"""Chat formatting with prefix-target expansion, using built-in Spark functions.

Each assistant turn becomes a separate training example: the preceding turns are the context, and
the loss covers only the reply. The chat template adds no line breaks::

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi.</s>

Other roles are formatted as ``[ROLE]tool[TEXT]...[/TEXT]``. Special tokens in the text are escaped
with a backslash after their first character, which prevents turn injection and is reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from spinmart.parallel import get_parallelism

ASSISTANT = "assistant"
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *(token for pair in ROLE_DELIMITERS.values() for token in pair),
    ROLE,
    TEXT,
    END_TEXT,
)

# Lookahead for the rest of a special token after its first character, even if already escaped.
_TOKEN_SUFFIX_LOOKAHEAD = (
    r"(?=\\*(?:" + "|".join(re.escape(token[1:]) for token in SPECIAL_TOKENS) + "))"
)
_OPENING_DELIMITERS = (*(opening for opening, _ in ROLE_DELIMITERS.values()), ROLE)
_TURN_START_LOOKAHEAD = "(?=" + "|".join(map(re.escape, _OPENING_DELIMITERS)) + ")"


def escape(text: Column) -> Column:
    """Escape special tokens, leaving the rest of the text unchanged."""
    return regexp_replace(text, r"([<\[])" + _TOKEN_SUFFIX_LOOKAHEAD, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"([<\[])\\" + _TOKEN_SUFFIX_LOOKAHEAD, "$1")


def build_training_examples(
    turns: DataFrame, keep_unanswered: bool = False, examples_per_task: int = 32
) -> DataFrame:
    """Build one training example per assistant turn from (conv_id, turn, role, text) rows.

    Returns ``conv_id``, ``example`` (1-based), ``text``, the loss mask as ``loss_start`` and
    ``loss_end`` (0-based code point offsets, end exclusive), and ``is_whole``, which flags the
    example containing the full conversation. Turns after the last reply are dropped unless
    ``keep_unanswered`` is set, which adds an example for them with an empty loss mask.

    Examples from long conversations are split across tasks and flagged with ``is_shared``. Those
    from other conversations stay co-located, so grouping them by ``conv_id`` needs no extra shuffle.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, null IDs form a single conversation,
    and other columns are ignored. Text is never truncated.
    """
    conversations = _build_transcripts(turns, keep_unanswered)
    is_long = size("cuts") > examples_per_task
    chunk_starts = sequence(lit(1), size("cuts"), lit(examples_per_task))
    chunks = (
        conversations.filter(is_long)
        .withColumn("first", explode(chunk_starts))
        .withColumn("cuts", F.slice("cuts", "first", examples_per_task))
        .withColumn("transcript", substring("transcript", 1, array_max("cuts.end")))
        .repartition(get_parallelism(turns.sparkSession), "conv_id", "first")
        .withColumn("is_shared", lit(True))
    )
    single_chunk_columns = {"first": lit(1), "is_shared": lit(False)}
    chunks = (
        conversations.filter(~is_long)
        .withColumns(single_chunk_columns)
        .unionByName(chunks)
    )
    return chunks.select("*", posexplode("cuts").alias("place", "cut")).select(
        "conv_id",
        (col("first") + col("place")).alias("example"),
        substring("transcript", 1, col("cut.end")).alias("text"),
        "cut.loss_start",
        "cut.loss_end",
        "cut.is_whole",
        "is_shared",
    )


def parse_turns(example_text: Column) -> Column:
    """Parse a formatted example into an array of (role, text) structs."""

    def parse_turn(segment: Column) -> Column:
        def strip_delimiters(opening: str, closing: str) -> Column:
            return substring(
                segment, len(opening) + 1, length(segment) - len(opening + closing)
            )

        def build_turn(role: Column, text: Column) -> Column:
            return struct(unescape(role).alias("role"), unescape(text).alias("text"))

        body = strip_delimiters(ROLE, END_TEXT)
        custom_turn = build_turn(
            substring_index(body, TEXT, 1), substring_index(body, TEXT, -1)
        )
        parsed = when(segment.startswith(ROLE), custom_turn)
        for role, delimiters in ROLE_DELIMITERS.items():
            parsed = parsed.when(
                segment.startswith(delimiters[0]),
                build_turn(lit(role), strip_delimiters(*delimiters)),
            )
        return parsed

    segments = F.filter(
        split(example_text, _TURN_START_LOOKAHEAD), lambda _, index: index > 0
    )
    return transform(segments, parse_turn)


def extract_loss_text(
    example_text: Column, loss_start: Column, loss_end: Column
) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substring(example_text, loss_start + 1, loss_end - loss_start))


def _format_turn(role: Column, text: Column) -> Column:
    opening = concat(lit(ROLE), escape(role), lit(TEXT))
    closing = lit(END_TEXT)
    for role_name, delimiters in ROLE_DELIMITERS.items():
        opening = when(role == role_name, delimiters[0]).otherwise(opening)
        closing = when(role == role_name, delimiters[1]).otherwise(closing)
    return concat(opening, escape(text), closing)


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Build one formatted transcript per conversation, with example boundaries in ``cuts``."""
    filled_turns = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = (
        filled_turns.repartition("conv_id")
        .withColumn("marked", _format_turn(col("role"), col("text")))
        .withColumn(
            "end",
            (F.sum(length("marked")).over(running_window) + len(BOS_TOKEN)).cast("int"),
        )
        .withColumn("is_whole", lead("role").over(turn_window).isNull())
    )

    is_reply = col("role") == ASSISTANT
    end = col("end")
    opening, closing = ROLE_DELIMITERS[ASSISTANT]
    start = end - length("marked")
    boundary = struct(
        "end",
        when(is_reply, start + len(opening)).otherwise(end).alias("loss_start"),
        when(is_reply, end - len(closing)).otherwise(end).alias("loss_end"),
        "is_whole",
    )
    ends_example = is_reply | (col("is_whole") & lit(keep_unanswered))
    ordered_turns = sort_array(collect_list(struct("end", "marked")))["marked"]
    return turns_with_offsets.groupBy("conv_id").agg(
        concat(lit(BOS_TOKEN), array_join(ordered_turns, "")).alias("transcript"),
        sort_array(collect_list(when(ends_example, boundary))).alias("cuts"),
    )
