"""Format conversations as training examples: turn-aligned windows within a token budget, with a loss mask.

Implemented in pure Spark SQL. A turn is rendered as ``<turn ROLE>TEXT</turn>`` followed by a newline. Any text
that could be mistaken for a turn marker is XML-escaped, so turns can be parsed back losslessly.

Windows are derived from cumulative token counts using arithmetic and joins. Turns are only ever collected per
window, never per conversation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tickyard.llm.corpus import NULL_ID, materialize, text_or_empty
from tickyard.llm.expressions import WHITESPACE_CHARS, floor_div, let
from tickyard.operators.ordering import with_total_before

TURN_START = "<turn "
ROLE_END = ">"
TURN_END = "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"
# Per-turn overhead: the two markers and the role.
TOKENS_PER_TURN = 3

_TURNS_PER_PART_BITS = 8
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def escape(text: Column) -> Column:
    """Escape turn markers and any ampersands that would otherwise be parsed as escape sequences."""
    return regexp_replace(
        regexp_replace(text, "&(?=amp;|lt;|gt;)", "&amp;"), "<(?=/?turn)", "&lt;"
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = replace(text, lit(entity), lit(character))
    return text


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count. A token is up to four alphanumerics or one other non-whitespace character."""
    return regexp_count(text, lit(rf"[\p{{L}}\p{{N}}]{{1,4}}|[^{WHITESPACE_CHARS}]"))


def format_chats(
    conversations: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    A conversation within ``budget`` tokens is one window. Longer ones are split at turn boundaries. Every window
    starts with the system turn, if the conversation begins with one, and then repeats as many of the
    preceding turns as fit in both ``history`` tokens and the budget. Output columns:

    * ``conv_id`` and ``first_token``: the token offset of the window's new turns, which orders the windows.
    * ``text`` and ``n_tokens``; ``n_repeated`` counts the leading turns repeated from an earlier window.
    * ``loss_spans``: end-exclusive code point ranges covering the assistant texts in the new turns.
      Repeated turns are masked, so each assistant text is a target exactly once.
    * ``over_budget``: a turn that does not fit alongside the system turn gets its own window, without truncation.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are
    ordered by ``turn`` (nulls last), then role, then text; duplicate rows are kept as separate turns. Other
    columns are ignored, and empty input produces no windows.
    """
    turns = materialize(_with_token_offsets(conversations, count_tokens))
    is_system = (col("start") == 0) & (col("role") == SYSTEM)
    capacity = greatest(budget - col("system_tokens"), lit(1))
    max_overlap = least(lit(history), floor_div(capacity, 2))
    chat_stats = materialize(
        turns.groupBy("chat")
        .agg(
            F.max("end").alias("chat_tokens"),
            F.max(when(is_system, col("end")).otherwise(0)).alias("system_tokens"),
        )
        .withColumns({"room": capacity, "reach": max_overlap})
        .withColumn(
            "stride",
            when(col("chat_tokens") <= budget, capacity).otherwise(
                capacity - max_overlap
            ),
        )
    )
    dialogue = (
        turns.filter(~is_system)
        .join(chat_stats, "chat")
        .withColumn("cell", _stride_index(col("end")))
    )
    bodies = _build_window_bodies(dialogue, _compute_window_spans(dialogue))
    system_only = chat_stats.filter(col("chat_tokens") == col("system_tokens")).select(
        "chat", lit(True).alias("is_first")
    )
    system_turns = turns.filter(is_system).select(
        "chat", _render_turn().alias("system"), col("end").alias("system_tokens")
    )

    offset = length("system")
    n_tokens = col("system_tokens") + col("n_tokens")
    spans = transform(
        "loss_spans", lambda span: struct(span["start"] + offset, span["end"] + offset)
    )
    return (
        bodies.unionByName(system_only, allowMissingColumns=True)
        .join(system_turns, "chat", "left")
        .fillna(
            {
                "system": "",
                "text": "",
                "system_tokens": 0,
                "first_token": 0,
                "n_tokens": 0,
                "n_repeated": 0,
            }
        )
        .select(
            "chat.conv_id",
            when(col("is_first"), 0).otherwise(col("first_token")).alias("first_token"),
            concat("system", "text").alias("text"),
            n_tokens.alias("n_tokens"),
            (col("n_repeated") + ((offset > 0) & ~col("is_first")).cast("long")).alias(
                "n_repeated"
            ),
            coalesce(spans.cast(_SPANS_TYPE), array()).alias("loss_spans"),
            (n_tokens > budget).alias("over_budget"),
        )
    )


def parse_new_turns() -> Column:
    """Parse a window's ``text`` into ``role`` and ``text`` structs, skipping turns repeated from earlier windows."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, ROLE_END, 1)
        role = substr(header, lit(len(TURN_START) + 1))
        text = substr(turn, length(header) + len(ROLE_END) + 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    new_turns = F.filter(
        split("text", TURN_END),
        lambda turn, index: (index >= col("n_repeated")) & (turn != ""),
    )
    return transform(new_turns, parse_turn)


def extract_target_texts() -> Column:
    """Extract and unescape the texts covered by a window's ``loss_spans``."""
    return transform(
        "loss_spans",
        lambda span: let(
            substr("text", span["start"] + 1, span["end"] - span["start"]), unescape
        ),
    )


def _head() -> Column:
    return concat(
        lit(TURN_START),
        replace(escape(col("role")), lit(">"), lit("&gt;")),
        lit(ROLE_END),
    )


def _render_turn() -> Column:
    return concat(_head(), col("escaped"), lit(TURN_END))


def _with_token_offsets(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Compute each turn's ``start`` and ``end`` token offsets within its conversation."""
    turn = coalesce(col("turn").cast("long"), lit(NULL_ID))
    # Wrap the join key in a struct to make it null-safe: structs match even when their fields are null.
    turns = conversations.select(
        struct("conv_id").alias("chat"),
        shiftright(turn, _TURNS_PER_PART_BITS).alias("part"),
        turn.alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
        (
            greatest(count_tokens(escape(text_or_empty())), lit(0)).cast("long")
            + TOKENS_PER_TURN
        ).alias("n_tokens"),
    )
    return with_total_before(
        turns, "n_tokens", ["chat"], ["part"], ["turn", "role", "text"]
    ).select(
        "chat",
        "role",
        escape(col("text")).alias("escaped"),
        col("total_before").alias("start"),
        (col("total_before") + col("n_tokens")).alias("end"),
    )


def _stride_index(end: Column) -> Column:
    """Return the index of the ``stride``-token bucket in which a turn ends, counting from after the system turn."""
    return floor_div(greatest(end - col("system_tokens") - 1, lit(0)), col("stride"))


def _compute_window_spans(dialogue: DataFrame) -> DataFrame:
    """Compute each window's token range, with one row per bucket (``cell``) in which one of its turns may end.

    Turns ending in the same bucket form a window's new turns. Only the first can start outside the bucket; if it
    pushes the window over budget, it gets its own window.
    """
    start = col("start")
    first_end = col("first_end")
    end = col("end")

    def make_span(span_start: Column, span_end: Column) -> Column:
        return struct(span_start.alias("first_token"), span_end.alias("until"))

    needs_split = (end - start > col("room")) & (first_end < end)
    spans = when(
        needs_split, array(make_span(start, first_end), make_span(first_end, end))
    ).otherwise(array(make_span(start, end)))
    first_token = col("first_token")
    window_end = col("until")
    history_start = first_token - least(
        "reach", greatest(col("room") - (window_end - first_token), lit(0))
    )
    return (
        dialogue.groupBy("chat", "cell", "system_tokens", "room", "reach", "stride")
        .agg(
            F.min("start").alias("start"),
            F.min("end").alias("first_end"),
            F.max("end").alias("end"),
        )
        .select("*", inline(spans))
        .select(
            "chat",
            first_token,
            window_end,
            history_start.alias("since"),
            (first_token == col("system_tokens")).alias("is_first"),
            explode(
                array_distinct(
                    array(
                        _stride_index(history_start + 1),
                        _stride_index(first_token),
                        _stride_index(window_end),
                    )
                )
            ).alias("cell"),
        )
    )


def _build_window_bodies(dialogue: DataFrame, spans: DataFrame) -> DataFrame:
    """Build each window's text and loss spans, excluding the system turn."""
    window_keys = ["chat", "first_token", "is_first"]
    running_window = (
        Window.partitionBy(*window_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    text_end = F.sum(length("piece")).over(running_window) - len(TURN_END)
    is_new = col("start") >= col("first_token")
    loss_span = struct(
        (col("text_end") - col("n_chars")).alias("start"), col("text_end").alias("end")
    )
    return (
        dialogue.select("chat", "cell", "role", "escaped", "start", "end")
        .join(spans, ["chat", "cell"])
        .filter((col("start") >= col("since")) & (col("end") <= col("until")))
        .select(
            *window_keys,
            "role",
            "start",
            "end",
            _render_turn().alias("piece"),
            length("escaped").alias("n_chars"),
        )
        .withColumn("text_end", text_end)
        .groupBy(*window_keys)
        .agg(
            array_join(
                sort_array(collect_list(struct("start", "piece")))["piece"], ""
            ).alias("text"),
            (F.max("end") - F.min("start")).alias("n_tokens"),
            count_if(~is_new).alias("n_repeated"),
            sort_array(
                collect_list(when(is_new & (col("role") == ASSISTANT), loss_span))
            ).alias("loss_spans"),
        )
    )
