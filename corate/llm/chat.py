"""Format and parse training conversations using only native Spark expressions.

Consecutive turns with the same role are merged into one message, separated by a marker::

    <s><|start|>user<|message|>Hi<|next|>Anybody?<|end|><|start|>assistant<|message|>Me<|end|></s>

Control strings in a text or role are escaped by inserting a backslash after their first
character, as are strings that already look escaped. All other text is unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_compact,
    array_join,
    asc_nulls_last,
    col,
    concat,
    count_if,
    flatten,
    floor,
    lag,
    lit,
    nvl,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Long texts are split into pages, because indexing a character in UTF-8 requires a linear scan.
_PAGE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that define a chat format.

    Attributes:
        reserved: Control strings of other formats, also escaped to prevent injection.
        trained_roles: The roles whose texts are included in the loss mask.
    """

    begin: str = "<s>"
    end: str = "</s>"
    role_start: str = "<|start|>"
    text_start: str = "<|message|>"
    next_turn: str = "<|next|>"
    message_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError("a control string needs two characters and no backslash")
        first_chars = {control[0] for control in controls}
        for index, control in enumerate(controls):
            others = controls[:index] + controls[index + 1 :]
            if first_chars & set(control[1:]) or control.startswith(others):
                raise ValueError(f"{control!r} could overlap another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that are escaped in texts."""
        message_markers = (
            self.role_start,
            self.text_start,
            self.next_turn,
            self.message_end,
        )
        return self.begin, self.end, *message_markers, *self.reserved

    def _escape_sites(self, suffix: str) -> str:
        """Build a regex for a control string's first character (group 1) followed by ``suffix``."""
        first_chars = "".join(
            re.escape(char) for char in sorted({c[0] for c in self.controls})
        )
        lookahead = "|".join(
            rf"(?<={re.escape(c[0])})\\*+{re.escape(c[1:])}" for c in self.controls
        )
        return f"([{first_chars}])(?={lookahead}){suffix}"

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return regexp_replace(text, self._escape_sites(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, self._escape_sites(r"\\"), "$1")


def _compute_turn_spans(
    turns: DataFrame, keys: list[str], template: ChatTemplate
) -> DataFrame:
    """Number the turns and messages, and compute the loss ``span`` of each trained turn."""
    turn_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    starts_message = ~lag("role").over(turn_window).eqNullSafe(col("role"))
    numbered = turns.withColumns(
        {"place": row_number().over(turn_window), "opens": starts_message}
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    markers_length = len(
        template.message_end + template.role_start + template.text_start
    )
    prefix_length = when(col("opens"), F.length("role") + markers_length).otherwise(
        len(template.next_turn)
    )
    # The first message follows the begin marker, not the end of another message.
    initial_offset = len(template.begin) - len(template.message_end)
    end = F.sum(prefix_length + F.length("text")).over(running_window) + initial_offset
    span = struct((end - F.length("text")).alias("start"), end.alias("end"))
    return numbered.withColumns(
        {
            "message": count_if("opens").over(running_window),
            "span": when(col("role").isin(*template.trained_roles), span),
        }
    )


def _collect_sorted_parts(*fields: str | Column) -> Column:
    return sort_array(array_agg(struct(*fields))).alias("parts")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` rows into one row per ``conv_id``.

    Each row has the ``formatted`` text and its ``loss_spans``: the zero-based ``start`` and ``end``
    code point offsets of each trained turn. Requires one shuffle and is linear in the text length.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form a single
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are kept as separate turns. Other columns are ignored.

    Args:
        turns_per_part: If set, each range of this many turn numbers is formatted separately as a
            numbered ``part``. Use it when conversations are too long for one row or one task.
    """
    role, text = (
        template.escape(nvl(name, lit(""))).alias(name) for name in ("role", "text")
    )
    escaped = turns.select("conv_id", "turn", role, text)
    keys = ["conv_id"]
    if turns_per_part is not None:
        escaped = escaped.withColumn("part", floor(col("turn") / turns_per_part))
        keys.append("part")

    message_text = concat(
        lit(template.role_start),
        "role",
        lit(template.text_start),
        array_join("parts.text", template.next_turn),
        lit(template.message_end),
    )
    messages = (
        _compute_turn_spans(escaped, keys, template)
        .groupBy(*keys, "message", "role")
        .agg(_collect_sorted_parts("place", "text", "span"))
        .withColumns({"text": message_text, "spans": array_compact("parts.span")})
    )
    formatted = concat(
        lit(template.begin), array_join("parts.text", ""), lit(template.end)
    )
    conversations = messages.groupBy(*keys).agg(
        _collect_sorted_parts("message", "text", "spans")
    )
    return conversations.select(
        *keys, formatted.alias("formatted"), flatten("parts.spans").alias("loss_spans")
    )


def _evaluate_once(value: Column, func) -> Column:
    """Bind ``value`` to a lambda variable so it is evaluated once, even if ``func`` reuses it."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into its original turns, an array of ``role`` and ``text``."""

    def parse_message(fields: Column) -> Column:
        role = template.unescape(fields[0]).alias("role")
        texts = F.slice(fields, 2, size(fields) - 2)
        unescaped = transform(texts, lambda text: template.unescape(text))
        return transform(unescaped, lambda text: struct(role, text.alias("text")))

    markers = template.text_start, template.next_turn, template.message_end
    delimiter_pattern = "|".join(map(re.escape, markers))
    segments = split(formatted, re.escape(template.role_start))
    messages = F.filter(segments, lambda _, index: index > 0)
    fields = transform(messages, lambda message: split(message, delimiter_pattern))
    return flatten(transform(fields, parse_message))


def extract_loss_span_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(span: Column, pages: Column) -> Column:
        first_page, last_page = (
            floor(span[field] / _PAGE_CHARS).cast("int") for field in ("start", "end")
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        start = span["start"] % _PAGE_CHARS + 1
        length = span["end"] - span["start"]
        return template.unescape(
            page_text.substr(start.cast("int"), length.cast("int"))
        )

    pages_expr = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return _evaluate_once(
        pages_expr,
        lambda pages: transform(spans, lambda span: extract_span(span, pages)),
    )
