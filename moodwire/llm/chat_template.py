"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.expressions import let
from moodwire.llm.chat_layouts import TURNS_TYPE
from moodwire.llm.frames import make_importable, expand_struct

CONTINUATION_COLUMN = "continues_chat"

_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a conversation's turns.

    A role missing from ``role_marks`` is written between the first two ``other_marks``. Roles and
    texts are escaped by doubling backslashes and inserting one after the first character of every
    control string, which is lossless and prevents turn injection. Control strings must have at
    least two characters, contain no backslash, and not overlap each other.
    """

    begin: str = "<s>"
    role_marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_ROLE_DELIMITERS.copy
    )
    other_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        role_delimiters = [delim for pair in self.role_marks.values() for delim in pair]
        return [self.begin, *role_delimiters, *self.other_marks]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        patterns = (
            f"{re.escape(delim[0])}(?={re.escape(delim[1:])})"
            for delim in self.controls
        )
        escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(escaped, "|".join(patterns), r"$0\\")

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, turns: Column, is_continuation: Column | bool = False) -> Column:
        """Render turns as a struct of ``formatted`` text and the trained role's ``loss_spans``.

        The ``begin`` delimiter is omitted when ``is_continuation`` is true.
        """
        begin = F.when(F.lit(is_continuation), "").otherwise(self.begin)
        empty_spans = F.array().cast("ARRAY<STRUCT<start: BIGINT, end: BIGINT>>")

        def make_state(size: Column, spans: Column) -> Column:
            return F.struct(size.cast("long").alias("size"), spans.alias("spans"))

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["size"] + F.length(turn["opening"])
            end = start + F.length(turn["body"])
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["trained"], appended).otherwise(acc["spans"])
            return make_state(end + F.length(turn["closing"]), spans)

        def concat_turns(delimited: Column) -> Column:
            texts = F.transform(
                delimited, lambda t: F.concat(t["opening"], t["body"], t["closing"])
            )
            formatted = F.concat(begin, F.array_join(texts, ""))
            spans = F.aggregate(
                delimited, make_state(F.length(begin), empty_spans), add_turn
            )["spans"]
            return F.struct(formatted.alias("formatted"), spans.alias("loss_spans"))

        return let(F.transform(turns, self._marked), concat_turns)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by :meth:`render` into ``(role, text)`` pairs."""
        roles = {opening: role for role, (opening, _) in self.role_marks.items()}
        parts = self._control.split(formatted)
        turns = []
        custom_role = ""
        for delim, content in zip(parts[1::2], parts[2::2], strict=True):
            if delim == self.other_marks[0]:
                custom_role = self.unescape(content)
            elif delim in roles or delim == self.other_marks[1]:
                turns.append((roles.get(delim, custom_role), self.unescape(content)))
        return turns

    def masked(self, formatted: str, spans: Iterable[Mapping[str, int]] | None) -> str:
        """Unescape and concatenate the text covered by ``spans`` (``start``, ``end``)."""
        return "".join(
            self.unescape(formatted[s["start"] : s["end"]]) for s in spans or ()
        )

    def _marked(self, turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        role_prefix, text_prefix, closing = map(F.lit, self.other_marks)
        opening = F.concat(role_prefix, self.escape(role), text_prefix)
        for name, (open_delim, close_delim) in self.role_marks.items():
            opening = F.when(role == name, open_delim).otherwise(opening)
            closing = F.when(role == name, close_delim).otherwise(closing)
        return F.struct(
            opening.alias("opening"),
            self.escape(text).alias("body"),
            closing.alias("closing"),
            (role == self.trained_role).alias("trained"),
        )

    @cached_property
    def _control(self) -> re.Pattern:
        longest_first = sorted(self.controls, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})")


def format_chats(chats: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Render ``turns``, adding the ``formatted`` text and its ``loss_spans`` (``start``, ``end``).

    Spans are zero-based code point ranges, one per assistant text, excluding delimiters. Null
    ``turns`` produce nulls, an empty array produces only the ``begin`` delimiter, and a null turn,
    role or text is treated as empty. A row with ``continues_chat`` set is a later part of a
    conversation: it has no ``begin`` delimiter, and its spans are relative to its own start.
    """
    is_continuation = (
        F.col(CONTINUATION_COLUMN) if CONTINUATION_COLUMN in chats.columns else False
    )
    return expand_struct(
        chats, (template or ChatTemplate()).render(F.col("turns"), is_continuation)
    )


def parse_formatted_chats(
    chats: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Add ``turns`` and the unescaped ``loss_text``, using only ``formatted`` and ``loss_spans``.

    Use this to audit a formatted corpus. Null text produces nulls.
    """
    template = template or ChatTemplate()

    def parse(formatted, spans):
        if formatted is None:
            return None, None
        return template.parse(formatted), template.masked(formatted, spans)

    make_importable(chats.sparkSession)
    parse_udf = F.udf(parse, f"turns {TURNS_TYPE}, loss_text STRING", useArrow=True)
    return expand_struct(chats, parse_udf("formatted", "loss_spans"))
