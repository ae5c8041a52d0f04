"""Normalize chat records with different layouts into canonical turns using schema fingerprints.

A record's fingerprint is a hash of its JSON paths. Each worker resolves a fingerprint to a
declarative :class:`Layout` once and caches it. Spark then applies that layout's mapping.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.frames import temp_column_name, make_text_udf, expand_struct
from moodwire.llm.texts import Texts

TURNS_TYPE = "ARRAY<STRUCT<role: STRING, text: STRING>>"

# Maps role names used in public chat datasets to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_MAX_CACHED_FINGERPRINTS = 100_000


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn with the text at ``path``, followed by any text at ``continued``."""

    role: str
    path: str
    continued: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the JSON paths a record must contain to match this part."""
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if the turn is optional and has no text."""
        texts = [_at(record, path) for path in (self.path, self.continued) if path]
        text = F.concat_ws("\n\n", *(F.nullif(text, F.lit("")) for text in texts))
        turns = F.array(_build_turn_struct(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array at ``path`` to a turn via the ``role`` and ``text`` paths.

    The text is either a string or an array of parts whose ``text`` fields are concatenated. If
    ``aliased`` is set, roles are normalized with :data:`ROLE_ALIASES`.
    """

    path: str
    role: str
    text: str
    aliased: bool = False

    def required_paths(self) -> set[str]:
        """Return the JSON paths a record must contain to match this part."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        """Return the turns in their original order."""

        def to_turn(message: Column) -> Column:
            role = _at(message, self.role)
            if self.aliased:
                aliases = F.map_from_arrays(
                    F.lit([*ROLE_ALIASES]), F.lit([*ROLE_ALIASES.values()])
                )
                role = F.coalesce(F.try_element_at(aliases, F.lower(role)), role)
            parts = F.transform(
                _at(message, self.text, "array<variant>"), lambda p: _at(p, "text")
            )
            return _build_turn_struct(
                role, F.coalesce(F.array_join(parts, ""), _at(message, self.text))
            )

        return F.transform(_at(record, self.path, "array<variant>"), to_turn)


@dataclass(frozen=True)
class Layout:
    """A named record format whose parts produce the conversation's turns, in order."""

    name: str
    parts: tuple[Turn | Messages, ...]

    def required_paths(self) -> set[str]:
        """Return the JSON paths a record must contain to match this layout."""
        return set().union(*(part.required_paths() for part in self.parts))


_SYSTEM_TURN = Turn("system", "system", optional=True)

LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, Messages("messages", "role", "content"))),
    Layout(
        "speakers",
        (_SYSTEM_TURN, Messages("conversations", "from", "value", aliased=True)),
    ),
    Layout(
        "contents", (_SYSTEM_TURN, Messages("contents", "role", "parts", aliased=True))
    ),
    Layout("dialogue", (Messages("dialogue.turns", "author.role", "body.text"),)),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", continued="input"),
            Turn("assistant", "output"),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", continued="context"),
            Turn("assistant", "response"),
        ),
    ),
    Layout(
        "prompt_messages",
        (
            Messages("prompt", "role", "content"),
            Messages("completion", "role", "content"),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")),
    ),
    Layout(
        "response",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")),
    ),
    Layout(
        "question",
        (_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")),
    ),
)


def parse_chat_turns(
    df: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``column`` and add ``schema_fingerprint``, ``layout`` and ``turns``.

    The matching layout with the most required paths is selected, with ties going to the first one
    listed. Extra fields are ignored. Turns are structs of ``role`` and ``text``, with nulls
    replaced by empty strings. No rows are dropped: unmatched records get null ``layout`` and
    ``turns``, and records that are null, invalid JSON or contain duplicate keys also get a null
    fingerprint. Count rows by fingerprint to find unsupported layouts.
    """
    sorted_layouts = sorted(layouts, key=lambda layout: -len(layout.required_paths()))
    paths_by_layout = {
        layout.name: layout.required_paths() for layout in sorted_layouts
    }
    layout_cache: dict[str, str | None] = {}

    def detect_layout(record: bytes) -> tuple[str | None, str | None]:
        try:
            paths = set(_iter_json_paths(json.loads(record), ""))
        except (ValueError, RecursionError):
            return None, None
        fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[
            :16
        ]
        if fingerprint not in layout_cache:
            if len(layout_cache) >= _MAX_CACHED_FINGERPRINTS:
                layout_cache.clear()
            layout_cache[fingerprint] = next(
                (name for name in paths_by_layout if paths_by_layout[name] <= paths),
                None,
            )
        return fingerprint, layout_cache[fingerprint]

    def detect_layouts(texts: Texts) -> dict:
        fingerprints, names = zip(*map(detect_layout, texts), strict=True)
        return {"schema_fingerprint": fingerprints, "layout": names}

    detect_layout_udf = make_text_udf(
        df.sparkSession,
        detect_layouts,
        "schema_fingerprint STRING, layout STRING",
        once=False,
    )
    parsed_col = temp_column_name()
    df = df.withColumn(parsed_col, F.try_parse_json(column))
    df = expand_struct(
        df, detect_layout_udf(F.when(F.col(parsed_col).isNotNull(), F.col(column)))
    )
    turns = F.when(F.col("layout").isNull(), F.lit(None).cast(TURNS_TYPE))
    for layout in layouts:
        layout_turns = F.concat(
            *(part.turns(F.col(parsed_col)) for part in layout.parts)
        )
        turns = turns.when(F.col("layout") == layout.name, layout_turns)
    return df.withColumn("turns", turns).drop(parsed_col)


def _iter_json_paths(value: object, path: str) -> Iterator[str]:
    """Yield the paths of a value and all nested values, using ``[]`` for array elements."""
    yield path
    if isinstance(value, dict):
        for key, child in value.items():
            name = key if key.isidentifier() else json.dumps(key)
            yield from _iter_json_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_json_paths(child, f"{path}[]")


def _at(value: Column, path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", dtype)


def _build_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(
        F.nvl(role, F.lit("")).alias("role"), F.nvl(text, F.lit("")).alias("text")
    )
