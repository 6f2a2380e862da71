"""Convert JSON records in various chat and instruction layouts to canonical turns.

A record's fingerprint is a hash of its nested field paths. Each distinct fingerprint is matched
once to a layout, a declarative spec of which fields hold the turns. All layouts compile to one
Spark expression, so the conversion is a single pass without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    struct,
    transform,
    try_variant_get,
    when,
)

from tablevet.llm.frames import attach, text_udf, unnest_row
from tablevet.support.frames import quoted_col, with_columns, with_columns_no_inline

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_MATCH_SCHEMA = "fingerprint string, layout string, in_parts string"
# Spark's JSON parser rejects strings of 20 million UTF-16 code units.
_PART_CHARS = 1 << 23


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    subscripts = "".join(f"['{name}']" for name in path.split(".") if name)
    return try_variant_get(value, f"${subscripts}", data_type)


def _extract_text(value: Column, path: str, max_depth: int = 2) -> Column:
    """Extract a field's text. For a list of content parts, concatenate those that have text."""
    if not max_depth:
        return _get_variant_field(value, path, "string")
    parts = _get_variant_field(value, path, "array<variant>")
    texts = transform(parts, lambda part: _extract_text(part, "text", max_depth - 1))
    return coalesce(array_join(texts, ""), _get_variant_field(value, path, "string"))


def _split_long_strings(value: object) -> object:
    """Recursively split oversized strings in parsed JSON into content parts."""
    if isinstance(value, dict):
        return {name: _split_long_strings(item) for name, item in value.items()}
    if isinstance(value, list):
        return list(map(_split_long_strings, value))
    if isinstance(value, str) and len(value) > _PART_CHARS:
        return [
            {"text": value[i : i + _PART_CHARS]}
            for i in range(0, len(value), _PART_CHARS)
        ]
    return value


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), coalesce(text, lit("")).alias("text"))


@dataclass(frozen=True)
class FieldTurnSpec:
    """Spec for one fixed-role turn, built by joining the non-empty fields with a blank line."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths a record needs to match this spec."""
        return set() if self.optional else {self.paths[0]}

    def turns(self, record: Column) -> Column:
        """Return the turn in an array, or an empty array if it is optional and has no text."""
        text = concat_ws(
            "\n\n", *(nullif(_extract_text(record, p), lit("")) for p in self.paths)
        )
        turns = array(_build_turn(lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class MessageTurnSpec:
    """Spec for one turn per array element at ``path``. If ``None``, the record is one message."""

    role_field: str
    text_field: str
    path: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        """Return the field paths a record needs to match this spec."""
        prefix = "" if self.path is None else f"{self.path}[]."
        return {prefix + self.role_field, prefix + self.text_field}

    def turns(self, record: Column) -> Column:
        """Return the turns in order. Roles without a canonical name are left unchanged."""

        def message_to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role_field, "string")
            role_cases = (
                when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            )
            return _build_turn(
                coalesce(*role_cases, role), _extract_text(message, self.text_field)
            )

        if self.path is None:
            return array(message_to_turn(record))
        return transform(
            _get_variant_field(record, self.path, "array<variant>"), message_to_turn
        )


Layouts = Mapping[str, Sequence[FieldTurnSpec | MessageTurnSpec]]

_SYSTEM_TURN = FieldTurnSpec("system", ("system",), optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, MessageTurnSpec("role", "content", "messages")],
    "message_list": [MessageTurnSpec("role", "content", "")],
    "speakers": [
        _SYSTEM_TURN,
        MessageTurnSpec("from", "value", "conversations", _ROLE_ALIASES),
    ],
    "content_parts": [MessageTurnSpec("role", "parts", "contents", _ROLE_ALIASES)],
    "instruction": [
        _SYSTEM_TURN,
        FieldTurnSpec("user", ("instruction", "input")),
        FieldTurnSpec("assistant", ("output",)),
    ],
    "instruction_response": [
        _SYSTEM_TURN,
        FieldTurnSpec("user", ("instruction", "context")),
        FieldTurnSpec("assistant", ("response",)),
    ],
    "completion": [
        _SYSTEM_TURN,
        FieldTurnSpec("user", ("prompt",)),
        FieldTurnSpec("assistant", ("completion",)),
    ],
    "response": [
        _SYSTEM_TURN,
        FieldTurnSpec("user", ("prompt",)),
        FieldTurnSpec("assistant", ("response",)),
    ],
    "question": [
        _SYSTEM_TURN,
        FieldTurnSpec("user", ("question",)),
        FieldTurnSpec("assistant", ("answer",)),
    ],
    "turn": [MessageTurnSpec("role", "text")],
    "prompt": [_SYSTEM_TURN, FieldTurnSpec("user", ("prompt",))],
}


def iter_field_paths(value: object, path: str = "") -> Iterator[str]:
    """The path of every field at any depth of parsed JSON, such as ``messages[].role``."""
    if isinstance(value, list):
        for item in value:
            yield from iter_field_paths(item, f"{path}[]")
    elif isinstance(value, dict):
        for name, item in value.items():
            segment = json.dumps(name) if not name or set(name) & set('.["') else name
            yield (child_path := f"{path}.{segment}" if path else segment)
            yield from iter_field_paths(item, child_path)


def with_canonical_turns(
    records_df: DataFrame, column: str, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role, text) for the JSON in ``column``.

    A layout matches if the record has all its required paths. The match with the most required
    paths is used, taking the first on ties. A null field counts as present, with empty text. No
    rows are dropped: unmatched records get null ``layout`` and ``turns``, and null or invalid JSON
    also gets a null fingerprint. Count unmatched rows by fingerprint to find layouts to add.
    """
    required_paths = {
        name: set().union(*(spec.required_paths() for spec in specs))
        for name, specs in layouts.items()
    }

    def make_batch_fn():
        layout_cache: dict[str, str | None] = {}

        def match_layout(text: str) -> tuple[str | None, ...]:
            try:
                paths = set(iter_field_paths(record := json.loads(text)))
            except (ValueError, RecursionError):
                return None, None, None
            fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                candidates = (
                    name for name in required_paths if required_paths[name] <= paths
                )
                layout_cache[fingerprint] = max(
                    candidates, key=lambda n: len(required_paths[n]), default=None
                )
            split_json = (
                json.dumps(_split_long_strings(record))
                if len(text) > _PART_CHARS
                else None
            )
            return fingerprint, layout_cache[fingerprint], split_json

        result_type = pa.struct(
            dict.fromkeys(("fingerprint", "layout", "in_parts"), pa.string())
        )
        return lambda texts: pa.array(map(match_layout, texts.to_pylist()), result_type)

    df = records_df.select(struct("*").alias("row"), quoted_col(column).alias("json"))
    df = attach(df, text_udf(make_batch_fn, _MATCH_SCHEMA)(col("json")), _MATCH_SCHEMA)
    df = with_columns_no_inline(df, record="try_parse_json(coalesce(in_parts, json))")
    df = with_columns(df, layout="IF(record IS NULL, NULL, layout)")
    turns = when(col("layout").isNull(), lit(None).cast(_TURNS_SCHEMA))
    for name, specs in layouts.items():
        layout_turns = concat(*(spec.turns(col("record")) for spec in specs))
        turns = turns.when(col("layout") == name, layout_turns)
    df = with_columns(df, turns=turns)
    return unnest_row(df, fingerprint="fingerprint", layout="layout", turns="turns")
