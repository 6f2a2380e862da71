"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as its opening marker, text and closing marker, each ending in a newline. When a
marker occurs in the text, its first character is escaped as ``&<code point>;``, as is every ``&``.
This prevents text from injecting a turn and allows the original to be recovered exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, regexp_replace, replace, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablevet.llm.chat_layouts import LAYOUTS, Layouts, with_canonical_turns
from tablevet.support.frames import with_columns, aggregate_by

_ESCAPE = re.compile(r"&([0-9]+);")
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_DIGESTS_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit each role's turns, and the roles included in the training loss."""

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: dict(_ROLE_MARKERS)
    )
    # Other roles are rendered by name, using these markers: role prefix, role suffix, end of turn.
    other_markers: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self.controls()
        if any(
            not marker or marker.isdigit() or set(marker) & set("&;\n")
            for marker in markers
        ):
            raise ValueError(
                "A marker cannot be empty or a number, or hold &, ; or a line break."
            )
        if sum(inner in outer for inner in markers for outer in markers) > len(markers):
            raise ValueError("No marker may contain another.")

    def controls(self) -> list[str]:
        """Return all turn markers."""
        return [
            *self.other_markers,
            *(marker for pair in self.markers.values() for marker in pair),
        ]

    def escape(self, text: Column) -> Column:
        """Escape all ampersands and turn markers in the text."""
        text = replace(text, lit("&"), lit(f"&{ord('&')};"))
        for first_char, group in groupby(sorted(self.controls()), itemgetter(0)):
            suffixes = "|".join(re.escape(marker[1:]) for marker in group)
            text = regexp_replace(
                text, f"{re.escape(first_char)}(?={suffixes})", f"&{ord(first_char)};"
            )
        return text

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn."""
        by_opening_marker = {
            pair[0]: (role, pair[1]) for role, pair in self.markers.items()
        }
        role_prefix, role_suffix, fallback_closing = self.other_markers
        pos = 0
        while pos < len(formatted):
            if formatted.startswith(role_prefix, pos):
                header_end = formatted.index(f"{role_suffix}\n", pos + len(role_prefix))
                role, closing = (
                    unescape(formatted[pos + len(role_prefix) : header_end]),
                    fallback_closing,
                )
                header_end += len(role_suffix)
            else:
                header_end = formatted.index("\n", pos)
                role, closing = by_opening_marker[formatted[pos:header_end]]
            body_end = formatted.index(f"\n{closing}\n", header_end + 1)
            yield role, unescape(formatted[header_end + 1 : body_end])
            pos = body_end + len(closing) + 2


def unescape(text: str) -> str:
    """Restore text that was escaped by ``ChatTemplate.escape``."""
    return _ESCAPE.sub(lambda match: chr(int(match[1])), text)


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
    section_records: int = 4096,
    part_chars: int = 1 << 22,
) -> DataFrame:
    """Format the JSON ``record`` rows of each ``conv_id``, ordered by ``position``.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans`` (code point offsets, end-exclusive).
    Most conversations produce one row. Those that span multiple sections of ``section_records``
    positions, or exceed ``part_chars`` characters, are split across tasks and rows and must be
    read in ``part`` order.

    Null positions sort last, and ties are broken by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and null ids form one conversation. Records that produce no
    turns are counted in ``n_unmapped``; use ``with_canonical_turns`` to identify them.
    """
    canonical_df = with_canonical_turns(
        records_df.select("conv_id", "position", "record"), "record", layouts
    )
    canonical_df = with_columns(
        canonical_df.select("conv_id", "position", "turns"),
        section=f"coalesce(position DIV {section_records}, {2**63 - 1})",
        # Tie-breakers that keep a record's turns together when records share a position.
        content="IF(size(turns) > 1, xxhash64(turns), NULL)",
        copy="IF(size(turns) > 1, monotonically_increasing_id(), NULL)",
    )
    turns_df = canonical_df.selectExpr(
        "* EXCEPT (turns)", "posexplode_outer(turns) AS (place, turn)"
    )

    role = expr("coalesce(turn.role, '')")
    role_prefix, role_suffix, closing = map(lit, template.other_markers)
    opening = concat(role_prefix, template.escape(role), role_suffix)
    for name, markers in template.markers.items():
        opening = when(role == name, markers[0]).otherwise(opening)
        closing = when(role == name, markers[1]).otherwise(closing)
    order_by = "ORDER BY position NULLS LAST, content, copy, place, turn.role NULLS LAST, turn.text"
    turns_df = with_columns(
        with_columns(
            turns_df,
            number=f"row_number() OVER (PARTITION BY conv_id, section {order_by})",
        ),
        opening=opening,
        body=template.escape(col("turn.text")),
        closing=closing,
        has_loss=role.isin(list(template.loss_roles)) & col("place").isNotNull(),
    )
    turns_df = with_columns(
        turns_df, text=r"coalesce(concat(opening, '\n', body, '\n', closing, '\n'), '')"
    )
    cumulative_length = (
        "sum(length(text)) OVER (PARTITION BY conv_id, section ORDER BY number)"
    )
    turns_df = with_columns(turns_df, head="length(opening) + 1", chars="length(body)")
    turns_df = with_columns(turns_df, offset=f"{cumulative_length} - length(text)")

    parts_df = aggregate_by(
        turns_df,
        ["conv_id", "section", f"offset DIV {part_chars} AS piece"],
        turns="sort_array(collect_list(struct(offset, head, chars, has_loss, text)))",
        n_unmapped="count_if(place IS NULL)",
    )
    span_start = "turn.offset + turn.head - turns[0].offset"
    return parts_df.selectExpr(
        "conv_id",
        "struct(section, piece) AS part",
        "array_join(turns.text, '') AS text",
        f"""transform(filter(turns, turn -> turn.has_loss),
            turn -> named_struct('start', {span_start}, 'end', {span_start} + turn.chars)) AS loss_spans""",
        "n_unmapped",
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute content digests for each formatted conversation, to validate it against its source.

    ``turns_sha256`` covers the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is
    order-dependent, so the parts of each conversation are streamed through it sequentially.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGESTS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_conversation(conv_id: object, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in template.parse(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            hash_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, 4096):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(process_partition, schema)
