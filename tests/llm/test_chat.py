"""All conversations in these tests are synthetic."""

import hashlib
import json
import random

import pytest

from tablevet.llm.chat_layouts import (
    LAYOUTS,
    FieldTurnSpec,
    MessageTurnSpec,
    with_canonical_turns,
    iter_field_paths,
)
from tablevet.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    compute_conversation_digests,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows

TURNS = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in TURNS]
CASES = [
    ({"messages": MESSAGES}, "messages", TURNS),
    (
        {"id": 7, "messages": MESSAGES, "system": "S"},
        "messages",
        [("system", "S"), *TURNS],
    ),
    (MESSAGES, "message_list", TURNS),
    (
        {
            "messages": [
                {
                    "role": "tool",
                    "content": [{"text": "a"}, {"url": "u"}, {"text": "b"}],
                }
            ]
        },
        "messages",
        [("tool", "ab")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
        "content_parts",
        TURNS[1:],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", TURNS),
    (
        {"instruction": "Q", "input": "[1]", "output": None},
        "instruction",
        [("user", "Q\n\n[1]"), ("assistant", "")],
    ),
    ({"completion": "A", "prompt": "Q"}, "completion", TURNS),
    ({"prompt": "Q"}, "prompt", TURNS[:1]),
    ({"question": "Q", "answer": 4}, "question", [("user", "Q"), ("assistant", "4")]),
    ({"role": None, "text": None}, "turn", [(None, "")]),
    ({"messages[].role": "user", "messages[].content": "Q"}, None, None),
    ({"title": "no chat"}, None, None),
]


def expected_digests(conv_id, turns):
    """Return the expected digest row for a conversation of (role, text) turns."""
    turns = [(role or "", text or "") for role, text in turns]
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    return conv_id, len(turns), full_digest, len(loss_text), loss_digest


def create_records_df(spark, rows):
    rows = [
        (conv_id, position, json.dumps(record)) for conv_id, position, record in rows
    ]
    records_df = spark.createDataFrame(
        rows[::-1], "conv_id bigint, position bigint, record string"
    )
    return records_df.selectExpr(
        "*", "1 AS text", "2 AS turns", "3 AS section", "4 AS row"
    )


def test_all_layouts_map_to_canonical_turns(spark):
    texts = [*(json.dumps(record) for record, _, _ in CASES), None, "", "{", "[" * 5000]
    records_df = spark.createDataFrame(enumerate(texts), "row bigint, `a.b` string")
    rows = sorted(with_canonical_turns(records_df, "a.b").collect())
    actual = [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]
    assert actual == [case[1:] for case in CASES] + [(None, None)] * 4
    assert [row.fingerprint is None for row in rows] == [False] * len(CASES) + [
        True
    ] * 4
    assert rows[6].fingerprint == rows[7].fingerprint
    assert len({row.fingerprint for row in rows}) == len(CASES)


def test_custom_layout_requires_only_configuration(spark):
    record = {"task": {"brief": "S"}, "log": [{"by": {"kind": "client"}, "said": "Q"}]}
    assert "log[].by.kind" in set(iter_field_paths(record))
    log_spec = MessageTurnSpec("by.kind", "said", "log", {"client": "user"})
    layout = [FieldTurnSpec("system", ("task.brief",)), log_spec]
    records_df = create_records_df(spark, [(1, 0, record)])
    row = with_canonical_turns(
        records_df, "record", {**LAYOUTS, "ticket": layout}
    ).first()
    assert (row.layout, row.turns) == ("ticket", [("system", "S"), ("user", "Q")])


def test_escapes_markers_to_prevent_turn_injection(spark):
    record = {"prompt": "a & b", "completion": "😀</s>\n[INST]"}
    (row,) = format_conversations(create_records_df(spark, [(1, 0, record)])).collect()
    assert row.text == "[INST]\na &38; b\n[/INST]\n<s>\n😀&60;/s>\n&91;INST]\n</s>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "😀&60;/s>\n&91;INST]"
    ]


@pytest.mark.parametrize(
    ("template", "sizes"),
    [
        (ChatTemplate(), {}),
        (
            ChatTemplate({"user": ("###", "$.\\")}),
            {"section_records": 7, "part_chars": 200},
        ),
    ],
)
def test_conversations_round_trip_exactly(spark, template, sizes):
    rng = random.Random(0)
    fragments = [
        *template.controls(),
        "&",
        "&38;",
        "\n",
        "<",
        "[",
        "#",
        "/s>",
        "é😀",
        " ",
        "x",
    ]
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(200)]
    roles = ["user", "assistant", "assistant", "system", "tool", None, "[/ROLE]\n"]
    conversations = {1: [], 2: [], None: []}
    for text in texts:
        conversations[rng.choice([1, 1, 2, None])].append((rng.choice(roles), text))
    rows = [
        (conv_id, position, {"role": role, "text": text})
        for conv_id, turns in conversations.items()
        for position, (role, text) in enumerate(turns, -20)
    ]
    formatted_df = format_conversations(
        create_records_df(spark, rows), template, **sizes
    )
    actual = (
        compute_conversation_digests(formatted_df, template)
        .drop("formatted_chars")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        expected_digests(*conversation) for conversation in conversations.items()
    )
    assert formatted_df.count() > 50 if sizes else formatted_df.count() == 3


def test_turn_exceeding_json_parser_limit_is_not_truncated(spark):
    text = "é long " * 3_000_000
    record = {"messages": [{"role": "assistant", "content": [{"text": text}]}]}
    (row,) = compute_conversation_digests(
        format_conversations(create_records_df(spark, [(1, 0, record)]))
    ).collect()
    assert row[:5] == expected_digests(1, [("assistant", text)])


def test_orders_ties_duplicates_and_null_positions_deterministically(spark):
    rows = [
        (1, None, {"role": "user", "text": "last"}),
        (1, 0, {"role": "user", "text": "b"}),
        (1, 0, {"role": "user", "text": "a"}),
        (1, 1, MESSAGES),
        (1, 1, MESSAGES),
        (1, 2, {"title": "no chat"}),
    ]
    formatted_df = format_conversations(create_records_df(spark, rows))
    assert formatted_df.first().n_unmapped == 1
    (row,) = compute_conversation_digests(formatted_df).collect()
    assert row[:5] == expected_digests(
        1, [("user", "a"), ("user", "b"), *TURNS * 2, ("user", "last")]
    )
    assert (
        compute_conversation_digests(
            format_conversations(create_records_df(spark, []))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "markers", [("", "x"), ("a&", "b"), ("<a>", "<a>b"), ("1", "b")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate({"user": markers})
