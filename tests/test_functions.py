"""Tests for cell-level expressions on hand-picked edge cases and fuzzed text."""

import random
from datetime import datetime

import pytest

from tablevet.functions.names import with_name_hints
from tablevet.functions.text import with_normalized_keys
from tablevet.operators.cleaning import mark_missing
from tablevet.operators.values import describe_values
from tests.brute import cells
from tests.brute.tables import is_garbled
from tests.helpers import SETTINGS, collect_by_key, collect_rows, create_raw_df

VALUES_BY_TYPE = {
    None: [
        None,
        "",
        " \t",
        "\xa0",
        "NA",
        " n/a\r",
        "NaN",
        "Null",
        "-",
        "?",
        "\x1cnil\x85",
    ],
    "integer": ["0", "-0", "+5", " 007 ", "20240101", "9" * 400],
    "float": ["1.", ".5", "-1.5e3", "1E-03", "1e999"],
    "boolean": ["Y", "non", " TRUE ", "f"],
    "date": ["2020-13-45", "2020/01/31", "31/01/2020", "31-01-2020", "00.00.0000"],
    "datetime": ["2020-01-01 10:00", "2020-01-01T25:61:61.123456789Z"],
    "string": [
        "--",
        "n.a.",
        "1,5",
        "inf",
        "12d",
        "0x1F",
        ".",
        "1e",
        "٣",
        "1 2",
        "31/01-2020",
    ],
}
TIMESTAMP_CASES = {
    "01/02/2020": datetime(2020, 2, 1),
    " 29.02.2020\n": datetime(2020, 2, 29),
    "0001-01-01": datetime(1, 1, 1),
    "1582-10-10": datetime(1582, 10, 10),
    "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
    "9999-12-31 23:59:59.9999999999999": datetime(9999, 12, 31, 23, 59, 59, 999_999),
    "12/31/2020": None,
    "29.02.1900": None,
    "0000-12-31 23:59:59.999999": None,
    "2020-01-01 24:00": None,
    "2020-01-01 23:59:60": None,
    "2020-01-01T10:00:00+01:00": None,
    "2020-1-1": None,
    "2020": None,
}
KEY_NORMALIZATION_CASES = {
    "5": "5",
    "5.00": "5",
    " -5.0 ": "-5",
    "05": "05",
    "+5": "+5",
    "5.": "5.",
    "5.50": "5.50",
}


def describe_texts(spark, texts):
    raw_df = create_raw_df(spark, ["raw_value"], [(text,) for text in texts])
    normalized_df = with_normalized_keys(raw_df, SETTINGS, key=raw_df["raw_value"])
    return collect_by_key(describe_values(normalized_df, SETTINGS), "raw_value")


def test_infers_value_types(spark):
    expected = {
        text: value_type
        for value_type, texts in VALUES_BY_TYPE.items()
        for text in texts
    }
    assert {
        text: row["kind"] for text, row in describe_texts(spark, expected).items()
    } == expected


def test_parses_timestamps(spark):
    assert {
        text: row["moment"]
        for text, row in describe_texts(spark, TIMESTAMP_CASES).items()
    } == TIMESTAMP_CASES


def test_parses_only_finite_well_formed_numbers(spark):
    expected = {" 1.5e2": 150.0, "-.5": -0.5} | dict.fromkeys(
        ["1e999", "-1e999", "1d", "inf"]
    )
    assert {
        text: row["number"] for text, row in describe_texts(spark, expected).items()
    } == expected


def test_key_normalization_is_idempotent(spark):
    assert {
        text: row["key"]
        for text, row in describe_texts(spark, KEY_NORMALIZATION_CASES).items()
    } == KEY_NORMALIZATION_CASES
    assert all(
        row["key"] == key
        for key, row in describe_texts(spark, KEY_NORMALIZATION_CASES.values()).items()
    )


def test_fuzzed_text_parsing_matches_brute_force(spark):
    # Generate synthetic inputs by randomly mutating well-formed values.
    seed_values = [
        text for texts in VALUES_BY_TYPE.values() for text in texts if text
    ] + [*TIMESTAMP_CASES, *KEY_NORMALIZATION_CASES]
    mutations = [
        "",
        *"0129.-/:+eETZ \t\n\xa0\x1f\x7fÃ©İ\N{EM SPACE}\N{ZERO WIDTH SPACE}😀",
    ]
    rng = random.Random(7)
    texts = set()
    for _ in range(20_000):
        text = rng.choice(seed_values)
        position = rng.randint(0, len(text))
        texts.add(
            text[:position]
            + rng.choice(mutations)
            + text[position + rng.randint(0, 2) :]
        )
    for text, row in describe_texts(spark, texts).items():
        expected_type = None if cells.missing(text) else cells.kind(text)
        assert (row["kind"], row["date_format"]) == (
            expected_type,
            cells.layout(text),
        ), text
        assert (row["number"], row["moment"]) == (
            cells.number(text),
            cells.moment(text),
        ), text
        assert (row["key"], row["is_garbled"]) == (
            cells.key(text),
            is_garbled(text),
        ), text
        assert (
            text if row["unpadded"] is None else row["unpadded"]
        ) == text.strip(), text


@pytest.mark.parametrize(
    ("name", "words", "hints"),
    [
        ("orderID", ["order", "id"], (True, True, True)),
        ("Order Id ", ["order", "id"], (True, True, True)),
        ("orderid", ["orderid"], (False, False, True)),
        ("HTTPCode2Ref.1", ["httpcode2", "ref", "1"], (False, True, True)),
        ("größe", ["gr", "e"], (False, False, False)),
        ("№", [], (False, False, False)),
    ],
)
def test_name_hints(spark, name, words, hints):
    [row] = collect_rows(
        with_name_hints(create_raw_df(spark, ["column_name"], [(name,)]), SETTINGS)
    )
    assert (row["name_words"], row["last_word"]) == (words, "".join(words[-1:]))
    assert (row["is_id_like"], row["is_reference_like"], row["may_refer"]) == hints


def test_missing_columns_are_listed_in_schema_order(spark):
    raw_df = create_raw_df(
        spark, ["z.z", "a", "m"], [(None, "0", " NIL"), ("--", "n.a.", "x")]
    )
    rows_by_seq = collect_by_key(mark_missing(raw_df, SETTINGS), "row_seq")
    assert (rows_by_seq[1]["missing_columns"], rows_by_seq[1]["missing_count"]) == (
        ["z.z", "m"],
        2,
    )
    assert (rows_by_seq[2]["missing_columns"], rows_by_seq[2]["missing_count"]) == (
        [],
        0,
    )
