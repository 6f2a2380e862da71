"""Character encoding detection and decoding for raw file contents."""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    greatest,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    pandas_udf,
    regexp_count,
    rlike,
    startswith,
    struct,
    substr,
    translate,
    when,
)

UTF8_COMPATIBLE = ("ASCII", "UTF-8")

# Bit flags, so the results for a file's blocks can be aggregated with ``bit_or``.
_NOT_ASCII = 1
_NOT_UTF8 = 2
_NOT_LATIN1 = 4
_NOT_WINDOWS = 8

# Python codecs for code pages that use bytes undefined in Windows-1252, most likely first.
_OTHER_CODE_PAGES = {
    "IBM850": "cp850",
    "MacRoman": "mac_roman",
    "Windows-1250": "cp1250",
    "IBM866": "cp866",
    "Windows-1251": "cp1251",
}


def decode_latin1(raw: Column) -> Column:
    """Decode bytes as Latin-1, producing one character per byte."""
    return decode(raw, "ISO-8859-1")


def detect_encoding_flags(raw: Column) -> Column:
    """Return a bitmask of the encodings that the bytes rule out."""

    def flag_if_matches(pattern: str, flag: int) -> Column:
        return when(rlike(decode_latin1(raw), lit(pattern)), flag).otherwise(0)

    flags = (
        when(is_valid_utf8(raw.cast("string")), 0).otherwise(_NOT_UTF8)
        + flag_if_matches(r"[\x80-\x9f]", _NOT_LATIN1)
        + flag_if_matches(r"[\x81\x8d\x8f\x90\x9d]", _NOT_WINDOWS)
    )
    return when(
        flag_if_matches(r"[\x80-\xff]", _NOT_ASCII) > 0, flags + _NOT_ASCII
    ).otherwise(0)


def infer_encoding(flags: Column) -> Column:
    """The first that fits of ASCII, UTF-8, ISO-8859-1 and Windows-1252; ISO-8859-1 if none does."""
    return (
        when(flags == 0, "ASCII")
        .when(flags.bitwiseAND(_NOT_UTF8) == 0, "UTF-8")
        .when(
            flags.bitwiseAND(_NOT_LATIN1 | _NOT_WINDOWS) == _NOT_LATIN1, "Windows-1252"
        )
        .otherwise("ISO-8859-1")
    )


def is_fallback(flags: Column) -> Column:
    """Check whether the flags rule out all of the common encodings."""
    fallback_mask = _NOT_UTF8 | _NOT_WINDOWS
    return flags.bitwiseAND(fallback_mask) == fallback_mask


def detect_code_page(raw: Column) -> Column:
    """Return the alternative code page that decodes the most bytes above 0x7F as letters."""

    def count_letters(codec: str) -> Column:
        upper_half = bytes(range(0x80, 0x100)).decode(codec, "replace")
        letters = (
            rf"\x{byte:x}"
            for byte, char in enumerate(upper_half, 0x80)
            if char.isalpha()
        )
        return regexp_count(decode_latin1(raw), lit(f"[{''.join(letters)}]"))

    scores = (
        struct(
            count_letters(codec).alias("letters"),
            lit(-rank).alias("rank"),
            lit(name).alias("name"),
        )
        for rank, (name, codec) in enumerate(_OTHER_CODE_PAGES.items())
    )
    return greatest(*scores)["name"]


def decode_bytes(raw: Column, encoding: Column, is_file_start: Column) -> Column:
    """Decode bytes using the detected encoding, stripping a UTF-8 file's byte order mark (BOM).

    Each maximal ill-formed UTF-8 subsequence becomes one replacement character.
    """
    c1_bytes = bytes(range(0x80, 0xA0))
    controls = c1_bytes.decode("latin1")
    symbols = c1_bytes.decode("cp1252", "replace")
    cp1252_text = translate(decode_latin1(raw), controls, symbols)
    has_bom = is_file_start & startswith(raw, lit(codecs.BOM_UTF8))
    without_bom = when(has_bom, substr(raw, lit(len(codecs.BOM_UTF8) + 1))).otherwise(
        raw
    )
    return (
        when(encoding == "ISO-8859-1", decode_latin1(raw))
        .when(encoding == "Windows-1252", cp1252_text)
        .otherwise(make_valid_utf8(without_bom.cast("string")))
    )


def transcode_to_utf8(raw: Column, encoding: str) -> Column:
    """Transcode from any Python-supported encoding to UTF-8. Undecodable bytes become U+FFFD."""
    codec = codecs.lookup(encoding).name

    @pandas_udf("binary")
    def transcode(contents: pd.Series) -> pd.Series:
        return contents.map(lambda content: content.decode(codec, "replace").encode())

    return transcode(raw)
