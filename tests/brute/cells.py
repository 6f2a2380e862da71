"""Helpers for parsing and classifying cell values and tokenizing column names."""

import math
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from functools import cache
from types import SimpleNamespace

# Expected settings, duplicated here so that a mistake in the library's settings fails a test.
REFERENCE_SETTINGS = SimpleNamespace(
    as_of=datetime(2025, 1, 1),
    missing_tokens=["", *"na n/a nan null none nil - ?".split()],
    boolean_tokens="true false yes no y n oui non t f".split(),
    id_words="id code key ref no num number".split(),
    date_words="date datetime timestamp at dt".split(),
    float_words="""price amount freight cost total discount salary revenue weight tax fee margin
        profit""".split(),
    integer_words="quantity qty units stock count age year".split(),
    planned_words="required due expected planned expiry expiration".split(),
    non_negative_words="""price quantity qty freight amount cost total discount salary stock units
        weight fee age""".split(),
    fraction_words=["discount"],
    reference_words="reports parent manager ref owner supervisor boss".split(),
    event_words="""shipped delivered delivery closed end ended cancelled canceled returned paid
        completed resolved termination terminated left discontinued received""".split(),
    start_words="order start created creation begin open opened birth issue issued".split(),
    end_words="""shipped ship delivered delivery end closed required due return returned received
        hire paid""".split(),
)

_DATE_FORMATS = ("YYYY-MM-DD", "YYYY/MM/DD", "DD/MM/YYYY", "DD-MM-YYYY", "DD.MM.YYYY")
_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?Z?", re.ASCII
)


def percent(count, total, digits=2):
    return float(round(Fraction(100 * count, total), digits)) if total else 0.0


def four_places(number):
    if number is None or not math.isfinite(number) or abs(number) > 1e15:
        return number
    return float(round(Decimal(repr(number)), 4))


def firsts(items, limit=5):
    return list(dict.fromkeys(items))[:limit]


@cache
def missing(cell):
    return cell is None or cell.strip().lower() in REFERENCE_SETTINGS.missing_tokens


def _as_float(text):
    try:
        return float(text) if set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


@cache
def number(cell):
    value = _as_float((cell or "").strip())
    return value if value is not None and math.isfinite(value) else None


@cache
def layout(cell):
    text = (cell or "").strip()
    if _TIMESTAMP_PATTERN.fullmatch(text):
        return "YYYY-MM-DD hh:mm:ss"
    mask = re.sub("[0-9]", "0", text)
    return next(
        (fmt for fmt in _DATE_FORMATS if re.sub("[YMD]", "0", fmt) == mask), None
    )


@cache
def moment(cell):
    fmt, text = layout(cell), (cell or "").strip()
    if fmt is None:
        return None
    if timestamp_match := _TIMESTAMP_PATTERN.fullmatch(text):
        *fields, fraction = timestamp_match.groups("0")
        parts = [*map(int, fields), int(fraction.ljust(6, "0")[:6])]
    else:
        parts = [
            int(text[fmt.index(token) :][: len(token)])
            for token in ("YYYY", "MM", "DD")
        ]
    try:
        return datetime(*parts)
    except ValueError:
        return None


@cache
def kind(cell):
    text = cell.strip()
    if _as_float(text) is not None:
        return "integer" if text.lstrip("+-").isdigit() else "float"
    if text.lower() in REFERENCE_SETTINGS.boolean_tokens:
        return "boolean"
    if layout(cell):
        return "date" if layout(cell) in _DATE_FORMATS else "datetime"
    return "string"


@cache
def key(cell):
    if missing(cell):
        return None
    int_part, _, frac = cell.strip().partition(".")
    return (
        int_part
        if set(frac) == {"0"} and re.fullmatch("[+-]?[0-9]+", int_part)
        else cell.strip()
    )


def words(name):
    parts = re.split("(?<=[a-z0-9])(?=[A-Z])", name)
    return [token for part in parts for token in re.findall("[a-z0-9]+", part.lower())]
