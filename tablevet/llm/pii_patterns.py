"""Regex detection of structured PII: email and IP addresses, card and phone numbers.

Each kind is matched left to right without overlap. A match that fails validation is dropped, with
no retry on a shorter substring. All searches take linear time, even on long alphanumeric runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text range in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches, in ``PATTERN_KINDS`` order and then by start."""
    matchers = (
        ("ip", _IP, _is_ipv4_address),
        ("card", _CARD, _is_card_number),
        ("phone", _PHONE, _is_phone_number),
    )
    return list(_find_emails(text)) + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in matchers
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield non-overlapping email spans by extending each domain match back over its local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, min_start := domain.end())


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in digits]


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits and a valid Luhn checksum."""
    reversed_digits = _extract_digits(text)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (
        13 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
    )


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
