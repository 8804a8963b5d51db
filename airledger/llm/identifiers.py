"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers.

Each kind uses leftmost, non-overlapping matching, and matches that fail validation are dropped.
All searches run in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every numeric identifier is fully contained in a span matching this pattern.
_NUMERIC_SPAN = re.compile(r"[+0-9][ ().+0-9-]{6,}")
_NON_DIGITS = re.compile(r"[^0-9]")


class Identifier(NamedTuple):
    """A match with ``start`` and ``end`` offsets in code points and its normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the identifiers in ``text``, in ``IDENTIFIER_KINDS`` order and then by start offset.

    Matches of different kinds may overlap.
    """
    identifiers = list(_find_emails(text))
    numeric_spans = [span_match.span() for span_match in _NUMERIC_SPAN.finditer(text)]
    for kind, pattern, parse_value in (
        ("ip", _IP, _parse_ip_address),
        ("card", _CARD, _parse_card_number),
        ("phone", _PHONE, _parse_phone_number),
    ):
        for match in (
            m for span in numeric_spans for m in pattern.finditer(text, *span)
        ):
            if value := parse_value(match[0]):
                identifiers.append(Identifier(kind, *match.span(), value))
    return identifiers


def _find_emails(text: str) -> Iterator[Identifier]:
    """Match each domain first, then scan back for the local part to avoid rescanning long words."""
    last_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", 0, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield Identifier("email", start, last_end, text[start:last_end].lower())


def _parse_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(match: str) -> str | None:
    digits = _NON_DIGITS.sub("", match)
    return digits if 13 <= len(digits) <= 19 and _passes_luhn(digits) else None


def _parse_phone_number(match: str) -> str | None:
    digits = _NON_DIGITS.sub("", match)
    return digits if 9 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    undoubled = map(int, digits[::-2])
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(undoubled) + sum(value // 10 + value % 10 for value in doubled)
    ) % 10 == 0
