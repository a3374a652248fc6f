"""Detect PII that can be identified by format alone. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def has_digit(text: str) -> bool:
    return any(digit in text for digit in string.digits)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each email address, scanning backwards from the domain to avoid quadratic time."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    return 16 <= len(digits := extract_digits(found)) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 8 <= len(extract_digits(found)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _DOTTED_QUAD, _is_ip),
    ("card", _DIGIT_GROUPS, _is_card),
    ("phone", _INTERNATIONAL_NUMBER, _is_phone),
)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)``, ordered by kind and start. Each kind is matched leftmost-longest, then validated.

    Detects email addresses, IPv4 addresses, 16 to 19 digits that pass the Luhn check, and ``+`` with 8 to 15 digits.
    """
    if "@" in text:
        yield from (("email", *span) for span in _find_email_spans(text))
    for kind, pattern, is_valid in _NUMERIC_DETECTORS if has_digit(text) else ():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
