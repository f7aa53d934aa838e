"""Regex detection of fixed-format PII: e-mail addresses, IPv4 addresses, card and international phone numbers."""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_DIGITS = re.compile("[^0-9]")


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NOT_DIGITS.sub("", text)


def _is_ip(found: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) < 3 or len(digits) == 3 and digits <= "255"
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    return 14 <= len(digits := extract_digits(found)) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 10 <= len(extract_digits(found)) <= 15


_NUMERIC_MATCHERS = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches in linear time, dropping those that fail validation."""
    spans = list(_find_email_spans(text))
    for kind, (pattern, is_valid) in _NUMERIC_MATCHERS.items():
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield e-mail spans by expanding from the ``@``, since a left-to-right search is quadratic on long words."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()
