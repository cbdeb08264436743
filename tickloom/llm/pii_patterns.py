"""Regexes for fixed-format PII: e-mail and IP addresses, card and international phone numbers.

Matches of each kind are leftmost-first and non-overlapping. A match that fails validation is
dropped, and its substrings are not retried. Matching runs in linear time for any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS = str.maketrans("", "", " ().+-")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield e-mail spans by scanning back from the @, as trying every start would be quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.translate(_STRIP_SEPARATORS)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (luhn_doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(match.translate(_STRIP_SEPARATORS)) <= 15


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for every valid match, ordered by ``PATTERN_KINDS``, then start."""
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    return [("email", *span) for span in _find_emails(text)] + [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
