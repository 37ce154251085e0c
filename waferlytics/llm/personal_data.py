"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) in linear time.

Each kind is matched independently, leftmost first and without overlaps. A match that fails
validation is discarded entirely; shorter substrings of it are not retried.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A labelled ``[start, end)`` range of a text, measured in code points."""

    kind: str
    start: int
    end: int


def find_personal_data(text: str) -> list[Span]:
    """Return PII spans sorted by start, then ``PII_KINDS`` order. Different kinds may overlap."""
    spans = list(_find_emails(text)) if "@" in text else []
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ipv4_address),
            ("card", _CARD_PATTERN, _is_card_number),
            ("phone", _PHONE_PATTERN, _is_phone_number),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def normalize_entity(span: Span, text: str) -> str:
    """Return a canonical ``kind:value`` key that ignores case, spacing and digit grouping."""
    normalized = " ".join(text[span.start : span.end].lower().split())
    value = (
        _extract_digits(normalized) if span.kind in ("card", "phone") else normalized
    )
    return f"{span.kind}:{value}"


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each domain.

    Searching forwards for the local part would take quadratic time on long words.
    """
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start()


def _extract_digits(written: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(written))


def _is_ipv4_address(written: str) -> bool:
    octets = (octet.lstrip("0") for octet in written.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(written: str) -> bool:
    digits = _extract_digits(written)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone_number(written: str) -> bool:
    return 9 <= len(_extract_digits(written)) <= 15
