"""High-precision PII detection using regexes and validation checks."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "person",
    "address",
    "birth_date",
    "national_id",
    "account",
    "secret",
)

# Email matching starts at the @, and IP matching only at the first digit of a run. This finds the
# same matches as the naive regexes but avoids their quadratic time on long words and numbers.
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by ``KINDS`` order, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind that pass validation."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _has_valid_octets),
        ("card", _CARD, _is_card_number),
        ("phone", _PHONE, _has_phone_length),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sort_spans(spans)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero when the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        if local_part := _MAILBOX.match(text[search_start : domain.start()][::-1]):
            yield Span("email", domain.start() - local_part.end(), domain.end())
        search_start = domain.end() if local_part else domain.start()


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(number: str) -> bool:
    digits = _NON_DIGIT.sub("", number)
    return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _has_phone_length(number: str) -> bool:
    return 10 <= len(_NON_DIGIT.sub("", number)) <= 15
