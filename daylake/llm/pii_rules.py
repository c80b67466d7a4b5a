"""Regex and checksum rules for PII: emails, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

# Patterns by kind; their order breaks ties between spans with the same start. Each runs in linear
# time: the email pattern consumes a local part even if no domain follows, and an IP match can only
# begin at the start of a digit run.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)

_NUMBER = re.compile(r"[0-9]+")
_EMAIL_HINT_PATTERN = re.compile(
    r"(?i)\w ?(@|[\[(]at[\])]) ?[\w-]+(\.| ?[\[(]dot[\])] ?| dot )\w"
)


class Span(NamedTuple):
    """A PII span with offsets in code points, end exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    """Return whether a value is valid for its kind, ignoring formatting. Unknown kinds pass."""
    numbers = _NUMBER.findall(value)
    digits = "".join(numbers)
    match kind:
        case "email":
            return bool(_EMAIL_HINT_PATTERN.search(value))
        case "ip":
            return len(numbers) == 4 and all(float(number) <= 255 for number in numbers)
        case "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
    return True


def rule_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start offset."""
    kinds = KINDS[:1] * ("@" in text) + KINDS[1:] * any(
        digit in text for digit in "0123456789"
    )
    spans = [
        Span(kind, *match.span())
        for kind in kinds
        for match in PATTERNS[kind].finditer(text)
        if (match[1] if kind == "email" else is_valid(kind, match[0]))
    ]
    return sorted(spans, key=lambda span: span.start)
