"""Rule-based PII detection using regular expressions and validators."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span with code point offsets; ``end`` is exclusive."""

    start: int
    end: int
    kind: str


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for valid card numbers."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


# Regex and validator per entity type. The optional suffix lets a partial match consume its whole
# character run, which keeps the search linear on long runs; the validator then rejects that match.
_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (
        r"[0-9]++(?:(?:\.[0-9]++){3})?",
        lambda value: "." in value and all(map(is_octet, value.split("."))),
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 12 <= len(digits := _extract_digits(value)) <= 19
        and luhn_sum(digits) % 10 == 0,
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
RULE_KINDS = tuple(_RULES)


def rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, per entity type.

    Rejected matches are not rescanned for shorter ones.
    """
    return [
        Span(*match.span(), kind)
        for kind, (pattern, is_valid) in _RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
