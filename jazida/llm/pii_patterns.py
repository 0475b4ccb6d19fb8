"""Regex-based PII detection and check digit validation."""

import re
from collections.abc import Iterator

from jazida.llm.spans import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

_NOT_DIGIT = re.compile(r"[^0-9]")


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in a value as integers."""
    return list(map(int, _NOT_DIGIT.sub("", value)))


def is_card_number(value: str) -> bool:
    """Return whether a value has 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_valid_cpf(value: str) -> bool:
    """Return whether a value is an 11-digit CPF (Brazilian tax ID) with valid check digits."""
    digits = extract_digits(value)
    return (
        len(digits) == 11
        and len(set(digits)) > 1
        and digits == append_cpf_check_digits(digits[:9])
    )


def append_cpf_check_digits(digits: list[int]) -> list[int]:
    """Return the nine CPF base digits followed by their two check digits."""
    for _ in range(2):
        weighted_sum = sum(
            digit * weight for weight, digit in enumerate(reversed(digits), start=2)
        )
        digits = [*digits, weighted_sum * 10 % 11 % 10]
    return digits


def is_ip_address(value: str) -> bool:
    """Return whether a value is an IPv4 address: four dot-separated numbers up to 255."""
    octets = value.split(".")
    return len(octets) == 4 and all(
        octet.isascii() and octet.isdigit() and int(octet.lstrip("0")[:4] or 0) <= 255
        for octet in octets
    )


# Regex and validator for each PII kind. The email and IP patterns also consume partial matches,
# which their validators then reject; retrying from every character would take quadratic time.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"[0-9][0-9]*(\.[0-9]+\.[0-9]+\.[0-9]+)?"), is_ip_address),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])++"), is_card_number),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind, skipping invalid ones."""
    has_digit = any(digit in text for digit in "0123456789")
    for kind, (pattern, is_valid) in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            yield from (
                Span(*m.span(), kind, True)
                for m in pattern.finditer(text)
                if is_valid(m[0])
            )
