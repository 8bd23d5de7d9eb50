"""Regex-based detection of PII with a recognizable format. All searches run in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Tie-break order for spans with the same start offset. The first four kinds have regex patterns.
KINDS = ("email", "ip", "card", "phone", "secret", "name")

# Context keywords that often precede a PII value, in English, German, French and Spanish.
CUES = {
    "name": (
        *(
            "Mr",
            "Mr.",
            "Mrs",
            "Mrs.",
            "Ms.",
            "Dr",
            "Dr.",
            "Prof.",
            "my name is",
            "full name:",
        ),
        *(
            "Herr",
            "Frau",
            "Monsieur",
            "Madame",
            "Mme",
            "Señor",
            "Señora",
            "Sr.",
            "Sra.",
        ),
    ),
    "phone": (
        "phone:",
        "Phone",
        "Tel.",
        "tel:",
        "Telefon",
        "téléphone",
        "teléfono",
        "call",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "api_key",
        "apikey",
        "secret_key",
    ),
    "key": ("ghp_", "gho_", "sk-", "sk_live_"),
}

# Four-letter access key prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``. ``by_pattern`` is true for regex matches."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True

    def order(self) -> tuple[int, int]:
        """Return the sort key: start offset, then kind."""
        return self.start, KINDS.index(self.kind)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping invalid ones entirely.

    An IP address needs four octets of at most 255, a card number 14 to 19 digits that pass the Luhn
    check, and a phone number a plus sign and 10 to 15 digits.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ipv4_address),
        ("card", _CARD, is_card),
        ("phone", _PHONE, lambda found: 10 <= len(_extract_digits(found)) <= 15),
    ):
        matches = pattern.finditer(text)
        spans += (Span(kind, *match.span()) for match in matches if is_valid(match[0]))
    return sorted(spans, key=Span.order)


def is_card(number: str) -> bool:
    """Return whether the number has 14 to 19 digits and a valid Luhn checksum."""
    digits = list(map(int, reversed(_extract_digits(number))))
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from each ``@``.

    Trying every start position instead would take quadratic time on long words.
    """
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        at_idx = domain.start()
        start = cursor + len(text[cursor:at_idx].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.end() if start < at_idx else at_idx
        if start < at_idx:
            yield Span("email", start, domain.end())


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
