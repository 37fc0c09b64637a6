"""Format and context features for the PII candidate classifier."""

import ipaddress
import re

from isotherm.llm.boosting import NUM_FEATURE_BINS
from isotherm.llm.pii_patterns import KINDS, is_ipv4, passes_luhn
from isotherm.llm.spans import Span

# Context keywords that typically precede each kind of PII, and those that precede non-PII values.
PII_CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "server", "login", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "cell",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_CUES = tuple(
    "order invoice isbn serial tracking version build section total price date id ref available hosted online".split()
)

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 4
_SEPARATORS = " -.(/:[@+"
_GROUP = re.compile(r"[^\W_]+")
_WORD = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile("[0-9]+")
_DATE = re.compile(
    r"\b(?:(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d)\b"
)


def extract_features(text: str, span: Span) -> bytes:
    """Return the span's feature vector as one byte per feature, capped at ``NUM_FEATURE_BINS - 1``."""
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    features = (
        KINDS.index(span.kind),
        *_format_features(text[span.start : span.end]),
        *_context_features(left_context, text[span.end : span.end + 2], span.kind),
    )
    return bytes(min(feature, NUM_FEATURE_BINS - 1) for feature in features)


def _format_features(value: str) -> tuple[int, ...]:
    digits = "".join(_DIGITS.findall(value))
    group_lengths = [len(group) for group in _GROUP.findall(value)] or [0]
    separator_counts = [value.count(separator) for separator in _SEPARATORS]
    return (
        len(value),
        len(digits),
        sum(group_lengths) - len(digits),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        set(group_lengths[1:]) == {3},
        *separator_counts,
        sum(map(bool, separator_counts)),
        value.count("(") == value.count(")"),
        int(digits[:1] or 0),
        passes_luhn(digits),
        _is_ip_address(value.replace("[.]", ".")),
        bool(_DATE.search(value)),
        value.lower().count("dot"),
    )


def _context_features(
    left_context: str, right_context: str, kind: str
) -> tuple[int, ...]:
    nearest_words = _WORD.findall(left_context.lower())[::-1][:_CONTEXT_WORDS]

    def distance_to_cue(cues: tuple[str, ...]) -> int:
        return next(
            (distance for distance, word in enumerate(nearest_words) if word in cues),
            _CONTEXT_WORDS,
        )

    adjacent_chars = left_context[-2:].rjust(2) + right_context.ljust(2)
    return (
        distance_to_cue(PII_CUES[kind]),
        distance_to_cue(NON_PII_CUES),
        *map(_character_class, adjacent_chars),
    )


def _character_class(character: str) -> int:
    """Encode a character as an ordinal, from a clear delimiter (0) to a likely continuation of the value (4)."""
    checks = (
        character.isspace(),
        character in ",;\"'()",
        not character.isalnum(),
        character.isalpha(),
        True,
    )
    return checks.index(True)


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        return is_ipv4(value)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
