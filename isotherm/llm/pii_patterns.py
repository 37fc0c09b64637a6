"""PII regexes: strict patterns for definite matches and loose patterns for candidate generation.

All searches run in linear time, even on text with long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

from isotherm.llm.spans import Span

KINDS = ("email", "ip", "card", "phone")

_DIGIT = re.compile("[0-9]")
_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_OCTET = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DOT = r"(?:\.| dot | DOT | ?[\[(](?:dot|\.)[\])] ?)"
_LOOSE_AT_DOMAIN = re.compile(
    rf"(?:@ ?|at |AT |[\[(]at[\])] ?)[\w-]++(?:{_DOT}[\w-]++)++"
)
# Matched on the reversed text before the at sign.
_REVERSED_LOCAL_PART = re.compile(r" ?[\w%+-]++(?:(?:\.| tod | TOD )[\w%+-]++)*+")
_MAX_LOCAL_PART_LENGTH = 100
_NUMBER_RUN = re.compile(r"[0-9]++(?:(?:\[\.\]|[ ()./-]{1,2})[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[+(]{0,2}([0-9]+)")
_LOOSE_IP = re.compile(r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}")
_LOOSE_IPV6 = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)(?!\w)"
)
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16)}
_MAX_DIGIT_GROUPS = 7


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for payment cards."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(product // 10 + product % 10 for product in weighted) % 10 == 0


def is_ipv4(value: str) -> bool:
    """Return whether ``value`` is four dot-separated octets in the range 0-255."""
    octets = value.split(".")
    return len(octets) == 4 and all(
        octet and _OCTET.fullmatch(octet) for octet in octets
    )


def find_strict_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost matches that pass validation. Spans of different kinds may overlap."""
    spans = list(_find_strict_emails(text))
    if _DIGIT.search(text):
        rules = (
            ("ip", _IP, is_ipv4),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans.extend(
                Span(kind, *match.span(), True)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    yield from _find_loose_emails(text)
    if text.count(":") > 1:
        yield from (Span("ip", *match.span()) for match in _LOOSE_IPV6.finditer(text))
    if first_digit := _DIGIT.search(text):
        for run in _NUMBER_RUN.finditer(text, first_digit.start()):
            yield from _find_numeric_candidates(text, run)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _find_strict_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching ``@domain`` and extending left over the local part.

    This finds the same matches as searching from the local part, without attempting a match at every letter.
    """
    cursor = 0
    for match in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_LOCAL_CHARACTERS))
        cursor = match.start()
        if start < match.start():
            yield Span("email", start, match.end(), True)
            cursor = match.end()


def _find_loose_emails(text: str) -> Iterator[Span]:
    for match in _LOOSE_AT_DOMAIN.finditer(text):
        prefix = text[max(match.start() - _MAX_LOCAL_PART_LENGTH, 0) : match.start()]
        starts_mid_word = match[0][0].isalpha() and not prefix.endswith(" ")
        if not starts_mid_word and (
            local_part := _REVERSED_LOCAL_PART.match(prefix[::-1])
        ):
            yield Span("email", match.start() - local_part.end(), match.end())


def _find_numeric_candidates(text: str, run: re.Match) -> Iterator[Span]:
    """Yield every sequence of consecutive digit groups with a plausible length, to separate adjacent numbers."""
    prefix = text[max(run.start() - 2, 0) : run.start()]
    groups = list(
        _DIGIT_GROUP.finditer(
            text, run.start() - len(prefix) + len(prefix.rstrip("+(")), run.end()
        )
    )
    for index, first_group in enumerate(groups):
        digit_count = 0
        for last_group in groups[index : index + _MAX_DIGIT_GROUPS]:
            digit_count += len(last_group[1])
            start, end = first_group.start(), last_group.end()
            yield from (
                Span(kind, start, end)
                for kind, counts in _DIGIT_COUNTS.items()
                if digit_count in counts
            )
            if _LOOSE_IP.fullmatch(text, start, end):
                yield Span("ip", start, end)
