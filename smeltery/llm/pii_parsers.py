"""Local parsers that grow an anchor into a span of personal data.

A parser gets the text, where its anchor starts and ends, and a ``floor`` before which its last candidate ended. It
returns the candidate's start and end and whether it is valid, or None if the anchor is not part of a candidate.
Parsers never backtrack, so a text is searched in time proportional to its length.
"""

import re
import string
from collections.abc import Callable

Candidate = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], Candidate | None]

DIGITS = frozenset(string.digits)
ALPHANUMERIC = DIGITS | frozenset(string.ascii_letters)
_EMAIL_LOCAL_CHARS = ALPHANUMERIC | frozenset("._%+-")
_HOST_LABEL_CHARS = ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = DIGITS | frozenset(" ().-")
_SECRET_CHARS = ALPHANUMERIC | frozenset("_-+/=.~!@#$%^&*")
_URL_CHARS = ALPHANUMERIC | frozenset("-._~:/?#[]@!$&*+,;=%")

# Separators allowed between a keyword and its value, as in "Account no.: 123" and "token = 'abc'".
_KEYWORD_SEPARATOR = re.compile(
    r"\.?(?: (?:number|no|nr|id)\b\.?)?(?: is\b)?[ \t:#=]{1,4}", re.IGNORECASE
)
_ASSIGNMENT = re.compile(r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?""")

_IBAN = re.compile(
    r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
)
_SOCIAL_SECURITY = re.compile(r"([0-9]{3})[ -]?([0-9]{2})[ -]?([0-9]{4})\b")
_STREET = re.compile(
    r"[0-9]{1,5}[a-z]?,?(?: [\w.'-]{1,30}){1,4}? (?:street|st|road|rd|avenue|ave|lane|drive|boulevard|way|court)\b",
    re.IGNORECASE,
)
_PERSONAL_URL_PART = re.compile(
    r"^[^/?#]*@|/(?:~|@|users?/|profiles?/)\w|[?&](?:e?mail|user\w{0,5}|session\w{0,3})=\w"
)


def _run_end(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _run_start(text: str, position: int, allowed: frozenset[str], floor: int) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _group_ends(
    text: str, start: int, allowed: frozenset[str], separators: str, most: int = -1
) -> list[int]:
    """Return the end offsets of consecutive runs of allowed characters, delimited by single separators."""
    ends = []
    while len(ends) != most and (end := _run_end(text, start, allowed)) > start:
        ends.append(end)
        if end == len(text) or text[end] not in separators:
            break
        start = end + 1
    return ends


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _phone_number_end(text: str, start: int) -> int:
    """Return the offset after the last digit in a run of digits and phone number punctuation."""
    return _run_start(
        text, _run_end(text, start, _PHONE_CHARS), _PHONE_CHARS - DIGITS, start
    )


def email(text: str, anchor: int, anchor_end: int, floor: int) -> Candidate | None:
    """Parse an email address around an at-sign. Requires a local part and a domain with at least two labels."""
    start = _run_start(text, anchor, _EMAIL_LOCAL_CHARS, floor)
    label_ends = _group_ends(text, anchor_end, _HOST_LABEL_CHARS, ".")
    return (
        (start, label_ends[-1], True)
        if start < anchor and len(label_ends) > 1
        else None
    )


def ip_address(text: str, anchor: int, anchor_end: int, floor: int) -> Candidate | None:
    """Parse an IPv4 address around a digit followed by a dot. Valid if all four octets are at most 255."""
    start = _run_start(text, anchor, DIGITS, floor)
    octet_ends = _group_ends(text, start, DIGITS, ".", most=4)
    if len(octet_ends) < 4:
        return None
    octets = [part.lstrip("0") for part in text[start : octet_ends[-1]].split(".")]
    return (
        start,
        octet_ends[-1],
        all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def card(text: str, anchor: int, anchor_end: int, floor: int) -> Candidate:
    """Parse a card number, allowing single spaces or hyphens. Valid with 14 to 19 digits that pass the Luhn check."""
    end = _group_ends(text, anchor, DIGITS, " -")[-1]
    digits = _extract_digits(text[anchor:end])
    return anchor, end, 14 <= len(digits) <= 19 and _passes_luhn(digits)


def phone(text: str, anchor: int, anchor_end: int, floor: int) -> Candidate:
    """Parse an international phone number starting with a plus sign and a digit. Valid with 10 to 15 digits."""
    end = _phone_number_end(text, anchor_end)
    return anchor, end, 10 <= len(_extract_digits(text[anchor:end])) <= 15


def personal_url(text: str, anchor: int, anchor_end: int, floor: int) -> Candidate:
    """Parse a URL starting at its scheme. Only URLs that contain credentials or identify a user count as PII."""
    end = _run_start(
        text, _run_end(text, anchor_end, _URL_CHARS), frozenset(".,;:!?"), anchor_end
    )
    return anchor, end, bool(_PERSONAL_URL_PART.search(text[anchor_end:end]))


def _keyword_value_parser(
    separator: re.Pattern,
) -> Callable[[Callable[[str, int], tuple[int, bool]]], Parser]:
    """Decorate a function returning (end, is_valid) to parse the value that follows a keyword and ``separator``."""

    def decorator(parse_value: Callable[[str, int], tuple[int, bool]]) -> Parser:
        def parse(
            text: str, anchor: int, anchor_end: int, floor: int
        ) -> Candidate | None:
            separator_match = (
                None
                if text[anchor - 1 : anchor].isalnum()
                else separator.match(text, anchor_end)
            )
            return separator_match and (
                separator_match.end(),
                *parse_value(text, separator_match.end()),
            )

        return parse

    return decorator


@_keyword_value_parser(_KEYWORD_SEPARATOR)
def iban(text: str, start: int) -> tuple[int, bool]:
    """Parse an international bank account number (IBAN). Valid if it passes the mod-97 checksum."""
    if not (match := _IBAN.match(text, start)):
        return start, False
    compact = match[0].replace(" ", "")
    return (
        match.end(),
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1,
    )


@_keyword_value_parser(_KEYWORD_SEPARATOR)
def account(text: str, start: int) -> tuple[int, bool]:
    """Parse an account, customer or passport number: up to three uppercase letters followed by 6 to 20 digits."""
    digits_start = _run_end(text, start, frozenset(string.ascii_uppercase))
    end = max(_group_ends(text, digits_start, DIGITS, " -"), default=start)
    return (
        end,
        digits_start - start <= 3 and 6 <= len(_extract_digits(text[start:end])) <= 20,
    )


@_keyword_value_parser(_KEYWORD_SEPARATOR)
def social_security(text: str, start: int) -> tuple[int, bool]:
    """A United States social security number, valid unless one of its parts is never issued."""
    if not (match := _SOCIAL_SECURITY.match(text, start)):
        return start, False
    area, group, serial = map(int, match.groups())
    return match.end(), 0 < area < 900 and area != 666 and group > 0 and serial > 0


@_keyword_value_parser(_KEYWORD_SEPARATOR)
def local_phone(text: str, start: int) -> tuple[int, bool]:
    """Parse a phone number without a country code. Valid with 7 to 12 digits."""
    end = _phone_number_end(text, start)
    return end, 7 <= len(_extract_digits(text[start:end])) <= 12


@_keyword_value_parser(_KEYWORD_SEPARATOR)
def street_address(text: str, start: int) -> tuple[int, bool]:
    """Parse a house number followed by an English street name."""
    match = _STREET.match(text, start)
    return (match.end(), True) if match else (start, False)


@_keyword_value_parser(_ASSIGNMENT)
def secret(text: str, start: int) -> tuple[int, bool]:
    """Parse a password or key. Valid with at least eight characters, including a letter and a digit."""
    value = text[start : _run_end(text, start, _SECRET_CHARS)].rstrip(".")
    return start + len(value), len(value) >= 8 and any(map(str.isalpha, value)) and any(
        map(str.isdigit, value)
    )
