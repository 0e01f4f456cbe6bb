"""Parsers that expand an anchor match into a full PII candidate and validate it.

Each parser takes the text and the anchor's ``start`` and ``end`` offsets, and may scan left as far as ``floor``,
the end of its previous candidate. It returns the parsed candidate, valid or not, or None. No region is rescanned
repeatedly, so the running time is linear in the text length for any input.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple


class Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], Candidate | None]

_LOCAL_PART_SYMBOLS = "._%+-"
_IS_LOCAL_PART_CHAR = frozenset(
    string.ascii_letters + string.digits + _LOCAL_PART_SYMBOLS
).__contains__
_IS_DIGIT = frozenset(string.digits).__contains__
_IS_IPV6_CHAR = frozenset(string.hexdigits + ":").__contains__

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_UNICODE_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")
_OBFUSCATED_DOMAIN = re.compile(r" ?[\w-]+(?:(?:\.| ?[\[({]dot[\])}] ?)[\w-]+)+", re.I)
_IPV4_SUFFIX = re.compile(r"(?:\.[0-9]+){3}")
_IPV6_SUFFIX = re.compile(r"[0-9A-Fa-f:]*(?:(?:\.[0-9]+){3})?")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRICT_INTL_PHONE = re.compile(
    r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,14}(?![ .-]?\d)", re.A
)
_CARD_AND_DETAILS = re.compile(
    r"(?<![\w+.])(?<!\d[ -])(?P<number>\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"
    r"(?:[ |](?:0[1-9]|1[0-2])[/|-](?:20)?\d\d(?:[ |]\d{3,4})?|[ |]\d{3}(?![ -]\d))(?!\w)",
    re.A,
)
_URL_USERINFO = re.compile(r"[^\s/?#@<>\"]+(?=@[\w\[])")
_URL_ENCODED_EMAIL = re.compile(r"[\w.+-]+%40[\w-]+(?:\.[\w-]+)+")

# European country codes, grouped by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    31: "MT",
}
IBAN_PATTERNS = {
    country: re.compile(
        rf"(?<!\w){country}\d\d(?: ?[A-Z\d]){{{length - 4}}}(?!\w)", re.A
    )
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}

# Text allowed between a keyword and its value, as in "account no.: 123" or '"phone_number": "123"'.
_KEYWORD_SEPARATOR = re.compile(
    r"(?:[ _-]?(?:number|num|nr|no|id))?(?![^\W\d])(?: is\b)?[\s\"'.:=#]{0,6}", re.I
)

_NAME = r"[A-ZÀ-ÖØ-Þ][^\W\d_]{1,24}"
_NUMBER_AND_NAME = re.compile(
    rf"(?<![\w.,-])\d{{1,5}}[A-Za-z]? (?:(?:{_NAME}|\d{{1,3}}(?:st|nd|rd|th)) ){{1,3}}\Z"
)
_HOUSE_NUMBER = r"\d{1,4}[a-z]?(?![\w-]|\.\d)"
_STREET_CONTEXT_CHARS = 96


def _find_token_start(
    text: str, pos: int, floor: int, is_token_char: Callable[[str], bool]
) -> int:
    while pos > floor and is_token_char(text[pos - 1]):
        pos -= 1
    return pos


def _digits(text: str) -> str:
    return "".join(filter(_IS_DIGIT, text))


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    local_start = _find_token_start(text, start, floor, _IS_LOCAL_PART_CHAR)
    domain = _DOMAIN.match(text, end)
    return (
        Candidate(local_start, domain.end()) if domain and local_start < start else None
    )


def international_email(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    """Parse an address with non-ASCII letters or an apostrophe, which :func:`email` matches only partially at best."""
    local_start = _find_token_start(
        text,
        start,
        floor,
        lambda char: char.isalnum() or char in f"{_LOCAL_PART_SYMBOLS}'",
    )
    local_part = text[local_start:start].lstrip("'.")
    domain = _UNICODE_DOMAIN.match(text, end)
    if not (local_part and domain):
        return None
    return Candidate(
        start - len(local_part),
        domain.end(),
        "'" in local_part or not (local_part + domain[0]).isascii(),
    )


def spelled_email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an obfuscated email address such as ``name [at] host [dot] org``."""
    local_end = start - text.endswith(" ", 0, start)
    local_start = _find_token_start(text, local_end, floor, _IS_LOCAL_PART_CHAR)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        Candidate(local_start, domain.end(), domain[0][-2:].isalpha())
        if domain and local_start < local_end
        else None
    )


def ipv4(text: str, start: int, end: int, floor: int) -> Candidate | None:
    if not (suffix := _IPV4_SUFFIX.match(text, start + 1)):
        return None
    ip_start = _find_token_start(text, start, floor, _IS_DIGIT)
    octets = (
        octet.lstrip("0").zfill(3) for octet in text[ip_start : suffix.end()].split(".")
    )
    return Candidate(
        ip_start,
        suffix.end(),
        all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def ipv6(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an IPv6 address. At least three groups are required, so ``a::b`` in source code is rejected."""
    ip_start = _find_token_start(text, start, floor, _IS_IPV6_CHAR)
    ip_end = _IPV6_SUFFIX.match(text, end).end()
    if text[ip_start - 1 : ip_start].isalnum():
        ip_start = text.index(":", ip_start) + 1
    address = (
        text[ip_start:ip_end]
        if text.endswith("::", ip_start, ip_end)
        else text[ip_start:ip_end].removesuffix(":")
    )
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return Candidate(ip_start, ip_end, False)
    num_groups = len(address.replace(":", " ").split())
    return Candidate(
        ip_start,
        ip_start + len(address),
        num_groups >= 3 and not text[ip_end : ip_end + 1].isalnum(),
    )


def card(text: str, start: int, end: int, floor: int) -> Candidate | None:
    number = _GROUPED_DIGITS.match(text, start)
    digits = _digits(number[0])
    return Candidate(*number.span(), 14 <= len(digits) <= 19 and passes_luhn(digits))


def phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    number = _INTL_PHONE.match(text, start)
    return number and Candidate(*number.span(), 10 <= len(_digits(number[0])) <= 15)


def card_details(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a card number with a trailing expiry date or CVV, which :func:`card` would read as part of the number."""
    match = _CARD_AND_DETAILS.match(text, start)
    return match and Candidate(*match.span(), passes_luhn(_digits(match["number"])))


def run_on_phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a number that :func:`phone` rejects as too long because another follows a period, dash or parenthesis."""
    if not (loose_candidate := phone(text, start, end, floor)):
        return None
    strict_match = not loose_candidate.is_valid and _STRICT_INTL_PHONE.match(
        text, start
    )
    return (
        Candidate(*strict_match.span(), 10 <= len(_digits(strict_match[0])) <= 15)
        if strict_match
        else None
    )


def bare_iban(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an IBAN with no preceding keyword. It must be uppercase and have the correct length for its country."""
    pattern = IBAN_PATTERNS.get(text[start : start + 2])
    match = pattern and pattern.match(text, start)
    return match and Candidate(*match.span(), _valid_iban_prefix(match[0]) == match[0])


def login(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse the username and optional password between a URL's scheme and host."""
    match = _URL_USERINFO.match(text, end)
    return match and Candidate(*match.span())


def mail_link(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse the address in a ``mailto:`` link whose ``@`` is percent-encoded."""
    match = _URL_ENCODED_EMAIL.match(text, end)
    return match and Candidate(*match.span())


def _make_keyword_parser(
    value_regex: str, get_valid_prefix: Callable[[str], str | bool]
) -> Parser:
    """Build a parser for the value after a keyword. ``get_valid_prefix`` returns the value's valid prefix, if any."""
    pattern = re.compile(rf"(?:{value_regex})(?![\w-]|[.,]\d)", re.A)

    def parse(text: str, start: int, end: int, floor: int) -> Candidate | None:
        separator = not text[start - 1 : start].isalnum() and _KEYWORD_SEPARATOR.match(
            text, end
        )
        value = separator and pattern.match(text, separator.end())
        valid_prefix = value and get_valid_prefix(value[0])
        return (
            Candidate(value.start(), value.start() + len(valid_prefix))
            if valid_prefix
            else None
        )

    return parse


def _valid_iban_prefix(value: str) -> str:
    """Return the longest prefix of whole groups that passes the mod-97 checksum (ISO 13616).

    Shorter prefixes are tried because the match may include a trailing word.
    """
    while len(compact := value.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return value
        value = value.rpartition(" ")[0]
    return ""


def _validate_routing_number(value: str) -> str | bool:
    return (
        sum(weight * int(digit) for weight, digit in zip((3, 7, 1) * 3, value)) % 10
        == 0
        and value
    )


iban = _make_keyword_parser(
    r"[A-Za-z]{2}\d\d(?: ?[A-Za-z\d]){11,30}", _valid_iban_prefix
)
routing_number = _make_keyword_parser(r"\d{9}", _validate_routing_number)
social_security_number = _make_keyword_parser(
    r"(?!000|666|9)\d{3}([ -]?)(?!00)\d\d\1(?!0000)\d{4}", str
)
local_phone = _make_keyword_parser(r"\(?\d(?:[ ().-]{0,2}\d){6,14}", str)
parse_account_number = _make_keyword_parser(r"[A-Z]{0,3}\d(?:[ -]?\d){5,19}", str)


def _make_street_parser(prefix_pattern: re.Pattern | None, suffix_regex: str) -> Parser:
    """Build a street address parser from the patterns that precede and follow the street keyword."""
    suffix_pattern = re.compile(suffix_regex)

    def parse(text: str, start: int, end: int, floor: int) -> Candidate | None:
        if not (suffix := suffix_pattern.match(text, end)):
            return None
        if prefix_pattern is None:
            return Candidate(start, suffix.end(), not text[start - 1 : start].isalnum())
        prefix = prefix_pattern.search(
            text, max(start - _STREET_CONTEXT_CHARS, floor), start
        )
        return prefix and Candidate(prefix.start(), suffix.end())

    return parse


parse_english_street = _make_street_parser(
    _NUMBER_AND_NAME, r"\b(?:\.?,? (?:Apt|Suite|Unit)\.? #?\w{1,5}\b)?"
)
parse_german_street = _make_street_parser(
    re.compile(rf"\b(?:{_NAME}-){{0,2}}{_NAME}[ -]?\Z"), rf" {_HOUSE_NUMBER}"
)
parse_french_street = _make_street_parser(
    re.compile(r"(?<![\w.,-])\d{1,4}(?: bis| ter)?,? \Z"),
    rf" (?:de la |de l'|des |du |de |d')?{_NAME}(?:[ -]{_NAME})?",
)
parse_spanish_street = _make_street_parser(
    None, rf" (?:de la |de los |del |de )?{_NAME}(?: {_NAME})?,? {_HOUSE_NUMBER}"
)
