"""Detect base64- or hex-encoded private keys in text, even when line-wrapped, quoted, commented out or escaped.

Each wrapped block is reassembled once, however many candidates start in it. Candidates are decoded lazily by
following their length fields, so keys can be any length and rejecting a false positive decodes only a few bytes.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

from threadmill.llm.key_formats import from_base64, match_private_key
from threadmill.llm.spans import Span

# Separators within encoded data: whitespace, escapes, string literal concatenation, and comment or reply markers.
_SEPARATOR = (
    r"""(?:(?<=\s)(?://+|--)(?=\s)|["'`][\s,+.&\\]*[bu]?["'`]|\\[nrt]|[\s\\#>*;%])"""
)
_ENCODED_CHARS = r"(?:[\w+/]+|-(?!----(?:BEGIN|END) ))+"
_ENCODED_RUN = re.compile(rf"(?=({_SEPARATOR}*))\1({_ENCODED_CHARS})", re.A)

# The encoded prefix of a DER sequence, OpenSSH key or PEM header, at the start of a long run of encoded characters.
_KEY_START = re.compile(
    r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt])|(?<=0x))"
    r"(?:(?P<hex>(?:30|6[Ff]70)[0-9A-Fa-f]{30})|(?:M[A-I]|b3Bl|LS0t)(?:[\w+/-]|\\{1,7}/){30})",
    re.A,
)
_ARMOR_SEPARATOR = rf"(?=({_SEPARATOR}*))\1"
_PEM_HEADER = re.compile(rf"-----BEGIN [A-Z ]{{1,40}}-----{_ARMOR_SEPARATOR}\Z")
_PEM_FOOTER = re.compile(
    rf"(?=((?:=|{_SEPARATOR})*))\1-----END [A-Z ]{{1,40}}-----|={{0,2}}"
)
_MAX_ARMOR_CHARS = 256

# Headers of a key in OpenSSL's traditional encrypted format (RFC 1421). The IV is one cipher block long.
_ENCRYPTED_PEM = re.compile(
    r"-----BEGIN [A-Z ]{0,28}PRIVATE KEY-----[^:]{1,200}?Proc-Type: ?4,ENCRYPTED[^:]{1,200}?"
    r"DEK-Info: ?[\w-]{1,40},(?P<vector>(?:[0-9A-Fa-f]{16}){1,2})\b"
)
_PEM_START = b"-----BEGIN "
_PARTIAL_PEM = re.compile(
    rb"-----BEGIN (?:(?!-----(?:BEGIN|END [A-Z ]+-----.))[\s -~])*", re.S
)


def find_private_key_spans(text: str) -> Iterator[Span]:
    """Yield the span of each private key in the text, including its PEM armor if present."""
    yield from _find_traditional_encrypted_keys(text)
    pos, block = 0, None
    while candidate := _KEY_START.search(text, pos):
        start, pos = candidate.span()
        if block is None or start >= block.end:
            block = _EncodedBlock(text, start)
        first_digit = block.digit_at(start)
        if key := _match_encoded_key(
            _LazyDecodedBytes(block.digits, first_digit, 4 if candidate["hex"] else 6)
        ):
            kind, num_digits = key
            header = _PEM_HEADER.search(text, max(start - _MAX_ARMOR_CHARS, 0), start)
            pos = _PEM_FOOTER.match(
                text, block.place_of(first_digit + num_digits - 1) + 1
            ).end()
            yield kind, header.start() if header else start, pos


class _EncodedBlock:
    """A block of base64 or hex ``digits`` with separators removed, from ``start`` up to the first other character."""

    def __init__(self, text: str, start: int) -> None:
        runs, self._places, self.end = [], [], start
        while run := _ENCODED_RUN.match(text, self.end):
            runs.append(run[2])
            self._places.append(run.start(2))
            self.end = run.end()
        self.digits = "".join(runs)
        self._firsts = [0, *accumulate(map(len, runs))]

    def digit_at(self, text_offset: int) -> int:
        run_index = bisect_right(self._places, text_offset) - 1
        return self._firsts[run_index] + text_offset - self._places[run_index]

    def place_of(self, digit_index: int) -> int:
        run_index = bisect_right(self._firsts, digit_index) - 1
        return self._places[run_index] + digit_index - self._firsts[run_index]


class _LazyDecodedBytes:
    """A byte view of hex (4 ``bits``) or base64 (6 ``bits``) digits from index ``first``. Slices decode on demand."""

    def __init__(self, digits: str, first: int, bits: int) -> None:
        self._digits = digits
        self._first = first
        self._bits = bits

    def __len__(self) -> int:
        return (len(self._digits) - self._first) * self._bits // 8

    def __getitem__(self, index: slice) -> bytes:
        # Align to a 3-byte boundary, which is also a digit boundary in both hex and base64.
        skip_bytes = index.start % 3
        start, stop = (
            self._first + self.digits_for(size)
            for size in (index.start - skip_bytes, index.stop)
        )
        return (from_base64 if self._bits == 6 else bytes.fromhex)(
            self._digits[start:stop]
        )[skip_bytes:]

    def digits_for(self, num_bytes: int) -> int:
        return -(-8 * num_bytes // self._bits)


def _match_encoded_key(data: _LazyDecodedBytes) -> tuple[str, int] | None:
    """Return the kind and encoded length of the private key at the start of ``data``, or None."""
    try:
        key = (
            _match_encoded_pem(data)
            if data[0 : len(_PEM_START)] == _PEM_START
            else match_private_key(data)
        )
        return key and (key[0], data.digits_for(len(data[0 : key[1]])))
    except ValueError:
        return None


def _match_encoded_pem(data: _LazyDecodedBytes) -> tuple[str, int] | None:
    """Match a base64-encoded PEM file. It has no length field, so the read size doubles until it covers the footer."""
    size = _MAX_ARMOR_CHARS
    while size < len(data) and _PARTIAL_PEM.fullmatch(data[0:size]):
        size *= 2
    pem = data[0:size].decode("latin-1")
    kind, start, end = next(find_private_key_spans(pem), ("", -1, -1))
    return (kind, end + pem.startswith("\n", end)) if start == 0 else None


def _find_traditional_encrypted_keys(text: str) -> Iterator[Span]:
    """Yield the spans of keys in OpenSSL's traditional encrypted format.

    The entire key structure is encrypted, so this can only check for complete armor and whole cipher blocks.
    """
    for headers in _ENCRYPTED_PEM.finditer(text):
        body = _EncodedBlock(text, headers.end())
        size = len(body.digits) * 6 // 8
        footer = _PEM_FOOTER.match(text, body.end)
        if (
            size
            and 2 * size % len(headers["vector"]) == 0
            and footer[0].endswith("PRIVATE KEY-----")
        ):
            yield "encrypted_key", headers.start(), footer.end()
