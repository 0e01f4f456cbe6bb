"""Minimal DER, SSH wire format and signed JWT parsing, used to distinguish credentials from random bytes."""

from __future__ import annotations

import base64
import json
import re
from typing import Protocol

SSH_MAGIC = b"openssh-key-v1\0"

_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DEPTH = 12

# One letter per ASN.1 tag: integer, bit string, octet string, null, object identifier, sequence.
_TAG_LETTERS = {0x02: "i", 0x03: "b", 0x04: "o", 0x05: "n", 0x06: "d", _SEQUENCE: "s"}

# ASN.1 structures of PKCS #1, OpenSSL DSA, SEC 1 and PKCS #8 private keys, written with the tag letters above.
_KEY_STRUCTURE_PATTERNS = {
    "rsa_key": re.compile(r"s\(i{9}(s\(.*\))?\)"),
    "dsa_key": re.compile(r"s\(i{6}\)"),
    "ec_key": re.compile(r"s\(io(x\(.*\))?\)"),
    "pkcs8_key": re.compile(r"s\(is\(d.*\)o(x.*)?\)"),
    "encrypted_key": re.compile(r"s\(s\(ds\(.*\)\)o\)"),
}

# Each format is a sequence that starts with version 0 or 1, or with a nested sequence identifying its cipher.
_DER_LENGTH = rb"(?:[\0-\x7f]|\x81.|\x82..|\x83...|\x84....)"
_DER_KEY_HEADER = re.compile(
    rb"\x30%b(?:\x02\x01[\0\x01]|\x30%b\x06)" % (_DER_LENGTH, _DER_LENGTH), re.S
)

# Valid signature sizes in bytes for each signing algorithm in RFC 7518 and RFC 8037.
_RSA_SIZES = range(128, 2049)
_SIGNATURE_SIZES = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": _RSA_SIZES
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": (64,),
        "ES256K": (64,),
        "ES384": (96,),
        "ES512": (132,),
        "EdDSA": (64, 114),
    },
}


class ByteSequence(Protocol):
    """Any object that supports ``len()`` and returns bytes when sliced."""

    def __len__(self) -> int: ...

    def __getitem__(self, index: slice) -> bytes: ...


def from_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that does not complete a byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def match_private_key(data: ByteSequence) -> tuple[str, int] | None:
    """Return the kind and length of the private key at the start of ``data``, or None.

    Public keys and certificates do not match.
    """
    try:
        header = data[0 : len(SSH_MAGIC)]
        if header == SSH_MAGIC:
            return "openssh_key", _ssh_key_length(data)
        if not _DER_KEY_HEADER.match(header):
            return None
        structure, length = _parse_der_element(data, 0, len(data), _MAX_DEPTH)
    except ValueError:
        return None
    return next(
        (
            (kind, length)
            for kind, pattern in _KEY_STRUCTURE_PATTERNS.items()
            if pattern.fullmatch(structure)
        ),
        None,
    )


def is_signed_token(header: str, signature: str) -> bool:
    """Check that the JWT header is a JSON object and that the signature size is valid for its ``alg``."""
    try:
        return (
            len(from_base64(signature))
            in _SIGNATURE_SIZES[json.loads(from_base64(header))["alg"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _parse_der_element(
    data: ByteSequence, offset: int, limit: int, max_depth: int
) -> tuple[str, int]:
    """Return an element's structure string and end offset. Children must fill their parent exactly at every level."""
    if offset + 2 > limit or not max_depth:
        raise ValueError("no room for an element")
    (tag, length), offset = data[offset : offset + 2], offset + 2
    if length & 0x80:
        num_length_bytes = length & 0x7F
        length = int.from_bytes(data[offset : offset + num_length_bytes], "big")
        offset = offset + num_length_bytes
        if length < 0x80:
            raise ValueError("a length that is indefinite or not in its shortest form")
    end = offset + length
    tag_letter = _TAG_LETTERS.get(tag, "x")
    if end > limit or (tag_letter in "ibod" and not length):
        raise ValueError("an element that is empty or overruns its parent")
    if not tag & _CONSTRUCTED:
        return tag_letter, end
    children = []
    while offset < end:
        child, offset = _parse_der_element(data, offset, end, max_depth - 1)
        children.append(child)
    return f"{tag_letter}({''.join(children)})", end


def _ssh_key_length(data: ByteSequence) -> int:
    cipher = _locate_ssh_string(data, len(SSH_MAGIC), len(data))
    kdf = _locate_ssh_string(data, cipher.stop, len(data))
    offset = _locate_ssh_string(data, kdf.stop, len(data)).stop
    public = _locate_ssh_string(data, offset + 4, len(data))
    private = _locate_ssh_string(data, public.stop, len(data))
    algorithm = _locate_ssh_string(data, public.start, public.stop)
    num_keys = int.from_bytes(data[offset : offset + 4], "big")
    private_size = private.stop - private.start
    if (
        num_keys != 1
        or algorithm.start == algorithm.stop
        or not private_size
        or private_size % 8
    ):
        raise ValueError("not one key in whole cipher blocks")
    if data[cipher] == b"none":
        check_ints = data[private.start : private.start + 8]
        private_algorithm = _locate_ssh_string(data, private.start + 8, private.stop)
        if (
            check_ints[:4] != check_ints[4:]
            or data[private_algorithm] != data[algorithm]
        ):
            raise ValueError("the private part does not belong to the public one")
    return private.stop


def _locate_ssh_string(data: ByteSequence, offset: int, limit: int) -> slice:
    """Return the slice covering the contents of the length-prefixed string at ``offset``."""
    end = offset + 4 + int.from_bytes(data[offset : offset + 4], "big")
    if end > limit:
        raise ValueError("a string that overruns the key")
    return slice(offset + 4, end)
