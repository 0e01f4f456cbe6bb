"""Secret scanning tests. All credentials are synthetic: the keys are random bytes in a valid structure."""

import base64
import hashlib
import json
import random
import re
import textwrap
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, read_table_rows
from threadmill.llm.key_formats import SSH_MAGIC, match_private_key
from threadmill.llm.queries import document_secrets
from threadmill.llm.secret_scan import find_secrets, redact_secrets, find_secret_spans

random_bytes = random.Random(0).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length_bytes = len(body).to_bytes((len(body).bit_length() + 7) // 8, "big")
    return (
        bytes(
            [tag, len(body)]
            if len(body) < 128
            else [tag, 128 + len(length_bytes), *length_bytes]
        )
        + body
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def pem(data: bytes) -> str:
    return "\n".join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def make_jwt(header: object, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text: str) -> list[tuple]:
    """Return secret spans except ``hex`` matches, which digit runs in upper-case hexadecimal also trigger."""
    return [span for span in find_secret_spans(text) if span[0] != "hex"]


DER_ALGORITHM_ID = encode_der(0x30, encode_der(6, random_bytes(9)), encode_der(5))
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(70)) for _ in range(8))
)
SSH_KEY_HEADER = (
    SSH_MAGIC
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(encode_ssh_strings(b"ssh-ed25519", random_bytes(32)))
)
PRIVATE_KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
        encode_der(0xA1, encode_der(3, random_bytes(66))),
    ),
    "pkcs8_key": encode_der(
        0x30, encode_der(2, b"\0"), DER_ALGORITHM_ID, encode_der(4, RSA)
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(
            0x30,
            encode_der(6, random_bytes(9)),
            encode_der(0x30, encode_der(4, random_bytes(8))),
        ),
        encode_der(4, random_bytes(200)),
    ),
    "openssh_key": SSH_KEY_HEADER
    + encode_ssh_strings(
        b"samesame" + encode_ssh_strings(b"ssh-ed25519", random_bytes(61))
    ),
}
INVALID_KEYS = {
    "public key": encode_der(0x30, DER_ALGORITHM_ID, encode_der(3, random_bytes(140))),
    "cut off": RSA[:-40],
    "inner length too long": RSA[:8] + b"\x7f" + RSA[9:],
    "random": b"\x30\x82\x01\x00" + random_bytes(256),
    "check numbers differ": SSH_KEY_HEADER
    + encode_ssh_strings(
        b"sameelse" + encode_ssh_strings(b"ssh-ed25519", random_bytes(61))
    ),
}
# Separators between PEM lines when a key is embedded in source code, comments, quoted replies or JSON.
LINE_SEPARATORS = [
    '\\n"\n    "',
    "\\n' +\n\t'",
    '",\r\n  "',
    '\\n"\n  + "',
    "\n# ",
    "\n> > ",
    "\n * ",
    "\n// ",
    "\\\\n",
    "\\\n",
]
KEY_ENCODERS = [
    *(
        lambda data, separator=separator: pem(data).replace("\n", separator)
        for separator in LINE_SEPARATORS
    ),
    lambda data: json.dumps(pem(data))[1:-1].replace("/", "\\/"),
    pem,
    b64,
    lambda data: base64.urlsafe_b64encode(data).decode(),
    lambda data: data.hex().upper(),
    lambda data: pem(data).replace("\n", "\\n"),
    lambda data: pem(data).replace("\n", "\r\n    "),
    lambda data: b64(pem(data).encode() + b"\n"),
]


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_detects_full_key_span_in_every_encoding(kind):
    for encode in KEY_ENCODERS:
        secret = encode(PRIVATE_KEYS[kind])
        assert find_validated_secrets(f"😀 é {secret} and more words") == [
            (kind, 4, 4 + len(secret))
        ]
        assert [span[0] for span in find_validated_secrets(f"{secret}\n{secret}")] == [
            kind,
            kind,
        ]


@pytest.mark.parametrize("name", INVALID_KEYS)
def test_invalid_private_keys_are_not_reported(name):
    assert not any(
        find_validated_secrets(f"see {encode(INVALID_KEYS[name])}.")
        for encode in KEY_ENCODERS
    )


@pytest.mark.parametrize("joint", ["\n", *LINE_SEPARATORS])
def test_traditional_encrypted_key_requires_complete_cipher_blocks(joint):
    def make_encrypted_pem(size: int) -> str:
        headers = (
            f"-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}\n\n"
        )
        return (
            pem(random_bytes(size))
            .replace("PRIVATE", "RSA PRIVATE")
            .replace("-----\n", headers)
            .replace("\n", joint)
        )

    for size in 592, 608, 624:
        assert find_validated_secrets(
            f"key {(secret := make_encrypted_pem(size))} end"
        ) == [("encrypted_key", 4, 4 + len(secret))]
    assert (
        find_validated_secrets(make_encrypted_pem(600))
        == find_validated_secrets(make_encrypted_pem(608)[:-40])
        == []
    )


def test_large_key_is_read_to_its_declared_length():
    large_key = encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(20_000)) for _ in range(8)),
    )
    for encode in KEY_ENCODERS:
        assert find_validated_secrets(secret := encode(large_key)) == [
            ("rsa_key", 0, len(secret))
        ]


KEY_PREFIXES = [
    b"\x30\x82\xff\xff" + random_bytes(44),
    RSA,
    SSH_KEY_HEADER,
    SSH_MAGIC + encode_ssh_strings(bytes(300_000)),
    pem(RSA).encode(),
]


@pytest.mark.parametrize("gap", ["\n", "\\" * 100_000 + "!"], ids=["lines", "escapes"])
@pytest.mark.parametrize("head", KEY_PREFIXES, ids=range(len(KEY_PREFIXES)))
def test_repeated_key_prefixes_do_not_cause_quadratic_scan_time(head, gap):
    start_time = time.process_time()
    chunk = b64(head[:48]) + gap
    assert find_validated_secrets(chunk * (2**20 // len(chunk))) == []
    assert time.process_time() - start_time < 2


def test_jwt_algorithm_must_match_signature_length():
    for valid_token in make_jwt({"alg": "HS256", "typ": "JWT"}, 32), make_jwt(
        {"alg": "RS256"}, 256
    ):
        assert find_secret_spans(f"Bearer {valid_token}.") == [
            ("signed_token", 7, 7 + len(valid_token))
        ]
    for header in (
        {"alg": "HS512"},
        {"alg": "none", "a": 1},
        {"typ": "JWT", "a": 1},
        {"alg": ["HS256"]},
    ):
        assert find_secret_spans(make_jwt(header, 32)) == []


def test_patterns_match_leftmost_then_drop_short_matches():
    assert find_secret_spans('API_Key" : "abcdef"') == [("assign", 0, 18)]
    assert find_secret_spans("secret=token: abcdefgh, paſſword=abcdefgh") == []
    assert find_secret_spans(f"AKIA{'Z' * 15} AKIA{'Z' * 16}") == [("access", 20, 40)]
    assert find_secret_spans(f"{'f' * 23} token={'f' * 24}") == [
        ("assign", 24, 54),
        ("hex", 30, 54),
    ]


@given(
    st.sampled_from([b"", b"\x30", b"\x30\x84", SSH_MAGIC, RSA[:20]]),
    st.binary(max_size=200),
)
def test_parser_handles_arbitrary_bytes(prefix, suffix):
    key_match = match_private_key(prefix + suffix)
    assert key_match is None or key_match[1] <= len(prefix + suffix)
    find_secret_spans(f"{b64(prefix + suffix)} {(prefix + suffix).hex()}")


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [*EDGE_CASE_ROWS, (1, f"{long_text}token={'a1' * 20} {pem(RSA)} end")]
    docs = corpus(spark, rows)
    detected = [
        (doc_id, [span.kind for span in spans])
        for doc_id, spans in find_secrets(docs).collect()
    ]
    assert sort_rows(detected) == sort_rows(
        [*((i, []) for i, _ in EDGE_CASE_ROWS), (1, ["assign", "hex", "rsa_key"])]
    )
    redacted_df = redact_secrets(docs, "#")
    assert redacted_df.columns == docs.columns
    assert sort_rows(row[:2] for row in redacted_df.collect()) == sort_rows(
        [*EDGE_CASE_ROWS, (1, f"{long_text}# # end")]
    )


def test_empty_input(spark):
    assert (
        find_secrets(corpus(spark, [])).collect()
        == redact_secrets(corpus(spark, [])).collect()
        == []
    )


def test_report_matches_regex_reference(spark, tables):
    patterns = {
        "assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]{6,}",
        "access": "AKIA[A-Z0-9]{16,}",
        "hex": "[0-9a-f]{24,}",
    }
    expected = []
    for doc in read_table_rows(tables, "documents"):
        spans_per_pattern = [
            [(kind, *m.span()) for m in re.finditer(pattern, doc["text"])]
            for kind, pattern in patterns.items()
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span))
            for span in sorted(sum(spans_per_pattern, []), key=lambda span: span[1])
        )
        expected.append(
            (
                doc["doc_id"],
                *map(len, spans_per_pattern),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert sort_rows(document_secrets(spark, tables).collect()) == sort_rows(expected)
