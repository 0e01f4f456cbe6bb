"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic or published examples."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, read_table_rows
from tests.support import get_query_plan
from threadmill.llm.personal_data import (
    SHAPED_KINDS,
    PiiScanner,
    find_personal_data,
    redact_personal_data,
)
from threadmill.llm.queries import document_personal_data

SCANNER = PiiScanner()


def find_regex_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card(candidate: str) -> bool:
        reversed_digits = extract_digits(candidate)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
        return (
            14 <= len(reversed_digits) <= 19
            and sum(reversed_digits[::2] + doubled) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_extra_matches(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in SCANNER.spans(text.encode())
        if kind not in SHAPED_KINDS
    ]


FRAGMENTS = [
    *"@.+- ()aZ_%é😀İ:\n0179",
    "255",
    "256",
    "0001",
    "1.2.3",
    "4111 1111 1111 1111",
    "+49 30 ",
    "b.org",
    "tel",
]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_anchor_scan_matches_full_text_regexes(text):
    assert [
        span for span in SCANNER.spans(text.encode()) if span[0] in SHAPED_KINDS
    ] == find_regex_spans(text)


@pytest.mark.parametrize(
    ("around", "kind", "value"),
    [
        ("Write to {}.", "international_email", "jürgen.groß@bücher.example"),
        ("'{}'", "international_email", "o'neill@mail.example"),
        ("😀 {} or not", "disguised_email", "ann.lee [AT] mail [dot] example"),
        ('<a href="mailto:{}?subject=x">', "disguised_email", "ann%40mail.example"),
        ("ftp://{}@host/file", "login", "ann:s3cret!"),
        ("from [{}]:443", "ipv6", "2001:db8::8a2e:370:7334"),
        ("source:{}: refused", "ipv6", "2001:db8:0:0:0:0:2:1"),
        ("Tel.: {}, evenings", "local_phone", "(030) 555-0123"),
        ('{{"phone_number": "{}"}}', "local_phone", "555.010.0199"),
        ("IBAN {} is mine", "iban", "DE89 3704 0044 0532 0130 00"),
        ("my account is {}.", "iban", "GB82WEST12345698765432"),
        ("pay to {} BY MONDAY", "iban", "DE89 3704 0044 0532 0130 00"),
        ("({})", "iban", "FR1420041010050500013M02606"),
        ("paid by {}.", "card_details", "4111 1111 1111 1111 12/27 123"),
        ("{} Ann Lee", "card_details", "378282246310005|03|2029|1234"),
        ("card and code: {}", "card_details", "5555-5555-5555-4444 737"),
        ("call {}. 2024 was good", "run_on_phone", "+44 20 7946 0958"),
        ("{} - 0900-1700", "run_on_phone", "+1 (202) 555-0100"),
        ("Routing no. {}", "routing_number", "123456780"),
        ("SSN: {}", "social_security_number", "123-45-6789"),
        ("Kontonummer unbekannt, Acct #{} closed", "account", "0012-3456-78"),
        ("at {}, Springfield", "street", "221B Maple Tree Street, Apt. 4"),
        ("in der {} wohnt", "street", "Lindenstraße 12a"),
        ("au {}, Lyon", "street", "8 rue de la Paix"),
        ("en la {}.", "street", "Calle del Sol, 14"),
    ],
)
def test_parsers_find_exact_span_boundaries(around, kind, value):
    assert find_extra_matches(around.format(value)) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "IBAN DE89 3704 0044 0532 0130 01",
        "DE89 3704 0044 0532 0130 001, XDE89370400440532013000, de89370400440532013000",
        "4111 1111 1111 1112 12/27, 4111 1111 1111 1111 13/27, 7 4111 1111 1111 1111 12/27",
        "+1 202 555 0100 1234 5678, +12. 345 678 901 234 567",
        "routing 123456789, SSN 666-45-6789, SSN 123-00-6789",
        "hotel 5550123456 and accounting 12345678 and account 2024",
        "std::vector, a::b, 12:30:45, 00:1a:2b:3c:4d:5e",
        "meet (at) noon. see https://host.example/@name or @decorator.call",
        "the 3 long street parties on Main Street",
    ],
)
def test_no_false_positives_on_near_misses(text):
    assert find_extra_matches(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a@",
        "1",
        "1.",
        "+1 ",
        "a:",
        "://",
        "(at)",
        "iban ",
        "1 Ab street ",
        "mailto:",
        "4",
        "4111 ",
        "DE89 ",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.spans((unit * (300_000 // len(unit)) + "@").encode())
    assert time.process_time() - start_time < 3


def test_report_matches_reference_regexes(spark, tables):
    rows_by_doc_id = {
        row.doc_id: row for row in document_personal_data(spark, tables).collect()
    }
    for doc in read_table_rows(tables, "documents"):
        spans, row = find_regex_spans(doc["text"] or ""), rows_by_doc_id.pop(
            doc["doc_id"]
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in SHAPED_KINDS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert not rows_by_doc_id


def test_redacts_selected_kinds_with_placeholders_numbered_per_document(spark):
    text = "ann@a.example, bo@a.example, ANN@a.example at 10.0.0.1: +1 202 555 0100 or +1 (202) 555-0100"
    docs = corpus(spark, [(1, text), (2, "bo@a.example"), (3, None)])
    assert dict(
        redact_personal_data(docs, ["email", "phone"], numbered=True)
        .select("doc_id", "text")
        .collect()
    ) == {
        1: "[EMAIL_1], [EMAIL_2], [EMAIL_1] at 10.0.0.1: [PHONE_1] or [PHONE_1]",
        2: "[EMAIL_1]",
        3: None,
    }
    with pytest.raises(ValueError, match="unknown kind mail"):
        redact_personal_data(docs, ["mail"])


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    long_text = "word " * 400_000
    pii_rows = [
        (1, "é😀 zoë@a.example, +1 (202) 555-0100"),
        (2, f"{long_text}10.0.0.1"),
        (3, "0" * 5_000 + ".1.2.3"),
    ]
    docs = corpus(spark, EDGE_CASE_ROWS + pii_rows)
    result_df = find_personal_data(docs)
    assert result_df.count() == len(EDGE_CASE_ROWS) + 3 and get_query_plan(
        result_df
    ).count("Exchange") == get_query_plan(docs).count("Exchange")
    assert {
        row.doc_id: list(map(tuple, row.spans))
        for row in result_df.collect()
        if row.spans
    } == {
        1: [("international_email", 3, 16), ("phone", 18, 35)],
        2: [("ip", len(long_text), len(long_text) + 8)],
        3: [("ip", 0, 5_006)],
    }
    redacted_df = redact_personal_data(docs)
    expected = EDGE_CASE_ROWS + [
        (1, "é😀 [INTERNATIONAL_EMAIL], [PHONE]"),
        (2, f"{long_text}[IP]"),
        (3, "[IP]"),
    ]
    assert redacted_df.columns == docs.columns
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert (
        find_personal_data(corpus(spark, [])).isEmpty()
        and redact_personal_data(corpus(spark, [])).isEmpty()
    )
