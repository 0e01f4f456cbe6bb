"""Detect and redact personally identifiable information (PII) in text using anchor expansion.

An Aho-Corasick automaton finds all anchors in a single pass: at-signs, URL schemes, keywords such as "IBAN",
and the leading digits of numbers. Parsers from :mod:`threadmill.llm.identifiers` run only at those anchors, expanding
in both directions to find the boundaries and validating the checksum or range. The corpus is read once with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import product
from string import digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from threadmill.llm import identifiers
from threadmill.llm.corpus import select_id_and_text
from threadmill.llm.spans import SPANS_SCHEMA, Span, replace_spans
from threadmill.llm.tasks import map_texts

# PII kinds that are detected by format alone. All others need a keyword or a check of the surrounding context.
SHAPED_KINDS = ("email", "ip", "card", "phone")

_STRIP_SEPARATORS = str.maketrans("", "", " -()")


def _expand_variants(*choices: str | list[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


# Each rule is (kind, lowercase anchors, parser). Spans with the same start offset are returned in rule order.
_DETECTION_RULES = [
    ("email", ["@"], identifiers.email),
    ("ip", _expand_variants(digits, ".", digits), identifiers.ipv4),
    ("card", _expand_variants(digits, ["", " ", "-"], digits), identifiers.card),
    ("phone", _expand_variants("+", digits), identifiers.phone),
    (
        "card_details",
        _expand_variants("23456", digits, digits, digits),
        identifiers.card_details,
    ),
    ("run_on_phone", _expand_variants("+", digits), identifiers.run_on_phone),
    ("international_email", ["@"], identifiers.international_email),
    ("disguised_email", ["[at]", "(at)", "{at}"], identifiers.spelled_email),
    ("disguised_email", ["mailto:"], identifiers.mail_link),
    ("login", ["://"], identifiers.login),
    ("ipv6", _expand_variants(":", f"{digits}abcdef:"), identifiers.ipv6),
    (
        "local_phone",
        ["tel", "telephone", "telefon", "phone", "mobile", "fax", "sms"],
        identifiers.local_phone,
    ),
    ("iban", ["iban", "account", "konto", "compte", "cuenta"], identifiers.iban),
    (
        "iban",
        _expand_variants([*map(str.lower, identifiers.IBAN_PATTERNS)], digits),
        identifiers.bare_iban,
    ),
    ("routing_number", ["routing", "aba"], identifiers.routing_number),
    (
        "social_security_number",
        ["ssn", "social security"],
        identifiers.social_security_number,
    ),
    (
        "account",
        ["account", "acct", "konto", "compte", "cuenta", "passport"],
        identifiers.parse_account_number,
    ),
    (
        "street",
        ["street", "st.", "avenue", "ave.", "road", "rd.", "boulevard", "lane"],
        identifiers.parse_english_street,
    ),
    (
        "street",
        ["straße", "strasse", "str.", "gasse", "allee", "platz"],
        identifiers.parse_german_street,
    ),
    (
        "street",
        ["rue", "avenue", "boulevard", "impasse"],
        identifiers.parse_french_street,
    ),
    (
        "street",
        ["calle", "avenida", "paseo", "plaza"],
        identifiers.parse_spanish_street,
    ),
]

PII_KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _DETECTION_RULES))


class PiiScanner:
    """Detects PII in one text at a time."""

    def __init__(self) -> None:
        rule_ids_by_anchor = defaultdict(list)
        for rule_id, (_, anchors, _) in enumerate(_DETECTION_RULES):
            for anchor in anchors:
                rule_ids_by_anchor[anchor].append(rule_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, rule_ids in rule_ids_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), rule_ids))
        self._anchors.make_automaton()

    def spans(self, encoded: bytes) -> list[Span]:
        """Return the PII spans in a UTF-8 text.

        Candidates from the same rule never overlap, and substrings of an invalid candidate are not retried.
        """
        text = encoded.decode(errors="replace")
        matches = []
        min_starts = [0] * len(_DETECTION_RULES)
        for last_index, (length, rule_ids) in self._anchors.iter(
            encoded.lower().decode(errors="replace")
        ):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                kind, _, parse = _DETECTION_RULES[rule_id]
                if start >= min_starts[rule_id] and (
                    candidate := parse(text, start, last_index + 1, min_starts[rule_id])
                ):
                    min_starts[rule_id] = candidate.end
                    if candidate.is_valid:
                        matches.append((candidate.start, rule_id, kind, candidate.end))
        return list(
            dict.fromkeys((kind, start, end) for start, _, kind, end in sorted(matches))
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (an array of ``kind``, ``start``, ``end``) for every row, including duplicates.

    Four kinds are detected by format: an ASCII ``email``; an ``ip`` with four octets up to 255; a ``card`` of 14 to
    19 digits that passes the Luhn check; and a ``phone`` of 10 to 15 digits after a plus sign. The other kinds cover
    international and obfuscated emails, URL credentials, IPv6 and street addresses, IBANs, and card and phone numbers
    followed by more digits. Local phone, routing, social security and account numbers need a preceding keyword.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap. They are sorted by
    start, with ties going to ``SHAPED_KINDS`` first, in that order. A null or empty text has no spans. Texts are never
    truncated and are scanned in linear time.
    """
    scanner = PiiScanner()

    def scan_batch(texts: list[bytes]) -> Iterator[tuple[list[Span]]]:
        return ((scanner.spans(text),) for text in texts)

    return map_texts(select_id_and_text(docs), scan_batch, SPANS_SCHEMA)


def redact_personal_data(
    docs: DataFrame, kinds: Iterable[str] = PII_KINDS, numbered: bool = False
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, preserving all rows and columns.

    Only the given ``kinds`` are redacted. With ``numbered``, the distinct values of each kind are numbered from 1 per
    text, as in ``[EMAIL_2]``, so repeated mentions stay recognizable but cannot be linked across documents.
    Overlapping spans are merged into one placeholder with the first span's kind. Null texts stay null.
    """
    kinds, scanner = frozenset(kinds), PiiScanner()
    if unknown := sorted(kinds.difference(PII_KINDS)):
        raise ValueError(
            f"unknown kind {', '.join(unknown)}; choose from {', '.join(PII_KINDS)}"
        )

    def redact_text(encoded: bytes) -> str:
        text = encoded.decode(errors="replace")
        spans = [span for span in scanner.spans(encoded) if span[0] in kinds]
        return replace_spans(
            text,
            _number_spans(text, spans) if numbered else spans,
            lambda kind: f"[{kind.upper()}]",
        )

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() for text in texts.cast(pa.large_binary()))
        return pa.array(
            (None if text is None else redact_text(text) for text in encoded),
            texts.type,
            size=len(texts),
        )

    return docs.withColumn("text", redact_udf(col("text").cast("string")))


def _number_spans(text: str, spans: list[Span]) -> Iterator[Span]:
    """Suffix each span's kind with a number per distinct value, ignoring case, spaces, hyphens and parentheses."""
    numbers_by_kind = defaultdict(dict)
    for kind, start, end in spans:
        normalized = text[start:end].casefold().translate(_STRIP_SEPARATORS)
        yield f"{kind}_{numbers_by_kind[kind].setdefault(normalized, len(numbers_by_kind[kind]) + 1)}", start, end
