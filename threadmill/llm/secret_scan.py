"""Detect and redact credentials in texts.

Three regular expressions match credential assignments, access key ids and long hexadecimal strings. In addition,
base64 and hexadecimal candidates are decoded and reported only if they parse as a private key or a signed token,
so images, certificates and public keys are left intact. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from threadmill.llm.corpus import select_id_and_text
from threadmill.llm.key_formats import is_signed_token
from threadmill.llm.key_text import find_private_key_spans
from threadmill.llm.spans import SPANS_SCHEMA, Span, replace_spans
from threadmill.llm.tasks import map_texts

# Maps each secret kind to (pattern, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.A | re.I,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

# Every secret contains a match for this pattern. Arrow evaluates it in linear time, so Python scans few texts.
_PREFILTER_PATTERN = r"(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/_\\-]{20}"

_JWT_PATTERN = re.compile(r"(?<![\w-])(e[wy][\w-]{18,})\.[\w-]*\.([\w-]+)", re.A)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``, for each input row.

    Offsets are in code points and the end is exclusive. Spans may overlap. They are sorted by start; on ties,
    the kinds in ``SECRET_PATTERNS`` come first, in that order. A null or empty text has no spans.
    Long texts and keys are never truncated, and duplicate rows are reported separately.
    """

    def scan_batch(texts: list[bytes]) -> Iterator[tuple[list[Span]]]:
        candidate_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
        ).to_pylist()
        return (
            (find_secret_spans(text.decode(errors="replace")) if is_candidate else [],)
            for text, is_candidate in zip(texts, candidate_mask)
        )

    return map_texts(select_id_and_text(docs), scan_batch, SPANS_SCHEMA)


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlaps. Nulls and other columns are unchanged."""

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        candidates = texts.filter(candidate_mask).cast(pa.large_binary()).to_pylist()
        redacted_texts = [
            _redact(text.decode(errors="replace"), placeholder) for text in candidates
        ]
        return pc.replace_with_mask(
            texts, candidate_mask, pa.array(redacted_texts, texts.type)
        )

    return docs.withColumn("text", redact_batch(col("text").cast("string")))


def find_secret_spans(text: str) -> list[Span]:
    """Return the spans of all secrets in a text, sorted by start offset."""
    pattern_spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    token_spans = [
        ("signed_token", *match.span())
        for match in _JWT_PATTERN.finditer(text)
        if is_signed_token(*match.groups())
    ]
    return sorted(
        [*pattern_spans, *token_spans, *find_private_key_spans(text)],
        key=lambda span: span[1],
    )


def _redact(text: str, placeholder: str) -> str:
    return replace_spans(text, find_secret_spans(text), lambda kind: placeholder)
