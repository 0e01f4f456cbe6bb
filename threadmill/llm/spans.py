"""Types and helpers for redacting and summarizing the text spans detected by a scan."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


def replace_spans(
    text: str, spans: Iterable[Span], placeholder: Callable[[str], str]
) -> str:
    """Replace each group of overlapping spans with the placeholder for its first span's kind.

    ``spans`` must be sorted by start offset.
    """
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], placeholder(kind)
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def summarize_spans(spans_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return, per ``doc_id``, span counts for ``kinds``, a digest of those spans, and all spans as a string."""
    kinds = list(kinds)

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
